"""Top-k rankings, overall and per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattally.workspace import shuffle_partitions

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, sort_cols: SortOrder, k: int) -> DataFrame:
    """Return the top ``k`` rows, with the 1-based rank ``place`` as the first column.

    Each task keeps only its local top ``k`` rows, avoiding a full sort and shuffle.
    """
    return with_row_number(df.orderBy(*sort_cols).limit(k), sort_cols)


def with_row_number(df: DataFrame, sort_cols: SortOrder) -> DataFrame:
    """Sort ``df`` and prepend the 1-based row number ``place``. The data must fit in one partition."""
    row_number = (F.monotonically_increasing_id() + 1).cast("int")
    return (
        df.coalesce(1)
        .sortWithinPartitions(*sort_cols)
        .select(row_number.alias("place"), "*")
    )


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_cols: SortOrder, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with the 1-based rank ``place``.

    Spark also applies the limit before the shuffle (a partial ``WindowGroupLimit``), so each task
    shuffles at most ``k`` rows per group. If ``k`` exceeds the threshold for that optimization,
    each group is salted and the limit is applied per salt bucket first.
    """
    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(shuffle_partitions(spark)))
        df = _rank_and_limit(df, [*group_cols, salt], sort_cols, k).drop("place")
    return _rank_and_limit(df, group_cols, sort_cols, k)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_cols: SortOrder
) -> DataFrame:
    """Return the first row of each group, ordered by ``sort_cols``."""
    return top_k_per_group(df, group_cols, sort_cols, 1).drop("place")


def _rank_and_limit(
    df: DataFrame, group_cols: SortOrder, sort_cols: SortOrder, k: int
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*sort_cols)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= k)
