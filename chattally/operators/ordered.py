"""Operations over a global ordering that avoid moving all rows into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattally.workspace import materialize, choose_num_partitions

# Numbers are matched with their successors within blocks of 2**22, then 2**43, then globally.
# Each pass leaves one unresolved row per block for the next, so no window exceeds 2**22 rows.
_BLOCK_BITS = (22, 43, None)


def with_preceding_max(
    df: DataFrame,
    sort_cols: Sequence[str],
    value_col: Column | str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add column ``name``: the maximum ``value_col`` over all preceding rows, or null if none.

    Rows are ordered and range-partitioned by ``sort_cols``, which must form a unique key; this also
    keeps the partitions balanced. By default, ``num_partitions`` is at most the shuffle partition
    count. Each partition is scanned independently, and only one maximum per partition is broadcast
    to the later ones. The partitioned data is materialized because range boundaries come from a
    sample, and both sides of the join must see the same ones.
    """
    num_partitions = num_partitions or choose_num_partitions(
        df.sparkSession, df.count()
    )
    partitioned_df = df.repartitionByRange(num_partitions, *sort_cols).withColumn(
        "_block", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ordered-blocks")

    preceding_blocks = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_max_df = (
        partitioned_df.groupBy("_block")
        .agg(F.max(value_col).alias("_greatest"))
        .select("_block", F.max("_greatest").over(preceding_blocks).alias("_carried"))
    )
    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned_df.repartitionById(num_partitions, "_block")
        .join(F.broadcast(prefix_max_df), "_block")
        .withColumn(
            name, F.greatest(F.max(value_col).over(preceding_rows), F.col("_carried"))
        )
        .drop("_block", "_carried")
    )


def find_missing_ranges(df: DataFrame, group_col: str, number_col: str) -> DataFrame:
    """Return the gaps in each group's numbers as ``group_col``, ``first_missing``, ``last_missing``.

    Each run of consecutive numbers is matched with its successor in progressively larger blocks.
    A matched run is dropped if the two are adjacent. If there is a gap between them, it is kept
    and isolated in its own window partition for the remaining passes.
    """
    runs = _find_bitmask_runs(df, group_col, number_col).withColumn(
        "next", F.lit(None).cast("bigint")
    )
    is_unresolved = F.col("next").isNull()
    for block_bits in _BLOCK_BITS:
        block_id = F.shiftright("last", block_bits) if block_bits else F.lit(0)
        block_window = Window.partitionBy(
            group_col,
            is_unresolved,
            F.when(is_unresolved, block_id).otherwise(F.col("last")),
        ).orderBy("first")
        runs = runs.select(
            group_col,
            F.min("first").over(block_window).alias("first"),
            "last",
            F.coalesce("next", F.lead("first").over(block_window)).alias("next"),
        ).filter(is_unresolved | (F.col("next") - 1 > F.col("last")))
    return runs.filter(~is_unresolved).select(
        group_col,
        (F.col("last") + 1).alias("first_missing"),
        (F.col("next") - 1).alias("last_missing"),
    )


def _find_bitmask_runs(df: DataFrame, group_col: str, number_col: str) -> DataFrame:
    """Find runs of consecutive numbers, using 64-bit masks to shrink the shuffle by up to 64x."""
    masks = df.groupBy(group_col, F.shiftright(number_col, 6)).agg(
        F.min(number_col).alias("low"),
        F.max(number_col).alias("high"),
        F.bit_or(F.expr(f"shiftleft(1L, int(`{number_col}` & 63))")).alias("mask"),
    )

    def make_run(first, last):
        return F.struct(first.alias("first"), last.alias("last"))

    low, high = F.col("low"), F.col("high")
    present_numbers = F.filter(
        F.sequence(low, high), lambda n: F.getbit("mask", n.bitwiseAND(63)) == 1
    )
    runs = F.when(
        F.bit_count("mask") == high - low + 1, F.array(make_run(low, high))
    ).otherwise(F.transform(present_numbers, lambda n: make_run(n, n)))
    return masks.select(group_col, F.inline(runs))
