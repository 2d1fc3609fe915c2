"""Convert sparse counts to dense, zero-filled series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.operators.columns import with_column_once


def to_series(
    counts: DataFrame, group_cols: Sequence[str], bucket_col: str, buckets: range
) -> DataFrame:
    """Return one row per group with a ``series`` array of counts per bucket, using 0 if missing.

    ``counts`` must have at most one row per group and bucket, so ``buckets`` bounds the group size.
    """
    grouped = counts.groupBy(*group_cols).agg(
        F.collect_list(F.struct(bucket_col, "count")).alias("known")
    )
    mapped = with_column_once(grouped, "known", F.map_from_entries("known"))
    all_buckets = F.sequence(F.lit(buckets[0]), F.lit(buckets[-1]))
    series = F.transform(
        all_buckets,
        lambda bucket: F.coalesce(F.try_element_at("known", bucket), F.lit(0)),
    )
    return mapped.select(*group_cols, series.alias("series"))


def from_series(series: DataFrame, bucket_col: str, buckets: range) -> DataFrame:
    """Explode :func:`to_series` output to one row per bucket, adding ``bucket_col`` and ``count``."""
    exploded = series.select("*", F.posexplode("series").alias(bucket_col, "count"))
    return exploded.withColumn(bucket_col, F.col(bucket_col) + buckets[0])


def zero_fill(
    counts: DataFrame, group_cols: Sequence[str], bucket_col: str, buckets: range
) -> DataFrame:
    """Fill each group's missing buckets with zero counts, without joining a calendar table."""
    return from_series(
        to_series(counts, group_cols, bucket_col, buckets), bucket_col, buckets
    ).drop("series")
