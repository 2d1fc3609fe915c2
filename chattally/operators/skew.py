"""A salted join that spreads hot keys across multiple tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SHARD = 1_000_000

# Caps the size of the hot key broadcast. Any key beyond the cap accounts for less than 1/10,000 of
# the rows and is joined unsalted, with the same result.
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 100_000


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    max_rows: int | None = None,
    max_keys: int | None = None,
    counts: str | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df``, which must have one row per key, salting the hot keys.

    A key with more than ``rows_per_shard`` rows is salted across several shards, and only the
    lookup rows of those keys are replicated. Callers that already know the sizes can save work:
    hot key detection is skipped if ``max_rows`` shows that ``skewed_df`` fits in one shard, or if
    ``max_keys`` shows that ``lookup_df`` can be broadcast. If ``counts`` names a column of
    ``lookup_df`` holding each key's row count in ``skewed_df``, detection scans only ``lookup_df``.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if max_rows is not None and max_rows <= rows_per_shard:
        return skewed_df.join(lookup_df, key, how)
    if max_keys is not None and max_keys <= MAX_BROADCAST_ROWS and how != "right":
        return skewed_df.join(F.broadcast(lookup_df), key, how)

    key_counts = (
        lookup_df.select(key, counts) if counts else skewed_df.groupBy(key).count()
    )
    hot_keys = F.broadcast(
        key_counts.toDF(key, "_rows")
        .select(key, F.ceil(F.col("_rows") / rows_per_shard).alias("_shards"))
        .filter(F.col("_shards") > 1)
        .orderBy(F.desc("_shards"), key)
        .limit(MAX_HOT_KEYS)
    )
    num_shards = F.coalesce("_shards", F.lit(1))
    salted_df = skewed_df.join(hot_keys, key, "left").select(
        *skewed_df.columns,
        F.pmod(
            F.xxhash64(F.spark_partition_id(), *skewed_df.columns), num_shards
        ).alias("_shard"),
        F.lit(True).alias("_matched"),
    )
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    joined_df = salted_df.join(replicated_df, [key, "_shard"], how)
    if how == "right":
        # A hot key always has matches, so drop the unmatched replicas from its empty shards.
        joined_df = joined_df.filter(
            F.col("_matched").isNotNull() | F.col("_shards").isNull()
        )
    return joined_df.drop("_shard", "_shards", "_matched")
