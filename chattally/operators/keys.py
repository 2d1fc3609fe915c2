"""Joins and filters on nullable keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.operators.skew import MAX_BROADCAST_ROWS

MAX_PUSHED_KEYS = 2_000
MAX_BITMAP_WORDS = 1 << 21
_BITS_PER_KEY = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how in ("right", "full"):
        joined_df = joined_df.withColumns(
            {key: F.coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_count: int, max_words: int = MAX_BITMAP_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not.

    Each of the ``key_count`` keys sets one bit in a broadcast Bloom filter of at most ``max_words``
    64-bit words, so ``df`` is not shuffled. The first result holds every match, with a false
    positive rate of about 3%. That rate grows once the filter reaches its maximum size. With more
    keys than bits, the first result holds all rows.
    """
    if key_count > 64 * max_words:
        return df, df.limit(0)
    num_words = min(key_count * _BITS_PER_KEY // 64 + 1, max_words)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(dtype) for key, dtype in keys_df.dtypes)
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def matching(
    df: DataFrame, keys_df: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Return the rows of ``df`` that have a null-safe match in ``keys_df`` on all its columns.

    ``keys_df`` is counted first, so cache it if it is expensive to compute. If it is small, as the
    keys of one batch usually are, it is broadcast and ``df`` is not shuffled. If it has only a few
    rows and its first column is a string, those values are also pushed down to the scan, enabling
    page skipping in files sorted by that column. Above ``max_broadcast_rows`` keys, only the rows
    that :func:`split_by_bloom_filter` cannot rule out are shuffled.
    """
    key, dtype = keys_df.dtypes[0]
    first_keys = keys_df.orderBy(key).limit(MAX_PUSHED_KEYS)
    hex_keys = first_keys.select(F.hex(key)).collect() if dtype == "string" else []
    can_push_down = 0 < len(hex_keys) < MAX_PUSHED_KEYS
    if can_push_down:
        literals = ", ".join({f"string(X'{value or ''}')" for (value,) in hex_keys})
        df = df.filter(
            f"`{key}` IN ({literals}) OR {(None,) in hex_keys} AND `{key}` IS NULL"
        )
    key_count = len(hex_keys) if can_push_down else keys_df.count()
    if key_count <= max_broadcast_rows:
        return null_safe_join(df, F.broadcast(keys_df), keys_df.columns, "left_semi")
    candidates, _ = split_by_bloom_filter(df, keys_df, key_count)
    return null_safe_join(candidates, keys_df, keys_df.columns, "left_semi")


def with_merge_outcome(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Annotate each row of ``after_df`` with how a merge changed it.

    Adds ``before`` (the key's previous row, or null) and ``outcome`` (``inserted``, ``updated`` or
    ``unchanged``).
    """
    row_struct = F.struct(*after_df.columns)
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before").eqNullSafe(row_struct), "unchanged")
        .otherwise("updated")
    )
    previous_df = before_df.select(*keys, row_struct.alias("before"))
    return null_safe_join(after_df, previous_df, keys, "left").withColumn(
        "outcome", outcome
    )
