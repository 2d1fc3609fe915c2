"""Corpus table loading, and the document columns and join keys shared by operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.operators.keys import split_by_bloom_filter
from chattally.operators.skew import MAX_BROADCAST_ROWS
from chattally.sources.dataset import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def anti_join_keys(
    docs: DataFrame,
    key: Column,
    excluded: DataFrame,
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the rows whose ``key`` is not in ``excluded``, a materialized single-column table.

    The keys are counted, and up to ``max_broadcast`` are broadcast so that no text is shuffled.
    Above that, ``docs`` is scanned twice and only rows matching the keys' Bloom filter are shuffled.
    """
    keys = excluded.toDF("key")
    n_keys = excluded.count()
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    if n_keys <= max_broadcast:
        unmatched = rows.join(F.broadcast(keys), "key", "left_anti")
    else:
        candidates, definite_misses = split_by_bloom_filter(rows, keys, n_keys)
        unmatched = definite_misses.union(candidates.join(keys, "key", "left_anti"))
    return unmatched.select(F.inline(F.array("row")))
