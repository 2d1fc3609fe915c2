"""Load the stop words that are excluded from word counts."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally import schemas
from chattally.functions.text import normalize_stop_word
from chattally.operators.word_set import WordSet
from chattally.sources.dataset import is_parquet_table


def read_stop_entries(spark: SparkSession, path: str | None) -> DataFrame:
    """Read raw ``entry`` values from a UTF-8 text file or a Parquet table.

    Defaults to Spark's built-in French stop words if ``path`` is None.
    """
    if path is None:
        french_stop_words = StopWordsRemover.loadDefaultStopWords("french")
        return spark.range(1).select(F.explode(F.lit(french_stop_words)).alias("entry"))
    if is_parquet_table(path):
        return spark.read.schema(schemas.STOP_WORDS).parquet(path)
    return spark.read.text(path).toDF("entry")


def clean_entries(entries: DataFrame) -> DataFrame:
    """Return each non-blank entry as a trimmed, lowercase ``word``, without deduplicating."""
    return entries.select(normalize_stop_word("entry").alias("word")).filter(
        F.col("word") != ""
    )


def build_stop_list(entries: DataFrame) -> WordSet:
    """Build a stop word set from raw entries."""
    return WordSet(clean_entries(entries))


def read_stop_list(spark: SparkSession, path: str | None) -> WordSet:
    """Read the stop word set from ``path``; see :func:`read_stop_entries`."""
    return build_stop_list(read_stop_entries(spark, path))
