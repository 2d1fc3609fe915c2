"""Dataset loaders shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from chattally.operators.word_set import WordSet
from chattally.sources.dataset import read_table, table_path
from chattally.sources.stop_words import read_stop_list


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the decoded messages."""
    return read_table(spark, data_dir, "chat_messages")


def load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the members table."""
    return read_table(spark, data_dir, "members")


def stop_words(spark: SparkSession, data_dir: str) -> WordSet:
    """Load the stop list."""
    return read_stop_list(spark, table_path(data_dir, "stop_words"))


def text(spark: SparkSession, data_dir: str) -> tuple[DataFrame, WordSet]:
    """Load the messages and stop list, the first two arguments of every word analysis."""
    return messages(spark, data_dir), stop_words(spark, data_dir)
