"""Base aggregations by word, month and user. Duplicate and late messages are all counted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.functions.text import tokenize
from chattally.functions.times import month_label, utc_month
from chattally.operators.word_set import WordSet


def filter_dated(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null ``sent_at``."""
    return messages.filter(F.col("sent_at").isNotNull())


def filter_with_author(messages: DataFrame) -> DataFrame:
    """Keep messages whose ``user_id`` is neither null nor empty."""
    return messages.filter(F.col("user_id") != "")


def message_tokens(messages: DataFrame, alphabet: str = "ascii") -> DataFrame:
    """Return one row per ``word``, including stop words.

    Each row also has its ``message_id``, ``token_no`` and ``sent_at``.
    """
    tokens = F.posexplode(tokenize("message", alphabet)).alias("position", "word")
    return messages.select("message_id", "sent_at", tokens).select(
        "message_id", (F.col("position") + 1).alias("token_no"), "word", "sent_at"
    )


def explode_words(
    messages: DataFrame, *extra_cols: Column | str, alphabet: str = "ascii"
) -> DataFrame:
    """Return one row per ``word`` occurrence, evaluating ``extra_cols`` once per message."""
    df = messages.select(*extra_cols, "message")
    return df.select(
        *df.columns[:-1], F.explode(tokenize("message", alphabet)).alias("word")
    )


def word_lists(
    messages: DataFrame, stop_words: WordSet, *extra_cols: Column | str
) -> DataFrame:
    """Return ``message_id``, ``extra_cols`` and a ``words`` array with stop words removed.

    Messages with no remaining words are dropped.
    """
    tokenized = messages.select(
        "message_id", *extra_cols, tokenize("message").alias("words")
    )
    return stop_words.remove_from_lists(tokenized)


def word_counts(
    messages: DataFrame,
    stop_words: WordSet,
    *group_cols: Column | str,
    alphabet: str = "ascii"
) -> DataFrame:
    """Count each ``word``, excluding stop words, optionally grouped by ``group_cols``."""
    return stop_words.count_others(
        explode_words(messages, *group_cols, alphabet=alphabet)
    )


def monthly_counts(messages: DataFrame) -> DataFrame:
    """Count messages per UTC ``month`` (``yyyy-MM``); undated ones fall under a null month."""
    counts = messages.groupBy(utc_month("sent_at").alias("month")).count()
    return counts.withColumn("month", month_label("month"))


def user_stats(messages: DataFrame) -> DataFrame:
    """Count messages per ``user_id``; null and the empty string are separate groups."""
    return messages.groupBy("user_id").count()
