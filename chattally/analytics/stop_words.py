"""Audits of the stop list.

Tokenization strips accented characters and punctuation from words, but stop list entries keep
theirs. Such an entry can never match, and its stripped form leaks into the totals.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.analytics.totals import explode_words
from chattally.functions.text import tokenize
from chattally.operators.word_set import WordSet
from chattally.sources.stop_words import clean_entries


def describe_stop_words(entries: DataFrame) -> DataFrame:
    """Count ``entries`` per stop ``word`` and flag it as ``reachable`` if a token can match it."""
    entry_counts = (
        clean_entries(entries).groupBy("word").agg(F.count("*").alias("entries"))
    )
    return entry_counts.withColumn("reachable", F.col("word").rlike(r"^[a-z0-9_]+\z"))


def tokenize_stop_words(entries: DataFrame) -> DataFrame:
    """Tokenize the entries like messages and return each distinct ``word`` not in the stop list."""
    tokens = explode_words(entries.select(F.col("entry").alias("message"))).distinct()
    return tokens.join(clean_entries(entries), "word", "left_anti")


def stop_word_leaks(entries: DataFrame, messages: DataFrame) -> DataFrame:
    """Count occurrences of each ``stop_word`` token (``residue``) that is not in the stop list."""
    stop_df = clean_entries(entries)
    leaked_tokens = (
        stop_df.select(
            F.col("word").alias("stop_word"), F.explode(tokenize("word")).alias("word")
        )
        .distinct()
        .join(stop_df, "word", "left_anti")
    )
    counts = (
        WordSet(leaked_tokens).keep(explode_words(messages)).groupBy("word").count()
    )
    return leaked_tokens.join(counts, "word", "left").select(
        "stop_word",
        F.col("word").alias("residue"),
        F.coalesce("count", F.lit(0)).alias("count"),
    )


def stop_word_candidates(
    messages: DataFrame, stop_words: WordSet, min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Find words not in the stop list that occur in at least ``min_share`` of non-null messages.

    Returns ``word`` and its counts of ``messages``, ``users`` and ``channels``. A first pass finds
    the few frequent words, so users and channels are only shuffled for those.
    """
    texts = messages.filter(F.col("message").isNotNull())
    distinct_words = F.explode(F.array_distinct(tokenize("message"))).alias("word")
    tokens = texts.select("user_id", "channel", distinct_words)
    is_frequent = (
        F.col("count") * min_share.denominator >= texts.count() * min_share.numerator
    )
    frequent_words = WordSet(
        stop_words.count_others(tokens.select("word")).filter(is_frequent)
    )
    return (
        frequent_words.keep(tokens)
        .groupBy("word")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("channel").alias("channels"),
        )
    )
