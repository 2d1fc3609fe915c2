"""Word reports by spelling, channel, month and bigram."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattally.analytics.reports import TOP_WORDS, ranking_order
from chattally.analytics.totals import filter_dated, word_counts, word_lists
from chattally.functions.text import lower_case, tokenize, raw_tokens
from chattally.functions.times import month_label, utc_month
from chattally.operators.ranking import top_k_per_group
from chattally.operators.skew import salted_join
from chattally.operators.word_set import WordSet
from chattally.workspace import materialize


def word_spellings(messages: DataFrame, stop_words: WordSet) -> DataFrame:
    """Return word counts with each word's most frequent ``spelling``, such as ``déjà`` for ``dj``.

    ``spellings`` is the number of lowercase variants that normalize to the word, and
    ``spelling_count`` is the number of occurrences of the most frequent variant.
    """
    tokens = messages.select(F.explode(raw_tokens("message")).alias("piece"))
    variants = (
        tokens.groupBy("piece")
        .count()
        .select(F.explode(tokenize("piece")), lower_case(F.col("piece")), "count")
        .toDF("word", "spelling", "uses")
    )
    top_spelling = F.min(F.struct(-F.col("uses"), "spelling"))["spelling"]
    return (
        stop_words.remove(variants)
        .groupBy("word", "spelling")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("word")
        .agg(
            F.sum("uses").alias("count"),
            F.count("*").alias("spellings"),
            top_spelling.alias("spelling"),
            F.max("uses").alias("spelling_count"),
        )
    )


def top_words_by_channel(
    messages: DataFrame, stop_words: WordSet, k: int = TOP_WORDS
) -> DataFrame:
    """Return the ``k`` most frequent words per server and channel; nulls form their own groups."""
    group_cols = ["server_id", "channel"]
    counts = word_counts(messages, stop_words, *group_cols)
    ranked = top_k_per_group(counts, group_cols, ranking_order("word"), k)
    return ranked.select(*group_cols, "place", "word", "count")


def channel_keywords(
    messages: DataFrame, stop_words: WordSet, k: int = TOP_WORDS
) -> DataFrame:
    """Return the ``k`` most distinctive words per channel name.

    Top words are similar across channels, so words are ranked by how far ``count`` exceeds
    ``expected_count``, the count implied by the word distribution over all channels. Messages
    without a channel are ignored.
    """
    channel_messages = messages.filter(F.col("channel").isNotNull())
    counts = materialize(
        word_counts(channel_messages, stop_words, "channel"), "channel-words"
    )
    row_count, total_words = counts.agg(F.count("*"), F.sum("count")).first()
    by_word = counts.groupBy("word").agg(F.sum("count").alias("everywhere"))
    by_channel = counts.groupBy("channel").agg(
        (F.sum("count") / total_words).alias("share")
    )

    joined = salted_join(counts, by_word, "word", max_rows=row_count)
    joined = salted_join(joined, by_channel, "channel", max_rows=row_count)
    joined = joined.withColumn("expected_count", F.col("everywhere") * F.col("share"))
    excess = F.col("count") - F.col("expected_count")
    ranked = top_k_per_group(
        joined.filter(excess >= 1), ["channel"], [excess.desc(), "word"], k
    )
    return ranked.select("channel", "place", "word", "count", "expected_count")


def _monthly_word_counts(messages: DataFrame, stop_words: WordSet) -> DataFrame:
    """Count words per month, which bounds a window partitioned by word to one row per month."""
    return word_counts(
        filter_dated(messages), stop_words, utc_month("sent_at").alias("month")
    )


def trending_words(
    messages: DataFrame, stop_words: WordSet, k: int = TOP_WORDS
) -> DataFrame:
    """Return each month's ``k`` words with the largest positive month-over-month ``gain``."""
    window = Window.partitionBy("word").orderBy("month")
    is_adjacent = F.lag("month").over(window) == F.add_months("month", -1)
    gains = (
        _monthly_word_counts(messages, stop_words)
        .withColumn(
            "previous_count",
            F.when(is_adjacent, F.lag("count").over(window)).otherwise(0),
        )
        .withColumn("gain", F.col("count") - F.col("previous_count"))
        .filter(F.col("gain") > 0)
    )
    return top_k_per_group(gains, ["month"], [F.desc("gain"), "word"], k).select(
        month_label("month").alias("month"),
        "place",
        "word",
        "count",
        "previous_count",
        "gain",
    )


def vocabulary_growth(messages: DataFrame, stop_words: WordSet) -> DataFrame:
    """Compute ``occurrences``, ``distinct_words``, ``new_words`` and ``vocabulary`` per month.

    ``vocabulary`` is the cumulative distinct word count, which is the size of the word table and
    its streaming state as of that month.
    """
    is_new = F.col("month") == F.min("month").over(Window.partitionBy("word"))
    monthly = (
        _monthly_word_counts(messages, stop_words)
        .withColumn("is_new", is_new)
        .groupBy("month")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("distinct_words"),
            F.count_if("is_new").alias("new_words"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per month.
    vocabulary = F.sum("new_words").over(Window.orderBy("month"))
    return monthly.withColumn("vocabulary", vocabulary).withColumn(
        "month", month_label("month")
    )


def word_pair_counts(messages: DataFrame, stop_words: WordSet) -> DataFrame:
    """Count bigrams (``first_word``, ``second_word``) within messages after removing stop words."""
    num_bigrams = F.size("words") - 1
    bigrams = F.arrays_zip(
        F.slice("words", 1, num_bigrams), F.slice("words", 2, num_bigrams)
    )
    return (
        word_lists(messages, stop_words)
        .select(F.inline(bigrams).alias("first_word", "second_word"))
        .groupBy("first_word", "second_word")
        .count()
    )
