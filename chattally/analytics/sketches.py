"""Approximate aggregations using fixed-size sketches that each task builds before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.analytics.totals import filter_with_author, filter_dated, explode_words
from chattally.functions.times import month_label, utc_month
from chattally.operators.word_set import WordSet

# HyperLogLog with 2**14 buckets: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_BITS = 14
USER_SKETCHES_SCHEMA = "server_id string, month date, messages bigint, sketch binary"

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def vocabulary_sizes(messages: DataFrame, stop_words: WordSet) -> DataFrame:
    """Compute exact word ``occurrences`` and approximate ``distinct_words`` per server."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("word", SKETCH_BITS))
    return (
        stop_words.remove(explode_words(messages, "server_id"))
        .groupBy("server_id")
        .agg(F.count("*").alias("occurrences"), estimate.alias("distinct_words"))
    )


def monthly_user_sketches(messages: DataFrame) -> DataFrame:
    """Build one mergeable user sketch per server and month; see :data:`USER_SKETCHES_SCHEMA`."""
    return (
        filter_with_author(filter_dated(messages))
        .groupBy("server_id", utc_month("sent_at").alias("month"))
        .agg(
            F.count("*").alias("messages"),
            F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Sum ``messages`` and estimate ``users`` per server and ``period``: month, year and ``all``.

    ``sketches`` may contain multiple sketches for the same month, such as one per daily load.
    """
    periods = F.array(
        month_label("month"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("server_id", "period")
        .agg(
            F.sum("messages").alias("messages"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"),
        )
    )


def message_lengths(messages: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of message length per channel name."""
    length = F.length("message")
    summary = (
        messages.filter(F.col("message").isNotNull())
        .groupBy("channel")
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx(
                length, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("at"),
            F.max(length).alias("max_length"),
        )
    )
    quantiles = [
        F.get("at", position).alias(name) for position, name in enumerate(QUANTILES)
    ]
    return summary.select("channel", "messages", *quantiles, "max_length")
