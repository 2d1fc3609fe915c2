"""Sessionize activity into spans of ``user_id``, ``first_sent``, ``last_sent`` and ``count``."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattally.functions.times import to_micros


def build_activity_spans(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate messages into one span per user and time bucket of length ``gap``.

    A user's messages in one bucket always belong to the same session, so no boundary is lost.
    Buckets are partially aggregated before the shuffle, and their number per user is bounded by
    the time range, regardless of message volume.
    """
    time_bucket = F.expr(
        f"unix_micros(sent_at) - pmod(unix_micros(sent_at), {to_micros(gap)})"
    )
    return (
        messages.groupBy("user_id", time_bucket.alias("slice"))
        .agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            F.count("*").alias("count"),
        )
        .drop("slice")
    )


def merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_sent")
    preceding_max_end = F.max("last_sent").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("first_sent") - F.unix_micros(preceding_max_end)
    return (
        spans.withColumn("starts", idle_micros > to_micros(gap))
        .withColumn("session", F.count_if("starts").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("count").alias("count"),
        )
        .drop("session")
    )
