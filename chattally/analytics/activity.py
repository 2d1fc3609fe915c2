"""Activity of servers, channels and users over time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattally.analytics.reports import MONTHS_OF_YEAR
from chattally.analytics.totals import filter_with_author, filter_dated
from chattally.functions.text import split_comma_list, file_extension
from chattally.functions.times import (
    to_micros,
    month_label,
    month_number,
    utc_day,
    utc_hour,
    utc_month,
)
from chattally.operators.columns import with_column_once
from chattally.operators.ordered import with_preceding_max
from chattally.operators.zero_fill import from_series, to_series, zero_fill

GRAINS = ("all", "server", "channel", "month")
HOURS_OF_WEEK = range(7 * 24)
REPLY_LIMIT = timedelta(minutes=30)


def monthly_counts_by_server(messages: DataFrame) -> DataFrame:
    """Return ``count`` and ``year_to_date`` for all twelve months of each server's active years."""
    day = utc_day("sent_at")
    counts = (
        filter_dated(messages)
        .groupBy("server_id", F.year(day).alias("year"), F.month(day).alias("month"))
        .count()
    )
    yearly_series = to_series(counts, ["server_id", "year"], "month", MONTHS_OF_YEAR)
    counts_to_date = F.slice("series", 1, F.col("month"))
    year_to_date = F.aggregate(
        counts_to_date, F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return from_series(yearly_series, "month", MONTHS_OF_YEAR).select(
        "server_id",
        F.format_string("%04d", "year").alias("year"),
        F.format_string("%02d", "month").alias("month"),
        "count",
        year_to_date.alias("year_to_date"),
    )


def activity_rollup(messages: DataFrame) -> DataFrame:
    """Count ``messages`` and distinct ``users`` at each ``grain``: all, server, channel and month.

    Messages are pre-aggregated to one row per user at the finest grain, and only those rows are
    replicated for the four grains. The ``all`` row is returned even for empty input.
    """
    dimensions = ["server_id", "channel", "month"]
    depth = F.col("depth")
    rollup_cols = {
        name: F.when(depth > i, F.col(name)) for i, name in enumerate(dimensions)
    }
    user_counts = (
        messages.withColumn("month", utc_month("sent_at"))
        .groupBy(*dimensions, "user_id")
        .count()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(len(dimensions)))))
        .withColumns(rollup_cols)
    )
    zero_row = messages.sparkSession.sql("SELECT 0 AS depth, 0 AS count")
    return (
        user_counts.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("depth", *dimensions)
        .agg(
            F.sum("count").alias("messages"), F.count_distinct("user_id").alias("users")
        )
        .withColumns(
            {
                "depth": F.get(F.lit(list(GRAINS)), "depth"),
                "month": month_label("month"),
            }
        )
        .withColumnRenamed("depth", "grain")
    )


def weekly_activity_grid(
    messages: DataFrame, time_zone: str = "Europe/Paris"
) -> DataFrame:
    """Count messages per server for all 168 local hours of the week; ``weekday`` 1 is Monday."""
    local_time = F.from_utc_timestamp("sent_at", time_zone)
    hour_of_week = F.weekday(utc_day(local_time)) * 24 + utc_hour(local_time)
    counts = (
        filter_dated(messages).groupBy("server_id", hour_of_week.alias("cell")).count()
    )
    return zero_fill(counts, ["server_id"], "cell", HOURS_OF_WEEK).select(
        "server_id",
        (F.col("cell") / 24 + 1).cast("int").alias("weekday"),
        (F.col("cell") % 24).alias("hour"),
        "count",
    )


def user_retention(messages: DataFrame) -> DataFrame:
    """Count ``active_users`` by ``cohort`` (month of first message) and ``months_since``.

    Messages are deduplicated by user and month before the shuffle, so the rows per user are
    bounded by the number of months.
    """
    user_months = filter_with_author(filter_dated(messages)).select(
        "user_id", utc_month("sent_at").alias("month")
    )
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    months_since = (month_number("month") - month_number("cohort")).alias(
        "months_since"
    )
    return (
        user_months.distinct()
        .withColumn("cohort", cohort)
        .groupBy("cohort", months_since)
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy("cohort"))
        )
        .withColumn("cohort", month_label("cohort"))
    )


def attachment_types(messages: DataFrame) -> DataFrame:
    """Count attached ``files`` and their ``messages`` by ``month`` and ``extension``."""
    extensions = F.transform(split_comma_list("attachments"), file_extension)
    uploads = messages.filter(F.col("attachments") != "").withColumn(
        "month", utc_month("sent_at")
    )
    # Emit each extension once per file, then once more to count the message.
    exploded = F.posexplode(F.concat("extensions", F.array_distinct("extensions")))
    is_file = F.col("position") < F.col("links")
    return (
        with_column_once(uploads, "extensions", extensions)
        .select(
            "month",
            F.size("extensions").alias("links"),
            exploded.alias("position", "extension"),
        )
        .groupBy("month", "extension")
        .agg(F.count_if(is_file).alias("files"), F.count_if(~is_file).alias("messages"))
        .withColumn("month", month_label("month"))
    )


def server_directory(messages: DataFrame) -> DataFrame:
    """Build a lookup table from each ``server_id`` in the reports to its latest ``server_name``.

    Also returns the number of distinct ``names``, the number of ``messages``, and the first and
    last send times. A name that occurs only on undated messages is treated as the oldest.
    """
    by_name = (
        messages.filter(F.col("server_id").isNotNull())
        .groupBy(
            "server_id", F.nullif(F.col("server_name"), F.lit("")).alias("server_name")
        )
        .agg(
            F.count("*").alias("messages"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
    )
    recency_key = F.when(
        F.col("server_name").isNotNull(), F.struct("last_sent", "server_name")
    )
    return by_name.groupBy("server_id").agg(
        F.max(recency_key)["server_name"].alias("server_name"),
        F.count("server_name").alias("names"),
        F.sum("messages").alias("messages"),
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
    )


def reply_times(messages: DataFrame, max_gap: timedelta = REPLY_LIMIT) -> DataFrame:
    """Compute ``messages``, ``replies`` and ``mean_seconds`` to reply per server and channel.

    A reply directly follows another user's message in the same channel within ``max_gap``.
    Messages without an author or timestamp are ignored. Rows are range-partitioned across all
    channels to avoid skew, so a dominant channel is spread over many tasks.
    """
    sort_cols = ["server_id", "channel", "sent_at", "message_id"]
    posts = filter_with_author(filter_dated(messages)).select(*sort_cols, "user_id")
    # The struct starts with the sort key, so its max over preceding rows is the previous row.
    with_previous = with_preceding_max(
        posts, sort_cols, F.struct(posts.columns), "previous"
    )
    gap_micros = F.unix_micros("sent_at") - F.unix_micros("previous.sent_at")
    is_reply = (
        F.col("previous.server_id").eqNullSafe(F.col("server_id"))
        & F.col("previous.channel").eqNullSafe(F.col("channel"))
        & (F.col("previous.user_id") != F.col("user_id"))
        & (gap_micros <= to_micros(max_gap))
    )
    return with_previous.groupBy("server_id", "channel").agg(
        F.count("*").alias("messages"),
        F.count_if(is_reply).alias("replies"),
        (F.avg(F.when(is_reply, gap_micros)) / 1e6).alias("mean_seconds"),
    )


def activity_spikes(
    messages: DataFrame, lookback_days: int = 28, factor: int = 5, min_count: int = 10
) -> DataFrame:
    """Find UTC days when a server had at least ``factor`` times its ``usual_count`` of messages.

    ``usual_count`` is the daily mean over the preceding ``lookback_days``, including inactive days.
    A server's first ``lookback_days`` have no baseline and are excluded, as are days with fewer
    than ``min_count`` messages.
    """
    daily = (
        filter_dated(messages)
        .groupBy("server_id", utc_day("sent_at").alias("day"))
        .count()
    )
    window = Window.partitionBy("server_id").orderBy(F.unix_date("day"))
    rolling_sum = F.coalesce(
        F.sum("count").over(window.rangeBetween(-lookback_days, -1)), F.lit(0)
    )
    age_days = F.datediff("day", F.min("day").over(window))
    return (
        daily.withColumns({"recent": rolling_sum, "age": age_days})
        .filter((F.col("age") >= lookback_days) & (F.col("count") >= min_count))
        .filter(F.col("count") * lookback_days >= F.col("recent") * factor)
        .select(
            "server_id",
            "day",
            "count",
            (F.col("recent") / lookback_days).alias("usual_count"),
        )
    )
