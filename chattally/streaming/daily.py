"""Streaming counts per UTC day, with state bounded by a watermark.

A daily window closes once the maximum event time from previous batches exceeds the window end by
more than the watermark delay. Its state is then evicted, its counts remain in the table, and late
messages for that day are dropped.
"""

from datetime import timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.analytics.delivery import WATERMARK_DELAY
from chattally.analytics.totals import filter_dated, explode_words
from chattally.functions.times import to_micros, month_label, utc_day
from chattally.operators.word_set import WordSet
from chattally.streaming.live_table import LiveTable

# Spark's watermark starts at 1970, so the query shifts event time to put even year 1 after it.
CLOCK_SHIFT = timedelta(days=720_000)


class _DailyCounts(LiveTable):
    # With a single stateful operator, late rows are filtered by the current batch's watermark, not
    # the previous one's. Results then do not depend on whether a no-data batch ran in between.
    settings = MappingProxyType(
        {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    )

    def __init__(
        self, spark: SparkSession, base_dir: str, delay: timedelta = WATERMARK_DELAY
    ):
        super().__init__(spark, base_dir)
        self._delay = delay

    def _in_days(self, messages: DataFrame) -> DataFrame:
        shifted_time = F.timestamp_micros(
            F.unix_micros("sent_at") + to_micros(CLOCK_SHIFT)
        )
        shifted_messages = filter_dated(messages).withColumn("sent_at", shifted_time)
        watermarked = shifted_messages.withWatermark(
            "sent_at", f"{to_micros(self._delay)} microseconds"
        )
        return watermarked.withColumn("window", F.window("sent_at", "1 day"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        day = F.date_sub(utc_day("window.start"), CLOCK_SHIFT.days)
        super().apply(batch.withColumn("day", day), batch_id)


class DailyUserCounts(_DailyCounts):
    """Message counts per ``day`` and ``user_id``."""

    schema = "day date, user_id string, count bigint"
    keys = ("day", "user_id")

    def changes(self, messages: DataFrame) -> DataFrame:
        return self._in_days(messages).groupBy("window", "user_id").count()


class DailyWordCounts(_DailyCounts):
    """Word counts per ``day`` and ``word``, with state that does not grow over time."""

    schema = "day date, word string, count bigint"
    keys = ("day", "word")

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        stop_words: WordSet,
        delay: timedelta = WATERMARK_DELAY,
    ):
        super().__init__(spark, base_dir, delay)
        self._stop_words = stop_words

    def changes(self, messages: DataFrame) -> DataFrame:
        windowed = self._in_days(messages.filter(F.col("message").isNotNull()))
        return self._stop_words.count_others(explode_words(windowed, "window"))

    def read_months(self) -> DataFrame:
        """Roll up the stored daily counts by month, returning ``month``, ``word`` and ``count``."""
        by_month = self.read().groupBy(F.trunc("day", "month").alias("month"), "word")
        return by_month.agg(F.sum("count").alias("count")).withColumn(
            "month", month_label("month")
        )
