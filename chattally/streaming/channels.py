"""Live tables for channel metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.analytics.totals import filter_dated
from chattally.streaming.live_table import LiveTable


class ChannelRate(LiveTable):
    """Message counts per server, channel and sliding event-time window.

    There is no watermark, so late messages always count and window state stays on disk indefinitely.
    """

    schema = "server_id string, channel string, window_start timestamp, count bigint"
    keys = ("server_id", "channel", "window_start")

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, base_dir)
        self._window = F.window("sent_at", length, slide)

    def changes(self, messages: DataFrame) -> DataFrame:
        windowed = filter_dated(messages).select("server_id", "channel", self._window)
        window_start = F.col("window.start").alias("window_start")
        return windowed.groupBy("server_id", "channel", window_start).count()
