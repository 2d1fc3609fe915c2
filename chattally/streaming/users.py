"""Live per-user tables. Null and empty user ids count as two distinct users, unless noted."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.analytics.members import latest_display_names
from chattally.analytics.reports import display_name_or_id
from chattally.analytics.totals import filter_with_author, filter_dated
from chattally.functions.payloads import message_digest
from chattally.functions.times import to_micros, utc_year
from chattally.operators.keys import matching
from chattally.operators.sessions import build_activity_spans, merge_spans
from chattally.streaming.live_table import LiveTable
from chattally.workspace import cached, materialize

SESSION_GAP = timedelta(minutes=30)


class UserTotalChanges(LiveTable):
    """A change feed with the full running total of every user who has messages in each batch.

    A downstream keyed table consumes the feed by upserting rows after its last ``batch_id``.
    ``batch_year`` is the UTC year of the user's latest ``received_at``.
    """

    schema = "batch_id bigint, batch_year int, user_id string, count bigint"
    keys = ("batch_id", "user_id")

    def changes(self, messages: DataFrame) -> DataFrame:
        return messages.groupBy("user_id").agg(
            utc_year(F.max("received_at")).alias("batch_year"),
            F.count("*").alias("count"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch.withColumn("batch_id", F.lit(batch_id)), batch_id)

    def read(self) -> DataFrame:
        """Return all changes so far. The feed is append-only, so no merge is needed."""
        return self.table.storage.read().select(self.table.columns)


class DeduplicatedUserCounts(LiveTable):
    """Message counts per user, deduplicating resent messages however late they arrive.

    Rows with a null ``sent_at`` cannot be deduplicated, so each counts as a distinct message. The
    state stores a digest of every message. An aggregation is used instead of ``dropDuplicates``
    because partial aggregation combines duplicates in each task rather than shuffling them all to
    a single task.
    """

    schema = "user_id string, count bigint"
    keys = ("user_id",)

    def changes(self, messages: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch start time, so it identifies the batch.
        with_batch = messages.withColumn("batch", F.unix_micros(F.current_timestamp()))
        is_undated = F.col("sent_at").isNull()
        dedup_key = F.when(is_undated, F.unhex(F.hex("batch"))).otherwise(
            message_digest()
        )
        return (
            with_batch.groupBy("user_id", dedup_key.alias("identity"))
            .agg(
                (F.min("batch") == F.max("batch")).alias("is_new"),
                F.greatest(F.count_if(is_undated), F.lit(1)).alias("count"),
            )
            .filter("is_new")
            .select("user_id", "count")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        increments = batch.groupBy("user_id").agg(F.sum("count").alias("count"))
        self.table.add(increments, progress=batch_id)


class UserSessions(LiveTable):
    """Per-user sessions: consecutive timestamped messages at most ``gap`` apart.

    Late messages are always counted, and may extend a session or merge two. The table itself is
    the state: each batch is merged with the stored sessions within ``gap`` of its time range, and
    the result replaces them in one commit. Messages without an author are ignored.
    """

    schema = "user_id string, first_sent timestamp, last_sent timestamp, count bigint"
    keys = ("user_id", "first_sent")

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self._gap = gap

    def changes(self, messages: DataFrame) -> DataFrame:
        return filter_with_author(filter_dated(messages)).select("user_id", "sent_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spans = build_activity_spans(batch, self._gap)
        if not self.table.exists():
            super().apply(merge_spans(spans, self._gap), batch_id)
            return
        with cached(spans), cached(self._within_reach(spans)) as stored:
            merged = merge_spans(stored.unionByName(spans), self._gap)
            superseded = stored.join(merged, self.table.keys, "left_anti")
            self.table.upsert(merged, deletes=superseded, progress=batch_id)

    def _within_reach(self, spans: DataFrame) -> DataFrame:
        start = F.unix_micros("first_sent")
        end = F.unix_micros("last_sent")
        gap = to_micros(self._gap)
        bounds = spans.groupBy("user_id").agg(
            (F.min(start) - gap).alias("earliest"), (F.max(end) + gap).alias("latest")
        )
        # Stored sessions only grow, so the scan can safely skip rows that end before the cutoff.
        cutoff = F.timestamp_micros(
            F.lit((spans.agg(F.min(start)).first()[0] or 0) - gap)
        )
        return (
            self.table.lookup(
                bounds.select("user_id"), within=F.col("last_sent") >= cutoff
            )
            .join(bounds, "user_id")
            .filter((end >= F.col("earliest")) & (start <= F.col("latest")))
            .select(self.table.columns)
        )


class MemberProfiles(LiveTable):
    """Each author's latest name, message count, first and last message time and last channel.

    The member list is deduplicated to one name per id at job setup, and is joined to the changed
    profiles rather than to the messages. Messages without an author are ignored. If messages tie
    on ``sent_at``, the one with the greatest ``tie_break`` value is treated as the latest.
    """

    schema = (
        "user_id string, display_name string, count bigint, "
        "first_sent timestamp, last_sent timestamp, last_channel string"
    )
    keys = ("user_id",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        members: DataFrame,
        tie_break: str = "message_id",
    ):
        super().__init__(spark, folder)
        self._tie_break = tie_break
        names = latest_display_names(members).sortWithinPartitions("user_id")
        self._names = materialize(names, "member-names")

    def changes(self, messages: DataFrame) -> DataFrame:
        sort_key = F.struct("sent_at", self._tie_break, "channel")
        dated_sort_key = F.when(F.col("sent_at").isNotNull(), sort_key)
        return (
            filter_with_author(messages)
            .groupBy("user_id")
            .agg(
                F.count("*").alias("count"),
                F.min("sent_at").alias("first_sent"),
                F.max("sent_at").alias("last_sent"),
                F.max(dated_sort_key)["channel"].alias("last_channel"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Repartition first: the batch is sorted, and Spark 4.1 cannot self-join a sorted cached plan.
        with cached(batch.repartition("user_id")) as batch:
            names = matching(self._names, batch.select("user_id"))
            profiles = batch.join(names, "user_id", "left").withColumn(
                "display_name", display_name_or_id()
            )
            super().apply(profiles, batch_id)
