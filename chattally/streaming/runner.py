"""Start streaming queries and manage multiple queries as a single job."""

import hashlib
import logging
import threading
from collections.abc import Iterable, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from chattally.workspace import is_local, session_settings

log = logging.getLogger(__name__)

DEFAULT_TRIGGER = "5 seconds"
AVAILABLE_NOW = "available-now"

# All-time aggregates outgrow the heap, so use RocksDB with changelog checkpointing to upload only
# each batch's changes. Tracking the state row count would cost an extra lookup per key written.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.1

# A query copies the session config at startup, so queries must not start concurrently.
_QUERY_START_LOCK = threading.Lock()


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    *,
    name: str,
    checkpoint: str,
    trigger: str,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a named, checkpointed query. ``settings`` apply only to this query.

    ``trigger`` is an interval such as ``"5 seconds"``, or :data:`AVAILABLE_NOW` to process all
    available data and stop. The query name includes a hash of the checkpoint path, which prevents
    a session from running two queries on the same checkpoint.
    """
    trigger_options = (
        {"availableNow": True}
        if trigger == AVAILABLE_NOW
        else {"processingTime": trigger}
    )
    digest = hashlib.sha256(checkpoint.encode()).hexdigest()[:8]
    with _QUERY_START_LOCK, session_settings(
        spark, {**_get_missing_state_defaults(spark), **(settings or {})}
    ):
        query = writer.trigger(**trigger_options).start(
            queryName=f"{name}-{digest}", checkpointLocation=checkpoint
        )
    log.info("Started %s with trigger %s and checkpoint %s", name, trigger, checkpoint)
    return query


def _get_missing_state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return state store defaults for config keys that are not set on the session."""
    defaults = dict(STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


class StreamingJob:
    """A group of queries with a shared lifecycle. As a context manager, it stops them on exit."""

    def __init__(self, queries: Iterable[StreamingQuery], trigger: str):
        self.queries: list[StreamingQuery] = []
        self._runs_for_ever = trigger != AVAILABLE_NOW
        try:
            for query in queries:
                self.queries.append(query)
        except BaseException:
            self.stop()
            raise

    def wait(self) -> None:
        """Block until the job terminates. If a query fails, stop the others and raise its error.

        A job with a processing-time trigger terminates as soon as any of its queries is stopped.
        Other queries in the session are ignored.
        """
        is_terminated = any if self._runs_for_ever else all
        with self:
            while not is_terminated(
                [query.awaitTermination(_POLL_SECONDS) for query in self.queries]
            ):
                continue

    def catch_up(self) -> None:
        """Block until the running queries have processed all currently available data."""
        for query in self.queries:
            # Call twice: the first call may return based on a source poll that started before it.
            query.processAllAvailable()
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries. Restarting resumes from their checkpoints."""
        for query in self.queries:
            if query.isActive:
                query.stop()

    def __enter__(self) -> "StreamingJob":
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()
