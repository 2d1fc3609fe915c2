"""Base class for streaming jobs that maintain a keyed table from a message stream."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from chattally import files
from chattally.sinks.keyed_table import KeyedTable
from chattally.streaming.runner import (
    AVAILABLE_NOW,
    DEFAULT_TRIGGER,
    StreamingJob,
    start_query,
)
from chattally.workspace import force_evaluation


class LiveTable:
    """A table at ``<base_dir>/table``, updated by a query checkpointed at ``<base_dir>/checkpoint``.

    Subclasses define the table's ``schema`` and ``keys``, and override :meth:`changes`,
    :meth:`apply` or both. Each batch ID is committed with its rows, so a batch that is
    replayed after a failure is applied exactly once.
    """

    schema: str
    keys: Sequence[str]
    settings: Mapping[str, str] = MappingProxyType({})

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.table = KeyedTable(spark, f"{base_dir}/table", self.schema, self.keys)
        self.checkpoint = f"{base_dir}/checkpoint"

    def changes(self, messages: DataFrame) -> DataFrame:
        """Define the streaming transformation whose output each batch emits in update mode."""
        return messages

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch into the table in a single commit with ``progress=batch_id``."""
        self.table.upsert(batch, progress=batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def start(
        self, messages: DataFrame, trigger: str = DEFAULT_TRIGGER
    ) -> StreamingJob:
        """Start or resume the query on a stream of messages."""
        if self.table.exists() and not files.exists(self.spark, self.checkpoint):
            raise ValueError(
                f"{self.table.path} has lost its checkpoint; rebuild in a new folder"
            )
        writer = (
            self.changes(messages)
            .writeStream.outputMode("update")
            .foreachBatch(self._write)
        )
        query = start_query(
            self.spark,
            writer,
            name=type(self).__name__,
            checkpoint=self.checkpoint,
            trigger=trigger,
            settings=self.settings,
        )
        return StreamingJob([query], trigger)

    def catch_up(self, messages: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(messages, AVAILABLE_NOW).wait()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        last_batch_id = self.table.progress()
        if last_batch_id is not None and batch_id <= last_batch_id:
            # The batch is already committed, but must still be evaluated to update the state store.
            force_evaluation(batch)
        else:
            self.apply(batch, batch_id)
