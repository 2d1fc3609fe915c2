"""Decode the topic once into a landing table shared by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally import schemas
from chattally.sources.dataset import stream_parquet
from chattally.sources.topics import decode_records
from chattally.streaming.runner import DEFAULT_TRIGGER, StreamingJob, start_query

MESSAGES, REJECTS = "messages", "rejects"

_METADATA_COLUMNS = ["partition_no", "record_offset", "received_at"]
_RAW_COLUMNS = ["record_key", "payload"]
_SCHEMA = (
    f"partition_no int, record_offset bigint, received_at timestamp, {schemas.MESSAGE_FIELDS}, "
    "record_key binary, payload binary, destination string"
)


class Landing:
    """Landing table for decoded messages and quarantined records, stored under ``base_dir``.

    One streaming file sink writes the ``destination=messages`` and ``destination=rejects``
    partitions, so each batch commits to both atomically, exactly once, in one shuffle-free pass.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.path = f"{base_dir}/records"
        self.checkpoint = f"{base_dir}/checkpoint"

    def start(self, records: DataFrame, trigger: str = DEFAULT_TRIGGER) -> StreamingJob:
        """Start or resume ingesting a stream of topic records."""
        is_malformed = F.col("malformed")
        routed_records = decode_records(records).select(
            *_METADATA_COLUMNS,
            *schemas.MESSAGE_COLUMNS,
            *(F.when(is_malformed, F.col(name)).alias(name) for name in _RAW_COLUMNS),
            F.when(is_malformed, REJECTS).otherwise(MESSAGES).alias("destination"),
        )
        writer = routed_records.writeStream.format("parquet").partitionBy("destination")
        query = start_query(
            self.spark,
            writer.option("path", self.path),
            name="Landing",
            checkpoint=self.checkpoint,
            trigger=trigger,
        )
        return StreamingJob([query], trigger)

    def read(self) -> DataFrame:
        """Read both messages and rejects, distinguished by ``destination``."""
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def messages(self) -> DataFrame:
        """Read well-formed records with their seven message fields and topic metadata."""
        return self._messages_of(self.read())

    def stream_messages(self) -> DataFrame:
        """Read :meth:`messages` as a stream for downstream jobs."""
        return self._messages_of(stream_parquet(self.spark, self.path, _SCHEMA))

    def rejects(self) -> DataFrame:
        """Read malformed records with their raw key and payload."""
        return (
            self.read()
            .filter(F.col("destination") == REJECTS)
            .select(*_METADATA_COLUMNS, *_RAW_COLUMNS)
        )

    @staticmethod
    def _messages_of(records: DataFrame) -> DataFrame:
        valid_records = records.filter(F.col("destination") == MESSAGES)
        return valid_records.select(*_METADATA_COLUMNS, *schemas.MESSAGE_COLUMNS)
