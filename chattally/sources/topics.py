"""Kafka and file-backed message topics, and decoding of their records.

Each record has a ``record_key`` (the author's ID), a JSON ``payload``, a ``partition_no``, a
``record_offset`` and a ``received_at`` timestamp.
"""

import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from chattally import files, schemas
from chattally.functions.times import parse_timestamp
from chattally.sources.dataset import stream_parquet

KAFKA_SCHEME = "kafka://"
RECORDS_PER_TASK = 1_000_000
RECORDS_PER_BATCH = 2_000 * RECORDS_PER_TASK

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# JSON key for the payload's wrapper array and end marker. Random, so producers cannot spoof it.
_SENTINEL = f"m{secrets.token_hex(8)}"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def read_options(self) -> dict[str, str]:
        """Source options that start at the earliest offset and tolerate data loss.

        Micro-batch size is capped when processing a backlog, and a partition skewed by a
        high-volume author is split across multiple tasks.
        """
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(RECORDS_PER_BATCH),
            "maxRecordsPerPartition": str(RECORDS_PER_TASK),
            **self.options,
        }

    @property
    def write_options(self) -> dict[str, str]:
        """Sink options that require acknowledgement from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch."""
        return from_kafka_rows(self._load(spark, spark.read))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        return from_kafka_rows(self._load(spark, spark.readStream))

    def publish(self, records: DataFrame) -> None:
        """Publish each ``payload`` with its ``record_key`` as the Kafka partition key."""
        to_kafka_rows(records).write.save(format="kafka", **self.write_options)

    def _load(
        self, spark: SparkSession, reader: DataFrameReader | DataStreamReader
    ) -> DataFrame:
        """Read with all cores, even if the topic has a single partition."""
        parallelism = spark.sparkContext.defaultParallelism
        return reader.option("minPartitions", parallelism).load(
            format="kafka", **self.read_options
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory. ``options`` are passed to the file stream source."""

    path: str
    partitions: int = 8
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, extra_schema: str | None = None) -> DataFrame:
        """Read the current records as a batch, plus any published columns in ``extra_schema``."""
        schema = ", ".join(filter(None, [extra_schema, schemas.TOPIC_RECORDS]))
        return spark.read.schema(schema).parquet(self.path)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, which can start before any records are published."""
        if not files.exists(spark, self.path):
            files.make_folder(spark, self.path)
        return stream_parquet(spark, self.path, schemas.TOPIC_RECORDS, **self.options)

    def publish(self, records: DataFrame) -> None:
        """Append records, hash-partitioned by key.

        Each task writes its own files to each partition, so there is no shuffle and key skew does
        not slow the write. Each ``record_offset`` is unique and greater than those already
        published, but not consecutive. Offsets are negative to distinguish them from broker offsets.
        """
        start_offset = F.lit(self._last_offset(records.sparkSession) + 1)
        key = F.col("record_key").cast("binary")
        topic_records = records.withColumns(
            {
                "record_key": key,
                "payload": F.col("payload").cast("binary"),
                "received_at": F.current_timestamp(),
                "record_offset": start_offset + F.monotonically_increasing_id(),
                "partition_no": F.pmod(F.hash(key), F.lit(self.partitions)),
            }
        )
        topic_records.write.partitionBy("partition_no").parquet(
            self.path, mode="append"
        )

    def _last_offset(self, spark: SparkSession) -> int:
        min_offset = -(2**63)
        if not files.exists(spark, self.path):
            return min_offset
        non_broker_records = self.read(spark).filter(F.col("record_offset") < 0)
        return non_broker_records.agg(F.max("record_offset")).first()[0] or min_offset


Topic = KafkaTopic | FolderTopic


def open_topic(address: str, options: Mapping[str, str] | None = None) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name``; other addresses are directories."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address, options=options or {})
    servers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {address!r}")
    return KafkaTopic(servers, name, options or {})


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka connector columns to the topic record schema."""
    return kafka_df.select(
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
        F.col("partition").alias("partition_no"),
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Map topic records to the Kafka connector's ``key`` and ``value`` columns."""
    return records.select(
        F.col("record_key").alias("key"), F.col("payload").alias("value")
    )


def decode_records(
    records: DataFrame, columns: Sequence[str] = schemas.MESSAGE_COLUMNS
) -> DataFrame:
    """Parse the message ``columns`` from each payload and add a ``malformed`` flag.

    A payload that is not exactly one complete UTF-8 JSON object is malformed, and all its decoded
    columns are null. A missing field or unparseable timestamp nulls only that column, and numbers
    in string fields keep their original formatting. Only the requested fields are converted.
    Supports both batch and streaming DataFrames.
    """
    decoded = decode_records_as_text(records, columns)
    if "sent_at" in columns:
        decoded = decoded.withColumn("sent_at", parse_timestamp(F.col("sent_at")))
    return decoded


def decode_records_as_text(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode like :func:`decode_records`, but keep ``sent_at`` as the raw string."""
    # from_json ignores trailing text after the first value. Wrapping the payload in an array with
    # an end marker exposes such text: it either causes a syntax error or displaces the marker.
    json_text = _quote_numbers(
        F.try_validate_utf8(F.col("payload").cast("string")), columns
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), json_text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    fields = ", ".join(f"{schemas.JSON_FIELD_NAMES[name]}: string" for name in columns)
    schema = f"{_SENTINEL} array<struct<{fields}, {_SENTINEL}: string>>, damage string"
    body, end_marker = (
        F.get(f"_envelope.{_SENTINEL}", position) for position in (0, 1)
    )
    is_valid = (
        body.isNotNull()
        & end_marker[_SENTINEL].isNotNull()
        & F.col("_envelope.damage").isNull()
    )

    values = {
        name: F.when(is_valid, body[schemas.JSON_FIELD_NAMES[name]]) for name in columns
    }
    return (
        records.withColumn(
            "_envelope", F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
        )
        .withColumns({**values, "malformed": ~is_valid})
        .drop("_envelope")
    )


def _quote_numbers(payload: Column, columns: Sequence[str]) -> Column:
    """Quote numbers in these fields so from_json does not reformat 12345678.5 as 1.23456785E7.

    A quote that follows a letter is unescaped, so the pattern cannot match inside a string. Few
    payloads contain numbers, so checking first is cheaper than rewriting every payload.
    """
    field_pattern = "|".join(schemas.JSON_FIELD_NAMES[name] for name in columns)
    quoted = F.regexp_replace(
        payload, rf'("(?:{field_pattern})"\s*+:\s*+)({_JSON_NUMBER_PATTERN})', '$1"$2"'
    )
    return F.when(payload.rlike(r'"\s*+:\s*+[-\d]'), quoted).otherwise(payload)
