"""Ingest message exports into the topic, a message table or a quarantine table."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chattally import schemas
from chattally.functions.payloads import encode_payload
from chattally.functions.times import format_timestamp
from chattally.operators.skew import salted_join
from chattally.sinks.parquet_table import ParquetTable
from chattally.sources import exports
from chattally.sources.topics import Topic
from chattally.workspace import temporary_tables

log = logging.getLogger(__name__)

LOADED_MESSAGES_SCHEMA = (
    f"file_id bigint, record_no bigint, {schemas.MESSAGE_FIELDS}, run_no int"
)
REJECTED_RECORDS_SCHEMA = (
    f"{schemas.EXPORT_RECORDS}, reason string, field_count int, run_no int"
)

_LOADED_FILES_SCHEMA = "file_id bigint, path string, stamp bigint"


@dataclass(frozen=True)
class IngestCounts:
    """Counts of export records published or loaded (``sent``) and malformed (``skipped``)."""

    sent: int
    skipped: int


def keyed_payloads(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build ``record_key`` (the author ID) and JSON ``payload`` from the seven string fields."""
    payload = encode_payload([F.col(name) for name in schemas.MESSAGE_COLUMNS])
    key = F.coalesce("user_id", F.lit(""))
    return df.select(
        *passthrough_cols, key.alias("record_key"), payload.alias("payload")
    )


def publish_exports(spark: SparkSession, input_path: str, topic: Topic) -> IngestCounts:
    """Publish valid export records to the topic, unchanged and keyed by author.

    Malformed records are skipped. Both counts are collected in the same pass that publishes.
    """
    observation = Observation()
    validated = exports.validate_records(exports.read_exports(spark, input_path))
    valid_records = exports.get_valid_fields(
        validated.observe(observation, *exports.ingest_counters())
    )
    topic.publish(keyed_payloads(valid_records, *exports.RECORD_KEY))
    counts = IngestCounts(**observation.get)
    log.info(
        "Published %d records of %s and skipped %d",
        counts.sent,
        input_path,
        counts.skipped,
    )
    return counts


def republish_messages(messages: DataFrame, topic: Topic) -> None:
    """Republish stored messages, encoded so that non-null values round-trip."""
    formatted = messages.withColumn("sent_at", format_timestamp("sent_at"))
    topic.publish(keyed_payloads(formatted, "message_id"))


def loaded_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the typed message table for loaded exports. ``run_no`` identifies the load run."""
    return ParquetTable(spark, path, LOADED_MESSAGES_SCHEMA)


def load_exports(spark: SparkSession, input_path: str, table_path: str) -> ParquetTable:
    """Incrementally load valid records from new and changed exports into a typed message table.

    A changed file replaces its earlier records, and a rerun writes nothing. Messages from files
    that are not under ``input_path`` are retained.
    """
    table = loaded_table(spark, table_path)
    _load_changes(table, input_path, exports.get_valid_messages, drop_absent=False)
    return table


def sync_exports(spark: SparkSession, folder: str, table_path: str) -> IngestCounts:
    """Sync the message table to match a full load of ``folder``, reading only changed files.

    Returns this run's loaded and skipped record counts. Changes are committed atomically. A run
    with no changes writes nothing and does not increment the run number.
    """
    table = loaded_table(spark, table_path)
    return _load_changes(table, folder, exports.get_valid_messages, drop_absent=True)


def quarantine_rejects(
    spark: SparkSession, input_path: str, folder: str
) -> ParquetTable:
    """Incrementally load malformed records with rejection reasons, as in :func:`load_exports`."""
    table = ParquetTable(spark, folder, REJECTED_RECORDS_SCHEMA)
    _load_changes(table, input_path, exports.get_rejected_records, drop_absent=False)
    return table


def _load_changes(
    table: ParquetTable,
    path: str,
    select_records: Callable[[DataFrame], DataFrame],
    drop_absent: bool,
) -> IngestCounts:
    """Load changes by comparing the exports to the file manifest committed with the table's rows.

    Only parts containing records from a stale file are rewritten.
    """
    spark, base_version = table.spark, table.version()
    if base_version.number and base_version.progress is None:
        raise ValueError(f"{table.path} does not record which files it has loaded")
    last_progress = base_version.progress or {"run_no": 0, "files": []}
    loaded_files = table.read_folders(last_progress["files"], _LOADED_FILES_SCHEMA)
    with temporary_tables(spark, "exports") as materializer:
        source_files = materializer(exports.list_exports(spark, path))
        absent_files = loaded_files.join(source_files, "file_id", "left_anti")
        manifest = source_files if drop_absent else source_files.union(absent_files)
        pending_files = source_files.join(
            loaded_files, ["file_id", "stamp"], "left_anti"
        )
        stale_files = loaded_files.join(
            manifest, ["file_id", "stamp"], "left_anti"
        ).select("file_id")
        has_pending = not pending_files.isEmpty()
        has_stale = not stale_files.isEmpty()
        if not has_pending and not has_stale:
            log.info("Loaded 0 records of %s and skipped 0: no file has changed", path)
            return IngestCounts(0, 0)

        affected_parts = table.parts_holding(stale_files) if has_stale else []
        rows, observation, run_no = (
            table.read(affected_parts),
            Observation(),
            last_progress["run_no"] + 1,
        )
        if affected_parts:
            rows = salted_join(
                rows, stale_files, "file_id", "left_anti", max_keys=stale_files.count()
            )
        if has_pending:
            validated = exports.validate_records(
                exports.read_exports(spark, path, only=pending_files)
            )
            records = select_records(
                validated.observe(observation, *exports.ingest_counters())
            )
            rows = rows.unionByName(records.withColumn("run_no", F.lit(run_no)))
        progress = {"run_no": run_no, "files": [table.write_note(manifest)]}
        table.commit(
            rows,
            base_version,
            [part for part in base_version.parts if part not in affected_parts],
            progress,
        )
    counts = IngestCounts(**observation.get) if has_pending else IngestCounts(0, 0)
    log.info(
        "Loaded %d records of %s and skipped %d", counts.sent, path, counts.skipped
    )
    return counts
