"""Named queries for ingesting message exports, the member export and topic records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally import schemas
from chattally.jobs import ingest
from chattally.plans import inputs, sql
from chattally.sources import exports
from chattally.sources.dataset import read_table, table_path
from chattally.sources.members import load_member_export
from chattally.sources.topics import FolderTopic, decode_records
from chattally.workspace import new_folder_path


def _cast_to_text(records: DataFrame, *id_cols: str) -> DataFrame:
    string_cols = [F.col(name).cast("string") for name in ("record_key", "payload")]
    return records.select(*id_cols, *string_cols)


def publish_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid export records as JSON keyed by user and return the topic's records."""
    topic = FolderTopic(new_folder_path(spark, "topic"))
    ingest.publish_exports(spark, table_path(data_dir, "export_records"), topic)
    return _cast_to_text(
        topic.read(spark, "file_id bigint, record_no bigint"), *exports.RECORD_KEY
    )


PUBLISHED_RECORDS_SQL = f"""
WITH {sql.EXPORTS_CTE}
SELECT file_id, record_no, f[5] AS record_key,
    {sql.json_payload("f[1]", "f[2]", "f[3]", "f[4]", "f[5]", "f[6]", "f[7]")} AS payload
FROM export_fields WHERE len(f) = 7
"""


def csv_load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid export records directly into a typed message table and return its rows."""
    source_path = table_path(data_dir, "export_records")
    return (
        ingest.load_exports(spark, source_path, new_folder_path(spark, "messages"))
        .read()
        .drop("run_no")
    )


LOADED_MESSAGES_SQL = f"WITH {sql.EXPORTS_CTE} SELECT * FROM exported"


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed export records and return them with their rejection reasons."""
    source_path = table_path(data_dir, "export_records")
    quarantine = ingest.quarantine_rejects(
        spark, source_path, new_folder_path(spark, "quarantine")
    )
    return quarantine.read().drop("run_no")


REJECTED_RECORDS_SQL = f"""
WITH {sql.EXPORTS_CTE}
SELECT file_id, record_no, raw_text,
    CASE WHEN f IS NULL THEN 'unclosed_quote' WHEN len(f) < 7 THEN 'too_few' ELSE 'too_many' END
        AS reason,
    len(f)::INT AS field_count
FROM export_fields WHERE len(f) IS DISTINCT FROM 7
"""


def csv_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records sent and skipped for each export file."""
    return exports.count_records_per_file(read_table(spark, data_dir, "export_records"))


INGEST_COUNTS_SQL = f"""
WITH {sql.EXPORTS_CTE}
SELECT file_id, count(record_no) FILTER (len(f) = 7) AS sent, count(record_no) - sent AS skipped
FROM (SELECT DISTINCT file_id FROM export_records) LEFT JOIN export_fields USING (file_id)
GROUP BY file_id
"""


def encode_keyed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish stored messages as JSON keyed by user and return the topic's records."""
    topic = FolderTopic(new_folder_path(spark, "topic"))
    ingest.republish_messages(inputs.messages(spark, data_dir), topic)
    return _cast_to_text(topic.read(spark, "message_id bigint"), "message_id")


REPUBLISHED_RECORDS_SQL = f"""
SELECT message_id, coalesce(user_id, '') AS record_key,
    {sql.json_payload("date", *schemas.MESSAGE_COLUMNS[1:])} AS payload
FROM (SELECT *, strftime({sql.utc("sent_at")}, '%Y-%m-%dT%H:%M:%S.%fZ') AS date FROM chat_messages)
"""


def decode_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic record into typed message columns; malformed payloads yield nulls."""
    decoded = decode_records(read_table(spark, data_dir, "topic_records"))
    return decoded.select("partition_no", "record_offset", *schemas.MESSAGE_COLUMNS)


DECODED_RECORDS_SQL = f"""
WITH {sql.DECODED_CTE} SELECT * EXCLUDE (received_at, record_key, malformed) FROM decoded
"""


def load_members_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the member export into five string columns and log rejected lines."""
    return load_member_export(spark, table_path(data_dir, "member_lines"))


EXPORTED_MEMBERS_SQL = f"WITH {sql.MEMBER_EXPORT_CTE} SELECT * FROM member_export"
