"""Explicit input schemas. Schemas are never inferred, so a malformed file cannot change a type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Maps message columns to their names in CSV headers and JSON payloads, in field order.
JSON_FIELD_NAMES = {
    "sent_at": "Date",
    "channel": "Channel",
    "server_id": "ServerID",
    "server_name": "ServerName",
    "user_id": "UserID",
    "message": "Message",
    "attachments": "Attachments",
}
MESSAGE_COLUMNS = tuple(JSON_FIELD_NAMES)

# Maps member columns to their names in CSV headers, in field order.
MEMBER_HEADERS = {
    "member_id": "Member ID",
    "member_name": "Member Name",
    "nickname": "Nickname",
    "joined_at": "Joined At",
    "role_list": "Roles",
}
MEMBER_COLUMNS = tuple(MEMBER_HEADERS)

MESSAGE_FIELDS = (
    "sent_at timestamp, channel string, server_id string, server_name string, "
    "user_id string, message string, attachments string"
)
CHAT_MESSAGES = f"message_id bigint, received_at timestamp, {MESSAGE_FIELDS}"
TOPIC_RECORDS = (
    "record_offset bigint, received_at timestamp, record_key binary, payload binary, "
    "partition_no int"
)
EXPORT_RECORDS = "file_id bigint, record_no bigint, raw_text string"
EXPORT_BLOCKS = "file_id bigint, block_no bigint, raw_text string"
MEMBERS = ", ".join(f"{name} string" for name in MEMBER_COLUMNS)
MEMBER_LINES = "file_id bigint, line_no bigint, raw_text string"
STOP_WORDS = "entry string"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from unions and joins."""
    fields = StructType.fromDDL(schema).fields
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(0).select(*columns).limit(0)
