"""Named queries that audit record and message delivery."""

from pyspark.sql import DataFrame, SparkSession

from chattally.analytics import delivery
from chattally.plans import inputs, sql
from chattally.sources.dataset import read_table


def topic_decode_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and incomplete topic records by month."""
    return delivery.topic_decode_quality(read_table(spark, data_dir, "topic_records"))


DECODE_QUALITY_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT {sql.month("received_at")} AS month, count(*) AS records,
    count(*) FILTER (decoded.malformed) AS malformed,
    count(*) FILTER (NOT decoded.malformed AND sent_at IS NULL) AS no_date,
    count(*) FILTER (NOT decoded.malformed AND coalesce(user_id, '') = '') AS no_user,
    count(*) FILTER (NOT decoded.malformed AND message IS NULL) AS no_message,
    count(user_id) FILTER (record_key IS DISTINCT FROM encode(user_id)) AS key_mismatch
FROM decoded GROUP BY month
"""


def topic_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payload fields that producers send, to detect fields the decoder ignores."""
    return delivery.payload_fields(read_table(spark, data_dir, "topic_records"))


_OCCURRENCE_AGGREGATES = """count(*) AS records,
    min(received_at) AS first_received, max(received_at) AS last_received"""

PAYLOAD_FIELDS_SQL = f"""
WITH {sql.DECODED_CTE}, known AS (SELECT unnest({list(sql.FIELD_NAMES)}) AS name)
SELECT field, {_OCCURRENCE_AGGREGATES},
    CASE WHEN field IN (SELECT name FROM known) THEN 'known'
        WHEN lower(field) IN (SELECT lower(name) FROM known) THEN 'miscased'
        ELSE 'unknown' END AS status
FROM (SELECT received_at, unnest(list_distinct(json_keys(body))) AS field FROM payloads)
GROUP BY field
"""


def topic_unreadable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the formats of unparseable dates, which are counted under the null month."""
    return delivery.unreadable_dates(read_table(spark, data_dir, "topic_records"))


UNREADABLE_DATES_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT translate(written, '012345678', '999999999') AS pattern, min(written) AS example,
    {_OCCURRENCE_AGGREGATES}
FROM (SELECT received_at, body ->> 'Date' AS written FROM payloads)
WHERE written IS NOT NULL AND {sql.parse_timestamp("written")} IS NULL GROUP BY pattern
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the topic's missing offset ranges, which the streaming job silently skips."""
    return delivery.topic_offset_gaps(read_table(spark, data_dir, "topic_records"))


OFFSET_GAPS_SQL = """
SELECT partition_no, record_offset + 1 AS first_missing, following - 1 AS last_missing,
    following - record_offset - 1 AS missing
FROM (SELECT *, lead(record_offset) OVER (PARTITION BY partition_no ORDER BY record_offset)
          AS following
      FROM topic_records)
WHERE following > record_offset + 1
"""


def topic_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's partition skew and the most frequent key in each partition."""
    return delivery.topic_partition_balance(
        read_table(spark, data_dir, "topic_records")
    )


PARTITION_BALANCE_SQL = """
WITH by_key AS (
    SELECT partition_no, record_key, count(*) AS n, sum(octet_length(payload)) AS size
    FROM topic_records GROUP BY ALL)
SELECT partition_no, sum(n)::BIGINT AS records, coalesce(sum(size), 0)::BIGINT AS payload_bytes,
    count(*) AS record_keys,
    decode(first(record_key ORDER BY n DESC, record_key NULLS FIRST)) AS top_key,
    max(n) AS top_key_records, records / (SELECT count(*) FROM topic_records) AS share
FROM by_key GROUP BY partition_no
"""


def resent_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate message deliveries, which inflate the totals."""
    return delivery.duplicate_messages(inputs.messages(spark, data_dir))


RESENT_MESSAGES_SQL = """
SELECT min(message_id) AS first_message_id, user_id, count(*) AS copies,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM chat_messages WHERE sent_at IS NOT NULL
GROUP BY sent_at, channel, server_id, server_name, user_id, message, attachments HAVING copies > 1
"""

_LAGS_CTE = """lags AS (
    SELECT received_at, sent_at, CASE WHEN sent_at IS NOT NULL THEN greatest(0,
        max(epoch_us(sent_at)) OVER (
            ORDER BY received_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - epoch_us(sent_at)) END AS lag
    FROM chat_messages)"""


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that arrive out of order or beyond the ten-minute watermark delay."""
    return delivery.late_message_counts(inputs.messages(spark, data_dir))


LATE_MESSAGES_SQL = f"""
WITH {_LAGS_CTE}
SELECT {sql.month("received_at")} AS month, count(*) AS messages,
    count(*) FILTER (sent_at IS NULL) AS undated, count(*) FILTER (lag > 0) AS out_of_order,
    count(*) FILTER (lag > 600000000) AS late, coalesce(max(lag), 0) // 1000000 AS max_lag_seconds
FROM lags GROUP BY month
"""


def watermark_delay_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that would be late under watermark delays from zero to one year."""
    return delivery.lateness_by_delay(inputs.messages(spark, data_dir))


LATENESS_BY_DELAY_SQL = f"""
WITH {_LAGS_CTE}
SELECT *, late / nullif(dated, 0) AS late_share
FROM (SELECT delay_seconds::BIGINT AS delay_seconds,
          (SELECT count(*) FROM lags WHERE lag > delay_seconds::BIGINT * 1000000) AS late,
          (SELECT count(sent_at) FROM lags) AS dated
      FROM unnest([0, 60, 600, 3600, 86400, 604800, 2592000, 31536000]) delays(delay_seconds))
"""
