"""Named queries for server, channel and user activity."""

from pyspark.sql import DataFrame, SparkSession

from chattally.analytics import activity, sketches
from chattally.plans import inputs, sql
from chattally.sinks.parquet_table import ParquetTable
from chattally.workspace import new_folder_path


def server_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled monthly message counts for each server and year."""
    return activity.monthly_counts_by_server(inputs.messages(spark, data_dir))


SERVER_MONTH_SERIES_SQL = f"""
WITH sent AS (
    SELECT server_id, year({sql.utc("sent_at")}) AS y, month({sql.utc("sent_at")}) AS m
    FROM chat_messages WHERE sent_at IS NOT NULL)
SELECT server_id, printf('%04d', y) AS year, printf('%02d', n) AS month,
    count(*) FILTER (m = n) AS count, count(*) FILTER (m <= n) AS year_to_date
FROM (SELECT *, unnest(range(1, 13)) AS n FROM sent) GROUP BY server_id, y, n
"""


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up message and active user counts by server, channel and month, with a grand total."""
    return activity.activity_rollup(inputs.messages(spark, data_dir))


ACTIVITY_ROLLUP_SQL = f"""
SELECT CASE grouping(server_id, channel, month)
        WHEN 7 THEN 'all' WHEN 3 THEN 'server' WHEN 1 THEN 'channel' ELSE 'month' END AS grain,
    server_id, channel, month, count(*) AS messages, count(DISTINCT user_id) AS users
FROM (SELECT *, {sql.month("sent_at")} AS month FROM chat_messages)
GROUP BY ROLLUP (server_id, channel, month)
"""


def weekly_activity_grid(
    spark: SparkSession, data_dir: str, time_zone: str = "Europe/Paris"
) -> DataFrame:
    """Count each server's messages by local weekday and hour."""
    return activity.weekly_activity_grid(inputs.messages(spark, data_dir), time_zone)


WEEKLY_ACTIVITY_GRID_SQL = """
WITH counts AS (
    SELECT server_id, isodow(local) AS d, hour(local) AS h, count(*) AS n
    FROM (SELECT server_id, timezone('Europe/Paris', sent_at) AS local FROM chat_messages)
    WHERE local IS NOT NULL GROUP BY ALL)
SELECT server_id, (cell // 24 + 1)::INT AS weekday, (cell % 24)::INT AS hour,
    coalesce(sum(n) FILTER (d = cell // 24 + 1 AND h = cell % 24), 0)::BIGINT AS count
FROM (SELECT *, unnest(range(168)) AS cell FROM counts) GROUP BY server_id, cell
"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly user retention, with cohorts defined by the month of the first message."""
    return activity.user_retention(inputs.messages(spark, data_dir))


USER_RETENTION_SQL = f"""
WITH sent AS (
    SELECT user_id, {sql.utc("sent_at")} AS sent, min(sent) OVER (PARTITION BY user_id) AS debut,
        strftime(debut, '%Y-%m') AS cohort
    FROM chat_messages WHERE sent_at IS NOT NULL AND user_id <> ''),
cohorts AS (SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM sent GROUP BY cohort)
SELECT cohort, date_diff('month', debut, sent)::INT AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_users
FROM sent JOIN cohorts USING (cohort) GROUP BY ALL
"""


def attachment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attachments by month and file extension."""
    return activity.attachment_types(inputs.messages(spark, data_dir))


ATTACHMENT_TYPES_SQL = rf"""
WITH links AS (
    SELECT message_id, sent_at, trim(unnest(string_split(attachments, ',')), ' ') AS link
    FROM chat_messages)
SELECT {sql.month("sent_at")} AS month,
    lower(regexp_extract(split_part(link, '?', 1), '\.([^./]*)$', 1)) AS extension,
    count(*) AS files, count(DISTINCT message_id) AS messages
FROM links WHERE link <> '' GROUP BY ALL
"""


def server_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's latest name, distinct name count, message count and active period."""
    return activity.server_directory(inputs.messages(spark, data_dir))


SERVER_DIRECTORY_SQL = """
SELECT server_id,
    first(name ORDER BY sent_at DESC NULLS LAST, name DESC) FILTER (name IS NOT NULL)
        AS server_name,
    count(DISTINCT name) AS names, count(*) AS messages,
    min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM (SELECT server_id, sent_at, nullif(server_name, '') AS name FROM chat_messages)
WHERE server_id IS NOT NULL GROUP BY server_id
"""


def channel_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reply count and mean reply time between different users in each channel."""
    return activity.reply_times(inputs.messages(spark, data_dir))


REPLY_TIMES_SQL = """
WITH waits AS (
    SELECT server_id, channel, CASE WHEN user_id <> lag(user_id) OVER thread
        THEN epoch_us(sent_at) - epoch_us(lag(sent_at) OVER thread) END AS wait
    FROM chat_messages WHERE sent_at IS NOT NULL AND user_id <> ''
    WINDOW thread AS (PARTITION BY server_id, channel ORDER BY sent_at, message_id))
SELECT server_id, channel, count(*) AS messages, count(*) FILTER (wait <= 1800000000) AS replies,
    avg(wait) FILTER (wait <= 1800000000) / 1e6 AS mean_seconds
FROM waits GROUP BY ALL
"""


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a server's message count was at least five times its prior 28-day average."""
    return activity.activity_spikes(inputs.messages(spark, data_dir))


ACTIVITY_SPIKES_SQL = f"""
WITH daily AS (
    SELECT server_id, {sql.utc("sent_at")}::DATE AS day, count(*) AS count
    FROM chat_messages WHERE sent_at IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT now.server_id, now.day, now.count, min(past.day) AS first_day,
        coalesce(sum(past.count) FILTER (past.day >= now.day - 28), 0) AS recent
    FROM daily now JOIN daily past
        ON past.server_id IS NOT DISTINCT FROM now.server_id AND past.day < now.day
    GROUP BY ALL)
SELECT server_id, day, count, recent / 28 AS usual_count
FROM compared WHERE first_day <= day - 28 AND count >= 10 AND count * 28 >= recent * 5
"""


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly user sketches and use them to estimate monthly, yearly and total active users."""
    table = ParquetTable(
        spark, new_folder_path(spark, "user-sketches"), sketches.USER_SKETCHES_SCHEMA
    )
    table.append(sketches.monthly_user_sketches(inputs.messages(spark, data_dir)))
    return sketches.active_users(table.read())


EXACT_ACTIVE_USERS_SQL = f"""
WITH sent AS (
    SELECT server_id, user_id, {sql.month("sent_at")} AS month
    FROM chat_messages WHERE sent_at IS NOT NULL AND user_id <> '')
SELECT server_id, period, count(*) AS messages, count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([month, month[:4], 'all']) AS period FROM sent) GROUP BY ALL
"""


def approx_message_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate message length percentiles for each channel."""
    return sketches.message_lengths(inputs.messages(spark, data_dir))
