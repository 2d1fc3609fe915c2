"""Named queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession

from chattally.plans import inputs, sql
from chattally.plans.words import MONTHLY_WORD_COUNTS_SQL
from chattally.sinks.totals_store import MONTHS, TOTALS, USERS, WORDS, TotalsStore
from chattally.sources.dataset import stream_table, table_path
from chattally.sources.replay import replay_by_year
from chattally.sources.topics import FolderTopic
from chattally.streaming import channels, daily, users, words
from chattally.streaming.landing import Landing
from chattally.streaming.live_table import LiveTable
from chattally.streaming.runner import AVAILABLE_NOW
from chattally.streaming.totals import run_totals
from chattally.workspace import new_folder_path


def _run_totals_job(
    spark: SparkSession, data_dir: str, *table_names: str
) -> TotalsStore:
    store = TotalsStore(spark, new_folder_path(spark, "totals"))
    topic = FolderTopic(table_path(data_dir, "topic_records"))
    stop_words_path = table_path(data_dir, "stop_words")
    run_totals(topic, stop_words_path, store, trigger=AVAILABLE_NOW, totals=table_names)
    return store


def _run_live_table(live_table: LiveTable, data_dir: str) -> DataFrame:
    live_table.catch_up(stream_table(live_table.spark, data_dir, "chat_messages"))
    return live_table.read()


def _run_live_table_by_year(
    live_table: LiveTable, data_dir: str, *columns: str
) -> DataFrame:
    history = inputs.messages(live_table.spark, data_dir).select(
        "received_at", *columns
    )
    for messages in replay_by_year(history):
        live_table.catch_up(messages)
    return live_table.read()


def stream_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic and maintain running totals by word, month and user; return all three."""
    return _run_totals_job(spark, data_dir, *TOTALS).read()


TOPIC_TOTALS_SQL = (
    f"WITH {sql.DECODED_CTE}, {sql.totals_cte('decoded')} SELECT * FROM totals"
)


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all-time word counts from the topic, excluding stop words."""
    return _run_totals_job(spark, data_dir, WORDS).table(WORDS).read()


TOPIC_WORD_COUNTS_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.words_cte("decoded")} SELECT word, count(*) AS count FROM words GROUP BY word
"""


def stream_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain record counts per month from the topic."""
    return _run_totals_job(spark, data_dir, MONTHS).table(MONTHS).read()


TOPIC_MONTHLY_COUNTS_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT {sql.month("sent_at")} AS month, count(*) AS count FROM decoded GROUP BY month
"""


def stream_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain record counts per user from the topic."""
    return _run_totals_job(spark, data_dir, USERS).table(USERS).read()


TOPIC_USER_STATS_SQL = f"""
WITH {sql.DECODED_CTE} SELECT user_id, count(*) AS count FROM decoded GROUP BY user_id
"""


def stream_land_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic once into a message table and a quarantine table; return both."""
    landing = Landing(spark, new_folder_path(spark, "landing"))
    landing.start(stream_table(spark, data_dir, "topic_records"), AVAILABLE_NOW).wait()
    return landing.read().select(
        "partition_no", "record_offset", "destination", "sent_at", "user_id", "message"
    )


LANDED_RECORDS_SQL = f"""
WITH {sql.DECODED_CTE}
SELECT partition_no, record_offset, if(malformed, 'rejects', 'messages') AS destination,
    sent_at, user_id, message
FROM decoded
"""


def stream_total_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the changed user totals of each yearly batch as a change feed."""
    change_feed = users.UserTotalChanges(spark, new_folder_path(spark, "user-changes"))
    return _run_live_table_by_year(change_feed, data_dir, "user_id").drop("batch_id")


USER_TOTAL_CHANGES_SQL = f"""
SELECT year({sql.utc("received_at")})::INT AS batch_year, user_id,
    sum(count(*)) OVER (PARTITION BY user_id ORDER BY batch_year)::BIGINT AS count
FROM chat_messages GROUP BY batch_year, user_id
"""


def stream_daily_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per user and day in yearly batches, dropping late data for closed windows."""
    counts = daily.DailyUserCounts(spark, new_folder_path(spark, "daily-users"))
    return _run_live_table_by_year(counts, data_dir, "sent_at", "user_id")


def _on_time_cte(source: str) -> str:
    """Build the ``on_time`` CTE: rows whose day ends after their yearly batch's watermark."""
    return f"""arrived AS (
    SELECT *, year({sql.utc("received_at")}) AS batch, {sql.utc("sent_at")} AS sent
    FROM {source} WHERE sent_at IS NOT NULL),
watermarks AS (
    SELECT batch, max(max(sent)) OVER (ORDER BY batch ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
        - INTERVAL 10 MINUTES AS watermark
    FROM arrived GROUP BY batch),
on_time AS (
    SELECT * FROM arrived JOIN watermarks USING (batch)
    WHERE watermark IS NULL OR sent::DATE + INTERVAL 1 DAY > watermark)"""


DAILY_USER_COUNTS_SQL = f"""
WITH {_on_time_cte("chat_messages")}
SELECT sent::DATE AS day, user_id, count(*) AS count FROM on_time GROUP BY ALL
"""


def stream_bounded_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per day, keeping state only for open windows, and roll up to monthly counts."""
    output_dir = new_folder_path(spark, "daily-words")
    counts = daily.DailyWordCounts(
        spark, output_dir, inputs.stop_words(spark, data_dir)
    )
    _run_live_table_by_year(counts, data_dir, "sent_at", "message")
    return counts.read_months()


ON_TIME_WORD_COUNTS_SQL = f"""
WITH {_on_time_cte("(FROM chat_messages WHERE message IS NOT NULL)")}, {sql.words_cte("on_time")}
SELECT strftime(sent, '%Y-%m') AS month, word, count(*) AS count FROM words GROUP BY ALL
"""


def stream_dedup_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain message counts per user, deduplicating resent messages."""
    return _run_live_table(
        users.DeduplicatedUserCounts(spark, new_folder_path(spark, "distinct")),
        data_dir,
    )


DISTINCT_USER_COUNTS_SQL = """
SELECT user_id, count(*) AS count
FROM (SELECT DISTINCT sent_at, channel, server_id, server_name, user_id, message, attachments,
          CASE WHEN sent_at IS NULL THEN message_id END
      FROM chat_messages)
GROUP BY user_id
"""


def stream_channel_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each channel's message rate over ten-minute windows that slide every five minutes."""
    return _run_live_table(
        channels.ChannelRate(spark, new_folder_path(spark, "channel-rate")), data_dir
    )


CHANNEL_RATE_SQL = """
SELECT server_id, channel, to_timestamp(slot * 300) AS window_start, count(*) AS count
FROM (SELECT *, floor(epoch(sent_at) / 300) - unnest([0, 1]) AS slot FROM chat_messages)
WHERE sent_at IS NOT NULL GROUP BY ALL
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's messages into sessions that end after 30 minutes of inactivity."""
    return _run_live_table(
        users.UserSessions(spark, new_folder_path(spark, "sessions")), data_dir
    )


USER_SESSIONS_SQL = """
WITH paused AS (
    SELECT user_id, sent_at,
        epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY user_id ORDER BY sent_at)
            AS pause
    FROM chat_messages WHERE sent_at IS NOT NULL AND user_id <> ''),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY sent_at)
        AS session
    FROM paused)
SELECT user_id, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS count
FROM numbered GROUP BY user_id, session
"""


def stream_member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live profile of each user: name, message count, first and last activity."""
    output_dir = new_folder_path(spark, "profiles")
    return _run_live_table(
        users.MemberProfiles(spark, output_dir, inputs.load_members(spark, data_dir)),
        data_dir,
    )


MEMBER_PROFILES_SQL = f"""
WITH {sql.LATEST_NAMES_CTE}
SELECT user_id, coalesce(name, user_id) AS display_name, count(*) AS count,
    min(sent_at) AS first_sent, max(sent_at) AS last_sent,
    last(channel ORDER BY sent_at, message_id) FILTER (sent_at IS NOT NULL) AS last_channel
FROM chat_messages LEFT JOIN latest_names USING (user_id) WHERE user_id <> '' GROUP BY ALL
"""


def stream_monthly_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of each month's ten most frequent words."""
    output_dir = new_folder_path(spark, "monthly-words")
    rankings = words.MonthlyTopWords(
        spark, output_dir, inputs.stop_words(spark, data_dir)
    )
    return _run_live_table(rankings, data_dir)


MONTHLY_TOP_WORDS_SQL = f"""
SELECT month, row_number() OVER (PARTITION BY month ORDER BY count DESC, word)::INT AS place,
    word, count
FROM ({MONTHLY_WORD_COUNTS_SQL}) QUALIFY place <= 10
"""


def stream_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most frequent words in a sketch that stays bounded as the vocabulary grows."""
    output_dir = new_folder_path(spark, "frequent-words")
    sketch = words.FrequentWords(spark, output_dir, inputs.stop_words(spark, data_dir))
    return _run_live_table(sketch, data_dir)
