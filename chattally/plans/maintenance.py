"""Named queries that write a table and then run a maintenance job on it."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.analytics.members import deduplicate_members
from chattally.analytics.totals import filter_with_author
from chattally.jobs import dashboard, erasure, maintenance
from chattally.operators.keys import null_safe_join, with_merge_outcome
from chattally.plans import inputs, sql, totals
from chattally.sinks.totals_store import MONTHS, WORDS, TotalsStore
from chattally.sources.dataset import read_table, table_path
from chattally.sources.members import open_member_table
from chattally.workspace import new_folder_path, materialize

BACKFILL_START = datetime(2024, 1, 1, tzinfo=UTC)


def backfill_monthly_counts(
    spark: SparkSession, data_dir: str, since: datetime = BACKFILL_START
) -> DataFrame:
    """Store monthly counts as of ``since``, backfill later messages and report the merge outcomes.

    The backfill runs twice to simulate a retry; the second run is a no-op.
    """
    messages = inputs.messages(spark, data_dir)
    table = TotalsStore(spark, new_folder_path(spark, "totals")).table(MONTHS)
    maintenance.backfill_monthly_counts(
        table, messages.filter(F.col("received_at") < since)
    )
    before = table.read()
    maintenance.backfill_monthly_counts(table, messages)
    maintenance.backfill_monthly_counts(table, messages)
    count_before = F.coalesce("before.count", F.lit(0)).alias("count_before")
    outcomes = with_merge_outcome(before, table.read(), table.keys)
    return outcomes.select("month", count_before, "count", "outcome")


BACKFILLED_MONTHS_SQL = f"""
SELECT {sql.month("sent_at")} AS month,
    count(*) FILTER (received_at < TIMESTAMPTZ '{BACKFILL_START}') AS count_before,
    count(*) AS count,
    CASE count_before WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated' END
        AS outcome
FROM chat_messages GROUP BY month
"""


def merge_member_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated members, upsert the newer export and report the merge outcomes."""
    table = open_member_table(spark, new_folder_path(spark, "members"))
    table.replace(deduplicate_members(inputs.load_members(spark, data_dir)))
    return maintenance.merge_member_export(table, table_path(data_dir, "member_lines"))


MERGED_MEMBERS_SQL = f"""
WITH {sql.MEMBER_EXPORT_CTE},
known AS (
    SELECT * FROM members WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY joined_at DESC NULLS LAST,
        member_name NULLS LAST, nickname NULLS LAST, role_list NULLS LAST) = 1),
newest AS (
    SELECT * EXCLUDE (file_id, line_no) FROM member_export WHERE member_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY file_id DESC, line_no DESC) = 1),
changed AS (SELECT * FROM newest EXCEPT SELECT * FROM known)
SELECT *, CASE WHEN member_id IN (SELECT member_id FROM known) THEN 'updated' ELSE 'inserted' END
    AS outcome
FROM changed
UNION ALL SELECT *, 'unchanged' FROM known ANTI JOIN changed USING (member_id)
"""


def purge_leaked_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store word counts, then delete the tokenized forms of stop words without recounting."""
    work_dir = new_folder_path(spark, "purge")
    table = TotalsStore(spark, f"{work_dir}/totals").table(WORDS)
    table.replace(totals.word_counts(spark, data_dir))
    stop_word_entries = read_table(spark, data_dir, "stop_words")
    maintenance.purge_leaked_stop_words(
        table, stop_word_entries, f"{work_dir}/extended-stop-words"
    )
    return table.read()


PURGED_WORD_COUNTS_SQL = f"""
SELECT * FROM ({totals.WORD_COUNTS_SQL})
WHERE word NOT IN (SELECT unnest({sql.tokenize("entry")}) FROM stop_words)
"""


def erase_user_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all messages and their totals, then erase the data of authors who are not members.

    Returns each stored total and the message count, before and after erasure. The erasure runs
    twice to simulate a retry.
    """
    work_dir, (messages, stop_words) = new_folder_path(spark, "erase"), inputs.text(
        spark, data_dir
    )
    table = erasure.message_table(spark, f"{work_dir}/messages")
    store = TotalsStore(spark, work_dir)
    table.append(messages)
    dashboard.store_totals(table.read(), stop_words, store)

    def read_stored_counts() -> DataFrame:
        message_count = table.read().agg(
            F.lit("messages"), F.lit(None).cast("string"), F.count("*")
        )
        return store.read().union(message_count)

    before = materialize(
        read_stored_counts().withColumnRenamed("count", "count_before"), "counts"
    )
    member_ids = inputs.load_members(spark, data_dir).select(
        F.col("member_id").alias("user_id")
    )
    non_member_ids = (
        filter_with_author(messages)
        .select("user_id")
        .distinct()
        .join(member_ids, "user_id", "left_anti")
    )
    for _ in range(2):
        erasure.erase_users(table, store, non_member_ids, stop_words)
    return null_safe_join(before, read_stored_counts(), ["table_name", "item"], "full")


ERASED_TOTALS_SQL = f"""
WITH remaining AS (
    FROM chat_messages
    WHERE coalesce(user_id, '') = '' OR user_id IN (SELECT member_id FROM members)),
earlier AS (
    WITH {sql.totals_cte("chat_messages")}
    FROM totals UNION ALL SELECT 'messages', NULL, count(*) FROM chat_messages),
later AS (
    WITH {sql.totals_cte("remaining")}
    FROM totals UNION ALL SELECT 'messages', NULL, count(*) FROM remaining)
SELECT earlier.table_name, earlier.item, earlier.count AS count_before, later.count
FROM earlier LEFT JOIN later
    ON later.table_name = earlier.table_name AND later.item IS NOT DISTINCT FROM earlier.item
"""
