"""Named queries for individual dashboard reports and the jobs that build them."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chattally.analytics import reports
from chattally.functions.times import utc_year
from chattally.jobs import dashboard
from chattally.jobs.flow import run_pipeline
from chattally.plans import inputs, sql, totals
from chattally.sinks.totals_store import TotalsStore
from chattally.sources.dataset import read_table, table_path
from chattally.sources.replay import stage_batches
from chattally.sources.topics import FolderTopic
from chattally.streaming.totals import start_totals
from chattally.workspace import new_folder_path


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words."""
    return reports.top_words(totals.word_counts(spark, data_dir))


TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS place, word, count
FROM ({totals.WORD_COUNTS_SQL}) QUALIFY place <= 10
"""


def user_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich per-user message counts with display names from the members table."""
    members = inputs.load_members(spark, data_dir)
    return reports.user_display_names(totals.user_stats(spark, data_dir), members)


USER_DISPLAY_NAMES_SQL = f"""
SELECT user_id, {sql.DISPLAY_NAME} AS display_name, count
FROM ({totals.USER_STATS_SQL}) LEFT JOIN members ON member_id = user_id
"""


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most active users with their display names."""
    return reports.top_users(
        totals.user_stats(spark, data_dir), inputs.load_members(spark, data_dir)
    )


TOP_USERS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, display_name NULLS LAST)::INT AS place,
    display_name, count
FROM ({USER_DISPLAY_NAMES_SQL}) QUALIFY place <= 3
"""


def report_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the years available in the monthly report and flag the default year."""
    return reports.report_years(totals.monthly_counts(spark, data_dir))


REPORT_YEARS_SQL = f"""
SELECT year, year = max(year) OVER () AS is_default
FROM (SELECT DISTINCT month[:4] AS year FROM ({totals.MONTHLY_COUNTS_SQL}) WHERE month IS NOT NULL)
"""


def month_series(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return zero-filled monthly message counts for ``year``, defaulting to the latest year."""
    return reports.month_series(totals.monthly_counts(spark, data_dir), year)


MONTH_SERIES_SQL = f"""
SELECT year, printf('%02d', n) AS month, coalesce(count, 0) AS count
FROM (SELECT year, unnest(range(1, 13)) AS n FROM ({REPORT_YEARS_SQL}) WHERE is_default)
LEFT JOIN ({totals.MONTHLY_COUNTS_SQL}) counts ON counts.month = printf('%s-%02d', year, n)
"""


def dashboard_reports(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Aggregate all messages into the three totals tables and build the four reports from them."""
    store = TotalsStore(spark, new_folder_path(spark, "totals"))
    dashboard.store_totals(*inputs.text(spark, data_dir), store)
    return dashboard.read_reports(store, table_path(data_dir, "members"), year)


DASHBOARD_SQL = (
    f"WITH {sql.report_lines_cte('chat_messages')} SELECT * FROM report_lines"
)


def csv_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: publish exports to a topic, store totals and build reports."""
    work_dir = new_folder_path(spark, "flow")
    _, report_lines = run_pipeline(
        table_path(data_dir, "export_records"),
        FolderTopic(f"{work_dir}/topic"),
        TotalsStore(spark, f"{work_dir}/totals"),
        stop_words_path=table_path(data_dir, "stop_words"),
        members_path=table_path(data_dir, "members"),
    )
    return report_lines


EXPORT_DASHBOARD_SQL = f"""
WITH {sql.EXPORTS_CTE}, {sql.report_lines_cte("exported")} SELECT * FROM report_lines
"""


def dashboard_live_refresh(
    spark: SparkSession, data_dir: str, interval_seconds: float = 2.0
) -> DataFrame:
    """Refresh the reports periodically while the streaming job consumes the topic.

    Returns the report lines of every refresh, numbered by ``refresh``. Each refresh sees only
    complete batches of each table. The number of refreshes depends on timing; the one flagged
    ``is_final`` runs after the job ends and covers the entire topic.
    """
    work_dir = new_folder_path(spark, "live")
    store = TotalsStore(spark, f"{work_dir}/totals")
    stop_words = inputs.stop_words(spark, data_dir)
    members_path = table_path(data_dir, "members")

    def run_streaming_job() -> None:
        topic = read_table(spark, data_dir, "topic_records")
        with (
            stage_batches(topic, utc_year("received_at")) as (records, yearly_batches),
            start_totals(records, stop_words, store, trigger="200 milliseconds") as job,
        ):
            for deliver_batch in yearly_batches:
                deliver_batch()
                job.catch_up()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(run_streaming_job))
        refreshes = dashboard.watch_reports(
            store, members_path, every=interval_seconds, until=future.done
        )
        history = dashboard.record_reports(spark, refreshes, f"{work_dir}/refreshes")
        future.result()
    return history


TOPIC_DASHBOARD_SQL = f"""
WITH {sql.DECODED_CTE}, {sql.report_lines_cte("decoded")} SELECT * FROM report_lines
"""
