"""Build the dashboard reports from the stored totals and the member list."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally import schemas
from chattally.analytics import reports, totals
from chattally.operators.keys import matching
from chattally.operators.word_set import WordSet
from chattally.sinks.damage import CorruptTableError, detect_corruption
from chattally.sinks.keyed_table import KeyedTable
from chattally.sinks.totals_store import KEYS, MONTHS, TOTALS, USERS, WORDS, TotalsStore
from chattally.sources.members import read_members
from chattally.workspace import (
    Materializer,
    materialize,
    run_concurrently,
    temporary_tables,
)

log = logging.getLogger(__name__)

REFRESH_SECONDS = 5.0
REPORT_HISTORY_SCHEMA = f"refresh int, {reports.REPORT_SCHEMA}"
TABLE_STATUS_SCHEMA = (
    "table_name string, state string, row_count bigint, total bigint, no_data boolean"
)


def store_totals(messages: DataFrame, stop_words: WordSet, store: TotalsStore) -> None:
    """Aggregate stored messages in batch and overwrite the store's three totals tables."""
    if store.is_streamed():
        raise ValueError(f"the totals in {store.output} belong to a streaming job")
    totals_by_table = {
        WORDS: totals.word_counts(messages, stop_words),
        MONTHS: totals.monthly_counts(messages),
        USERS: totals.user_stats(messages),
    }
    write_tasks = [
        partial(store.table(name).replace, df) for name, df in totals_by_table.items()
    ]
    run_concurrently(store.spark, write_tasks)


def read_reports(
    store: TotalsStore, members_path: str | None, year: int | None = None
) -> DataFrame:
    """Return a snapshot of the four reports (``report``, ``place``, ``label``, ``count``).

    Each table is read at its latest committed batch. A missing or corrupt table produces an empty
    report, and corruption logs a warning. If there is no data at all, a warning lists the table
    paths. Users are shown by ID if no member list can be read.
    """
    return _refresh_reports(
        store, members_path, year, partial(materialize, name="report")
    )


def watch_reports(
    store: TotalsStore,
    members_path: str | None,
    year: int | None = None,
    *,
    every: float = REFRESH_SECONDS,
    until: Callable[[], bool] = lambda: False,
) -> Iterator[DataFrame]:
    """Yield report snapshots ``every`` seconds apart, and a final one once ``until()`` is true.

    Each snapshot is valid only until the next is requested, so no temporary files are left behind.
    """
    while True:
        is_last = until()
        next_refresh_at = time.monotonic() + every
        with temporary_tables(store.spark, "report") as materializer:
            yield _refresh_reports(store, members_path, year, materializer)
        if is_last:
            return
        time.sleep(max(0.0, next_refresh_at - time.monotonic()))


def record_reports(
    spark: SparkSession, snapshots: Iterable[DataFrame], path: str
) -> DataFrame:
    """Write each report snapshot to the history table at ``path`` for a front end to read.

    Returns the full history, numbered by ``refresh``. ``is_final`` flags the latest snapshot.
    """
    history = KeyedTable(
        spark, path, REPORT_HISTORY_SCHEMA, ["refresh", "report", "place"]
    )
    refresh_no = history.progress() or 0
    for snapshot in snapshots:
        refresh_no += 1
        history.upsert(
            snapshot.withColumn("refresh", F.lit(refresh_no)), progress=refresh_no
        )
    return history.read().withColumn("is_final", F.col("refresh") == refresh_no)


def table_status(store: TotalsStore) -> DataFrame:
    """Scan each table in full and report it as ``ready``, ``missing`` or ``unreadable``.

    ``row_count`` and ``total`` are 0 unless the table is ready. ``no_data`` is true if no table has
    a readable row.
    """

    def compute_stats(name: str, df: DataFrame) -> tuple[int, int]:
        agg_exprs = F.count("*"), F.zeroifnull(F.sum("count")), F.count(KEYS[name])
        return df.agg(*agg_exprs).first()[:2]

    statuses = _inspect_tables(store, compute_stats)
    rows = [
        (name, state, *(stats or (0, 0))) for name, (state, stats) in statuses.items()
    ]
    no_data = not any(row_count for _, _, row_count, _ in rows)
    if no_data:
        _warn_no_data(store)
    structs = F.array(*(F.struct(*map(F.lit, (*row, no_data))) for row in rows))
    return store.spark.range(1).select(
        F.inline(structs.cast(f"array<struct<{TABLE_STATUS_SCHEMA}>>"))
    )


def _inspect_tables(
    store: TotalsStore, compute: Callable[[str, DataFrame], object]
) -> dict[str, tuple]:
    """Map each table name to its state and ``compute(name, df)`` result (None unless ready)."""

    def inspect_table(name: str) -> tuple:
        table = store.table(name)
        try:
            with detect_corruption(table.path):
                if table.exists():
                    return "ready", compute(name, table.read())
        except CorruptTableError as error:
            log.warning("Reporting without %s: %s", name, error)
            return "unreadable", None
        log.info("There is no table of %s at %s", name, table.path)
        return "missing", None

    results = run_concurrently(
        store.spark, [partial(inspect_table, name) for name in TOTALS]
    )
    return dict(zip(TOTALS, results, strict=True))


def _warn_no_data(store: TotalsStore) -> None:
    paths = ", ".join(store.place(name) for name in TOTALS)
    log.warning("No data yet: there is no readable row in %s", paths)


def _refresh_reports(
    store: TotalsStore,
    members_path: str | None,
    year: int | None,
    materializer: Materializer,
) -> DataFrame:
    def build_report(name: str, df: DataFrame) -> DataFrame | None:
        if name == WORDS:
            return materializer(reports.word_lines(df))
        if name == MONTHS:
            return materializer(reports.month_report_rows(df, year))
        return _build_top_users_report(df, members_path, materializer)

    report_dfs = {
        name: df for name, (_, df) in _inspect_tables(store, build_report).items()
    }
    empty_df = schemas.empty_dataframe(store.spark, reports.REPORT_SCHEMA)
    combined = reduce(
        DataFrame.union, (df for df in report_dfs.values() if df is not None), empty_df
    )
    if report_dfs[USERS] is None and combined.isEmpty():
        _warn_no_data(store)
    return combined


def _build_top_users_report(
    user_totals: DataFrame, members_path: str | None, materializer: Materializer
) -> DataFrame | None:
    """Build the top users report, looking up only the top N users and ties in the member list."""
    spark = user_totals.sparkSession
    top_rows = user_totals.orderBy(F.desc("count")).take(reports.TOP_USERS)
    if not top_rows:
        return None
    top_users = user_totals.filter(F.col("count") >= top_rows[-1]["count"])
    try:
        # The user table was just scanned in full, so any corruption here is in the member list.
        with detect_corruption(members_path):
            member_ids = top_users.select(F.col("user_id").alias("member_id"))
            members = matching(read_members(spark, members_path), member_ids)
            return materializer(reports.user_report_rows(top_users, members))
    except CorruptTableError as error:
        log.warning("Showing users by id: %s", error)
        return materializer(
            reports.user_report_rows(
                top_users, schemas.empty_dataframe(spark, schemas.MEMBERS)
            )
        )
