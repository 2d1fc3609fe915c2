"""Erase the given users' messages and decrement the totals without a full recount."""

import logging
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally import files, schemas
from chattally.operators.keys import null_safe_join
from chattally.operators.skew import salted_join
from chattally.operators.word_set import WordSet
from chattally.sinks.parquet_table import ParquetTable
from chattally.sinks.totals_store import KEYS, TOTALS, TotalsStore
from chattally.streaming.totals import recount_totals
from chattally.workspace import Materializer, run_concurrently, temporary_tables

log = logging.getLogger(__name__)

_NEW_TOTALS_SCHEMA = "table_name string, item string, count bigint"


def message_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the decoded message table. Superseded files are not retained for in-flight readers."""
    return ParquetTable(spark, path, schemas.CHAT_MESSAGES, retention=timedelta(0))


def erase_users(
    messages: ParquetTable, store: TotalsStore, users: DataFrame, stop_words: WordSet
) -> list[str]:
    """Delete the messages of each ``user_id`` in ``users`` and subtract them from the totals.

    Only the affected parts and totals are rewritten, and totals that reach 0 are deleted. The new
    totals are staged in the commit that removes the messages, so the next call completes an
    interrupted erasure. The operation is idempotent.

    Superseded parts written by this ``messages`` instance are removed. Those from earlier runs are
    left in place and returned; the erasure is not complete until their owner deletes them.
    """
    if store.is_streamed():
        raise ValueError(
            f"a streaming job would write its old totals back into {store.output}"
        )
    _apply_pending_totals(messages, store)
    with temporary_tables(store.spark, "erasure") as materializer:
        users, base_version = (
            materializer(users.select("user_id").dropna().distinct()),
            messages.version(),
        )
        if affected_parts := messages.parts_holding(users):
            part_rows = messages.read(affected_parts)
            user_count = users.count()
            erased = salted_join(
                part_rows, users, "user_id", "left_semi", max_keys=user_count
            )
            retained = salted_join(
                part_rows, users, "user_id", "left_anti", max_keys=user_count
            )
            pending_dir = messages.write_note(
                _subtract_erased_counts(erased, store, stop_words, materializer)
            )
            messages.commit(
                retained,
                base_version,
                [part for part in base_version.parts if part not in affected_parts],
                pending_dir,
            )
    _apply_pending_totals(messages, store)
    unused_parts = messages.unused_parts()
    for folder in unused_parts:
        log.warning(
            "%s may hold erased messages and is no longer used; delete it", folder
        )
    return unused_parts


def _subtract_erased_counts(
    erased: DataFrame,
    store: TotalsStore,
    stop_words: WordSet,
    materializer: Materializer,
) -> DataFrame:
    def subtract_counts(name: str, erased_counts: DataFrame) -> DataFrame:
        stored = store.table(name).read().toDF("item", "count")
        joined = null_safe_join(
            stored, erased_counts.toDF("item", "erased"), ["item"], "inner"
        )
        return joined.selectExpr(
            f"'{name}' AS table_name", "item", "count - erased AS count"
        )

    erased_totals = recount_totals(erased, stop_words, materializer)
    return reduce(
        DataFrame.union, map(subtract_counts, erased_totals, erased_totals.values())
    )


def _apply_pending_totals(messages: ParquetTable, store: TotalsStore) -> None:
    """Apply the totals staged by the last erasure, unless their ``_applied`` marker exists."""
    pending_dir = messages.version().progress
    marker_path = f"{messages.path}/{pending_dir}/_applied"
    if pending_dir is None or files.exists(store.spark, marker_path):
        return
    pending = messages.read_folders([pending_dir], _NEW_TOTALS_SCHEMA)

    def apply_updates(name: str) -> None:
        updates = pending.filter(F.col("table_name") == name)["item", "count"].toDF(
            KEYS[name], "count"
        )
        store.table(name).upsert(updates.filter("count > 0"))
        store.table(name).delete(updates.filter("count <= 0"))

    run_concurrently(store.spark, [partial(apply_updates, name) for name in TOTALS])
    files.create_text(store.spark, marker_path, "")
