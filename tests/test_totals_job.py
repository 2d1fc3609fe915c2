"""Test that the main streaming job keeps exact totals across restarts, failures and resets.

All records are synthetic.
"""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chattally import schemas
from chattally.jobs.dashboard import watch_reports
from chattally.plans import reports
from chattally.sinks.keyed_table import KeyedTable
from chattally.sinks.totals_store import (
    CHECKPOINTS,
    MONTHS,
    TOTALS,
    USERS,
    WORDS,
    TotalsStore,
)
from chattally.sources.topics import FolderTopic
from chattally.streaming.runner import AVAILABLE_NOW, STATE_STORE_DEFAULTS
from chattally.streaming.totals import restore_totals, seed_totals, start_totals
from tests.support import (
    FileStreamSource,
    assert_matches_sql,
    create_df,
    collect_dict,
    record,
    collect_rows,
    create_word_set,
    write_parquet,
)

FIRST_BATCH = [
    record(Date="2024-05-01", UserID="1", Message="Le chat, chat"),
    {"payload": b"{cut"},
]
SECOND_BATCH = [
    record(Date="2020-01-31T23:30-01:00", UserID="", Message="chat 1"),
    {"payload": None},
]
EXPECTED_AFTER_FIRST_BATCH = {
    (WORDS, "chat"): 2,
    (MONTHS, "2024-05"): 1,
    (MONTHS, None): 1,
    (USERS, "1"): 1,
    (USERS, None): 1,
}
EXPECTED_AFTER_BOTH_BATCHES = EXPECTED_AFTER_FIRST_BATCH | {
    (WORDS, "chat"): 3,
    (WORDS, "1"): 1,
    (MONTHS, "2020-02"): 1,
    (MONTHS, None): 2,
    (USERS, ""): 1,
    (USERS, None): 2,
}
parametrize_query_modes = pytest.mark.parametrize(
    "separate", [False, True], ids=["one query", "three queries"]
)


@pytest.fixture
def store(spark, folder) -> TotalsStore:
    return TotalsStore(spark, f"{folder}/totals")


@pytest.fixture
def inbox(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(
        spark, tmp_path, schemas.TOPIC_RECORDS, maxFilesPerTrigger="1"
    )


def catch_up(stream_df, store: TotalsStore, stop_words=("le",), **options) -> list[int]:
    """Process all available records and return the input row count of each query."""
    stop_word_set = create_word_set(store.spark, *stop_words)
    job = start_totals(
        stream_df, stop_word_set, store, trigger=AVAILABLE_NOW, **options
    )
    job.wait()
    return [
        sum(progress.numInputRows for progress in query.recentProgress)
        for query in job.queries
    ]


def get_table_versions(store: TotalsStore) -> list[int]:
    return [store.table(name).storage.version().number for name in TOTALS]


@parametrize_query_modes
def test_restart_reads_only_new_records_and_counts_late_data(store, inbox, separate):
    num_queries = 3 if separate else 1
    assert (
        catch_up(inbox.deliver(FIRST_BATCH), store, separate=separate)
        == [2] * num_queries
    )
    assert collect_dict(store.read()) == EXPECTED_AFTER_FIRST_BATCH
    assert (
        catch_up(inbox.deliver(SECOND_BATCH), store, separate=separate)
        == [2] * num_queries
    )
    assert catch_up(inbox.stream, store, separate=separate) == [0] * num_queries
    assert collect_dict(store.read()) == EXPECTED_AFTER_BOTH_BATCHES
    assert get_table_versions(store) == [2, 2, 2]


def test_recomputed_batch_is_counted_once(store, inbox, lost_caches):
    inbox.deliver(FIRST_BATCH)
    catch_up(inbox.deliver(SECOND_BATCH), store)
    assert collect_dict(store.read()) == EXPECTED_AFTER_BOTH_BATCHES


def test_stop_words_above_inline_limit_are_filtered_by_join(spark, store, inbox):
    stop_word_set = create_word_set(spark, "le", inline_limit=0)
    start_totals(
        inbox.deliver(FIRST_BATCH), stop_word_set, store, trigger=AVAILABLE_NOW
    ).wait()
    assert collect_dict(store.read()) == EXPECTED_AFTER_FIRST_BATCH


def test_table_is_created_on_first_non_empty_write(store, inbox):
    inbox.deliver([])
    catch_up(inbox.deliver([record(Message="le")]), store)
    assert get_table_versions(store) == [0, 1, 1]
    assert not Path(store.table(WORDS).path).exists()


@parametrize_query_modes
def test_failure_stops_all_queries_and_replay_is_idempotent(
    spark, store, inbox, monkeypatch, separate
):
    original_upsert = KeyedTable.upsert

    def fail_after_writing_users(table, df):
        original_upsert(table, df)
        if table.path.endswith(USERS):
            raise OSError("made to fail")

    catch_up(inbox.deliver(FIRST_BATCH), store, separate=separate)
    monkeypatch.setattr(KeyedTable, "upsert", fail_after_writing_users)
    with pytest.raises(StreamingQueryException, match="made to fail"):
        start_totals(
            inbox.deliver(SECOND_BATCH),
            create_word_set(spark, "le"),
            store,
            separate=separate,
        ).wait()
    monkeypatch.undo()
    assert spark.streams.active == []
    assert collect_dict(store.table(USERS).read())[None] == 2

    assert max(catch_up(inbox.stream, store, separate=separate)) == 2
    assert collect_dict(store.read()) == EXPECTED_AFTER_BOTH_BATCHES


def test_reset_rebuilds_from_earliest_record(store, inbox):
    catch_up(inbox.deliver(FIRST_BATCH), store, stop_words=())
    assert collect_dict(store.read())[WORDS, "le"] == 1
    store.reset()
    catch_up(inbox.stream, store)
    assert collect_dict(store.read()) == EXPECTED_AFTER_FIRST_BATCH


@parametrize_query_modes
def test_corrupt_tables_are_restored_from_checkpoint(spark, store, inbox, separate):
    catch_up(inbox.deliver(FIRST_BATCH), store, stop_words=["chat"], separate=separate)
    for name, pattern in {
        MONTHS: "part-*/*.parquet",
        USERS: "_versions/*.json",
    }.items():
        for path in Path(store.table(name).path).glob(pattern):
            path.write_text("made-up damage")
    restore_totals(store, create_word_set(spark, "le"), separate=separate)
    assert collect_dict(store.read()) == EXPECTED_AFTER_FIRST_BATCH
    catch_up(inbox.deliver(SECOND_BATCH), store, separate=separate)
    assert collect_dict(store.read()) == EXPECTED_AFTER_BOTH_BATCHES


def test_restart_rejects_changed_mode_or_missing_checkpoint(spark, store, inbox):
    catch_up(inbox.deliver(FIRST_BATCH), store)
    no_checkpoint_store = TotalsStore(
        spark, store.output, paths={CHECKPOINTS: f"{store.output}/elsewhere"}
    )
    for target_store, options in [
        (store, {"separate": True}),
        (store, {"totals": [USERS]}),
        (no_checkpoint_store, {}),
    ]:
        with pytest.raises(ValueError, match="no checkpoint"):
            catch_up(inbox.stream, target_store, **options)
    assert collect_dict(store.read()) == EXPECTED_AFTER_FIRST_BATCH


def test_seeded_totals_survive_restart_and_restore(spark, store, inbox, folder):
    archive_path = f"{folder}/archive.parquet"
    stop_word_set = create_word_set(spark, "le")
    write_parquet(archive_path, schemas.CHAT_MESSAGES, [{"message": "le vieux chat"}])
    seed_totals(archive_path, stop_word_set, store)
    catch_up(inbox.deliver(FIRST_BATCH), store)
    seed_totals(f"{folder}/absent", stop_word_set, store)
    totals_with_seed = {
        (WORDS, "vieux"): 1,
        (WORDS, "chat"): 3,
        (MONTHS, None): 2,
        (USERS, None): 2,
    }
    assert collect_dict(store.read()) == EXPECTED_AFTER_FIRST_BATCH | totals_with_seed
    restore_totals(store, stop_word_set)
    assert collect_dict(store.read()) == EXPECTED_AFTER_FIRST_BATCH | totals_with_seed


def test_job_can_start_before_first_publish(spark, store, folder):
    topic = FolderTopic(f"{folder}/topic")
    with start_totals(
        topic.read_stream(spark), None, store, trigger="100 milliseconds"
    ) as job:
        topic.publish(
            create_df(
                spark, "record_key string, payload string", [("1", '{"UserID":"1"}')]
            )
        )
        job.queries[0].processAllAvailable()
    assert collect_dict(store.read()) == {(USERS, "1"): 1, (MONTHS, None): 1}
    assert spark.streams.active == []
    assert all(
        spark.conf.get(conf_key, None) is None for conf_key in STATE_STORE_DEFAULTS
    )


def test_rejects_unknown_totals(store, inbox):
    with pytest.raises(ValueError, match="totals must be among"):
        start_totals(inbox.stream, None, store, totals=["letters"])


def test_reports_read_only_complete_batches_during_writes(store, inbox):
    words = [f"w{n}" for n in range(10)]
    for _ in range(4):
        inbox.deliver([record(UserID="1", Message=" ".join(words))])
    deadline = time.monotonic() + 120
    observed_counts = []
    with start_totals(inbox.stream, None, store, trigger=AVAILABLE_NOW) as job:

        def should_stop() -> bool:
            return not job.queries[0].isActive or time.monotonic() > deadline

        for report_df in watch_reports(store, None, every=0.1, until=should_stop):
            counts = collect_dict(
                report_df.filter("report = 'top_words'").select("label", "count")
            )
            observed_counts.append(max(counts.values(), default=0))
            assert counts in ({}, dict.fromkeys(words, observed_counts[-1]))
    assert observed_counts == sorted(observed_counts)
    assert observed_counts[0] < observed_counts[-1] == 4


def test_final_live_refresh_covers_entire_topic(spark, odd_dataset):
    refreshes_df = reports.dashboard_live_refresh(spark, odd_dataset)
    final_df = refreshes_df.filter("is_final").drop("refresh", "is_final")
    assert_matches_sql(final_df, reports.TOPIC_DASHBOARD_SQL, odd_dataset)
    top_user_df = refreshes_df.filter("report = 'top_users' AND place = 1").orderBy(
        "refresh"
    )
    counts = collect_rows(top_user_df.select("count"))
    assert counts == sorted(counts)
