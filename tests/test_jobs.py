"""Test ingest, report and maintenance jobs on synthetic data: reruns, missing input, corruption."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from chattally import schemas
from chattally.analytics import reports
from chattally.analytics.members import deduplicate_members
from chattally.analytics.totals import monthly_counts, word_counts
from chattally.jobs import dashboard, erasure, ingest, maintenance
from chattally.sinks.delta_table import DeltaKeyedTable
from chattally.sinks.keyed_table import KeyedTable
from chattally.sinks.totals_store import MONTHS, TOTALS, USERS, WORDS, TotalsStore
from chattally.sources.dataset import read_table
from chattally.sources.members import open_member_table, read_members
from chattally.sources.stop_words import read_stop_list, build_stop_list
from chattally.sources.topics import FolderTopic, decode_records
from tests.datasets import EXPORT_HEADER, MEMBER_HEADER
from tests.support import (
    parse_utc,
    collect_multiset,
    create_df,
    collect_dict,
    messages,
    record,
    collect_rows,
    create_word_set,
)


@pytest.fixture
def export(tmp_path) -> str:
    path = tmp_path / "export.csv"
    path.write_text(
        f'{EXPORT_HEADER}\n1/2,,1,é/,42,"a\t""b""\x1f\n",\ntoo,few\n', encoding="utf-8"
    )
    return str(path)


@pytest.fixture
def store(spark, folder) -> TotalsStore:
    rows = [
        {"sent_at": parse_utc("2023-03-01"), "user_id": "1", "message": "le chat"},
        {"sent_at": parse_utc("2024-02-01"), "user_id": "1", "message": "chat noir"},
        {},
    ]
    totals_store = TotalsStore(spark, f"{folder}/totals")
    dashboard.store_totals(
        messages(spark, rows), create_word_set(spark, "le"), totals_store
    )
    return totals_store


def get_report_rows(reports_df, name: str) -> list[tuple]:
    return collect_rows(
        reports_df.filter(F.col("report") == name)
        .orderBy("place")
        .select("label", "count")
    )


def test_publish_skips_malformed_records_and_preserves_fields(spark, folder, export):
    topic = FolderTopic(f"{folder}/topic")
    assert ingest.publish_exports(spark, export, topic) == ingest.IngestCounts(
        sent=1, skipped=1
    )
    payload = (
        '{"Date":"1/2","Channel":"","ServerID":"1","ServerName":"é/","UserID":"42",'
        r'"Message":"a\t\"b\"\u001F\n","Attachments":""}'
    )
    assert collect_rows(topic.read(spark).select("record_key", "payload")) == [
        (b"42", payload.encode())
    ]


def test_republished_messages_round_trip(spark, folder, odd_dataset):
    messages_df = read_table(spark, odd_dataset, "chat_messages")
    topic = FolderTopic(folder)
    ingest.republish_messages(messages_df, topic)
    columns = ["message_id", *schemas.MESSAGE_COLUMNS]
    decoded_df = decode_records(topic.read(spark, "message_id bigint"))
    assert collect_multiset(decoded_df.select(columns)) == collect_multiset(
        messages_df.select(columns).fillna("")
    )


@pytest.mark.parametrize("job", [ingest.load_exports, ingest.quarantine_rejects])
def test_rerun_ingests_only_new_files(spark, tmp_path, export, job):
    pattern = f"{tmp_path}/*.csv"
    target = f"{tmp_path}/table"
    assert job(spark, pattern, target).read().count() == 1
    assert job(spark, pattern, target).version().number == 1
    (tmp_path / "copy.csv").write_bytes(Path(export).read_bytes())
    assert job(spark, pattern, target).read().count() == 2


def test_sync_removes_stale_records_of_replaced_export(spark, tmp_path):
    export_dir = tmp_path / "exports"
    target = f"{tmp_path}/table"
    export_dir.mkdir()

    def write_export(name: str, *texts: str) -> None:
        lines = [EXPORT_HEADER, *(f",,,,,{text}," for text in texts), "bad"]
        (export_dir / name).write_text("\n".join(lines))

    def read_run_numbers() -> dict:
        return collect_dict(
            ingest.loaded_table(spark, target).read()["message", "run_no"]
        )

    write_export("a [1] 100%.csv", "old", "older")
    write_export("b.csv", "same")
    assert ingest.sync_exports(spark, str(export_dir), target) == ingest.IngestCounts(
        3, 2
    )
    write_export("a [1] 100%.csv", "new", "newer", "newest")
    assert ingest.sync_exports(spark, str(export_dir), target) == ingest.IngestCounts(
        3, 1
    )
    assert read_run_numbers() == {"same": 1, "new": 2, "newer": 2, "newest": 2}

    paths_before = set(Path(target).rglob("*"))
    assert ingest.sync_exports(spark, str(export_dir), target) == ingest.IngestCounts(
        0, 0
    )
    ingest.load_exports(spark, f"{export_dir}/b.csv", target)
    assert set(Path(target).rglob("*")) == paths_before
    ingest.sync_exports(spark, f"{export_dir}/b.csv", target)
    assert read_run_numbers() == {"same": 1}


def test_dashboard_returns_all_four_reports(store, tmp_path):
    (tmp_path / "members.csv").write_text(f"{MEMBER_HEADER}\n1;ann;;;\n")
    reports_df = dashboard.read_reports(store, f"{tmp_path}/members.csv")
    assert get_report_rows(reports_df, "top_words") == [("chat", 2), ("noir", 1)]
    assert get_report_rows(reports_df, "top_users") == [("ann", 2), (None, 1)]
    assert get_report_rows(reports_df, "years") == [("2023", None), ("2024", None)]
    assert get_report_rows(reports_df, "months") == [
        (f"{month:02}", int(month == 2)) for month in range(1, 13)
    ]


def test_monthly_report_filters_by_year(store):
    assert get_report_rows(dashboard.read_reports(store, None, 2023), "months")[2] == (
        "03",
        1,
    )
    assert get_report_rows(dashboard.read_reports(store, None, 1999), "months") == []


def test_duplicate_member_is_ranked_twice_unless_deduplicated(spark):
    totals_df = create_df(
        spark, "user_id string, count bigint", [("1", 9), ("2", 5), (None, 5)]
    )
    member_rows = [("1", "a", "New", "2024", None), ("1", "old", "", "2020", None)]
    members_df = create_df(spark, schemas.MEMBERS, member_rows)
    assert collect_rows(reports.top_users(totals_df, members_df)) == [
        (1, "New", 9),
        (2, "old", 9),
        (3, "2", 5),
    ]
    deduplicated_df = reports.top_users(totals_df, deduplicate_members(members_df))
    assert collect_rows(deduplicated_df) == [(1, "New", 9), (2, "2", 5), (3, None, 5)]


def test_missing_tables_yield_empty_reports_and_log_notice(spark, folder, caplog):
    reports_df = dashboard.read_reports(TotalsStore(spark, f"{folder}/absent"), None)
    assert (reports_df.columns, collect_rows(reports_df)) == (
        ["report", "place", "label", "count"],
        [],
    )
    assert "No data yet" in caplog.text
    assert f"{folder}/absent/generation-0/user_stats" in caplog.text


def test_reports_tolerate_corrupt_delta_log(spark, folder, monkeypatch):
    def fail(table):
        raise AnalysisException("[DELTA_STATE_RECOVER_ERROR] made-up damage")

    monkeypatch.setattr(DeltaKeyedTable, "exists", lambda table: True)
    monkeypatch.setattr(DeltaKeyedTable, "read", fail)
    store = TotalsStore(spark, folder, "delta")
    assert collect_rows(dashboard.read_reports(store, None)) == []
    assert collect_rows(dashboard.table_status(store)) == [
        (n, "unreadable", 0, 0, True) for n in TOTALS
    ]


@pytest.mark.parametrize("victims", ["part-*/*.parquet", "_versions/*.json"])
def test_reports_skip_corrupt_table_with_warning(store, caplog, victims):
    for path in Path(store.table(MONTHS).path).glob(victims):
        path.write_text("made-up damage")
    reports_df = dashboard.read_reports(store, None)
    assert collect_dict(reports_df.groupBy("report").count()) == {
        "top_words": 2,
        "top_users": 2,
    }
    assert "Reporting without monthly_counts" in caplog.text


@pytest.mark.parametrize("name", ["absent.csv", "damaged.parquet"])
def test_top_users_fall_back_to_ids_when_member_list_is_unreadable(
    store, tmp_path, caplog, name
):
    (tmp_path / "damaged.parquet").write_text("made-up damage")
    reports_df = dashboard.read_reports(store, str(tmp_path / name))
    assert get_report_rows(reports_df, "top_users") == [("1", 2), (None, 1)]
    assert "by id" in caplog.text


def test_refresh_numbers_continue_across_runs(spark, store, folder):
    for _ in range(2):
        refreshes = dashboard.watch_reports(store, None, until=lambda: True)
        history_df = dashboard.record_reports(spark, refreshes, f"{folder}/history")
    assert collect_dict(history_df.groupBy("refresh", "is_final").count()) == {
        (1, False): 18,
        (2, True): 18,
    }


def test_errors_unrelated_to_corruption_propagate(store, monkeypatch):
    def fail(totals_df):
        return totals_df.select(
            F.raise_error("made to fail").cast("string").alias("report")
        )

    monkeypatch.setattr(reports, "word_lines", fail)
    with pytest.raises(PySparkException, match="made to fail"):
        dashboard.read_reports(store, None)


def test_backfill_writes_only_affected_months_and_is_idempotent(spark, folder):
    table = TotalsStore(spark, folder).table(MONTHS)
    rows = [
        {"sent_at": parse_utc("2023-01-05")},
        {},
        {},
        {"sent_at": parse_utc("2024-01-05")},
    ]
    maintenance.backfill_monthly_counts(table, messages(spark, rows[:2]))
    maintenance.backfill_monthly_counts(table, messages(spark, rows))
    version = table.storage.version()
    maintenance.backfill_monthly_counts(table, messages(spark, rows))

    assert table.storage.version() == version
    assert collect_dict(table.read()) == {"2023-01": 1, None: 2, "2024-01": 1}
    written_df = table.storage.read(version.parts[-1:]).select("month")
    assert collect_multiset(written_df) == collect_multiset([(None,), ("2024-01",)])


def test_backfill_of_older_messages_matches_full_recompute(spark, folder, odd_dataset):
    table = TotalsStore(spark, folder).table(MONTHS)
    messages_df = read_table(spark, odd_dataset, "chat_messages")
    for predicate in ("year(received_at) > 2021", "year(received_at) < 2024"):
        maintenance.backfill_monthly_counts(table, messages_df.filter(predicate))
    assert collect_dict(table.read()) == collect_dict(monthly_counts(messages_df))


def test_interrupted_erasure_completes_on_retry_and_subtracts_once(
    spark, folder, monkeypatch
):
    def fail(*args):
        raise OSError("made to fail")

    rows = [
        {"user_id": "1", "message": "chat noir"},
        {"user_id": "2", "message": "chat"},
        {},
    ]
    table = erasure.message_table(spark, f"{folder}/messages")
    store = TotalsStore(spark, folder)
    table.append(messages(spark, rows[1:]))
    (unaffected_part,) = table.version().parts
    table.append(messages(spark, rows))
    dashboard.store_totals(table.read(), create_word_set(spark), store)
    users_df = create_df(
        spark, "user_id string", [("1",), ("1",), (None,), ("unknown",)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(KeyedTable, "delete", fail)
        erasure.erase_users(table, store, users_df, create_word_set(spark))

    assert erasure.erase_users(table, store, users_df, create_word_set(spark)) == []
    expected = {
        (WORDS, "chat"): 2,
        (MONTHS, None): 4,
        (USERS, "2"): 2,
        (USERS, None): 2,
    }
    assert collect_dict(store.read()) == expected
    assert unaffected_part in table.version().parts
    assert spark.read.parquet(f"{table.path}/part-*").filter("user_id = '1'").isEmpty()


def test_backfill_rejects_counts_with_unknown_lineage(spark, store):
    with pytest.raises(ValueError, match="does not record"):
        maintenance.backfill_monthly_counts(store.table(MONTHS), messages(spark, [{}]))


def test_member_export_merge_is_idempotent(spark, tmp_path):
    table = open_member_table(spark, f"{tmp_path}/table")
    export_path = tmp_path / "export.csv"
    existing_members = [{"member_id": key, "member_name": "same"} for key in "123"]
    table.replace(create_df(spark, schemas.MEMBERS, existing_members))
    export_path.write_text(f"{MEMBER_HEADER}\n1;other\n1;same\n2\n4;new\n;no id\n")

    def merge_export() -> dict:
        merged_df = maintenance.merge_member_export(table, str(export_path))
        return collect_dict(merged_df.select("member_id", "outcome"))

    assert merge_export() == {
        "1": "unchanged",
        "2": "updated",
        "3": "unchanged",
        "4": "inserted",
    }
    version = table.storage.version()
    assert merge_export() == dict.fromkeys("1234", "unchanged")
    assert table.storage.version() == version
    names_df = read_members(spark, table.path).select("member_id", "member_name")
    assert collect_dict(names_df) == {"1": "same", "2": None, "3": "same", "4": "new"}


def test_purge_matches_full_recompute_with_extended_stop_list(spark, folder):
    messages_df = messages(spark, [{"message": "Très l'été le chat"}])
    stop_words_df = create_df(
        spark, schemas.STOP_WORDS, [(" Très",), ("l'été",), ("le",), ("déjà",)]
    )
    table = TotalsStore(spark, folder).table(WORDS)
    table.replace(word_counts(messages_df, build_stop_list(stop_words_df)))
    assert set(collect_dict(table.read())) == {"trs", "l", "t", "chat"}

    maintenance.purge_leaked_stop_words(table, stop_words_df, f"{folder}/extended")
    recomputed_df = word_counts(
        messages_df, read_stop_list(spark, f"{folder}/extended")
    )
    assert collect_dict(table.read()) == collect_dict(recomputed_df) == {"chat": 1}


def test_reconciliation_finds_missing_unexpected_and_mismatched_totals(spark, store):
    published_records = [
        record(Date="2023-03-01", UserID="1", Message="chat gris gris gris"),
        record(),
    ]
    records_df = create_df(spark, schemas.TOPIC_RECORDS, published_records)
    assert collect_multiset(
        maintenance.reconcile_totals(store, records_df, create_word_set(spark))
    ) == collect_multiset(
        [(WORDS, 3, 1, 1, 1, -1), (MONTHS, 3, 0, 1, 0, 1), (USERS, 2, 0, 0, 1, 1)]
    )
