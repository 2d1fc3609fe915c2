"""Test keyed tables: upserts, atomic batch writes, compaction and the totals store."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chattally import files
from chattally.sinks import delta_table, keyed_table
from chattally.sinks.keyed_table import KeyedTable
from chattally.sinks.totals_store import CHECKPOINTS, MONTHS, USERS, WORDS, TotalsStore
from tests.support import collect_multiset, create_df, collect_dict, collect_rows

SCHEMA = "key string, count bigint"


@pytest.fixture
def table(spark, folder) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/table", SCHEMA, ["key"])


def create_batch_df(table: KeyedTable, counts: dict):
    return create_df(table.spark, table.schema, counts.items())


def upsert(table: KeyedTable, *batches: dict) -> None:
    for counts in batches:
        table.upsert(create_batch_df(table, counts))


def list_table_files(table: KeyedTable) -> set[Path]:
    return set(Path(table.path).rglob("*"))


def test_empty_batch_is_noop(table):
    upsert(table, {})
    assert not Path(table.path).exists()
    assert (table.read().columns, collect_rows(table.read())) == (["key", "count"], [])

    upsert(table, {"a": 1})
    files_before = list_table_files(table)
    upsert(table, {})
    assert list_table_files(table) == files_before


def test_upsert_overwrites_by_key_and_is_idempotent(table):
    second_batch = {None: 5, "a": None, "A": 1}
    upsert(table, {None: 1, "": 2, "a": 3}, second_batch, second_batch)
    assert collect_dict(table.read()) == {None: 5, "": 2, "a": None, "A": 1}


def test_upsert_rejects_duplicate_keys(spark, table):
    with pytest.raises(PySparkException, match="repeats a key"):
        table.upsert(create_df(spark, SCHEMA, [(None, 1), ("a", 1), (None, 2)]))
    assert not table.exists()


def test_read_shuffles_only_changed_rows(table, capsys, monkeypatch):
    upsert(table, {"a": 1, "b": 1, None: 1}, {"a": 2}, {"a": 3, None: 2})
    table.read().orderBy(F.desc("count")).limit(10).explain()
    base_plan, changes_plan = capsys.readouterr().out.split("- Exchange")
    assert "LeftAnti, BuildRight" in base_plan
    assert changes_plan.count("FileScan") == changes_plan.count("(2 paths)") == 1
    assert collect_dict(table.read()) == {"a": 3, "b": 1, None: 2}
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_CHANGES", 1)
    assert collect_dict(table.read()) == {"a": 3, "b": 1, None: 2}


def test_lookup_pushes_down_key_filter_to_sorted_files(table, capsys):
    upsert(table, {"z": 1, "é'": 2, None: 3, "": 4, "b": 5})
    assert collect_rows(table.storage.read().select("count")) == [
        (3,),
        (4,),
        (5,),
        (1,),
        (2,),
    ]
    table.lookup(create_batch_df(table, {"b": 0}).select("key")).explain("formatted")
    assert "EqualTo(key,b)" in capsys.readouterr().out
    assert collect_dict(
        table.lookup(create_batch_df(table, {"é'": 0, None: 0}).select("key"))
    ) == {"é'": 2, None: 3}


def test_read_has_snapshot_isolation(table):
    upsert(table, {"a": 1})
    snapshot_df = table.read()
    upsert(table, {"a": 2, "b": 1})
    table.compact()
    assert collect_dict(snapshot_df) == {"a": 1}


def test_failed_write_leaves_table_unchanged(spark, table):
    upsert(table, {"1": 1})
    files_before = list_table_files(table)
    count_col = F.when(F.col("id") < 99, 7).otherwise(F.raise_error("made to fail"))
    failing_df = spark.range(100).select(
        F.col("id").cast("string").alias("key"), count_col.alias("count")
    )
    with pytest.raises(PySparkException, match="made to fail"):
        table.replace(failing_df)
    assert list_table_files(table) == files_before
    assert collect_dict(table.read()) == {"1": 1}


def test_compaction_drops_superseded_and_deleted_rows(table):
    upsert(table, {"a": 1, "b": 1, None: 1}, {"a": 2, None: 2})
    table.delete(create_batch_df(table, {"b": 0, "unknown": 0}).select("key"))
    table.compact()
    assert collect_multiset(
        table.storage.read().select("key", "count")
    ) == collect_multiset([("a", 2), (None, 2)])
    upsert(table, {"a": 3})
    assert collect_dict(table.read()) == {"a": 3, None: 2}


def test_interrupted_compaction_leaves_table_readable(table, monkeypatch):
    def raise_os_error(*args):
        raise OSError("made to fail")

    upsert(table, {"a": 1, "b": 1}, {"a": 2})
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(files, "move", raise_os_error)
        table.compact()
    assert collect_dict(table.read()) == {"a": 2, "b": 1}
    assert len(table.storage.unused_parts()) == 1
    table.compact()
    assert collect_dict(table.read()) == {"a": 2, "b": 1}


def test_repeated_upserts_stay_correct_within_max_parts(spark, folder):
    table = KeyedTable(
        spark, folder, SCHEMA, ["key"], max_parts=3, retention=timedelta(0)
    )
    rng = random.Random(4)
    expected = {str(n): n for n in range(5_000)}
    upsert(table, expected)
    (base_part,) = table.storage.version().parts
    for step in range(8):
        upserted_key, deleted_key = rng.sample([None, "0", "1", "2", "new"], 2)
        deletes_df = create_batch_df(table, {deleted_key: 0})
        table.upsert(create_batch_df(table, {upserted_key: step}), deletes=deletes_df)
        expected[upserted_key] = step
        expected.pop(deleted_key, None)
        assert collect_dict(table.read()) == expected
    parts = table.storage.version().parts
    assert len(parts) <= 3
    assert parts[0] == base_part
    assert table.storage.unused_parts() == []


def test_compaction_preserves_files_from_previous_run(spark, table):
    upsert(table, {"a": 1}, {"a": 2})
    files_before = list_table_files(table)
    KeyedTable(spark, table.path, SCHEMA, ["key"], retention=timedelta(0)).compact()
    assert files_before < list_table_files(table)


def test_add_accumulates_counts_and_persists_progress(table):
    table.add(create_batch_df(table, {None: 1, "a": 2}), progress=0)
    table.add(create_batch_df(table, {None: 10, "b": 1}), progress=1)
    table.compact()
    assert (collect_dict(table.read()), table.progress()) == (
        {None: 11, "a": 2, "b": 1},
        1,
    )


def test_commit_fails_on_write_conflict(table):
    upsert(table, {"a": 1})
    base_version = table.storage.version()
    upsert(table, {"a": 2})
    with pytest.raises(FileExistsError):
        table.storage.commit(
            table.storage.read(base_version.parts), base_version, (), None
        )
    assert collect_dict(table.read()) == {"a": 2}


def test_key_columns_must_exist_in_schema(spark, folder):
    with pytest.raises(ValueError, match="among the columns"):
        KeyedTable(spark, folder, SCHEMA, ["word"])


def test_delta_merge_uses_null_safe_equality(spark, folder):
    table = TotalsStore(spark, folder, "delta").table(USERS)
    assert table.merge_statement(delta_table.UPSERT) == (
        f"MERGE INTO delta.`{table.path}` AS stored USING {{batch}} AS batch "
        "ON stored.`user_id` <=> batch.`user_id` "
        "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
    )
    assert (table.exists(), collect_rows(table.read())) == (False, [])


def test_store_describes_all_three_tables(spark, folder):
    store = TotalsStore(spark, folder)
    upsert(store.table(USERS), {None: 2, "1": 5})
    assert collect_multiset(store.describe()) == collect_multiset(
        [(WORDS, 0, 0, 0, 0), (MONTHS, 0, 0, 0, 0), (USERS, 2, 1, 7, 5)]
    )


def test_reset_rotates_tables_and_checkpoints_together(spark, folder):
    store = TotalsStore(spark, folder)
    upsert(store.table(WORDS), {"a": 1})
    old_checkpoint = store.checkpoint("job")
    old_generation_path = store.reset()
    assert collect_rows(TotalsStore(spark, folder).read()) == []
    assert store.checkpoint("job") != old_checkpoint
    assert Path(old_generation_path, WORDS).exists()


def test_store_supports_custom_table_and_checkpoint_paths(spark, folder):
    paths = {WORDS: f"{folder}/words", CHECKPOINTS: f"{folder}/progress"}
    store = TotalsStore(spark, f"{folder}/output", paths=paths)
    upsert(store.table(WORDS), {"a": 1})
    assert Path(folder, "words", "_versions").exists()
    assert store.checkpoint("job") == f"{folder}/progress/job"
    assert store.table(USERS).path.startswith(f"{folder}/output/")
    store.reset()
    assert collect_rows(store.read()) == []
    assert store.checkpoint("job") == f"{folder}/progress-generation-1/job"
