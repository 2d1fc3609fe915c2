"""Test the shared checkpoint directory and that cleanup only deletes files the run created."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from chattally import files, workspace
from chattally.workspace import session_settings


def test_materialize_writes_to_configured_checkpoint_dir(spark, folder):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {"spark.checkpoint.dir": folder}):
            df = workspace.materialize(spark.range(3), "numbers")
    assert df.count() == 3
    assert all(f"{folder}/numbers-" in path for path in df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_creates_default_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        [workspace.get_checkpoint_folder(session)]
        == [workspace.get_checkpoint_folder(session)]
        == checkpoint_dirs
    )
    assert Path(checkpoint_dirs[0]).is_dir()


def test_temporary_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(KeyError), workspace.temporary_tables(
        spark, "numbers"
    ) as materialize:
        paths = materialize(spark.range(3)).inputFiles()
        raise KeyError
    assert paths
    assert not any(files.exists(spark, path) for path in paths)


def test_untracked_files_are_never_overwritten_or_deleted(spark, tmp_path):
    tracker = files.CreatedFileTracker(spark)
    tracked_path = tmp_path / "mine"
    untracked_path = tmp_path / "foreign"
    untracked_path.write_text("keep")
    tracker.create_text(str(tracked_path), "é")
    assert files.read_text(spark, str(tracked_path)) == "é"
    with pytest.raises(FileExistsError):
        tracker.create_text(str(untracked_path), "overwritten")

    tracker.discard(str(untracked_path))
    tracker.discard(str(tracked_path))
    assert not tracked_path.exists()
    assert untracked_path.read_text() == "keep"


def test_file_names_are_listed_verbatim(spark, folder):
    names = ["a b,c", "per%20cent", "x=1", "é"]
    for name in names:
        Path(folder, name).touch()
    assert files.names(spark, folder) == names
    assert files.names(spark, f"{folder}/absent") == []


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
