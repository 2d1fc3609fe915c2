"""Materialization of intermediate results so that they survive executor loss.

Results are written as Parquet tables to the shared folder set by ``spark.checkpoint.dir``.
Besides truncating lineage, this gives the planner accurate size statistics, so a table is
broadcast only when it really is small.
"""

import atexit
import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chattally.files import CreatedFileTracker

# Writes a DataFrame to a table and returns a DataFrame that reads from it.
Materializer = Callable[[DataFrame], DataFrame]

_ROWS_PER_TASK = 100_000


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_partitions(spark: SparkSession, rows: int) -> int:
    """Choose a fixed partition count from the core and row counts, capped at shuffle partitions."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism, rows // _ROWS_PER_TASK
    )
    return min(target_partitions, shuffle_partitions(spark))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    It must be configured on a cluster. Local mode falls back to a temporary folder that is deleted
    when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="chattally-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{name}-{uuid4().hex}"


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the checkpoint folder and return a DataFrame that reads them back."""
    return _write_and_read(rows, new_folder_path(rows.sparkSession, name))


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a unique path under the checkpoint folder, and delete its contents on exit."""
    tracker = CreatedFileTracker(spark)
    folder = tracker.new_folder(get_checkpoint_folder(spark), name)
    try:
        yield folder
    finally:
        tracker.discard(folder)


@contextmanager
def temporary_tables(spark: SparkSession, name: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted on exit."""
    with temporary_folder(spark, name) as folder:
        yield lambda rows: _write_and_read(rows, f"{folder}/{uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist on exit, unless the caller has already cached them."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def force_evaluation(rows: DataFrame) -> None:
    """Evaluate every column of every row and discard the result."""
    rows.write.save(format="noop", mode="append")


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    The first error is raised only after all actions have finished, so none is left running.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
