"""Helpers for running this package's Arrow functions in Spark's Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chattally import files
from chattally.workspace import new_folder_path

Batches = Iterable[pa.RecordBatch]

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@lru_cache(maxsize=1)
def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the executors and limit the Arrow batch size.

    Spark's default of 10,000 rows per batch uses far too much memory for long texts. A byte limit
    already configured on the session is preserved.
    """
    spark.conf.set(_MAX_BATCH_BYTES_CONF, spark.conf.get(_MAX_BATCH_BYTES_CONF, "8m"))
    package = Path(__file__).parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_folder_path(spark, package.name)}.zip"
    files.create_file(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with this package available on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with this package available on the executors.

    The grouping keys must bound the size of each group.
    """
    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)
