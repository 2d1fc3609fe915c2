"""Replay historical data through a streaming job, one arrival period at a time."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally import files
from chattally.functions.times import utc_year
from chattally.workspace import temporary_folder


@contextmanager
def stage_batches(
    rows: DataFrame, period: Column
) -> Iterator[tuple[DataFrame, list[Callable[[], None]]]]:
    """Yield an empty stream and one callback per period that publishes all its ``rows`` at once.

    ``period`` must be a non-null integer; callbacks are in ascending period order. Rows are staged
    in one parallel write, so a period can be any size. The staged data is deleted on exit.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, "replay") as temp_dir:
        staging_dir = f"{temp_dir}/waiting"
        source_dir = f"{temp_dir}/delivered"
        non_null_period = F.coalesce(
            period.cast("bigint"), F.raise_error("a row has no replay period")
        )
        rows.withColumn("period", non_null_period).write.partitionBy("period").parquet(
            staging_dir
        )
        files.make_folder(spark, source_dir)

        stream = spark.readStream.schema(rows.schema).parquet(
            source_dir, recursiveFileLookup=True
        )
        partition_dirs = [
            name
            for name in files.names(spark, staging_dir)
            if name.startswith("period=")
        ]
        partition_dirs.sort(key=lambda name: int(name.removeprefix("period=")))
        moves = [
            (f"{staging_dir}/{name}", f"{source_dir}/{name}") for name in partition_dirs
        ]
        yield stream, [partial(files.move, spark, *move) for move in moves]


def replay(rows: DataFrame, period: Column) -> Iterator[DataFrame]:
    """Publish ``rows`` one period at a time, yielding the same stream after each period.

    A job that catches up after each step with the same checkpoint sees one micro-batch per period.
    """
    with stage_batches(rows, period) as (stream, publish_callbacks):
        for publish in publish_callbacks:
            publish()
            yield stream


def replay_by_year(rows: DataFrame) -> Iterator[DataFrame]:
    """Replay rows by the UTC year of ``received_at``."""
    return replay(rows, utc_year("received_at"))
