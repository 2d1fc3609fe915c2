"""Helpers for processing text in size-bounded batches and materializing intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.llm.arrays import text_slices
from chattally.workers import Batches, map_groups, prepare_workers
from chattally.workspace import (
    Materializer,
    new_folder_path,
    session_settings,
    temporary_folder,
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices, never splitting a text."""
    prepare_workers(spark)

    @F.arrow_udf(return_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    return apply_to_slices


def map_hash_partitions(
    df: DataFrame,
    keys: list,
    num_partitions: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` and apply ``func`` to each partition."""
    bucketed_df = df.withColumn(
        "task", F.pmod(F.xxhash64(*keys), F.lit(num_partitions)).cast("int")
    )
    return map_groups(
        bucketed_df.repartitionById(num_partitions, "task"), ["task"], func, schema
    )


def split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches so that the ``text`` column of each has a bounded size."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    )


def group_consecutive_rows(
    batches: Batches, keys: list[str]
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Lazily group consecutive rows by the integer columns ``keys``, one batch iterator per group."""

    def split_on_key_change() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
                yield key_values[start].tolist(), batch[start:end]

    return (
        (batch for _, batch in group)
        for _, group in groupby(split_on_key_change(), itemgetter(0))
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which each query deletes its shuffle files as soon as it finishes."""
    return session_settings(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    # Values can be megabytes long, so the Parquet writer must check its buffer sizes early and often.
    options = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}
    with eager_shuffle_cleanup(spark):
        df.write.options(**options).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_compressed(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder as compressed Parquet and read it back."""
    return _write_and_read(df, new_folder_path(df.sparkSession, name))


@contextmanager
def temporary_compressed_tables(
    spark: SparkSession, name: str
) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize_compressed` whose tables are deleted on exit."""
    with temporary_folder(spark, name) as folder:
        yield lambda df: _write_and_read(df, f"{folder}/{uuid4().hex}")
