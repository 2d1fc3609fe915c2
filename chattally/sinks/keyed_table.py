"""Merge-on-read upserts and deletes by key on plain Parquet.

A batch writes only its changed rows, regardless of table size. Reads select the latest row per
key, and compaction materializes that result. Keys are compared as in ``GROUP BY``, using exact,
null-safe equality.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattally import files
from chattally.operators.keys import null_safe_join, matching
from chattally.schemas import empty_dataframe
from chattally.sinks.parquet_table import RETENTION, ParquetTable, TableVersion
from chattally.workspace import cached

MAX_PARTS = 16
MIN_ROWS_PER_FILE = 50_000
MAX_BROADCAST_CHANGES = 1_000_000


class KeyedTable:
    """A table with ``schema`` at ``path`` that holds at most one row per value of ``keys``.

    The first non-empty batch creates it. It auto-compacts when it exceeds ``max_parts`` parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        max_parts: int = MAX_PARTS,
        retention: timedelta = RETENTION,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).fieldNames()
        if not self.keys or not set(self.keys) <= set(self.columns):
            raise ValueError(
                f"keys {self.keys} must be among the columns {self.columns}"
            )
        self.storage = ParquetTable(
            spark, path, f"{schema}, _deleted boolean, _version bigint", retention
        )
        self._values = [name for name in self.columns if name not in self.keys]
        self._max_parts = max_parts

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self.storage.version().number > 0

    def progress(self) -> object:
        """Return the latest ``progress`` marker committed with a batch, or None."""
        return self.storage.version().progress

    def read(self) -> DataFrame:
        """Return a snapshot isolated from later commits; empty if the table does not exist.

        The oldest part holds most of the data. When subsequent changes are small enough to
        broadcast, it is anti-joined against their keys to avoid shuffling it.
        """
        parts = self.storage.version().parts
        changes = self.storage.read(parts[1:])
        if len(parts) < 2 or changes.count() > MAX_BROADCAST_CHANGES:
            return self._live(self.storage.read(parts), parts)
        base_df = self._live(self.storage.read(parts[:1]), parts[:1])
        changed_keys = F.broadcast(changes.select(self.keys))
        unchanged_df = null_safe_join(base_df, changed_keys, self.keys, "left_anti")
        return unchanged_df.union(self._live(changes, parts[1:]))

    def lookup(self, keys_df: DataFrame, within: Column | None = None) -> DataFrame:
        """Return the rows matching ``keys_df``, which contains some or all of the key columns.

        Files are sorted by key, so small lookups read only a few Parquet pages. ``within`` prunes
        the scan further. Once a row satisfies this predicate, all its later versions must too.
        """
        parts = self.storage.version().parts
        stored_df = self.storage.read(parts)
        if within is not None:
            stored_df = stored_df.filter(within | F.col("_deleted"))
        return self._live(matching(stored_df, keys_df) if parts else stored_df, parts)

    def upsert(
        self,
        df: DataFrame,
        *,
        deletes: DataFrame | None = None,
        progress: object = None,
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deletes`` in one atomic batch.

        A batch with duplicate keys is rejected. The operation is idempotent, and an empty batch
        is a no-op.
        """
        changes = df.select(*self.columns, F.lit(False).alias("_deleted"))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        base_version = self.storage.version()
        with cached(changes):
            count = changes.count()
            if not count:
                return
            versioned_df = self._in_files(changes, count).withColumn(
                "_version", F.lit(base_version.number + 1)
            )
            self.storage.commit(
                versioned_df, base_version, base_version.parts, progress
            )
        if len(base_version.parts) >= self._max_parts:
            self._compact_small_parts()

    def add(self, increments: DataFrame, *, progress: object) -> None:
        """Add ``increments`` to the stored values, writing only the affected keys.

        This is not idempotent: check :meth:`progress` first to confirm that the increments have
        not already been applied.
        """
        with cached(increments.select(self.columns)) as increments:
            combined_df = self.lookup(increments.select(self.keys)).unionByName(
                increments
            )
            sums = combined_df.groupBy(self.keys).agg(
                *(F.sum(name).alias(name) for name in self._values)
            )
            self.upsert(sums, progress=progress)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows whose keys appear in ``keys_df``, without scanning the table."""
        if self.exists():
            empty_df = empty_dataframe(self.spark, self.schema)
            self.upsert(empty_df, deletes=keys_df.select(self.keys).distinct())

    def replace(self, df: DataFrame, *, progress: object = None) -> None:
        """Overwrite the table with ``df``, which must be unique by key."""
        metadata_columns = {"_deleted": F.lit(False), "_version": F.lit(0)}
        sorted_df = df.select(self.columns).sortWithinPartitions(self.keys)
        self.storage.replace(sorted_df.withColumns(metadata_columns), progress)

    def compact(self) -> None:
        """Rewrite the table without superseded rows or tombstones. Query results are unchanged."""
        base_version = self.storage.version()
        if len(base_version.parts) > 1:
            self._fold(base_version, 0)

    def _in_files(self, changes: DataFrame, count: int) -> DataFrame:
        """Size a batch's partitions and sort by key, reusing the sort to reject duplicate keys."""
        num_partitions = count // MIN_ROWS_PER_FILE
        partitioned_df = (
            changes.repartition(num_partitions, *self.keys)
            if num_partitions > 1
            else changes.coalesce(1)
        )
        is_unique = F.count("*").over(Window.partitionBy(self.keys)) == 1
        duplicate_error = F.raise_error(f"a batch for {self.path} repeats a key")
        return partitioned_df.withColumn(
            "_deleted", F.when(is_unique, F.col("_deleted")).otherwise(duplicate_error)
        )

    def _compact_small_parts(self) -> None:
        """Compact from the first part that is no larger than all later parts combined.

        This limits write amplification: a large old part waits until newer data reaches its size.
        """
        base_version = self.storage.version()
        sizes = [
            files.size(self.spark, f"{self.path}/{part}") for part in base_version.parts
        ]
        start_candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        self._fold(base_version, next(start_candidates, len(sizes) - 2))

    def _fold(self, base_version: TableVersion, start: int) -> None:
        latest_df = self._newest(self.storage.read(base_version.parts[start:]))
        if start == 0:
            latest_df = latest_df.filter(~F.col("_deleted"))
        self.storage.commit(
            latest_df.sortWithinPartitions(self.keys),
            base_version,
            base_version.parts[:start],
            None,
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "_version").alias(name)
            for name in [*self._values, "_deleted"]
        ]
        return df.groupBy(self.keys).agg(
            *latest_values, F.max("_version").alias("_version")
        )

    def _live(self, df: DataFrame, parts: Sequence[str]) -> DataFrame:
        latest_df = self._newest(df) if len(parts) > 1 else df
        return latest_df.filter(~F.col("_deleted")).select(self.columns)
