"""A Parquet table with atomic batch commits.

Each batch is a regular Spark write to a new directory, called a *part*. A small version file then
lists the parts that make up the table::

    <table>/part-<id>/*.parquet
    <table>/_versions/000000000007.json

Readers use the latest version, so they never see a partial batch, and a failed write leaves the
table unchanged. Files are immutable. Only one writer at a time is supported.
"""

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chattally import files
from chattally.schemas import empty_dataframe
from chattally.sinks.damage import CorruptTableError, detect_corruption

RETENTION = timedelta(minutes=30)


@dataclass(frozen=True)
class TableVersion:
    """Metadata for a table snapshot. Version 0 is the table before its first commit.

    ``progress`` is any JSON-serializable marker of the writer's position. It is committed
    atomically with the data, so a writer can detect batches that it has already processed.
    """

    number: int = 0
    parts: Sequence[str] = ()
    progress: object = None


class ParquetTable:
    """A versioned Parquet table with ``schema`` at ``path``.

    Files that this instance wrote and later superseded are deleted after ``retention``, the maximum
    allowed read duration. Files from earlier runs are never deleted; see :meth:`unused_parts`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        retention: timedelta = RETENTION,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._retention = retention.total_seconds()
        self._own = files.CreatedFileTracker(spark)
        self._superseded: list[tuple[float, str]] = []

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        version_number = self._latest_number()
        if not version_number:
            return TableVersion()
        path = self._version_file(version_number)
        try:
            with detect_corruption(path):
                return TableVersion(**json.loads(files.read_text(self.spark, path)))
        except (ValueError, TypeError) as error:
            raise CorruptTableError(f"{path} is no version file") from error

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the given parts, or the latest version by default. Later commits are not visible."""
        return self.read_folders(
            self.version().parts if parts is None else parts, self.schema
        )

    def append(self, df: DataFrame, progress: object = None) -> None:
        """Append ``df`` as one atomic batch."""
        base_version = self.version()
        self.commit(df, base_version, base_version.parts, progress)

    def replace(self, df: DataFrame, progress: object = None) -> None:
        """Overwrite the table with ``df``. This also repairs a corrupt table."""
        try:
            base_version = self.version()
        except CorruptTableError:
            base_version = TableVersion(self._latest_number())
        self.commit(df, base_version, (), progress)

    def commit(
        self,
        df: DataFrame,
        base_version: TableVersion,
        retained_parts: Sequence[str],
        progress: object,
    ) -> None:
        """Commit the next version, consisting of ``retained_parts`` and a new part holding ``df``.

        Fails if another writer has committed since ``base_version``. The previous ``progress`` is
        preserved unless a new value is given.
        """
        part_dir = self._own.new_folder(self.path, "part")
        try:
            df.to(StructType.fromDDL(self.schema)).write.parquet(part_dir)
        except Exception:
            self._own.discard(part_dir)
            raise
        parts = [*retained_parts, part_dir.rpartition("/")[2]]
        version = TableVersion(
            base_version.number + 1,
            parts,
            base_version.progress if progress is None else progress,
        )
        self._own.create_text(
            self._version_file(version.number), json.dumps(vars(version))
        )
        superseded_paths = [
            f"{self.path}/{part}" for part in base_version.parts if part not in parts
        ]
        self._expire([self._version_file(base_version.number), *superseded_paths])

    def parts_holding(self, keys_df: DataFrame) -> list[str]:
        """Return the parts that contain any key in the single-column DataFrame ``keys_df``."""
        if not self.version().parts:
            return []
        (key,) = keys_df.columns
        part_name = F.element_at(F.split("_metadata.file_path", "/"), -2).alias("part")
        matched_df = (
            self.read()
            .select(key, part_name)
            .distinct()
            .join(keys_df, key, "left_semi")
        )
        return [row.part for row in matched_df.select("part").distinct().collect()]

    def write_note(self, df: DataFrame) -> str:
        """Write data too large for ``progress`` to a sidecar; return its name to store instead."""
        sidecar_dir = self._own.new_folder(self.path, "note")
        df.write.parquet(sidecar_dir)
        return sidecar_dir.rpartition("/")[2]

    def read_folders(self, names: Sequence[str], schema: str) -> DataFrame:
        """Read the named part or sidecar (``note-*``) directories."""
        if not names:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in names)
        )

    def unused_parts(self) -> list[str]:
        """List parts not in the latest version. Delete them only with no active reads or writes."""
        active_parts = self.version().parts
        names = files.names(self.spark, self.path)
        return [
            f"{self.path}/{n}"
            for n in names
            if n.startswith("part-") and n not in active_parts
        ]

    def _latest_number(self) -> int:
        names = files.names(self.spark, f"{self.path}/_versions")
        stems = (name.removesuffix(".json") for name in names)
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def _version_file(self, version_number: int) -> str:
        return f"{self.path}/_versions/{version_number:012}.json"

    def _expire(self, superseded_paths: list[str]) -> None:
        now = time.monotonic()
        self._superseded += [(now + self._retention, path) for path in superseded_paths]
        while self._superseded and self._superseded[0][0] <= now:
            self._own.discard(self._superseded.pop(0)[1])
