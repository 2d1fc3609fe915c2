"""Output directory layout for the totals by word, month and user, and their checkpoints.

::

    <output>/generation-0/word_counts/
    <output>/generation-0/monthly_counts/
    <output>/generation-0/user_stats/
    <output>/generation-0/checkpoints/

Only the latest generation is active.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally import files
from chattally.sinks.delta_table import DeltaKeyedTable
from chattally.sinks.keyed_table import KeyedTable

WORDS = "word_counts"
MONTHS = "monthly_counts"
USERS = "user_stats"
KEYS = {WORDS: "word", MONTHS: "month", USERS: "user_id"}
TOTALS = tuple(KEYS)
CHECKPOINTS = "checkpoints"

TABLE_FORMATS = {"parquet": KeyedTable, "delta": DeltaKeyedTable}


class TotalsStore:
    """The three totals tables under ``output``, each with a key column and a ``count``.

    ``paths`` overrides the location of any of the :data:`TOTALS` or the :data:`CHECKPOINTS`. After
    a reset, overridden paths get a ``-generation-<n>`` suffix.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        table_format: str = "parquet",
        paths: Mapping[str, str] | None = None,
    ):
        if table_format not in TABLE_FORMATS:
            raise ValueError(f"table_format must be one of {sorted(TABLE_FORMATS)}")
        self.spark, self.output = spark, output
        self._table_type = TABLE_FORMATS[table_format]
        self._paths = dict(paths or {})
        if not self._paths.keys() <= {*TOTALS, CHECKPOINTS}:
            raise ValueError(f"paths can be given for {[*TOTALS, CHECKPOINTS]}")

    def table(self, name: str) -> KeyedTable | DeltaKeyedTable:
        """Return one of the :data:`TOTALS` tables in the current generation."""
        return self._table_type(
            self.spark, self.place(name), *_get_schema_and_keys(name)
        )

    def seed(self, name: str) -> KeyedTable:
        """Return the seed table of counts backfilled into ``name`` from an archive, if any."""
        return KeyedTable(
            self.spark, self.place(f"seeds/{name}"), *_get_schema_and_keys(name)
        )

    def checkpoint(self, query_name: str) -> str:
        """Return a streaming query's checkpoint location in the current generation."""
        return f"{self.place(CHECKPOINTS)}/{query_name}"

    def is_streamed(self) -> bool:
        """Return whether checkpoints exist, meaning that a streaming job owns the tables."""
        return bool(files.names(self.spark, self.place(CHECKPOINTS)))

    def place(self, name: str) -> str:
        """Return the path of a table or the checkpoint directory in the current generation."""
        generation = self._generation()
        if name not in self._paths:
            return f"{self._folder(generation)}/{name}"
        path = self._paths[name].rstrip("/")
        return f"{path}-generation-{generation}" if generation else path

    def read(self) -> DataFrame:
        """Return the current rows of all three tables as ``table_name``, ``item``, ``count``."""
        words, months, users = (
            self.table(name).read().select(F.lit(name), KEYS[name], "count")
            for name in TOTALS
        )
        return words.union(months).union(users).toDF("table_name", "item", "count")

    def describe(self) -> DataFrame:
        """Return one row of health check metrics per table, including empty tables.

        ``null_key_rows`` is at most 1. For the month and user tables, ``total`` equals the number
        of records counted.
        """
        words, months, users = (
            self.table(name)
            .read()
            .agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(KEYS[name]).isNull()).alias("null_key_rows"),
                F.coalesce(F.sum("count"), F.lit(0)).alias("total"),
                F.coalesce(F.max("count"), F.lit(0)).alias("max_count"),
            )
            for name in TOTALS
        )
        return words.union(months).union(users)

    def reset(self) -> str:
        """Reset all tables and checkpoints so that the next run starts at the earliest record.

        Creating the next generation's directory makes the reset atomic, so old checkpoints are
        never used with new tables. Nothing is deleted: the previous directory is returned for the
        caller to remove. Stop the streaming job first.
        """
        previous_generation = self._generation()
        files.make_folder(self.spark, self._folder(previous_generation + 1))
        return self._folder(previous_generation)

    def _generation(self) -> int:
        matches = (
            re.fullmatch(r"generation-(\d+)", n)
            for n in files.names(self.spark, self.output)
        )
        return max((int(match[1]) for match in matches if match), default=0)

    def _folder(self, generation: int) -> str:
        return f"{self.output}/generation-{generation}"


def _get_schema_and_keys(name: str) -> tuple[str, list[str]]:
    """Return the schema and key columns of a totals table."""
    return f"{KEYS[name]} string, count bigint", [KEYS[name]]
