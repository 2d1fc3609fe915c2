"""Keyed tables backed by Delta Lake. Requires the Delta connector in the Spark session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chattally import files
from chattally.schemas import empty_dataframe
from chattally.workspace import cached

UPSERT = "WHEN MATCHED THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
REPLACE = f"{UPSERT} WHEN NOT MATCHED BY SOURCE THEN DELETE"
DELETE = "WHEN MATCHED THEN DELETE"


class DeltaKeyedTable:
    """The subset of the ``KeyedTable`` API used by totals jobs and reports, via ``MERGE INTO``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._name = "delta.`{}`".format(path.replace("`", "``"))

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return any(
            n.endswith(".json")
            for n in files.names(self.spark, f"{self.path}/_delta_log")
        )

    def read(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame if the table does not exist."""
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.load(self.path, format="delta")

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df`` using null-safe key matching. An empty batch is a no-op."""
        with cached(df):
            if df.count():
                self._write(df, UPSERT)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, REPLACE)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows whose keys appear in ``keys_df``."""
        if self.exists():
            self._merge(keys_df.select(self.keys).distinct(), DELETE)

    def compact(self) -> None:
        """Compact small files into larger ones."""
        if self.exists():
            self.spark.sql(f"OPTIMIZE {self._name}")

    def merge_statement(self, actions: str) -> str:
        """Build the MERGE statement for ``actions``, with ``{batch}`` as the source placeholder."""
        condition = " AND ".join(
            f"stored.`{key}` <=> batch.`{key}`" for key in self.keys
        )
        return f"MERGE INTO {self._name} AS stored USING {{batch}} AS batch ON {condition} {actions}"

    def _write(self, df: DataFrame, actions: str) -> None:
        df = df.to(StructType.fromDDL(self.schema))
        if self.exists():
            self._merge(df, actions)
        else:
            df.write.save(self.path, format="delta")

    def _merge(self, df: DataFrame, actions: str) -> None:
        df.sparkSession.sql(self.merge_statement(actions), batch=df)
