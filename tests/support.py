"""Shared test helpers: Spark session setup, test tables and streams, and DuckDB comparisons."""

import json
import math
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chattally import schemas
from chattally.operators.word_set import WordSet
from chattally.sources.dataset import stream_parquet

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def start_session() -> SparkSession:
    """Start a local session in a time zone far from UTC to expose time zone dependencies."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "8g")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def simulate_shuffle_loss(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor failure by dropping the first map output of each new shuffle.

    Yields the set of affected shuffle IDs, which grows as outputs are dropped.
    """
    shuffle_statuses = (
        spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    )

    def get_shuffle_ids() -> set[int]:
        return set(map(int, shuffle_statuses.keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    affected_ids = set()
    stop_event = Event()

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                status = shuffle_statuses.get(shuffle_id)
                if status.isDefined() and status.get().numAvailableMapOutputs():
                    status.get().removeOutputsOnExecutor("driver")
                    affected_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield affected_ids
        finally:
            stop_event.set()
    future.result()


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _as_dicts(columns: list[str], rows) -> list[dict]:
    return [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(_as_dicts(struct.names, rows), to_arrow_schema(struct))
    return spark.createDataFrame(table, struct)


def write_parquet(path: Path | str, schema: str, rows) -> None:
    """Write rows, as accepted by :func:`create_df`, to a single Parquet file without Spark."""
    columns = (column.split() for column in schema.split(","))
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[data_type]) for name, data_type in columns
    )
    pq.write_table(
        pa.Table.from_pylist(_as_dicts(arrow_schema.names, rows), arrow_schema), path
    )


def number_messages(rows: list[dict], start: int = 0) -> list[dict]:
    """Assign sequential IDs and a shared default ``received_at`` to the messages."""
    received_at = parse_utc("2024-06-01")
    return [
        {"message_id": n, "received_at": received_at, **row}
        for n, row in enumerate(rows, start)
    ]


def messages(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of messages with the defaults from :func:`number_messages`."""
    return create_df(spark, schemas.CHAT_MESSAGES, number_messages(rows))


def record(**fields) -> dict:
    """Build a topic record with the given fields as its JSON payload."""
    return {
        "received_at": parse_utc("2024-06-01"),
        "payload": json.dumps(fields).encode(),
    }


def create_word_set(spark: SparkSession, *words: str, **options) -> WordSet:
    """Create a :class:`WordSet` from the given words."""
    return WordSet(
        create_df(spark, "word string", [(word,) for word in words]), **options
    )


class FileStreamSource:
    """A streaming source backed by a directory, with one file added per :meth:`deliver` call."""

    def __init__(
        self, spark: SparkSession, base_dir: Path, schema: str, **options: str
    ):
        self._folder = base_dir / "inbox"
        self._schema = schema
        self._deliveries = 0
        self._folder.mkdir()
        self.stream = stream_parquet(spark, str(self._folder), schema, **options)

    def deliver(self, rows: list[dict]) -> DataFrame:
        """Atomically add a file containing the rows and return the streaming DataFrame."""
        self._deliveries += 1
        staging_path = self._folder / "_draft"
        write_parquet(staging_path, self._schema, rows)
        staging_path.rename(self._folder / f"{self._deliveries}.parquet")
        return self.stream


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression over the ``value`` column for each input value."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(expression))]


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_multiset(result: DataFrame | pa.Table | list) -> Counter:
    """Collect rows into a Counter for order-insensitive comparison."""
    return Counter(result if isinstance(result, list) else collect_rows(result))


def collect_dict(result: DataFrame) -> dict:
    """Collect the last column into a dict keyed by the other columns. Keys must be unique."""
    rows = collect_rows(result)
    values_by_key = {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the result has the same columns, types and rows as the DuckDB query."""
    actual, expected = result.toArrow(), run_sql(statement, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    if not any(pa.types.is_floating(field.type) for field in actual.schema):
        actual, expected = collect_multiset(actual), collect_multiset(expected)
        extra = list(actual - expected)
        missing = list(expected - actual)
        assert not extra and not missing, f"surplus {extra[:3]}, lacking {missing[:3]}"
        return
    sorted_rows = [
        sorted(collect_rows(table), key=repr) for table in (actual, expected)
    ]
    for row, expected_row in zip(*sorted_rows, strict=True):
        for value, expected_value in zip(row, expected_row, strict=True):
            is_close = isinstance(value, float) and math.isclose(
                value, expected_value, rel_tol=1e-8
            )
            assert is_close or value == expected_value, (row, expected_row)
