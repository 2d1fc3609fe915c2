"""Readers for dataset tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from chattally import files, schemas
from chattally.workspace import shuffle_partitions

BATCH_BYTES_PER_TASK = 256 << 20

TABLE_SCHEMAS = {
    "chat_messages": schemas.CHAT_MESSAGES,
    "topic_records": schemas.TOPIC_RECORDS,
    "export_records": schemas.EXPORT_RECORDS,
    "export_blocks": schemas.EXPORT_BLOCKS,
    "members": schemas.MEMBERS,
    "member_lines": schemas.MEMBER_LINES,
    "stop_words": schemas.STOP_WORDS,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the dataset directory."""
    return f"{data_dir}/{table}.parquet"


def is_parquet_table(path: str) -> bool:
    """Return whether the path refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the dataset directory."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table as a stream, starting from its first file."""
    return stream_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read a Parquet directory, glob pattern or single file as a stream.

    Unless ``options`` set a rate limit, micro-batches are capped at :data:`BATCH_BYTES_PER_TASK`
    per shuffle partition, so a failure reprocesses one batch rather than the whole backlog.
    """
    if files.is_file(spark, path):
        # The file stream source requires a directory or glob, so express the file as a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    if not any(key.lower().endswith("pertrigger") for key in options):
        options["maxBytesPerTrigger"] = str(
            BATCH_BYTES_PER_TASK * shuffle_partitions(spark)
        )
    return spark.readStream.schema(schema).options(**options).parquet(path)
