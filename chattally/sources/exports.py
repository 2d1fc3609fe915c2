"""Read and validate message exports: seven-field, comma-separated records with a header."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally import schemas
from chattally.functions.csv_fields import MESSAGE_EXPORT
from chattally.functions.times import parse_timestamp
from chattally.operators.columns import with_column_once
from chattally.operators.skew import salted_join
from chattally.sources.csv_files import list_files, read_records
from chattally.sources.dataset import is_parquet_table

RECORD_KEY = ["file_id", "record_no"]


def list_exports(spark: SparkSession, path: str) -> DataFrame:
    """List each export's ``file_id``, ``path`` and ``stamp``, a fingerprint to detect changes."""
    if not is_parquet_table(path):
        return list_files(spark, path)
    fingerprint = F.bit_xor(F.xxhash64("record_no", "raw_text")).alias("stamp")
    return (
        read_exports(spark, path)
        .groupBy("file_id")
        .agg(F.lit(path).alias("path"), fingerprint)
    )


def read_exports(
    spark: SparkSession, path: str, only: DataFrame | None = None
) -> DataFrame:
    """Read raw records (``file_id``, ``record_no``, ``raw_text``), including headers.

    ``path`` is a Parquet table of raw records, or a CSV file, directory or glob. A CSV file's ID
    is a hash of its path, so it is stable across runs. If given, ``only`` must be a non-empty
    subset of the rows from :func:`list_exports`, and only those files are read.
    """
    if is_parquet_table(path):
        records = spark.read.schema(schemas.EXPORT_RECORDS).parquet(path)
        if only is None:
            return records
        return salted_join(records, only, "file_id", "left_semi", max_keys=only.count())
    if only is None:
        return read_records(spark, path, MESSAGE_EXPORT)
    # Safe to collect: the driver holds the file listing anyway. Escape glob metacharacters.
    paths = [
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", row.path) for row in only.toLocalIterator()
    ]
    return read_records(spark, paths, MESSAGE_EXPORT)


def validate_records(records: DataFrame) -> DataFrame:
    """Drop headers and add each record's raw ``fields``, ``field_count`` and rejection ``reason``.

    ``reason`` is null for valid records, otherwise ``unclosed_quote``, ``too_few`` or ``too_many``.
    Field values are not validated.
    """
    fields = MESSAGE_EXPORT.raw_fields(F.col("raw_text"))
    field_count = F.array_size("fields")
    expected_count = len(schemas.MESSAGE_COLUMNS)
    reason = (
        F.when(field_count.isNull(), "unclosed_quote")
        .when(field_count < expected_count, "too_few")
        .when(field_count > expected_count, "too_many")
    )
    parsed = with_column_once(records.filter(F.col("record_no") != 0), "fields", fields)
    return parsed.withColumns({"reason": reason, "field_count": field_count})


def get_valid_fields(checked: DataFrame) -> DataFrame:
    """Return the seven fields of valid records as untrimmed strings, preserving empty strings."""
    columns = [
        MESSAGE_EXPORT.value(F.get("fields", position)).alias(name)
        for position, name in enumerate(schemas.MESSAGE_COLUMNS)
    ]
    return checked.filter(F.col("reason").isNull()).select(*RECORD_KEY, *columns)


def get_valid_messages(checked: DataFrame) -> DataFrame:
    """Return valid records as messages; ``sent_at`` is null if it cannot be parsed."""
    return get_valid_fields(checked).withColumn(
        "sent_at", parse_timestamp(F.col("sent_at"))
    )


def get_rejected_records(checked: DataFrame) -> DataFrame:
    """Return invalid records with their raw text and rejection reason."""
    rejected = checked.filter(F.col("reason").isNotNull())
    return rejected.select(*RECORD_KEY, "raw_text", "reason", "field_count")


def ingest_counters() -> list[Column]:
    """Return aggregates counting valid (``sent``) and rejected (``skipped``) validated records."""
    return [
        F.count_if(F.col("reason").isNull()).alias("sent"),
        F.count("reason").alias("skipped"),
    ]


def count_records_per_file(records: DataFrame) -> DataFrame:
    """Count ``sent`` and ``skipped`` records per file, including header-only files."""
    fields = MESSAGE_EXPORT.raw_fields(F.col("raw_text"))
    is_valid = F.array_size(fields).eqNullSafe(len(schemas.MESSAGE_COLUMNS))
    checked = records.select(
        "file_id", F.when(F.col("record_no") != 0, is_valid).alias("good")
    )
    return checked.groupBy("file_id").agg(
        F.count_if("good").alias("sent"), F.count_if(~F.col("good")).alias("skipped")
    )
