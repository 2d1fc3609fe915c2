"""Read and validate the member list: five-field, semicolon-separated lines with a header."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally import files, schemas
from chattally.functions.csv_fields import MEMBER_EXPORT, MEMBER_LIST
from chattally.operators.columns import with_column_once
from chattally.operators.ranking import with_row_number
from chattally.operators.skew import salted_join
from chattally.sinks.keyed_table import KeyedTable
from chattally.sources.csv_files import list_files, read_records
from chattally.sources.dataset import is_parquet_table
from chattally.workspace import materialize

log = logging.getLogger(__name__)

LINE_KEY = ["file_id", "line_no"]


def read_member_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines (``file_id``, ``line_no``, ``raw_text``); empty if ``path`` does not exist.

    ``path`` is a Parquet table of raw lines, or a CSV file or directory. CSV files are numbered in
    path order, so a file that sorts later is treated as a newer export.
    """
    if not files.exists(spark, path):
        log.warning("There is no member export at %s", path)
        return schemas.empty_dataframe(spark, schemas.MEMBER_LINES)
    if is_parquet_table(path):
        return spark.read.schema(schemas.MEMBER_LINES).parquet(path)
    listing = list_files(spark, path)
    records = read_records(spark, path, MEMBER_EXPORT)
    numbered_files = with_row_number(listing, ["path"])
    lines = salted_join(
        records, numbered_files, "file_id", max_keys=len(listing.inputFiles())
    )
    return lines.selectExpr(
        "bigint(place) AS file_id", "record_no AS line_no", "raw_text"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines, and add each line's raw ``fields`` and rejection ``reason``.

    ``reason`` is null for valid lines, otherwise ``unclosed_quote`` or ``too_many``.
    """
    data_rows = lines.filter((F.col("line_no") != 0) & (F.col("raw_text") != ""))
    field_count = F.array_size("fields")
    reason = F.when(field_count.isNull(), "unclosed_quote").when(
        field_count > len(schemas.MEMBER_COLUMNS), "too_many"
    )
    parsed = with_column_once(
        data_rows, "fields", MEMBER_EXPORT.raw_fields(F.col("raw_text"))
    )
    return parsed.withColumn("reason", reason)


def get_valid_members(validated_lines: DataFrame) -> DataFrame:
    """Return the five untrimmed fields of valid lines. Empty and missing fields are null."""
    columns = [
        F.nullif(MEMBER_EXPORT.value(F.get("fields", position)), F.lit("")).alias(name)
        for position, name in enumerate(schemas.MEMBER_COLUMNS)
    ]
    return validated_lines.filter(F.col("reason").isNull()).select(*LINE_KEY, *columns)


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return invalid lines with their raw text and rejection reason."""
    return validated_lines.filter(F.col("reason").isNotNull()).select(
        *LINE_KEY, "raw_text", "reason"
    )


def load_member_export(spark: SparkSession, path: str) -> DataFrame:
    """Load the valid lines of a member export and log rejection counts by reason."""
    validated_lines = validate_lines(read_member_lines(spark, path))
    rejection_summary = (
        get_rejected_lines(validated_lines)
        .groupBy("reason")
        .agg(F.count("*"), F.min(F.struct(*LINE_KEY)))
    )
    for reason, count, first_line_key in rejection_summary.collect():
        log.warning(
            "Rejected %d member lines as %s, from file %d, line %d",
            count,
            reason,
            *first_line_key
        )
    return get_valid_members(validated_lines)


def open_member_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the member table that exports are merged into, keyed by ``member_id``."""
    return KeyedTable(spark, path, schemas.MEMBERS, ["member_id"])


def read_members(spark: SparkSession, path: str | None) -> DataFrame:
    """Read members from Parquet, a keyed table (:func:`open_member_table`) or CSV; empty if missing.

    CSV columns are resolved by name from each file's header. Unknown columns are ignored, and
    missing columns and empty fields are null. Blank lines and records with an unclosed quote or
    more fields than the header are skipped.
    """
    if path is None or not files.exists(spark, path):
        log.warning("There is no member list at %s; users are shown by id", path)
        return schemas.empty_dataframe(spark, schemas.MEMBERS)
    if is_parquet_table(path):
        return spark.read.schema(schemas.MEMBERS).parquet(path)
    member_table = open_member_table(spark, path)
    if not files.is_file(spark, path) and member_table.exists():
        return member_table.read()
    return _select_by_header(read_records(spark, path, MEMBER_LIST))


def _select_by_header(records: DataFrame) -> DataFrame:
    parsed = with_column_once(
        records, "fields", MEMBER_LIST.raw_fields(F.col("raw_text"))
    )
    header = F.transform("fields", lambda field: MEMBER_LIST.value(field)).alias(
        "header"
    )
    headers = materialize(
        parsed.filter("record_no = 0").select("file_id", header), "member-headers"
    )
    data_rows = parsed.filter("record_no > 0 AND raw_text != ''")
    rows_with_header = salted_join(
        data_rows, headers, "file_id", max_keys=headers.count()
    )

    def resolve_column(header_name: str) -> Column:
        field = F.get("fields", F.array_position("header", header_name).cast("int") - 1)
        return F.nullif(MEMBER_LIST.value(field), F.lit(""))

    columns = [
        resolve_column(header_name).alias(name)
        for name, header_name in schemas.MEMBER_HEADERS.items()
    ]
    return rows_with_header.filter(
        F.array_size("fields") <= F.array_size("header")
    ).select(columns)
