"""Test UTC timestamp parsing, formatting and bucketing under a non-UTC session time zone."""

from datetime import date

from pyspark.sql import functions as F

from chattally.functions import times
from tests.support import parse_utc, evaluate_expression


def test_parse_timestamp_accepts_iso_formats(spark):
    expected = {
        "2020-10-01": "2020-10-01T00:00",
        "2020-10-01 15:21": "2020-10-01T15:21",
        "2020-10-01T15:21:08": "2020-10-01T15:21:08",
        "2020-10-01 15:21:08.25": "2020-10-01T15:21:08.250",
        "2020-10-01T15:21:08.123456789Z": "2020-10-01T15:21:08.123456",
        "2020-10-01T15:21Z": "2020-10-01T15:21",
        "2020-10-01T00:21+02:00": "2020-09-30T22:21",
        "2020-10-01T15:21:08-0330": "2020-10-01T18:51:08",
        "2020-03-08 02:30:00": "2020-03-08T02:30",
    }
    actual = evaluate_expression(
        spark, times.parse_timestamp(F.col("value")), list(expected)
    )
    assert actual == [parse_utc(timestamp) for timestamp in expected.values()]


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "01/10/2020 15:21",
        "2023-02-30",
        "2020-10-01 25:00",
        "2020",
        "15:21",
        "now",
    ]
    assert evaluate_expression(spark, times.parse_timestamp(F.col("value")), texts) == [
        None
    ] * len(texts)


def test_format_timestamp_uses_microsecond_precision(spark):
    texts = [
        "2021-03-08T09:05:00.250000",
        "2024-01-01T00:00:00.000000",
        "1969-12-31T23:59:59.000001",
    ]
    actual = evaluate_expression(
        spark, times.format_timestamp("value"), list(map(parse_utc, texts)), "timestamp"
    )
    assert actual == [f"{text}Z" for text in texts]


def test_date_parts_are_extracted_in_utc(spark):
    timestamps = [
        parse_utc("2023-12-31T23:59:59.999999"),
        parse_utc("2024-01-01"),
        parse_utc("1969-12-31T23:59:59.5"),
    ]

    def evaluate(func) -> list:
        return evaluate_expression(spark, func("value"), timestamps, "timestamp")

    assert evaluate(times.utc_day) == [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]
    assert evaluate(times.utc_month) == [
        date(2023, 12, 1),
        date(2024, 1, 1),
        date(1969, 12, 1),
    ]
    assert evaluate(times.utc_year) == [2023, 2024, 1969]
    assert evaluate(times.utc_hour) == [23, 0, 23]
