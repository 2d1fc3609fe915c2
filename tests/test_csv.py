"""Tests for CSV record splitting and field parsing. All CSV data is synthetic."""

import gzip
import itertools
import random

import pytest
from pyspark.sql import functions as F

from chattally.functions.csv_fields import MEMBER_EXPORT, MESSAGE_EXPORT, Dialect
from chattally.sources.csv_files import list_files, read_records
from chattally.workspace import session_settings
from tests import brute_force
from tests.support import evaluate_expression, collect_dict


def parse_csv(spark, dialect: Dialect, records: list[str]) -> list:
    raw_fields = dialect.raw_fields(F.col("value"))
    return evaluate_expression(
        spark, F.transform(raw_fields, lambda field: dialect.value(field)), records
    )


def split(spark, path, dialect=MESSAGE_EXPORT, split_bytes=200) -> dict:
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        records = collect_dict(read_records(spark, str(path), dialect))
    file_name = F.substring_index("path", "/", -1)
    names_by_id = collect_dict(
        list_files(spark, str(path)).select("file_id", file_name)
    )
    return {
        (names_by_id[file_id], index): text
        for (file_id, index), text in records.items()
    }


def test_message_exports_allow_doubled_and_backslash_escaped_quotes(spark):
    expected = {
        r'"say ""hi""","say \"hi\"",back\\slash': [
            'say "hi"',
            'say "hi"',
            "back\\slash",
        ],
        '"a,b\nc", d ,,': ["a,b\nc", " d ", "", ""],
        r'5" disk,one\,field': ['5" disk', "one,field"],
        "": [""],
        'a,"open': None,
        r'a,"still open\"': None,
    }
    assert parse_csv(spark, MESSAGE_EXPORT, list(expected)) == list(expected.values())


def test_backslashes_are_literal_in_member_exports(spark):
    assert parse_csv(spark, MEMBER_EXPORT, [r'a\;"b;""c\";d,e']) == [
        ["a\\", 'b;"c\\', "d,e"]
    ]


@pytest.mark.parametrize(
    "dialect", [MESSAGE_EXPORT, MEMBER_EXPORT], ids=["messages", "members"]
)
def test_parsing_matches_reference_for_all_short_records(spark, dialect):
    chars = ["a", '"', "\\", "\n", dialect.separator]
    records = [
        "".join(text)
        for size in range(7)
        for text in itertools.product(chars, repeat=size)
    ]
    parser_args = dialect.separator, dialect.backslash_escapes
    assert parse_csv(spark, dialect, records) == [
        brute_force.parse_csv_fields(text, *parser_args) for text in records
    ]


def test_long_field_is_not_truncated(spark):
    assert parse_csv(spark, MESSAGE_EXPORT, ['"' + 'a""' * 200_000 + '"']) == [
        ['a"' * 200_000]
    ]


@pytest.mark.parametrize("split_bytes", [300, 1100, 1 << 20])
def test_record_splitting_matches_reference_for_plain_and_gzip_files(
    spark, tmp_path, split_bytes
):
    rng = random.Random(3)
    tokens = ["ab", "é", ",", ',"', '",', '"', '""', "\\", "\n", "\n", "\r\n", "\r"]
    contents = {
        str(size): "".join(rng.choices(tokens, k=size)) for size in range(0, 900, 60)
    }
    contents["long field"] = 'head\na,"' + "line\r\n" * 400 + '",b\nlast'
    contents["stray quote"] = 'head\n"two\nlines","stray\n' + 'row,""\n' * 400
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
        (tmp_path / f"{name}.gz").write_bytes(gzip.compress(content.encode()))
    assert split(spark, tmp_path, split_bytes=split_bytes) == {
        (name + suffix, index): text
        for name, content in contents.items()
        for index, text in enumerate(brute_force.split_csv_records(content))
        for suffix in ("", ".gz")
    }


def test_member_records_end_at_every_line_break(spark, tmp_path):
    (tmp_path / "m").write_bytes('\ufeffhead\r\n1;"open\n\n2;b"'.encode())
    actual = split(spark, tmp_path, MEMBER_EXPORT, split_bytes=8)
    assert actual == {
        ("m", 0): "head",
        ("m", 1): '1;"open',
        ("m", 2): "",
        ("m", 3): '2;b"',
    }


def test_field_can_span_multiple_splits(spark, tmp_path):
    long_record = 'a,"' + "line\n" * 300 + '",b'
    (tmp_path / "f").write_text(f"head\n{long_record}\nlast\n")
    assert split(spark, tmp_path) == {
        ("f", 0): "head",
        ("f", 1): long_record,
        ("f", 2): "last",
    }


def test_unclosed_quote_affects_only_its_own_line(spark, tmp_path):
    lines = ["head", 'a,"stray', *(f"row {n}" for n in range(300))]
    (tmp_path / "f").write_text("\n".join(lines))
    assert split(spark, tmp_path) == {
        ("f", index): line for index, line in enumerate(lines)
    }


def test_records_within_split_boundaries_are_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "f").write_text('a,"b"\n' * 200)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        read_records(spark, str(tmp_path), MESSAGE_EXPORT).explain()
    assert "- Exchange" not in capsys.readouterr().out
