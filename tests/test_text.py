"""Test tokenization, mention extraction and list parsing on synthetic message text."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chattally.functions import text
from tests import brute_force
from tests.support import evaluate_expression


@pytest.mark.parametrize(
    ("message", "expected"),
    [
        ("L'été c'était déjà là", ["l", "t", "c", "tait", "dj", "l"]),
        ("c’est Zo-Bal! a_b", ["cest", "zobal", "a_b"]),
        ("<@123> https://x.y/z?q=1", ["123", "httpsxyzq1"]),
        ("x\u00a0y\u2009z a\x0bb\fc\r\nd\x1ce", ["xyz", "a", "b", "c", "de"]),
        ("tre\u0300s \u212a İ", ["tres"]),
        ("  ' \U0001f600 ", []),
        ("", []),
        (None, None),
    ],
)
def test_tokenize_ascii(spark, message, expected):
    assert evaluate_expression(spark, text.tokenize("value"), [message]) == [expected]


def test_tokenize_unicode_keeps_letters_and_drops_combining_marks(spark):
    message = "L'ÉTÉ c’est tre\u0300s 日本語! x\u00a0y ½"
    expected = ["l", "été", "c", "est", "tres", "日本語", "xy", "½"]
    assert evaluate_expression(spark, text.tokenize("value", "unicode"), [message]) == [
        expected
    ]


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.lists(st.text() | st.text("aZ_9é' \t\n\x0b\u00a0-"), min_size=10))
def test_tokenize_matches_reference_on_arbitrary_text(spark, texts):
    assert evaluate_expression(spark, text.tokenize("value"), texts) == list(
        map(brute_force.split_words, texts)
    )


def test_tokenize_does_not_truncate_long_text(spark):
    (tokens,) = evaluate_expression(
        spark, text.tokenize("value"), ["some words " * 100_000 + "end"]
    )
    assert (len(tokens), tokens[-1]) == (200_001, "end")


def test_tokenize_rejects_unknown_alphabet():
    with pytest.raises(ValueError, match="alphabet"):
        text.tokenize("value", "latin")


def test_normalize_stop_word_trims_only_spaces_and_control_characters(spark):
    entries = [" \tÉTÉ\r", "\x00a b\x1f", "\u00a0x"]
    assert evaluate_expression(spark, text.normalize_stop_word("value"), entries) == [
        "été",
        "a b",
        "\u00a0x",
    ]


def test_mentioned_ids_excludes_roles_channels_and_non_ascii_digits(spark):
    message = "<@1><@!22> <@1> <@&3> <#4> <@> <@5 > <@٣>"
    assert evaluate_expression(spark, text.mentioned_ids("value"), [message]) == [
        ["1", "22", "1"]
    ]


def test_split_comma_list_trims_only_spaces(spark):
    values = [" a, b ,,\tc", " , ", None]
    assert evaluate_expression(spark, text.split_comma_list("value"), values) == [
        ["a", "b", "\tc"],
        [],
        None,
    ]


def test_extracts_file_extensions(spark):
    expected = {
        "http://x.y/a.tar.GZ?v=1.2/3": "gz",
        "http://x.y/z": "",
        "b.png": "png",
        "dot.": "",
    }
    actual = evaluate_expression(
        spark, text.file_extension(F.col("value")), list(expected)
    )
    assert actual == list(expected.values())
