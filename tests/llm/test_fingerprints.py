"""Test closed syncmer selection and fingerprint matching."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chattally.llm.arrays import mix64
from chattally.llm.fingerprints import (
    Anchors,
    Syncmers,
    substring_hashes,
    with_fingerprint,
    with_similarity,
    with_shared_passages,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose
from tests.support import create_df, collect_dict, collect_rows


def code_points(text: str) -> np.ndarray:
    return np.array(list(map(ord, text)), np.uint64)


@settings(deadline=None, database=None)
@given(st.text("ab\U0001f600", max_size=80), st.integers(1, 5), st.integers(1, 9))
def test_anchors_match_closed_syncmer_definition(text, s, max_offset):
    def is_closed_syncmer(kmer: str) -> bool:
        smers = [code_points(kmer[i : i + s]) for i in range(max_offset + 1)]
        hashes = [mix64(substring_hashes(smer, s))[0] for smer in smers]
        return min(hashes) in (hashes[0], hashes[-1])

    k = s + max_offset
    positions = Anchors.of(Syncmers(k, s).fingerprint(text)).positions.tolist()
    assert positions == [
        i for i in range(len(text) - k + 1) if is_closed_syncmer(text[i : i + k])
    ]
    assert np.diff([-1, *positions, len(text) - k + 1]).max() <= max_offset


def test_finds_shared_passages_at_any_offset(spark):
    first = prose(1, 100)
    second = prose(2, 100)
    filler = "x" * 1000
    pairs = [
        (0, first + second, f"{second}|{filler}|{first}"),
        (1, first, second),
        (2, first, first),
        (3, None, ""),
        (4, "short", "shorter"),
        (5, filler, filler * 3),
    ]
    pairs_df = create_df(spark, "pair int, left string, right string", pairs)
    pairs_df = with_fingerprint(
        with_fingerprint(pairs_df, "left", "left"), "right", "right"
    )
    similarities = collect_dict(
        with_similarity(pairs_df, "left", "right")["pair", "likeness"]
    )
    reordered_similarity = 2 * len(first + second) / (2 * len(first + second) + 1002)
    assert similarities == pytest.approx(
        {0: reordered_similarity, 1: 0, 2: 1, 3: 1, 4: 10 / 12, 5: 0.5}, abs=0.05
    )

    passages = collect_dict(
        with_shared_passages(pairs_df, "left", "right")["pair", "passages"]
    )
    assert [len(passages[pair_id]) for pair_id in range(6)] == [2, 0, 1, 0, 1, 1]
    for pair_id, left, right in pairs:
        for left_start, right_start, length in map(dict.values, passages[pair_id]):
            assert (
                left[left_start : left_start + length]
                == right[right_start : right_start + length]
            )
            assert (
                length == 5
                if pair_id == 4
                else length > min(len(first), len(second)) - 48
            )

    null_result_df = with_similarity(
        pairs_df.withColumn("right", F.lit(None).cast("string")), "left", "right"
    )
    assert set(collect_rows(null_result_df.select("likeness"))) == {(None,)}


def test_short_text_matches_edited_copy_but_not_unrelated_text(spark):
    # Synthetic texts of each short length, with the last third deliberately overwritten.
    texts = [prose(size, 40)[:size] for size in range(3, 120)]
    triples = [
        (text, text[: -(len(text) // 3)].ljust(len(text), "#"), text.upper())
        for text in texts
    ]
    df = create_df(spark, "text string, edited string, other string", triples)
    for col_name in df.columns:
        df = with_fingerprint(df, col_name, col_name)
    for col_name in ("edited", "other"):
        df = with_similarity(df, "text", col_name, col_name)
    assert [
        edited_score > other_score == 0
        for _, edited_score, other_score in collect_rows(df)
    ] == [True] * len(texts)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_fingerprints_are_equal_iff_texts_are_equal(spark, rows):
    actual = collect_rows(
        with_fingerprint(create_documents_df(spark, rows))[
            "text", "fingerprint"
        ].fillna("")
    )
    assert len(actual) == len(rows)
    assert len(set(actual)) == len(dict(actual)) == len(set(dict(actual).values()))
