"""Tests for semi joins and Bloom filtering with key sets too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from chattally.operators.keys import matching, split_by_bloom_filter
from tests.support import collect_multiset, create_df, collect_rows


@pytest.mark.parametrize(
    ("max_words", "most_suspects"), [(10_000, 1_700), (50, 7_000), (10, 20_000)]
)
def test_bloom_filter_split_has_no_false_negatives_or_lost_rows(
    spark, max_words, most_suspects
):
    df = spark.range(20_000).select(F.col("id").cast("int"))
    candidates, non_matches = map(
        collect_rows,
        split_by_bloom_filter(df, spark.range(0, 20_000, 20), 1_000, max_words),
    )
    assert sorted(candidates + non_matches) == [(n,) for n in range(20_000)]
    assert all(n % 20 for (n,) in non_matches)
    assert len(candidates) <= most_suspects


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_semi_join_handles_nulls_and_duplicates_at_any_broadcast_threshold(
    spark, max_broadcast
):
    keys = [(user, day) for user in (None, "", "a", "b") for day in (None, *range(99))]
    lookup_keys = keys[::5]
    df = create_df(
        spark,
        "user string, day int, n int",
        [(*key, n) for key in keys for n in (1, 1)],
    )
    matched_df = matching(
        df, create_df(spark, "user string, day int", lookup_keys * 2), max_broadcast
    )
    assert collect_multiset(matched_df) == collect_multiset(
        [(*key, 1) for key in lookup_keys] * 2
    )
