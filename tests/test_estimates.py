"""Compare estimates with exact results on edge cases and on inputs that saturate the sketches."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chattally.analytics import sketches
from chattally.plans import activity, words
from chattally.sources.dataset import read_table
from tests.support import collect_dict, collect_rows, run_sql, create_word_set

parametrize_datasets = pytest.mark.parametrize(
    "dataset", ["sample_dataset", "odd_dataset"]
)


def assert_quantiles_within_tolerance(estimates_df, messages_df) -> None:
    lengths_by_channel = defaultdict(list)
    for channel, text in collect_rows(
        messages_df.select("channel", "message").dropna(subset="message")
    ):
        lengths_by_channel[channel].append(len(text))
    rows = collect_rows(estimates_df)
    assert len(rows) == len(lengths_by_channel)
    for channel, count, *quantiles, max_length in rows:
        sorted_lengths = sorted(lengths_by_channel[channel])
        assert (count, max_length) == (len(sorted_lengths), sorted_lengths[-1])
        for probability, length in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert length in sorted_lengths
            assert bisect_left(sorted_lengths, length) <= (probability + 0.005) * count
            assert bisect_right(sorted_lengths, length) >= (probability - 0.005) * count


@parametrize_datasets
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (words.approx_vocabulary, words.EXACT_VOCABULARY_SQL),
        (activity.approx_active_users, activity.EXACT_ACTIVE_USERS_SQL),
    ],
    ids=["vocabulary", "active users"],
)
def test_distinct_counts_are_close_and_other_columns_exact(
    spark, request, dataset, query, statement
):
    data_dir = request.getfixturevalue(dataset)
    expected = collect_dict(run_sql(statement, data_dir))
    assert collect_dict(query(spark, data_dir)) == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_large_sketches_deduplicate_users_across_months(spark):
    messages_df = spark.range(300_000).selectExpr(
        "'1' AS server_id",
        "string(id % 150000) AS user_id",
        "timestamp_seconds(1700000000 + id div 100000 * 30 * 86400) AS sent_at",
    )
    estimates_df = sketches.active_users(sketches.monthly_user_sketches(messages_df))
    expected = dict.fromkeys(["2023-11", "2023-12", "2024-01", "2024"], 100_000)
    expected |= {"2023": 150_000, "all": 150_000}
    assert collect_dict(estimates_df.select("period", "users")) == pytest.approx(
        expected, rel=0.05
    )


def test_large_vocabulary_estimate_is_within_tolerance(spark):
    messages_df = spark.range(200_000).selectExpr(
        "'1' AS server_id", "concat('le w', id) AS message"
    )
    ((_, occurrences, distinct_count),) = collect_rows(
        sketches.vocabulary_sizes(messages_df, create_word_set(spark, "le"))
    )
    assert (occurrences, distinct_count) == (200_000, pytest.approx(200_000, rel=0.05))


@parametrize_datasets
def test_length_quantiles(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    estimates_df = activity.approx_message_lengths(spark, data_dir)
    assert_quantiles_within_tolerance(
        estimates_df, read_table(spark, data_dir, "chat_messages")
    )


def test_length_quantiles_on_large_input(spark):
    text = F.repeat(F.lit("\U0001f600"), (F.pow(F.rand(1), 4) * 300).cast("int"))
    messages_df = spark.range(100_000).select(
        F.lit("general").alias("channel"), text.alias("message")
    )
    assert_quantiles_within_tolerance(
        sketches.message_lengths(messages_df), messages_df
    )
