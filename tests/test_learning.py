"""Tests for models on held-out rows and known patterns. All messages built here are synthetic."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from chattally.learning import channels, forecast, segments, topics
from chattally.plans.words import CLEAN_STOP_WORDS_SQL
from tests.support import (
    parse_utc,
    collect_dict,
    messages,
    collect_rows,
    create_word_set,
)

TOPIC_WORDS = {
    topic: [f"{topic}{n}" for n in range(12)] for topic in ("cat", "dog", "eel")
}


def generate_topic_text(rng: random.Random, topic: str) -> str:
    return " ".join(["le", *rng.choices(TOPIC_WORDS[topic], k=6)])


def fit_naive_bayes(examples: list[tuple[str, list[str]]]):
    """Fit naive Bayes with add-one smoothing and return a ``(channel, words)`` log scorer."""
    class_counts = Counter(channel for channel, _ in examples)
    word_counts = defaultdict(Counter)
    for channel, words in examples:
        word_counts[channel].update(words)
    vocab = {word for _, words in examples for word in words}

    def score(channel: str, words: list[str]) -> float:
        total = word_counts[channel].total() + len(vocab)
        log_probs = (
            math.log((word_counts[channel][word] + 1) / total)
            for word in words
            if word in vocab
        )
        return math.log(class_counts[channel]) + sum(log_probs)

    return score


def test_predicts_most_frequent_channel_for_unseen_words(spark, folder):
    rows = [{"channel": name, "message": name} for name in ("a", "b", "b")]
    assert channels.train(
        messages(spark, rows), create_word_set(spark), f"{folder}/model"
    )
    test_df = messages(
        spark, [{"message": "unseen"}, {"message": "a a a"}, {"message": "é"}]
    )
    predictions_df = channels.predict(
        test_df, create_word_set(spark), f"{folder}/model"
    )
    assert collect_dict(predictions_df.drop("channel")) == {0: "b", 1: "a"}


def test_classifies_thousands_of_channels_by_unique_word(spark, folder):
    messages_df = messages(
        spark, [{"channel": f"c{n}", "message": f"w{n}"} for n in range(6_000)]
    )
    channels.train(messages_df, create_word_set(spark), f"{folder}/model")
    predictions_df = channels.predict(
        messages_df, create_word_set(spark), f"{folder}/model"
    )
    assert predictions_df.filter("predicted_channel = channel").count() == 6_000


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_distinct_profiles_get_separate_segments_despite_skew(spark, distinct):
    hours = [0] * 200 + list(range(distinct))
    start = parse_utc("2024-01-01")
    rows = [
        {"user_id": str(n), "sent_at": start + timedelta(hours=h)}
        for n, h in enumerate(hours)
    ]
    actual = collect_dict(
        segments.user_segments(messages(spark, rows)).drop("messages")
    )
    assert set(actual.values()) == set(range(distinct))
    assert (
        len({(hours[int(user)], segment) for user, segment in actual.items()})
        == distinct
    )


def test_forecast_includes_inactive_months_and_clamps_at_zero(spark):
    history = {"up": [1, 0, 5, 99], "down": [7, 5, 3, 0], "young": [0, 4, 4, 4]}
    rows = [
        {"server_id": server, "sent_at": parse_utc(f"2024-{month:02}-15")}
        for server, counts in history.items()
        for month, count in enumerate(counts, start=8)
        for _ in range(count)
    ]
    actual = collect_dict(
        forecast.forecast_messages(messages(spark, rows)).drop("history_months")
    )
    assert actual == pytest.approx(
        {
            (server, month): value
            for server, values in {"up": [6, 8, 10], "down": [1, 0, 0]}.items()
            for month, value in zip(
                ["2024-11", "2024-12", "2025-01"], values, strict=True
            )
        }
    )


def test_large_conversation_is_split_into_documents_of_bounded_size(spark):
    messages_df = messages(
        spark, [{"sent_at": parse_utc("2024-01-01"), "message": "spam"}] * 20_000
    )
    sizes = [
        size
        for _, size, _ in collect_rows(
            topics.build_conversations(messages_df, create_word_set(spark))
        )
    ]
    assert sum(sizes) == 20_000
    assert max(sizes) < 2_000


def test_topic_model_recovers_known_topic_for_each_month(spark):
    rng = random.Random(9)
    topic_by_month = {"2024-01": "cat", "2024-02": "dog", "2024-03": "eel"}
    rows = [
        {
            "sent_at": parse_utc(f"{month}-01"),
            "channel": str(n),
            "message": generate_topic_text(rng, topic),
        }
        for month, topic in topic_by_month.items()
        for n in list(range(60)) * 3
    ]
    messages_df = messages(spark, [*rows, {}, {"message": "undated"}])
    actual = collect_rows(
        topics.topic_shares(messages_df, create_word_set(spark, "le"), topics=6)
    )
    for month, topic in topic_by_month.items():
        month_rows = [row[2:] for row in actual if row[0] == month]
        assert sum(count for _, count, _ in month_rows) == pytest.approx(180)
        matching_shares = [
            share
            for label, _, share in month_rows
            if set(label.split()) <= {*TOPIC_WORDS[topic]}
        ]
        assert 0.9 < sum(matching_shares) <= 1
