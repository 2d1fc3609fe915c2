"""Test Stupid Backoff scores against a pure-Python reference implementation."""

import math
from collections import Counter
from random import Random

import pytest

from chattally.llm.language_model import count_ngrams, score_documents
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, split_lowercase_words
from tests.support import collect_multiset, collect_rows

RANDOM_TEXT_ROWS = [
    (100 + n, " ".join(Random(n).choices("aaabcdeFfghij", k=n)), None)
    for n in range(60)
]


def reference_ngram_counts(rows: list[tuple], order: int) -> Counter:
    tokenized_texts = [split_lowercase_words(text) for _, text, _ in rows]
    counts = Counter({(): sum(map(len, tokenized_texts))})
    for words in tokenized_texts:
        for n in range(1, order + 1):
            counts.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts


def score(
    words: list[str], counts: Counter, excluded_counts: Counter, order: int
) -> tuple:
    log_score, num_backoffs, num_oov = 0.0, 0, 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(end - order, 0) : end])
        backoff_factor = 1.0
        while ngram and counts[ngram] == excluded_counts[ngram]:
            ngram = ngram[1:]
            backoff_factor = backoff_factor * 0.4
        ngram_count = counts[ngram] - excluded_counts[ngram] if ngram else 1
        log_score += math.log10(
            backoff_factor
            * ngram_count
            / max(counts[ngram[:-1]] - excluded_counts[ngram[:-1]], 1)
        )
        num_backoffs = num_backoffs + (backoff_factor < 1)
        num_oov = num_oov + (not ngram)
    return (
        len(words),
        log_score,
        10 ** (-log_score / len(words)) if words else None,
        num_backoffs,
        num_oov,
    )


def assert_scores(actual_df, expected: list[tuple]) -> None:
    def doc_id_key(row: tuple) -> str:
        return str(row[0])

    pairs = zip(
        sorted(collect_rows(actual_df), key=doc_id_key),
        sorted(expected, key=doc_id_key),
        strict=True,
    )
    for actual_row, expected_row in pairs:
        assert (actual_row[0], actual_row[1:]) == (
            expected_row[0],
            pytest.approx(expected_row[1:]),
        )


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + RANDOM_TEXT_ROWS, EDGE_CASE_ROWS[1:4], []],
    ids=["odd rows", "no words", "no rows"],
)
def test_leave_one_out_scores_match_reference(spark, rows):
    counts = reference_ngram_counts(rows, 3)
    assert_scores(
        score_documents(
            create_documents_df(spark, rows).repartition(5), ngrams_per_part=5000
        ),
        [
            (
                r[0],
                *score(
                    split_lowercase_words(r[1]),
                    counts,
                    reference_ngram_counts([r], 3),
                    3,
                ),
            )
            for r in rows
        ],
    )


@pytest.mark.parametrize(
    ("corpus", "order"), [(RANDOM_TEXT_ROWS[10:], 4), ([], 1)], ids=["corpus", "none"]
)
def test_scores_documents_against_separate_corpus(spark, corpus, order):
    rows = EDGE_CASE_ROWS[:6] + RANDOM_TEXT_ROWS[:12]
    counts = reference_ngram_counts(corpus, order)
    ngrams_df = count_ngrams(
        create_documents_df(spark, corpus).repartition(3), order, ngrams_per_part=700
    )
    assert collect_multiset(ngrams_df["n", "count"]) == collect_multiset(
        [(len(ngram), count) for ngram, count in counts.items() if ngram]
    )
    assert_scores(
        score_documents(
            create_documents_df(spark, rows), ngrams_df, order, ngrams_per_part=100
        ),
        [
            (doc_id, *score(split_lowercase_words(text), counts, Counter(), order))
            for doc_id, text, _ in rows
        ],
    )


def test_sharding_preserves_counts_and_scores(spark):
    rows = EDGE_CASE_ROWS + RANDOM_TEXT_ROWS
    options = {"order": 2, "ngrams_per_part": 5000, "chunks_per_shard": 3}
    docs_df = create_documents_df(spark, rows).repartition(9)
    counts = reference_ngram_counts(rows, 2)
    assert_scores(
        score_documents(docs_df, **options),
        [
            (
                r[0],
                *score(
                    split_lowercase_words(r[1]),
                    counts,
                    reference_ngram_counts([r], 2),
                    2,
                ),
            )
            for r in rows
        ],
    )
    ngrams_df = count_ngrams(docs_df, **options)
    assert collect_multiset(ngrams_df["n", "count"]) == collect_multiset(
        [(len(ngram), count) for ngram, count in counts.items() if ngram]
    )
    assert_scores(
        score_documents(docs_df, ngrams_df, **options),
        [
            (doc_id, *score(split_lowercase_words(text), counts, Counter(), 2))
            for doc_id, text, _ in rows
        ],
    )
