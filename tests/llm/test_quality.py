"""Test the quality classifier's FTRL updates, feature hashing and held-out accuracy."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from chattally.llm import queries
from chattally.llm.documents import read_corpus
from chattally.llm.quality import (
    FeatureHasher,
    Ftrl,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests import datasets
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    SCHEMAS,
    create_documents_df,
    prose,
)
from tests.support import collect_multiset, create_df, collect_dict, collect_rows


def test_unregularized_ftrl_matches_adagrad():
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0, l2=0)
    state = np.zeros((2, 1))
    weight = sum_squared_gradients = 0.0
    for value, label in [(1.0, 1), (0.5, 0), (2.0, 1)]:
        optimizer.learn(state, np.array([0]), np.array([value]), label)
        gradient = (1 / (1 + math.exp(-weight * value)) - label) * value
        sum_squared_gradients += gradient**2
        weight -= 0.5 / (1 + math.sqrt(sum_squared_gradients)) * gradient
    assert optimizer.weights(*state) == pytest.approx([weight])
    assert Ftrl(l1=5).weights(*state) == [0]


def test_features_are_bias_plus_l2_normalized_ngrams():
    indices, values, offsets = FeatureHasher().of(
        pa.array(["", "a b!!", "b", "A\nB !!"])
    )
    indices_by_text = np.split(indices, offsets[1:-1])
    assert list(map(len, indices_by_text)) == [1, 6, 2, 6]
    assert np.array_equal(indices_by_text[1], indices_by_text[3])
    assert np.add.reduceat(values**2, offsets[:-1]) == pytest.approx([1, 2, 2, 2])


def test_classifies_held_out_documents_accurately(spark):
    data_dir = datasets.sample("sf0.1")
    labels = collect_dict(read_corpus(spark, data_dir, "labels")["doc_id", "quality"])
    scores = collect_rows(queries.quality_scores(spark, data_dir))
    correct_by_label = {0: [], 1: []}
    assert len(scores) == read_corpus(spark, data_dir).count()
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert predicted == (0.7 <= score <= 1)
        if held_out and doc_id in labels:
            correct_by_label[labels[doc_id]].append(predicted == labels[doc_id])
    assert np.mean(correct_by_label[0]) > 0.95
    assert np.mean(correct_by_label[1]) > 0.99


def test_sharded_training_with_edge_cases_is_independent_of_partitioning(spark):
    # Synthetic low-quality text, with symbols appended to the words.
    noisy_rows = [(n, prose(n, 30).replace(" ", "$$$ "), None) for n in range(200, 260)]
    clean_rows = [(n, prose(n, 30), None) for n in range(100, 160)]
    valid_labels = [
        *((n, 1) for n in range(100, 150)),
        *((n, 0) for n in range(200, 250)),
    ]
    edge_case_labels = [(2, 1), (7, 1), (8, 1), (8, 0), (5, None), (None, 0), (999, 0)]
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS + noisy_rows + clean_rows)
    labels_df = create_df(spark, SCHEMAS["labels"], valid_labels + edge_case_labels)
    model = train_quality_model(docs_df, labels_df, examples_per_shard=40)
    repartitioned_model = train_quality_model(
        docs_df.repartition(5), labels_df, examples_per_shard=40
    )
    assert model.examples == 104
    assert np.allclose(model.weights, repartitioned_model.weights)
    assert all(
        0 < score < 1 for _, score in collect_rows(score_quality(docs_df, model))
    )
    filtered_df = filter_by_quality(docs_df, model).filter("doc_id BETWEEN 100 AND 999")
    assert collect_multiset(filtered_df) == collect_multiset(
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows]
    )
    assert (
        train_quality_model(docs_df, labels_df, epochs=0, max_examples=10).examples
        <= 11
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_empty_training_set_gives_neutral_scores_and_keeps_all_rows(spark, rows):
    docs_df = create_documents_df(spark, rows)
    model = train_quality_model(docs_df, create_df(spark, SCHEMAS["labels"], []))
    assert collect_multiset(score_quality(docs_df, model)) == collect_multiset(
        [(doc_id, 0.5) for doc_id, *_ in rows]
    )
    assert filter_by_quality(docs_df, model).count() == len(rows)
