"""Test that corpus jobs return the same rows when shuffle loss forces stage recomputation."""

import pytest

import corpus_pipeline
from chattally.llm import queries
from tests.support import collect_multiset, simulate_shuffle_loss


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.language_scores, queries.training_order]
)
def test_results_are_unchanged_after_shuffle_loss(spark, sample_dataset, job):
    with simulate_shuffle_loss(spark) as lost_shuffles:
        recomputed_rows = collect_multiset(job(spark, sample_dataset))
    assert len(lost_shuffles) > 2
    assert recomputed_rows == collect_multiset(job(spark, sample_dataset))
