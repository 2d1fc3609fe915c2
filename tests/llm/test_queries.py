"""Test the named corpus queries on sample data and the pipeline on synthetic cases."""

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from chattally.llm import queries
from chattally.llm.bpe import TOKEN_DTYPE
from chattally.llm.documents import read_corpus
from tests.llm.corpus import (
    REFERENCE_TOKENIZER,
    EDGE_CASE_ROWS,
    replace_words,
    reference_token_ids,
    prose,
    write_corpus,
)
from tests.llm.test_near_duplicates import brute_force_duplicate_groups
from tests.llm.test_packing import sequence_lengths
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    collect_dict,
    collect_rows,
)

SQL_BY_QUERY = {
    queries.language_scores: queries.LANGUAGE_SCORES_SQL,
    queries.lines_without_boilerplate: queries.LINES_WITHOUT_BOILERPLATE_SQL,
}


@pytest.fixture(scope="module")
def texts(spark, sample_dataset) -> dict[int, str]:
    return collect_dict(read_corpus(spark, sample_dataset)["doc_id", "text"])


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, sample_dataset, query):
    assert_matches_sql(
        query(spark, sample_dataset), SQL_BY_QUERY[query], sample_dataset
    )


def test_token_counts_flag_long_documents(spark, sample_dataset, texts):
    result_df = queries.token_counts(spark, sample_dataset)["doc_id", "over_limit"]
    assert collect_dict(result_df) == {
        doc_id: len(reference_token_ids(text)) > 1024 for doc_id, text in texts.items()
    }


def test_packed_pieces_have_valid_checksums_and_high_fill_ratio(
    spark, sample_dataset, texts
):
    packed_df = queries.packed_pieces(spark, sample_dataset)
    token_ids_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 0], TOKEN_DTYPE)
        for doc_id, text in texts.items()
    }
    for doc_id, _, start, length, checksum, _, _ in collect_rows(packed_df):
        assert checksum == zlib.crc32(token_ids_by_doc[doc_id][start : start + length])
    packed_lengths = sequence_lengths(packed_df)
    assert (
        sum(map(len, token_ids_by_doc.values()))
        == sum(packed_lengths)
        > 0.98 * 2048 * len(packed_lengths)
    )


def test_training_order_contains_all_tokens(spark, sample_dataset, texts):
    token_counts_by_slot = collect_dict(
        queries.training_order(spark, sample_dataset)["slot", "n_tokens"]
    )
    assert sorted(token_counts_by_slot) == list(range(len(token_counts_by_slot)))
    assert sum(token_counts_by_slot.values()) == sum(
        len(reference_token_ids(text)) + 1 for text in texts.values()
    )


def test_near_duplicates_match_brute_force(spark, sample_dataset, texts):
    groups_df = queries.near_duplicates(spark, sample_dataset)
    assert collect_multiset(groups_df) == collect_multiset(
        brute_force_duplicate_groups(list(texts.items()), 2)
    )


def test_flags_documents_containing_benchmark_items(spark, sample_dataset, texts):
    items = collect_dict(read_corpus(spark, sample_dataset, "benchmark")).values()
    actual = collect_dict(
        queries.benchmark_contamination(spark, sample_dataset)["doc_id", "contaminated"]
    )
    assert actual == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(actual.values())


def test_pipeline_applies_all_stages(spark, tmp_path):
    benchmark_item = prose(50, 30)
    clean_texts = {n: prose(n, 150) for n in range(100, 160)}
    # Synthetic low-quality text, with symbols appended to the words.
    noisy_texts = {n: prose(n, 150).replace(" ", "$$$ ") for n in range(200, 230)}
    injected_texts = {
        n: f"{clean_texts[n]}\nAll rights reserved" for n in range(100, 110)
    } | {
        300: replace_words(clean_texts[105], {70}) + "\nAll rights reserved",
        301: f"{prose(301, 80)} {benchmark_item} {prose(302, 80)}",
    }
    rows = [
        (n, text, f"site {n}")
        for n, text in (clean_texts | noisy_texts | injected_texts).items()
    ] + EDGE_CASE_ROWS
    labels = [*((n, 1) for n in range(110, 160)), *((n, 0) for n in range(200, 225))]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_item)]
    )

    packed_df = corpus_pipeline.run(spark, data_dir)
    pieces = collect_dict(packed_df["doc_id", "piece", "ids"])
    decoded = {
        n: REFERENCE_TOKENIZER.decode(np.frombuffer(token_ids, TOKEN_DTYPE)[:-1])
        for (n, _), token_ids in pieces.items()
    }
    assert {n: decoded[n] for n in range(100, 400) if n in decoded} == clean_texts | {
        100: injected_texts[100]
    }
    assert decoded.keys() & {1, 2, 3, 4, 7, 8, None, -(2**63)} == {7, 8, None, -(2**63)}
    assert max(sequence_lengths(packed_df)) == 2048


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main([write_corpus(tmp_path), f"{tmp_path}/pieces"])
    pieces_df = spark.read.parquet(f"{tmp_path}/pieces")
    assert (pieces_df.columns[-2:], collect_rows(pieces_df)) == (
        ["sequence_id", "offset"],
        [],
    )
