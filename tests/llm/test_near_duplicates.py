"""Test MinHash, connected components and near-duplicate groups against brute-force references."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from chattally.llm import mixed_buckets
from chattally.llm.components import connected_components
from chattally.llm.minhash import SimilarityConfig, signature
from chattally.llm.near_duplicates import near_duplicate_groups, remove_near_duplicates
from chattally.llm.tasks import temporary_compressed_tables
from tests import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    split_lowercase_words,
    prose,
)
from tests.support import collect_multiset, create_df, collect_dict, collect_rows


def brute_force_duplicate_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    doc_shingles = []
    for doc_id, text, *_ in rows:
        words = split_lowercase_words(text)
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        doc_shingles.append(
            (doc_id, {tuple(words[start : start + shingle_size]) for start in starts})
        )
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(candidates, 2)
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    roots = {
        node: root for node, root, _ in brute_force.components(edges) if node != root
    }
    return [
        (doc_id, len(shingles), roots.get(doc_id, doc_id), doc_id not in roots)
        for doc_id, shingles in doc_shingles
    ]


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_signature_match_rate_estimates_jaccard_similarity(size):
    rng, match_rates = np.random.default_rng(size), []
    for _ in range(100):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        hash_sets = union[: size * 4 // 5], union[size // 5 :]
        left, right = (
            np.frombuffer(signature(np.sort(hashes), 512), np.uint8)
            for hashes in hash_sets
        )
        match_rates.append(np.mean(left == right))
    assert np.mean(match_rates) == pytest.approx(0.6, abs=0.015)
    assert np.std(match_rates) < 0.04


def test_finds_connected_components_with_few_edges_per_task(spark):
    rng = Random(3)
    path_nodes = rng.sample(range(300), 300)
    star_edges = [(1000, leaf) for leaf in range(900, 1200)]
    edges = [*pairwise(path_nodes), *star_edges, *star_edges[:9], (-1, 2**63 - 1)]
    with temporary_compressed_tables(spark, "test") as store:
        roots = collect_dict(
            connected_components(
                create_df(spark, "a bigint, b bigint", edges), store, 250
            )
        )
    assert roots == {
        node: root for node, root, _ in brute_force.components(edges) if node != root
    }


def test_duplicate_groups_match_brute_force(spark):
    rng, base_text = Random(4), prose(40, 100)
    texts = [
        *(
            replace_words(base_text, rng.sample(range(100), rng.choice([3, 5, 7])))
            for _ in range(90)
        ),
        *(
            " ".join(prose(41, 400).split()[start : start + 100])
            for start in range(0, 300, 10)
        ),
        *[prose(42, 30)] * 20,
        *("a b c d e", "A  b\nc d e f", "a b c d e f g h", "ONE", "É x", "é x"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *zip(rng.sample(range(100, 999), len(texts)), texts, strict=True),
    ]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(2, block_size=16)
    )
    assert collect_multiset(groups_df) == collect_multiset(
        brute_force_duplicate_groups(rows, 2)
    )


def test_pages_that_share_only_a_template_are_not_compared(spark, monkeypatch):
    def in_blocks_spy(members_df, config):
        bucket_sizes.extend(collect_rows(members_df.groupBy("bucket").count()))
        return original_in_blocks(members_df, config)

    bucket_sizes = []
    original_in_blocks = mixed_buckets._in_blocks
    monkeypatch.setattr(mixed_buckets, "_in_blocks", in_blocks_spy)
    rows = [(n, f"{prose(43, 100)} {prose(n, 15 + n % 20)}") for n in range(100, 1100)]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, rows), SimilarityConfig(block_size=16)
    )
    assert collect_multiset(groups_df) == collect_multiset(
        brute_force_duplicate_groups(rows, 5)
    )
    assert max(size for _, size in bucket_sizes) <= 17


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, replace_words(prose(7, 30_000), range(0, 30_000, 100)), "f"),
    ]
    deduplicated_df = remove_near_duplicates(create_documents_df(spark, rows))
    assert collect_multiset(deduplicated_df) == collect_multiset(
        [(*row, *CONFLICTING_COLUMNS) for row in set(rows) if row[0] not in (1, 20)]
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(near_duplicate_groups(create_documents_df(spark, []))) == []
