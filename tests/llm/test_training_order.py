"""Test the keyed permutation, sequence ID assignment and binary shard round trips."""

from pathlib import Path

import numpy as np
import pytest

from chattally.llm.bpe import TOKEN_DTYPE
from chattally.llm.feistel import Permutation
from chattally.llm.sequences import build_sequences, renumber_sequences
from chattally.llm.training_order import (
    iterate_training_order,
    read_training_order,
    write_training_order,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    reference_token_ids,
    prose,
)
from tests.support import collect_multiset, create_df, collect_dict, collect_rows

SEQUENCE_SCHEMA = "sequence_id bigint, doc_ids array<bigint>, ids binary"
EOS_TOKEN_ID = 60_000


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    permutation = Permutation(size, "key")
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation.slots(indices)), indices)
    assert np.array_equal(permutation.numbers(permutation.slots(indices)), indices)


def test_slots_are_uncorrelated_across_keys_and_adjacent_indices():
    indices = np.arange(20_000)
    slots_a, slots_b = (Permutation(len(indices), key).slots(indices) for key in "ab")
    correlations = np.corrcoef(
        [indices, slots_a, np.roll(slots_a, 1), slots_b]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.03


def test_permutes_large_range_without_lookup_table():
    permutation = Permutation(10**15, "key")
    indices = np.array([0, 10**15 - 1])
    assert np.array_equal(permutation.numbers(permutation.slots(indices)), indices)


def test_sequences_concatenate_all_rows_regardless_of_partitioning(spark, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, prose(doc_id, 90_000), None) for doc_id in range(20, 26)),
    ]
    docs_df = create_documents_df(spark, rows)
    options = {"length": 500, "end_id": EOS_TOKEN_ID, "rows_per_stream": 10}
    sequences = sorted(collect_rows(build_sequences(docs_df, tokenizer, **options)))
    assert sequences == sorted(
        collect_rows(build_sequences(docs_df.repartition(5), tokenizer, **options))
    )
    assert [sequence_id for sequence_id, *_ in sequences] == list(range(len(sequences)))
    assert (
        sum(len(token_ids) != 500 * TOKEN_DTYPE.itemsize for *_, token_ids in sequences)
        <= 2
    )

    reconstructed_docs, token_buffer = [], []
    for _, doc_ids, token_ids in sequences:
        token_ids = np.frombuffer(token_ids, TOKEN_DTYPE)
        segments = np.split(
            token_ids, np.flatnonzero(token_ids[:-1] == EOS_TOKEN_ID) + 1
        )
        for doc_id, segment in zip(doc_ids, segments, strict=True):
            token_buffer += segment.tolist()
            if token_buffer[-1] == EOS_TOKEN_ID:
                reconstructed_docs.append((doc_id, *token_buffer[:-1]))
                token_buffer = []
    assert collect_multiset(reconstructed_docs) == collect_multiset(
        [(doc_id, *reference_token_ids(text)) for doc_id, text, _ in rows]
    )


@pytest.mark.parametrize("vocabulary_size", [1 << 16, 1 << 20])
def test_shards_round_trip_sequences_in_permuted_order(spark, folder, vocabulary_size):
    rng = np.random.default_rng(1)
    sequences = [
        rng.integers(vocabulary_size, size=n * 37 % 301).astype(TOKEN_DTYPE)
        for n in range(53)
    ]
    sequences_df = create_df(
        spark,
        SEQUENCE_SCHEMA,
        [(n, [], token_ids.tobytes() or None) for n, token_ids in enumerate(sequences)],
    )
    output_dir = f"{folder}/order"
    options = {"sequence_length": 300, "sequences_per_shard": 8}
    layout = write_training_order(
        sequences_df, output_dir, "k", vocabulary_size, **options
    )

    shard_sizes = sorted(
        file.stat().st_size for file in Path(output_dir).rglob("part-*")
    )
    assert shard_sizes == [
        count * layout.record.itemsize for count in (5, 8, 8, 8, 8, 8, 8)
    ]
    order = layout.order.numbers(np.arange(53)).tolist()
    for start in (0, 21, 53):
        actual = [
            token_ids.tolist()
            for token_ids in iterate_training_order(output_dir, start)
        ]
        assert actual == [
            sequences[sequence_id].tolist() for sequence_id in order[start:]
        ]
        stored_df = read_training_order(spark, output_dir, start)[
            "slot", "sequence_id", "ids"
        ]
        assert collect_dict(stored_df) == {
            (slot, order[slot]): sequences[order[slot]].tobytes()
            for slot in range(start, 53)
        }


def test_empty_input_produces_empty_training_order(spark, folder, tokenizer):
    write_training_order(
        build_sequences(create_documents_df(spark, []), tokenizer),
        f"{folder}/order",
        "k",
        9,
    )
    assert collect_rows(read_training_order(spark, f"{folder}/order")) == []
    assert list(iterate_training_order(f"{folder}/order")) == []


def test_invalid_sequence_ids_are_rejected_and_can_be_renumbered(spark, folder):
    sequences_df = create_df(
        spark,
        SEQUENCE_SCHEMA,
        [(sequence_id, [1], b"") for sequence_id in (0, 0, None, 3)],
    )
    with pytest.raises(ValueError, match="without gaps or repeats"):
        write_training_order(sequences_df, f"{folder}/order", "k", 9)
    assert sorted(collect_rows(renumber_sequences(sequences_df, 2))) == [
        (sequence_id, [1], b"") for sequence_id in range(4)
    ]


def test_rejects_existing_output_directory(spark, folder):
    with pytest.raises(FileExistsError):
        write_training_order(create_df(spark, SEQUENCE_SCHEMA, []), folder, "k", 9)
