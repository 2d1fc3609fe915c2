"""Test splitting documents into pieces and packing them into sequences."""

import math
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame

from chattally.llm.bpe import TOKEN_DTYPE
from chattally.llm.packing import assemble_sequences, split_into_pieces, pack
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, reference_token_ids
from tests.support import collect_multiset, create_df, collect_rows


def sequence_lengths(packed_df: DataFrame) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    length_by_sequence = defaultdict(int)
    offsets_df = packed_df["sequence_id", "offset", "length"].fillna(0)
    for sequence_id, offset, length in sorted(collect_rows(offsets_df)):
        assert offset == length_by_sequence[sequence_id]
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


def items(spark, lengths: list) -> DataFrame:
    rows = [(length, "stale", "kept", "kept") for length in lengths]
    return create_df(
        spark, "length bigint, offset string, item string, row string", rows
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_packing_preserves_all_token_ids(spark, tokenizer, rows):
    capacity, expected = 64, []
    rows = rows and [
        *rows,
        (20, " a" * 63, None),
        (21, " a" * 64, None),
        (22, " a" * 127, None),
    ]
    for doc_id, text, _ in rows:
        token_ids = np.array([*reference_token_ids(text), 0], TOKEN_DTYPE)
        boundaries = sorted({0, *range(len(token_ids), 0, -capacity)})
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )

    packed_df = pack(
        split_into_pieces(create_documents_df(spark, rows), tokenizer, capacity),
        capacity,
    )
    pieces = collect_rows(packed_df)
    assert collect_multiset([piece[:5] for piece in pieces]) == collect_multiset(
        expected
    )
    assert all(length <= capacity for length in sequence_lengths(packed_df))
    sequences = {
        sequence_id: (token_ids, doc_ids)
        for sequence_id, doc_ids, token_ids in collect_rows(
            assemble_sequences(packed_df)
        )
    }
    for doc_id, _, _, _, token_ids, sequence_id, offset in pieces:
        assert sequences[sequence_id][0][4 * offset :].startswith(token_ids)
        assert doc_id in sequences[sequence_id][1]


def test_merges_partial_bins_across_tasks(spark):
    rng = Random(1)
    lengths = [None, 0, *(rng.randrange(1, 12) for _ in range(3000))]
    packed_df = pack(items(spark, lengths), capacity=1000, items_per_task=10)
    packed_lengths = sequence_lengths(packed_df)
    assert sum(packed_lengths) == sum(filter(None, lengths))
    assert max(packed_lengths) <= 1000
    assert len(packed_lengths) <= 1.35 * math.ceil(sum(packed_lengths) / 1000)
    assert collect_multiset(packed_df["item", "row"]) == collect_multiset(
        [("kept", "kept")] * len(lengths)
    )


def test_complementary_lengths_fill_sequences_to_capacity(spark):
    packed_df = pack(items(spark, [*range(1, 100), 50] * 3), capacity=100)
    assert sequence_lengths(packed_df) == [100] * 150


def test_packing_terminates_when_no_bins_can_merge(spark):
    packed_df = pack(items(spark, [51] * 60), capacity=100, items_per_task=10)
    assert sequence_lengths(packed_df) == [51] * 60


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(PythonException, match="between 0 and 100"):
        pack(items(spark, [101]), capacity=100)
