"""Vectorized application of BPE merges to batches of short strings."""

import numpy as np
import pandas as pd
import pyarrow as pa

from chattally.llm.arrays import sizes_to_offsets, from_binary, to_binary

# Byte-level vocabularies map unprintable Latin-1 bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {byte: 256 + rank for rank, byte in enumerate(_UNPRINTABLE)}
# Sentinel that pads both ends of each string and is never merged.
_BOUNDARY = -1


class Merges:
    """Ranked merge rules of a byte-level BPE ``model`` from a tokenizer JSON file."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._byte_ids = np.array(
            [vocab[chr(_BYTE_TO_UNICODE.get(b, b))] for b in range(256)], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._results = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )

    def apply(self, strings: pa.Array) -> pa.Array:
        """Encode non-empty strings as a binary column of 32-bit token ids.

        Strings with the same number of symbols form the columns of one matrix. Each iteration
        merges the leftmost lowest-rank pair in each string, then carries the result over to the
        matrix of strings that are one symbol shorter.
        """
        data, offsets = from_binary(strings, np.uint8)
        lengths = np.diff(offsets)
        token_ids = np.full(len(data), _BOUNDARY, np.int32)
        token_counts = np.zeros_like(lengths)
        carryover = None
        for length in range(lengths.max(initial=0), 0, -1):
            positions = np.arange(length)[:, None]
            string_indices = np.flatnonzero(lengths == length)
            symbols = np.full((length + 2, len(string_indices)), _BOUNDARY, np.int32)
            symbols[1:-1] = self._byte_ids.take(
                data.take(offsets[string_indices] + positions)
            )
            unmerged = string_indices, symbols, self._ranks(symbols[:-1], symbols[1:])
            string_indices, symbols, ranks = (
                map(np.hstack, zip(unmerged, carryover)) if carryover else unmerged
            )

            is_done = ranks.min(axis=0) >= len(self._results)
            done = np.flatnonzero(is_done)
            pending = np.flatnonzero(~is_done)
            token_ids[offsets[string_indices[done]] + positions] = symbols[1:-1].take(
                done, axis=1
            )
            token_counts[string_indices[done]] = length
            carryover = string_indices[pending], *self._merge_best(
                symbols.take(pending, 1), ranks.take(pending, 1)
            )
        return to_binary(
            token_ids[token_ids != _BOUNDARY], sizes_to_offsets(token_counts)
        )

    def _merge_best(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        min_ranks = ranks.min(axis=0)
        width = ranks.shape[1]
        is_before_merge = ranks != min_ranks
        for row in range(1, len(ranks)):
            is_before_merge[row] &= is_before_merge[row - 1]
        # Shift rows up by one from the merged pair on. Arithmetic is faster here than np.where.
        symbols = symbols[1:] + (symbols[:-1] - symbols[1:]) * is_before_merge
        ranks = ranks[1:] + (ranks[:-1] - ranks[1:]) * is_before_merge[:-1]
        merge_indices = is_before_merge.sum(axis=0, dtype=np.int32) * width + np.arange(
            width
        )
        merged_ids = self._results.take(min_ranks)
        symbols.put(merge_indices, merged_ids)
        ranks.put(
            merge_indices - width,
            self._ranks(symbols.take(merge_indices - width), merged_ids),
        )
        ranks.put(
            merge_indices, self._ranks(merged_ids, symbols.take(merge_indices + width))
        )
        return symbols, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Pairs missing from the merge list rank last."""
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)
