"""A keyed permutation of an integer range, computed without a lookup table."""

import hashlib

import numpy as np

from chattally.llm.arrays import mix64


class Permutation:
    """A pseudo-random permutation of ``range(size)``, determined by ``key``.

    An eight-round Feistel network permutes the smallest domain of even bit width that covers
    ``size``. Out-of-range values are cycle-walked until they are in range (Black and Rogaway,
    "Ciphers with arbitrary finite domains", 2002), which takes at most four passes on average.
    """

    def __init__(self, size: int, key: str):
        self._size = size
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        self._round_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def slots(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._round_keys)

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index at each permuted position; the inverse of :meth:`slots`."""
        return self._walk(positions, self._round_keys[::-1])

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = values.astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"numbers must lie in range({self._size})")
        bits = self._half_bits
        pending = np.arange(len(values))
        mask = (1 << bits) - 1
        while len(pending):
            left = values[pending] >> bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            values[pending] = (right << bits) | left
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)
