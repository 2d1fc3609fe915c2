"""Document fingerprinting and shared passage detection using closed syncmers.

A closed syncmer is a k-mer whose smallest s-mer is at its start or end (Edgar, "Syncmers are more
sensitive than minimizers for selecting conserved k-mers in biological sequences", 2021).
Selection depends only on the k-mer, so a passage has the same anchors regardless of its context.
"""

import base64
import struct
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chattally.llm.arrays import mix64
from chattally.llm.documents import text_or_empty
from chattally.llm.tasks import make_text_udf
from chattally.workers import prepare_workers

# Fingerprint header: k, the text length and the hash of the full text.
_HEADER = struct.Struct("<BIQ")
# Anchor record: the k-mer hash and the offset from the previous anchor.
_ANCHOR = np.dtype([("hash", "<u4"), ("gap", "u1")])
# Sentinel gap marking the start of a finer level. The record's hash field holds that level's k.
_NEXT_LEVEL = 255
_HASH_BASE = 0x9E3779B97F4A7C15
_PASSAGES_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("left", "right", "length")])
)


@dataclass(frozen=True)
class Syncmers:
    """Selects anchors of ``k`` code points based on their substrings of length ``s``.

    Anchor density is about ``2 / (k - s + 1)``, and consecutive anchors are at most ``k - s``
    apart, so texts with a common substring of ``2 * k - s - 1`` code points always share an anchor.

    Short texts get additional finer levels, each halving the anchor size, until any contiguous two
    thirds of the text contain an anchor. Two texts are compared at their finest common level.
    """

    k: int = 32
    s: int = 8

    def __post_init__(self):
        if not 0 < self.s < self.k < 256:
            raise ValueError("syncmers need 0 < s < k < 256")

    def positions(self, code_points: np.ndarray) -> np.ndarray:
        """Return the anchor start positions. A tied minimum at either end counts as an anchor."""
        if len(code_points) < self.k:
            return np.empty(0, np.int64)
        smer_hashes = window_min = mix64(substring_hashes(code_points, self.s))
        covered, width = 1, self.k - self.s + 1
        while covered < width:
            step = min(covered, width - covered)
            window_min = np.minimum(window_min[:-step], window_min[step:])
            covered = covered + step
        return np.flatnonzero(
            np.minimum(smer_hashes[: len(window_min)], smer_hashes[width - 1 :])
            == window_min
        )

    def fingerprint(self, text: str) -> str:
        """Encode the text's anchors and their positions as a Base64 string."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
        level, levels = self, [self._anchors(code_points)]
        while (
            level.k > 2
            and 2 * level.k - level.s - 1 > len(code_points) - len(code_points) // 3
        ):
            level = Syncmers((level.k + 1) // 2, max(level.s // 2, 1))
            levels += [
                np.array([(level.k, _NEXT_LEVEL)], _ANCHOR),
                level._anchors(code_points),
            ]
        header = _HEADER.pack(self.k, len(code_points), xxh3_64_intdigest(text))
        return base64.b64encode(
            header + b"".join(part.tobytes() for part in levels)
        ).decode()

    def _anchors(self, code_points: np.ndarray) -> np.ndarray:
        positions = self.positions(code_points)
        anchors = np.empty(len(positions), _ANCHOR)
        if len(positions):
            anchors["hash"] = mix64(substring_hashes(code_points, self.k)[positions])
            anchors["gap"][0], anchors["gap"][1:] = (
                positions[0],
                positions[1:] - positions[:-1],
            )
        return anchors


class Anchors(NamedTuple):
    """A decoded fingerprint."""

    k: int
    n_chars: int
    text_hash: int
    hashes: np.ndarray
    positions: np.ndarray
    finer: "Anchors | None"

    @classmethod
    def of(cls, fingerprint: str) -> "Anchors":
        """Decode a fingerprint."""
        raw = base64.b64decode(fingerprint)
        anchors = np.frombuffer(raw, _ANCHOR, offset=_HEADER.size)
        return cls._levels(anchors, *_HEADER.unpack_from(raw))

    @classmethod
    def _levels(
        cls, anchors: np.ndarray, k: int, n_chars: int, text_hash: int
    ) -> "Anchors":
        end = anchors["gap"].tobytes().find(_NEXT_LEVEL)
        finer = None
        if end >= 0:
            finer = cls._levels(
                anchors[end + 1 :], int(anchors["hash"][end]), n_chars, text_hash
            )
            anchors = anchors[:end]
        positions = anchors["gap"].cumsum(dtype=np.int64)
        return cls(k, n_chars, text_hash, anchors["hash"], positions, finer)


def with_fingerprint(
    docs: DataFrame,
    text_col: str = "text",
    name: str = "fingerprint",
    syncmers: Syncmers = Syncmers(),
) -> DataFrame:
    """Add or replace column ``name`` with the fingerprint of the full text in ``text_col``.

    Identical texts have identical fingerprints, and null is treated as empty text. A text of one
    code point matches only itself. Does not trigger a shuffle.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(syncmers.fingerprint, texts.to_pylist()), pa.string())

    fingerprint_udf = make_text_udf(docs.sparkSession, fingerprint_batch, "string")
    return docs.withColumn(name, fingerprint_udf(text_or_empty(text_col)))


def with_similarity(
    pairs: DataFrame, left: str, right: str, name: str = "likeness"
) -> DataFrame:
    """Add or replace column ``name`` with the fraction of both texts covered by shared passages.

    The result is 1 for identical texts, including empty ones, and null if a fingerprint is null.
    """
    return pairs.withColumn(
        name,
        _make_pairwise_udf(pairs, _fingerprint_similarity, pa.float64(), "double")(
            left, right
        ),
    )


def with_shared_passages(
    pairs: DataFrame, left: str, right: str, name: str = "passages"
) -> DataFrame:
    """Add or replace column ``name`` with the passages shared by two fingerprinted texts.

    A passage is a run of overlapping anchors with the same spacing in both texts, reported as its
    ``left`` and ``right`` start offsets and its ``length``. The n-th occurrence of a repeated
    anchor matches only its n-th occurrence in the other text.
    """
    return_type = "array<struct<left: bigint, right: bigint, length: bigint>>"
    return pairs.withColumn(
        name,
        _make_pairwise_udf(pairs, _find_shared_passages, _PASSAGES_TYPE, return_type)(
            left, right
        ),
    )


def substring_hashes(code_points: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every substring of size ``length`` in O(log length) passes."""
    if length == 1:
        return code_points
    if length % 2:
        return (
            substring_hashes(code_points, length - 1)[:-1] * _HASH_BASE
            + code_points[length - 1 :]
        )
    half_hashes = substring_hashes(code_points, length // 2)
    half = length // 2
    return half_hashes[:-half] * pow(_HASH_BASE, half, 1 << 64) + half_hashes[half:]


def _make_pairwise_udf(
    pairs: DataFrame, compare: Callable, arrow_type: pa.DataType, return_type: str
) -> Callable[[str, str], Column]:
    prepare_workers(pairs.sparkSession)

    @F.arrow_udf(return_type)
    def compare_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        rows = zip(left_batch.to_pylist(), right_batch.to_pylist(), strict=True)
        results = [compare(*_finest_level(*row)) if all(row) else None for row in rows]
        return pa.array(results, arrow_type)

    return compare_batch


def _finest_level(*fingerprints: str) -> tuple[Anchors, Anchors]:
    left, right = map(Anchors.of, fingerprints)
    while left.finer and right.finer:
        left, right = left.finer, right.finer
    return left, right


def _occurrence_keys(anchors: Anchors) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (hash, occurrence index) keys and the corresponding anchor positions."""
    packed = np.sort(anchors.hashes.astype(np.int64) << 31 | anchors.positions)
    positions = packed & (2**31 - 1)
    hashes = packed - positions
    return hashes + np.arange(len(hashes)) - hashes.searchsorted(hashes), positions


def _match_anchors(left: Anchors, right: Anchors) -> tuple[np.ndarray, np.ndarray]:
    (left_keys, left_positions), (right_keys, right_positions) = _occurrence_keys(
        left
    ), _occurrence_keys(right)
    right_indices = right_keys.searchsorted(left_keys)
    is_shared = right_keys.searchsorted(left_keys, "right") > right_indices
    return left_positions[is_shared], right_positions[right_indices[is_shared]]


def _fingerprint_similarity(left: Anchors, right: Anchors) -> float:
    if left.text_hash == right.text_hash:
        return 1.0
    matched_starts = _match_anchors(left, right)
    if not len(matched_starts[0]):
        return 0.0
    covered_chars = sum(
        np.minimum(np.diff(np.sort(starts)), left.k).sum() + left.k
        for starts in matched_starts
    )
    return covered_chars / (left.n_chars + right.n_chars)


def _find_shared_passages(left: Anchors, right: Anchors) -> list[tuple[int, int, int]]:
    if left.text_hash == right.text_hash:
        return [(0, 0, left.n_chars)] if left.n_chars else []
    left_starts, right_starts = _match_anchors(left, right)
    order = np.lexsort((left_starts, right_starts - left_starts))
    left_starts, shifts = left_starts[order], (right_starts - left_starts)[order]
    is_run_start = np.ones(len(left_starts), bool)
    is_run_start[1:] = (np.diff(shifts) != 0) | (np.diff(left_starts) > left.k)
    first_starts = left_starts[is_run_start]
    last_starts = left_starts[np.roll(is_run_start, -1)]
    passages = np.column_stack(
        [
            first_starts,
            first_starts + shifts[is_run_start],
            last_starts - first_starts + left.k,
        ]
    )
    return sorted(map(tuple, passages.tolist()))
