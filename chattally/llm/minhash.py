"""Shingle sets and MinHash signatures using one-permutation hashing with optimal densification.

See Li, Owen and Zhang, "One permutation hashing" (2012), and Shrivastava, "Optimal densification
for fast and accurate minwise hashing" (2017).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from chattally.llm.arrays import mix64, segment_positions
from chattally.llm.tasks import make_text_udf
from chattally.llm.words import hash_words, hash_trailing_ngrams
from chattally.operators.keys import matching
from chattally.workspace import Materializer

BINS_PER_BAND = 8

# Reject a candidate edge if signature agreement is this many standard errors below the threshold.
_STANDARD_ERRORS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and LSH parameters for near-duplicate detection.

    Two documents match if their sets of distinct ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. The probability that such a pair shares no bucket is at
    most ``(1 - threshold**8) ** bands``, or 8 in a million by default; lower thresholds need more
    bands. Each task receives at most about ``2 * block_size`` documents from one bucket.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 64
    block_size: int = 1024

    @property
    def bins(self) -> int:
        """The length of a signature."""
        return self.bands * BINS_PER_BAND

    @property
    def min_agreement(self) -> float:
        """The minimum number of matching bins for a candidate edge."""
        expected = self.bins * self.threshold
        return expected - _STANDARD_ERRORS * math.sqrt(expected * (1 - self.threshold))

    def is_link(self, intersection_size, size_sum):
        """Check the Jaccard threshold in integer arithmetic. ``size_sum`` is ``|A| + |B|``."""
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return intersection_size * (denominator + numerator) >= size_sum * numerator


def compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Sketch each row's shingle set as ``doc_id``, ``n_shingles``, ``digest`` and ``signature``."""

    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, similarity.shingle_words)
        columns = {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxh3_128_digest(shingles) for shingles in sets],
            "signature": [signature(shingles, similarity.bins) for shingles in sets],
        }
        return pa.record_batch(columns).to_struct_array()

    return_type = "n_shingles bigint, digest binary, signature binary"
    sketch_col = make_text_udf(texts.sparkSession, sketch_batch, return_type)(
        F.col("text")
    )
    return texts.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def shingle_sets_for_ids(
    ids: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Recompute ``shingles`` only for ``ids``, the documents needed to verify candidate edges."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        sets = [
            shingles.view(np.int64)
            for shingles in shingle_sets(batch, similarity.shingle_words)
        ]
        return pa.array(sets, pa.list_(pa.int64()))

    selected_texts = matching(
        texts, materialize(ids.toDF("doc_id").distinct())
    ).distinct()
    shingles_col = make_text_udf(texts.sparkSession, shingle_batch, "array<bigint>")(
        F.col("text")
    )
    return materialize(selected_texts.select("doc_id", shingles_col.alias("shingles")))


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted hashes of each text's distinct ``n``-word shingles.

    A text with fewer than ``n`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes, offsets = hash_words(texts)
    shingles = mix64(hash_trailing_ngrams(word_hashes, segment_positions(offsets), n))
    sets = []
    for start, end in pairwise(offsets.tolist()):
        sorted_shingles = np.sort(shingles[max(min(start + n, end) - 1, start) : end])
        sets.append(sorted_shingles[_first_occurrence_mask(sorted_shingles)])
    return sets


def signature(shingles: np.ndarray, bins: int) -> bytes:
    """Compute a sorted shingle set's signature: one byte per bin, or no bytes for an empty set.

    The hash range is split into ``bins``, each storing the low byte of its minimum hash. An empty
    bin copies the first non-empty bin in its own random probe order, which is fixed across sets.
    Two sets match in a bin with probability equal to their Jaccard similarity, ignoring collisions.
    """
    if not len(shingles):
        return b""
    bin_indices = (shingles >> 32) * bins >> 32
    is_bin_min = _first_occurrence_mask(bin_indices)
    filled_bins = bin_indices[is_bin_min].astype(np.intp)
    values = np.zeros(bins, np.uint8)
    values[filled_bins] = shingles[is_bin_min]
    source_bins, probe_ranks = _probe_orders(bins)
    return values[
        source_bins[probe_ranks[filled_bins].min(axis=0), np.arange(bins)]
    ].tobytes()


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


@cache
def _probe_orders(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``source_bins[rank, bin]`` and its inverse, ``probe_ranks[source_bin, bin]``.

    Each bin probes itself first.
    """
    sort_keys = mix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
        bins, bins
    )
    np.fill_diagonal(sort_keys, 0)
    source_bins = sort_keys.argsort(axis=0)
    return source_bins, source_bins.argsort(axis=0).astype(np.int16)
