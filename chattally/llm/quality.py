"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Updates follow FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches",
2013). Training runs on shards in parallel, and their states are averaged after each epoch
(McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", 2010).
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.llm.arrays import mix64, segment_ids, segment_positions, sigmoid
from chattally.llm.documents import select_id_and_text, text_or_empty
from chattally.llm.tasks import (
    eager_shuffle_cleanup,
    temporary_compressed_tables,
    split_batches,
    make_text_udf,
)
from chattally.llm.words import hash_words, hash_trailing_ngrams
from chattally.workers import Batches, map_batches

THRESHOLD = 0.7

_BIAS = 0
# Replaces any word equal to the previous one, so that learned repetition generalises across words.
_REPEAT_MARKER = 1


@dataclass(frozen=True)
class FeatureHasher:
    """Hash n-grams of up to ``max_n`` words or punctuation runs into ``2 ** bits`` features."""

    max_n: int = 2
    bits: int = 18

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors in CSR format: feature indices, values and row offsets.

        Each value is the square root of the n-gram's relative frequency, so any text with words has
        unit L2 norm. Every text also gets a constant bias feature.
        """
        words, offsets = hash_words(texts, split_marks=True)
        positions = segment_positions(offsets)
        rows = segment_ids(offsets) << self.bits
        words = np.where(
            (words == np.roll(words, 1)) & (positions > 0),
            np.uint64(_REPEAT_MARKER),
            words,
        )
        keys = [np.arange(len(texts)) << self.bits | _BIAS]
        for n in range(1, self.max_n + 1):
            hashes = mix64(hash_trailing_ngrams(words, positions, n)) >> (
                64 - self.bits
            )
            keys.append(
                (rows | np.maximum(hashes.view(np.int64), _BIAS + 1))[
                    positions >= n - 1
                ]
            )
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        rows = keys >> self.bits
        indices = keys & ((1 << self.bits) - 1)
        totals = np.bincount(rows, counts, len(texts)) - 1
        values = np.sqrt(counts / np.maximum(totals, 1)[rows])
        row_starts = np.flatnonzero(indices == _BIAS)
        values[row_starts] = 1
        return indices, values, np.append(row_starts, len(indices))


@dataclass(frozen=True)
class Ftrl:
    """FTRL with L1 and L2 penalties and per-feature learning rates ``alpha / (beta + sqrt(n))``."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: int
    ):
        """Update the ``z`` and ``n`` rows of ``state`` in place for one training example."""
        z, n = state[0][indices], state[1][indices]
        weights = self.weights(z, n)
        gradient = (sigmoid(weights @ values) - label) * values
        state[1][indices] = new_n = n + gradient**2
        state[0][indices] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """A classifier with one weight per hashed feature. ``examples`` is the training set size."""

    features: FeatureHasher
    weights: np.ndarray
    examples: int

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        indices, values, offsets = self.features.of(texts)
        return pa.array(
            sigmoid(np.add.reduceat(self.weights[indices] * values, offsets[:-1]))
        )


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the deterministic 25% evaluation split."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    hasher: FeatureHasher = FeatureHasher(),
    optimizer: Ftrl = Ftrl(),
    epochs: int = 3,
    max_examples: int = 50_000,
    examples_per_shard: int = 4096,
) -> QualityModel:
    """Train a classifier on text alone. ``labels`` must have ``doc_id`` and a 0/1 ``label_col``.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their ids. The model
    has a fixed size and does not depend on how the input is partitioned.

    Null ids, null labels and labels without a matching document are ignored. An id with multiple
    labels uses the maximum, and an id with multiple texts yields one example per text. With no
    training examples, every score is 0.5.
    """
    state = np.zeros((2, 1 << hasher.bits))
    with temporary_compressed_tables(docs.sparkSession, "quality") as materialize:
        sampled_labels = materialize(
            _sample_labels(docs, labels, label_col, max_examples)
        )
        examples = materialize(
            select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
        )
        n_examples = examples.count()
        for epoch in range(epochs if n_examples else 0):
            n_shards = math.ceil(n_examples / examples_per_shard)
            state += (
                _run_epoch(examples, state, n_shards, epoch, hasher, optimizer)
                / n_shards
            )
    return QualityModel(hasher, optimizer.weights(*state), n_examples)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` per row. Texts without words are scored on the bias alone."""
    return select_id_and_text(docs).select(
        "doc_id", _score(docs.sparkSession, model).alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, or all rows if the model had no training data."""
    return (
        docs.filter(_score(docs.sparkSession, model) >= threshold)
        if model.examples
        else docs
    )


def _score(spark: SparkSession, model: QualityModel) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    return make_text_udf(spark, lambda texts: model_bc.value.score(texts), "double")(
        text_or_empty()
    )


def _sample_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    non_null = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    matched = non_null.join(docs.select("doc_id"), "doc_id", "left_semi")
    deduplicated = matched.groupBy("doc_id").agg(F.max("label").alias("label"))
    return deduplicated.orderBy(F.xxhash64("doc_id")).limit(limit)


def _run_epoch(
    examples: DataFrame,
    state: np.ndarray,
    n_shards: int,
    seed: int,
    hasher: FeatureHasher,
    optimizer: Ftrl,
) -> np.ndarray:
    """Train each shard for one epoch and return the sum of their deltas to ``state``."""
    state_bc = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Batches) -> Batches:
        local_state = state_bc.value.copy()
        for batch in split_batches(batches):
            indices, values, offsets = hasher.of(batch["text"])
            labels = batch["label"].to_pylist()
            for (start, end), label in zip(pairwise(offsets), labels, strict=True):
                optimizer.learn(
                    local_state, indices[start:end], values[start:end], label
                )
        local_state -= state_bc.value
        changed = np.flatnonzero(local_state.any(axis=0))
        yield pa.record_batch(
            {
                "feature": changed,
                "z": local_state[0][changed],
                "n": local_state[1][changed],
            }
        )

    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sharded = examples.repartitionById(
        n_shards, F.pmod(shuffle_key, F.lit(n_shards)).cast("int")
    )
    shard_deltas = map_batches(
        sharded.sortWithinPartitions(shuffle_key),
        train_shard,
        "feature bigint, z double, n double",
    )
    sums = shard_deltas.groupBy("feature").agg(
        F.sum("z").alias("z"), F.sum("n").alias("n")
    )
    with eager_shuffle_cleanup(examples.sparkSession):
        sums = sums.select("feature", "z", "n").toArrow()
    state_bc.destroy()
    delta = np.zeros_like(state)
    delta[:, sums["feature"].to_numpy()] = sums["z"].to_numpy(), sums["n"].to_numpy()
    return delta
