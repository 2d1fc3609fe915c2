"""Binary classifier for candidate PII spans."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.llm.arrays import sigmoid
from chattally.llm.documents import text_or_empty
from chattally.llm.pii.boosting import BoostedTrees, calibrate
from chattally.llm.pii.features import describe
from chattally.llm.pii.spans import KINDS, Span, candidate_spans
from chattally.workers import Batches, map_batches

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

_EXAMPLES_SCHEMA = pa.schema(
    {"turn": pa.int64(), "features": pa.list_(pa.float64()), "label": pa.bool_()}
)
_HELD_OUT_EVERY = 4


@dataclass(frozen=True)
class SpanModel:
    """Gradient-boosted trees with a calibration slope and intercept for each PII kind."""

    trees: BoostedTrees
    calibration: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each candidate's feature vector."""
        slopes, intercepts = self.calibration[_kind_indices(features)].T
        return sigmoid(slopes * self.trees.logits(features) + intercepts)


def train_span_model(annotated: DataFrame, max_candidates: int = 30_000) -> SpanModel:
    """Train on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches a ground-truth span. At most ``max_candidates``
    are collected to the driver, sampled by text hash. Three quarters of the texts are used to fit
    the trees. The rest are held out for per-kind calibration, so that a single probability
    threshold works for all kinds. Null texts and spans are treated as empty. Raises ``ValueError``
    if there are no training candidates.
    """
    text_hash = F.xxhash64("text").alias("turn")
    texts = annotated.select(text_or_empty().alias("text"), "spans", text_hash)
    examples = map_batches(
        texts, _extract_examples, "turn bigint, features array<double>, label boolean"
    )
    sample = (
        examples.orderBy(*examples.columns)
        .limit(max_candidates)
        .toArrow()
        .combine_chunks()
    )
    is_train = sample["turn"].to_numpy() % _HELD_OUT_EVERY > 0
    if not is_train.any():
        raise ValueError("the annotated texts hold no candidate spans")
    features = np.stack(sample["features"].to_numpy())
    labels = sample["label"].to_numpy().astype(float)
    trees = BoostedTrees.fit(features[is_train], labels[is_train])
    logits, kinds, labels = (
        trees.logits(features[~is_train]),
        _kind_indices(features[~is_train]),
        labels[~is_train],
    )
    calibration = [
        calibrate(logits[kinds == kind], labels[kinds == kind])
        for kind in range(len(KINDS))
    ]
    return SpanModel(trees, np.array(calibration))


def _kind_indices(features: np.ndarray) -> np.ndarray:
    return features[:, : len(KINDS)].argmax(axis=1)


def _extract_examples(batches: Batches) -> Batches:
    for batch in batches:
        examples = []
        for row in batch.to_pylist():
            true_spans = {Span(**span) for span in row["spans"] or () if span}
            line_start = 0
            for line in row["text"].split("\n"):
                for span in candidate_spans(line):
                    label = span.moved(line_start) in true_spans
                    examples.append(
                        {**row, "features": describe(line, span), "label": label}
                    )
                line_start += len(line) + 1
        yield pa.RecordBatch.from_pylist(examples, _EXAMPLES_SCHEMA)
