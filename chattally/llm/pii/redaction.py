"""Detect and redact PII in documents using the rules and the span model, without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.llm.arrays import sizes_to_offsets, segment_ids
from chattally.llm.documents import select_id_and_text, text_or_empty
from chattally.llm.pii.features import describe
from chattally.llm.pii.model import SPANS_ARROW_TYPE, SPANS_TYPE, SpanModel
from chattally.llm.pii.spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    candidate_spans,
    rule_spans,
)
from chattally.llm.tasks import make_text_udf

MIN_PROBABILITY = 0.5

_CANDIDATES_PER_STEP = 20_000


def find_pii(
    docs: DataFrame, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Detect PII in each row and return ``doc_id``, ``rule_spans`` and the combined ``spans``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by
    kind, then start. Rule matches (emails, IPv4 addresses, cards and international phone numbers)
    are always included. Candidates scoring at least ``min_probability`` are added in descending
    order of probability, longest first on ties. A candidate is skipped if it overlaps an accepted
    candidate or is fully covered by rule spans.

    Null or empty texts have no spans. Long texts are not truncated, and rows are not deduplicated.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def detect_batch(texts: pa.Array) -> pa.Array:
        span_arrays = (
            pa.array(spans, SPANS_ARROW_TYPE)
            for spans in _find_spans(texts, model_bc.value, min_probability)
        )
        return pa.StructArray.from_arrays(span_arrays, ["rule_spans", "spans"])

    return_type = f"rule_spans {SPANS_TYPE}, spans {SPANS_TYPE}"
    detect_udf = make_text_udf(docs.sparkSession, detect_batch, return_type)
    detections = select_id_and_text(docs).select(
        "doc_id", detect_udf(F.col("text")).alias("found")
    )
    return detections.select("doc_id", "found.*")


def redact(
    docs: DataFrame, model: SpanModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Replace each span detected by :func:`find_pii` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, using the kind of the earliest span. Null
    texts stay null.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def redact_batch(texts: pa.Array) -> pa.Array:
        _, spans = _find_spans(texts, model_bc.value, min_probability)
        return pa.array(map(_mask_spans, texts.to_pylist(), spans), pa.string())

    redacted = make_text_udf(docs.sparkSession, redact_batch, "string")(text_or_empty())
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def _find_spans(
    texts: pa.Array, model: SpanModel, min_probability: float
) -> tuple[list, list]:
    rule_matches, model_matches = ([[] for _ in range(len(texts))] for _ in range(2))
    candidates = []
    for row, start, line in _candidate_lines(texts):
        rule_matches[row] += (span.moved(start) for span in rule_spans(line))
        candidates += ((row, start, line, span) for span in candidate_spans(line))
    for batch_start in range(0, len(candidates), _CANDIDATES_PER_STEP):
        batch = candidates[batch_start : batch_start + _CANDIDATES_PER_STEP]
        probs = model.probabilities(
            np.array([describe(line, span) for *_, line, span in batch])
        )
        for (row, start, _, span), prob in zip(batch, probs, strict=True):
            if prob >= min_probability:
                model_matches[row].append((prob, span.moved(start)))
    return list(map(_sort_spans, rule_matches)), list(
        map(_sort_spans, map(_select_spans, rule_matches, model_matches))
    )


def _candidate_lines(texts: pa.Array) -> Iterator[tuple[int, int, str]]:
    """Return (row, start offset, text) for lines passing the prefilter. Spans never cross lines."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    starts = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    match_idx = np.flatnonzero(pc.match_substring_regex(lines, PREFILTER_PATTERN))
    rows = segment_ids(offsets)[match_idx]
    starts = starts[match_idx] - starts[offsets[rows]]
    return zip(
        rows.tolist(), starts.tolist(), lines.take(match_idx).to_pylist(), strict=True
    )


def _select_spans(by_rule: list[Span], likely: list[tuple[float, Span]]) -> list[Span]:
    rule_mask, model_mask = np.zeros(
        (2, max((span.end for _, span in likely), default=0)), bool
    )
    for span in by_rule:
        rule_mask[span.start : span.end] = True
    spans = list(by_rule)
    for _, span in sorted(
        likely, key=lambda pair: (-pair[0], pair[1].start - pair[1].end)
    ):
        if (
            not rule_mask[span.start : span.end].all()
            and not model_mask[span.start : span.end].any()
        ):
            model_mask[span.start : span.end] = True
            spans.append(span)
    return spans


def _sort_spans(spans: list[Span]) -> list[Span]:
    return sorted(
        spans, key=lambda span: (KINDS.index(span.kind), span.start, span.end)
    )


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
