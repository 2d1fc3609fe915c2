"""Parallel splitting of CSV files into numbered records, with support for multiline fields.

Regardless of file size, input splits or compression, a record ends at the first LF, CRLF or CR
outside quotes. An unclosed quote corrupts only its own record, which is terminated at the end of
the line containing the quote.

A split cannot determine on its own whether it starts inside quotes, so reading takes two passes.
The first summarises each split locally for both start states, and each file's summaries are
combined to resolve the actual states. The second extracts the records. Only the summaries and the
few records that cross a split boundary are shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.functions.csv_fields import Dialect
from chattally.workers import Batches, map_batches, map_groups
from chattally.workspace import materialize

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SPLIT_KEY = ["file", "start", "length"]
_SPLIT_SCHEMA = "file bigint, start bigint, length bigint"
# ``ends`` and ``stays_inside`` have one element per start state: outside quotes, then inside.
_SPLIT_SUMMARY_SCHEMA = (
    f"{_SPLIT_SCHEMA}, lines bigint, last_quote bigint, "
    "ends array<bigint>, stays_inside array<boolean>"
)
_SPLIT_STATE_SCHEMA = (
    f"{_SPLIT_SCHEMA}, first_record bigint, inside boolean, crossed boolean, cut bigint"
)
_RECORD_SCHEMA = "file_id bigint, start bigint, record_no bigint, raw_text binary"
_RECORDS_PER_BATCH = 4096


def read_records(
    spark: SparkSession, paths: str | Sequence[str], dialect: Dialect
) -> DataFrame:
    """Read UTF-8 CSV records as ``file_id``, ``record_no`` (0 for the header) and ``raw_text``.

    File IDs match those returned by :func:`list_files`.
    """
    # Pin this setting so both passes get the same splits; otherwise they depend on executor count.
    min_partitions = spark.conf.get(
        _MIN_PARTITIONS_CONF, str(spark.sparkContext.defaultParallelism)
    )
    spark.conf.set(_MIN_PARTITIONS_CONF, min_partitions)
    lines = spark.read.text(paths, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_block_length").alias("length"),
        F.col("value").cast("binary").alias("line"),
    )
    summaries = map_batches(
        lines, partial(_summarise_splits, dialect=dialect), _SPLIT_SUMMARY_SCHEMA
    )
    split_states = materialize(
        map_groups(summaries, ["file"], _resolve_split_states, _SPLIT_STATE_SCHEMA),
        "csv-splits",
    )

    def extract_from_splits(splits: DataFrame, how: str, whole: bool) -> DataFrame:
        # Safe to broadcast: one row per split is smaller than the scan plan already on the driver.
        lines_with_state = lines.join(F.broadcast(splits), _SPLIT_KEY, how)
        records = map_batches(
            lines_with_state,
            partial(_extract_records, dialect=dialect, whole=whole),
            _RECORD_SCHEMA,
        )
        return records.withColumn("raw_text", F.col("raw_text").cast("string"))

    records = extract_from_splits(split_states, "left", whole=True).drop("start")
    if split_states.filter("crossed").isEmpty():
        return records
    fragments = extract_from_splits(
        split_states.filter("crossed"), "inner", whole=False
    ).groupBy("file_id", "record_no")
    sorted_fragments = F.sort_array(F.collect_list(F.struct("start", "raw_text")))[
        "raw_text"
    ]
    return records.union(fragments.agg(F.array_join(sorted_fragments, "")))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_id``, ``path`` and ``stamp`` of non-empty files without reading them.

    ``file_id`` is a hash of the path; ``stamp`` is a hash of the size and modification time.
    """
    return spark.read.load(path, format="binaryFile").select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        "path",
        F.xxhash64("length", "modificationTime").alias("stamp"),
    )


def _iter_splits(batches: Batches) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Yield each split's metadata columns and its lines, including line terminators."""

    def slice_by_split() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_diffs = np.diff(batch["file"].to_numpy()) | np.diff(
                batch["start"].to_numpy()
            )
            boundaries = [0, *(np.flatnonzero(key_diffs) + 1).tolist(), len(batch)]
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    for split, chunks in groupby(
        slice_by_split(), lambda chunk: chunk[:1].drop_columns("line").to_pylist()[0]
    ):
        texts = (
            b"\n".join([*chunk["line"].to_numpy(zero_copy_only=False), b""])
            for chunk in chunks
        )
        yield split, (line for text in texts for line in text.splitlines(keepends=True))


def _summarise_splits(batches: Batches, dialect: Dialect) -> Batches:
    for split, lines in _iter_splits(batches):
        line_no, last_quote_line, record_counts, states = 0, 0, [0, 0], [False, True]
        for line_no, line in enumerate(lines, 1):
            if dialect.has_lone_quote(line):
                transitions = {
                    in_quotes: dialect.stays_inside(line, in_quotes)
                    for in_quotes in set(states)
                }
                last_quote_line, states = line_no, [
                    transitions[in_quotes] for in_quotes in states
                ]
            record_counts[0] += not states[0]
            record_counts[1] += not states[1]
        summary = {
            "lines": line_no,
            "last_quote": last_quote_line,
            "ends": record_counts,
            "stays_inside": states,
        }
        yield pa.RecordBatch.from_pylist([split | summary])


def _resolve_split_states(summaries: pa.Table) -> pa.Table:
    """Resolve a file's split states. An unclosed record ends at the last lone quote's line (``cut``)."""
    splits = summaries.sort_by("start").to_pylist()
    last_quote_split = next(
        (split for split in reversed(splits) if split["last_quote"]), None
    )
    split_states, record_no, in_quotes = [], 0, False
    for split in splits:
        state = {name: split[name] for name in _SPLIT_KEY} | {
            "first_record": record_no,
            "inside": in_quotes,
        }
        record_no = record_no + split["ends"][in_quotes]
        in_quotes = split["stays_inside"][in_quotes]
        cutoff_line = 0
        if in_quotes and split is last_quote_split:
            cutoff_line = split["last_quote"]
            record_no = record_no + split["lines"] - cutoff_line + 1
            in_quotes = False
        split_states.append(
            state | {"crossed": state["inside"] or in_quotes, "cut": cutoff_line}
        )
    return pa.Table.from_pylist(split_states)


def _extract_records(batches: Batches, dialect: Dialect, whole: bool) -> Batches:
    """Yield records contained in one split if ``whole``, else fragments of cross-split records."""
    for split, lines in _iter_splits(batches):
        if split["inside"] is None:
            raise RuntimeError(
                "the split size was changed while CSV files were being read"
            )
        fragments = enumerate(
            _iter_record_fragments(lines, dialect, split["inside"], split["cut"])
        )
        selected = (
            (index, text) for index, (text, is_whole) in fragments if is_whole == whole
        )
        while chunk := list(islice(selected, _RECORDS_PER_BATCH)):
            indices, texts = zip(*chunk, strict=True)
            yield pa.record_batch(
                {
                    "file_id": np.full(len(chunk), split["file"]),
                    "start": np.full(len(chunk), split["start"]),
                    "record_no": np.add(indices, split["first_record"]),
                    "raw_text": pa.array(texts, pa.binary()),
                }
            )


def _iter_record_fragments(
    lines: Iterator[bytes], dialect: Dialect, in_quotes: bool, cutoff_line: int
) -> Iterator[tuple[bytes, bool]]:
    is_whole, buffer = not in_quotes, []
    for line_no, line in enumerate(lines, 1):
        if dialect.has_lone_quote(line):
            in_quotes = line_no != cutoff_line and dialect.stays_inside(line, in_quotes)
        buffer.append(line if in_quotes else line.rstrip(b"\r\n"))
        if not in_quotes:
            yield b"".join(buffer), is_whole
            is_whole, buffer = True, []
    if buffer:
        yield b"".join(buffer), False
