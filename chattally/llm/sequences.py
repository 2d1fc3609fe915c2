"""Build training sequences with deterministic, contiguous ids starting at 0."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chattally.llm.arrays import to_binary
from chattally.llm.bpe import TOKEN_DTYPE, ByteBpe
from chattally.llm.documents import select_id_and_text
from chattally.llm.packing import SEQUENCE_LENGTH
from chattally.llm.tasks import (
    materialize_compressed,
    group_consecutive_rows,
    split_batches,
)
from chattally.workers import Batches, map_batches

ROWS_PER_STREAM = 4096
# One offset per stream is broadcast, so the stream count is capped. Past the cap, streams get longer.
_MAX_STREAMS = 1 << 18


def build_sequences(
    docs: DataFrame,
    tokenizer: ByteBpe,
    length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    rows_per_stream: int = ROWS_PER_STREAM,
) -> DataFrame:
    """Tokenize documents and chunk them into rows of ``sequence_id``, ``doc_ids`` and ``ids``.

    Documents are hash-partitioned into streams and concatenated in ``doc_id`` order, each followed
    by ``end_id``, so the result does not depend on the input partitioning. Every sequence has
    ``length`` tokens, except that the last of a stream may be shorter. A null or empty text
    contributes only ``end_id``, and duplicate rows are not removed.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack_streams(batches: Batches) -> Batches:
        for stream in group_consecutive_rows(split_batches(batches), ["stream"]):
            packer = None
            for batch in stream:
                packer = packer or _SequencePacker(batch["stream"][0].as_py(), length)
                yield packer.extend(
                    batch["doc_id"],
                    *broadcast_tokenizer.value.encode(batch["text"], end_id)
                )
            yield packer.close()

    partitioned_df = _partition_into_streams(
        select_id_and_text(docs), ["doc_id", "text"], rows_per_stream
    )
    schema = "stream int, number bigint, doc_ids array<bigint>, ids binary"
    return _assign_sequence_ids(map_batches(partitioned_df, pack_streams, schema))


def renumber_sequences(
    sequences: DataFrame, rows_per_stream: int = ROWS_PER_STREAM
) -> DataFrame:
    """Replace arbitrary ``sequence_id`` values, e.g. from packing, with contiguous ids from 0."""
    sort_cols = ["sequence_id", "ids"]
    partitioned_df = _partition_into_streams(
        sequences.select("sequence_id", "doc_ids", "ids"), sort_cols, rows_per_stream
    )
    row_index = (
        F.row_number().over(Window.partitionBy("stream").orderBy(*sort_cols)) - 1
    )
    return _assign_sequence_ids(
        partitioned_df.select("stream", row_index.alias("number"), "doc_ids", "ids")
    )


class _SequencePacker:
    """Incrementally splits one token stream into sequences, buffering only the remainder."""

    def __init__(self, stream: int, length: int):
        self._stream = stream
        self._length = length
        self._done = 0
        self._ids = np.empty(0, TOKEN_DTYPE)
        self._ends = np.empty(0, np.int64)
        self._doc_ids = pa.array([], pa.int64())

    def extend(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        self._ends = np.append(self._ends, offsets[1:] + len(self._ids))
        self._ids = np.append(self._ids, token_ids)
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        return self._emit(np.arange(0, len(self._ids) + 1, self._length))

    def close(self) -> pa.RecordBatch:
        return self._emit(np.unique([0, len(self._ids)]))

    def _emit(self, offsets: np.ndarray) -> pa.RecordBatch:
        num_sequences = len(offsets) - 1
        consumed = offsets[-1]
        segment_ends = np.union1d(self._ends[self._ends < consumed], offsets[1:])
        segment_doc_ids = self._doc_ids.take(np.searchsorted(self._ends, segment_ends))
        segment_offsets = np.searchsorted(segment_ends, offsets, "right").astype(
            np.int32
        )
        columns = {
            "stream": np.full(num_sequences, self._stream, np.int32),
            "number": self._done + np.arange(num_sequences),
            "doc_ids": pa.ListArray.from_arrays(segment_offsets, segment_doc_ids),
            "ids": to_binary(self._ids, offsets),
        }
        is_pending = self._ends > consumed
        self._doc_ids, self._ends = (
            self._doc_ids.filter(is_pending),
            self._ends[is_pending] - consumed,
        )
        self._ids, self._done = self._ids[consumed:], self._done + num_sequences
        return pa.record_batch(columns)


def _partition_into_streams(
    df: DataFrame, sort_cols: list[str], rows_per_stream: int
) -> DataFrame:
    num_streams = min(max(math.ceil(df.count() / rows_per_stream), 1), _MAX_STREAMS)
    bucketed_df = df.withColumn(
        "stream", F.pmod(F.xxhash64(*sort_cols), F.lit(num_streams)).cast("int")
    )
    return bucketed_df.repartitionById(num_streams, "stream").sortWithinPartitions(
        "stream", *sort_cols
    )


def _assign_sequence_ids(sequences: DataFrame) -> DataFrame:
    sequences = materialize_compressed(sequences, "sequences")
    preceding_count = F.sum("count").over(Window.orderBy("stream")) - F.col("count")
    stream_offsets = (
        sequences.groupBy("stream")
        .count()
        .select("stream", preceding_count.alias("first"))
    )
    return sequences.join(
        F.broadcast(materialize_compressed(stream_offsets, "stream-starts")), "stream"
    ).select((F.col("first") + F.col("number")).alias("sequence_id"), "doc_ids", "ids")
