"""Read and write binary shards of token sequences in shuffled training order.

``<folder>/shards/shard=<n>`` contains one file of fixed-width, little-endian records: a sequence's
zero-padded token ids, followed by its token count as a 64-bit integer. ``<folder>/manifest.json``
is written last and describes the layout. A trainer reads sequentially and can resume at any slot
(position in the training order) with one division and one seek.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally import files
from chattally.llm.arrays import sizes_to_offsets, from_binary, to_binary
from chattally.llm.bpe import TOKEN_DTYPE
from chattally.llm.feistel import Permutation
from chattally.llm.packing import SEQUENCE_LENGTH
from chattally.llm.tasks import eager_shuffle_cleanup
from chattally.schemas import empty_dataframe
from chattally.workers import Batches, map_batches

_STORED_SEQUENCES_SCHEMA = "slot bigint, sequence_id bigint, shard int, byte_offset bigint, n_tokens bigint, ids binary"
_RECORDS_PER_BATCH = 512


@dataclass(frozen=True)
class ShardLayout:
    """The sequence count, shuffle order and record layout of a sharded dataset."""

    key: str
    sequences: int
    sequence_length: int
    token_bytes: int
    sequences_per_shard: int

    @property
    def order(self) -> Permutation:
        """The mapping between sequence ids and slots."""
        return Permutation(self.sequences, self.key)

    @property
    def record(self) -> np.dtype:
        """The structured dtype of a record; its ``itemsize`` is the stride."""
        ids_field = ("ids", f"<u{self.token_bytes}", (self.sequence_length,))
        return np.dtype([ids_field, ("n_tokens", "<i8")])

    @property
    def shards(self) -> int:
        """The number of shards. Only the last may be partially filled."""
        return math.ceil(self.sequences / self.sequences_per_shard)


def write_training_order(
    sequences: DataFrame,
    folder: str,
    key: str,
    vocabulary_size: int,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_shard: int = 4096,
    num_passes: int = 3,
) -> ShardLayout:
    """Write rows of ``sequence_id`` and ``ids`` to a new folder, in an order seeded by ``key``.

    Each task computes its sequences' slots independently. A shard is one partition covering a
    range of slots, so shards are balanced regardless of the data. They are written in up to
    ``num_passes`` passes, each of which rereads ``sequences`` and needs shuffle space only for its
    own shards. Spark commits the files, so a failed task leaves no partial output.

    Sequence ids must be non-null, unique and contiguous from 0, as produced by
    :mod:`chattally.llm.sequences`. Null or empty ``ids`` produce a padding-only record, and ``ids``
    longer than ``sequence_length`` raise an error. Empty input writes only the manifest.
    """
    spark = sequences.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    token_bytes = 2 if vocabulary_size <= 1 << 16 else 4
    layout = ShardLayout(
        key,
        _count_sequences(sequences),
        sequence_length,
        token_bytes,
        sequences_per_shard,
    )
    shards_per_pass = max(math.ceil(layout.shards / num_passes), 1)
    for first_shard in range(0, layout.shards, shards_per_pass):
        shard_range = range(
            first_shard, min(first_shard + shards_per_pass, layout.shards)
        )
        with eager_shuffle_cleanup(spark):
            _write_shards(sequences, f"{folder}/shards", layout, shard_range)
    files.create_text(spark, f"{folder}/manifest.json", json.dumps(asdict(layout)))
    return layout


def read_training_order(
    spark: SparkSession, folder: str, start_slot: int = 0
) -> DataFrame:
    """Read the stored sequences starting at ``start_slot``, without opening earlier shards.

    Columns: ``slot``, ``sequence_id``, ``shard``, ``byte_offset``, ``n_tokens`` and ``ids``.
    """
    layout = ShardLayout(
        **json.loads(files.read_text(spark, f"{folder}/manifest.json"))
    )
    if start_slot >= layout.sequences:
        return empty_dataframe(spark, _STORED_SEQUENCES_SCHEMA)

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for shard, content in zip(
                batch["shard"].to_pylist(), batch["content"], strict=True
            ):
                records = np.frombuffer(content.as_buffer(), layout.record)
                records_to_skip = max(
                    start_slot - shard * layout.sequences_per_shard, 0
                )
                for start in range(records_to_skip, len(records), _RECORDS_PER_BATCH):
                    yield _decode_records(
                        records[start : start + _RECORDS_PER_BATCH],
                        shard,
                        start,
                        layout,
                    )

    shards = spark.read.format("binaryFile").load(f"{folder}/shards")
    remaining_shards = shards.filter(
        F.col("shard") >= start_slot // layout.sequences_per_shard
    )
    return map_batches(
        remaining_shards.select("shard", "content"), decode, _STORED_SEQUENCES_SCHEMA
    )


def iterate_training_order(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield each sequence's token ids from ``start_slot`` on, for a trainer that mounts the folder."""
    layout = ShardLayout(**json.loads(Path(folder, "manifest.json").read_text()))
    first_shard, records_to_skip = divmod(start_slot, layout.sequences_per_shard)
    for shard in range(first_shard, layout.shards):
        (shard_path,) = Path(folder, "shards", f"shard={shard}").glob("part-*")
        for token_ids, n_tokens in np.memmap(shard_path, layout.record, "r")[
            records_to_skip:
        ]:
            yield token_ids[:n_tokens]
        records_to_skip = 0


def _count_sequences(sequences: DataFrame) -> int:
    sequence_id = F.col("sequence_id")
    row_count, distinct_count, min_id, max_id = sequences.agg(
        F.count("*"),
        F.count_distinct(sequence_id),
        F.min(sequence_id),
        F.max(sequence_id),
    ).first()
    if row_count and (distinct_count, min_id, max_id) != (row_count, 0, row_count - 1):
        raise ValueError("sequence ids must run from 0 without gaps or repeats")
    return row_count


def _write_shards(
    sequences: DataFrame, folder: str, layout: ShardLayout, shard_range: range
) -> None:
    def encode(batches: Batches) -> Batches:
        for batch in batches:
            slots = layout.order.slots(batch["sequence_id"].to_numpy())
            shard_ids = (slots // layout.sequences_per_shard).astype(np.int32)
            in_range = (shard_ids >= shard_range.start) & (shard_ids < shard_range.stop)
            records = _encode_records(batch["ids"].filter(in_range), layout)
            yield pa.record_batch(
                {
                    "shard": shard_ids[in_range],
                    "slot": slots[in_range],
                    "record": records,
                }
            )

    schema = "shard int, slot bigint, record binary"
    records = map_batches(sequences.select("sequence_id", "ids"), encode, schema)
    partitioned_df = records.repartitionById(
        len(shard_range), F.col("shard") - shard_range.start
    )
    # The text writer copies each row's bytes verbatim and appends a separator. A record's last byte
    # is the high byte of its token count, which is always zero, so the NUL separator supplies it.
    body = F.substring("record", 1, layout.record.itemsize - 1).cast("string")
    sorted_df = partitioned_df.sortWithinPartitions("shard", "slot").select(
        "shard", body.alias("body")
    )
    sorted_df.write.mode("append").partitionBy("shard").text(
        folder, compression="none", lineSep="\0"
    )


def _encode_records(sequences: pa.Array, layout: ShardLayout) -> pa.Array:
    token_ids, offsets = from_binary(sequences, TOKEN_DTYPE)
    records = np.zeros(len(sequences), layout.record)
    records["n_tokens"] = lengths = np.diff(offsets)
    if lengths.max(initial=0) > layout.sequence_length:
        raise ValueError(f"a sequence has more than {layout.sequence_length} ids")
    if int(token_ids.max(initial=0)) >> 8 * layout.token_bytes:
        raise ValueError("an id lies outside the vocabulary")
    records["ids"][np.arange(layout.sequence_length) < lengths[:, None]] = token_ids
    return to_binary(records, np.arange(len(records) + 1))


def _decode_records(
    records: np.ndarray, shard: int, start_index: int, layout: ShardLayout
) -> pa.RecordBatch:
    record_indices = start_index + np.arange(len(records))
    lengths = records["n_tokens"].copy()
    slots = shard * layout.sequences_per_shard + record_indices
    token_ids = records["ids"][np.arange(layout.sequence_length) < lengths[:, None]]
    return pa.record_batch(
        {
            "slot": slots,
            "sequence_id": layout.order.numbers(slots),
            "shard": np.full(len(records), shard, np.int32),
            "byte_offset": record_indices * layout.record.itemsize,
            "n_tokens": lengths,
            "ids": to_binary(token_ids.astype(TOKEN_DTYPE), sizes_to_offsets(lengths)),
        }
    )
