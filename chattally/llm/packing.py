"""Pack documents into training sequences using hierarchical best-fit-decreasing bin packing.

A document is split only if it exceeds the sequence length (Ding et al., "Fewer truncations improve
language modeling", 2024). Token ids are stored in binary columns as little-endian uint32 values.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    segment_positions,
    to_binary,
)
from chattally.llm.bpe import ByteBpe
from chattally.llm.documents import select_id_and_text
from chattally.llm.tasks import (
    materialize_compressed,
    map_hash_partitions,
    split_batches,
)
from chattally.workers import Batches, map_batches

SEQUENCE_LENGTH = 2048

# Minimum fraction by which a round must reduce the item count to justify another shuffle.
_MIN_PROGRESS = 0.05


def split_into_pieces(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``. Only documents longer than
    ``capacity`` tokens are split, and only the first piece may be partial. A null or empty text
    yields one piece containing ``eos_id``. Duplicate rows yield duplicate pieces.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            ids, offsets = tokenizer_bc.value.encode(batch["text"], eos_id)
            sizes = np.diff(offsets)
            n_pieces = -(-sizes // capacity)
            doc_idx = segment_ids(sizes_to_offsets(n_pieces))
            piece_idx = segment_positions(sizes_to_offsets(n_pieces))
            end = sizes[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * capacity
            start = np.maximum(end - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": to_binary(ids, sizes_to_offsets(end - start)),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_id_and_text(docs), tokenize_and_split, schema)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    fill_threshold: float = 0.99,
    items_per_task: int = 65_536,
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and a contiguous ``offset`` within it.

    Packing uses only the lengths. They are hash-partitioned into tasks of about ``items_per_task``
    items, and each task runs best-fit decreasing. Bins filled to at least ``fill_threshold`` of
    ``capacity`` are final. Underfilled bins are repartitioned as the items of the next round, until
    a round runs in a single task or stops making progress. The task size applies to every round.

    Rows of equal length and duplicate rows are placed separately. A null length counts as 0, and a
    length outside 0 to ``capacity`` raises an error. Existing ``sequence_id`` and ``offset``
    columns are replaced.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("item"),
        F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("length"),
        F.struct("*").alias("row"),
    )
    rows = materialize_compressed(rows, "pieces")
    items, rounds = rows.select("item", "length"), []
    n_items = items.count()
    while True:
        n_tasks = max(math.ceil(n_items / items_per_task), 1)
        rounds.append(
            materialize_compressed(
                _pack_round(items, n_tasks, len(rounds), capacity), "bins"
            )
        )
        if n_tasks == 1:
            break
        is_underfilled = (F.col("item") == F.col("bin")) & (
            F.col("filled") < fill_threshold * capacity
        )
        items = (
            rounds[-1]
            .filter(is_underfilled)
            .select("item", F.col("filled").alias("length"))
        )
        prev_n_items, n_items = n_items, items.count()
        if n_items < 2 or n_items > (1 - _MIN_PROGRESS) * prev_n_items:
            break
    # Use a shuffle hash join built on the narrow side to avoid sorting the token ids.
    packed = rows.join(_resolve_final_bins(rounds).hint("shuffle_hash"), "item")
    return packed.select("row.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces in offset order into ``sequence_id``, ``doc_ids`` and ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", F.col("parts.doc_id").alias("doc_ids"), ids.alias("ids")
    )


def _pack_round(items: DataFrame, n_tasks: int, seed: int, capacity: int) -> DataFrame:
    best_fit = partial(_best_fit_decreasing, capacity=capacity)
    schema = "item bigint, bin bigint, offset bigint, filled bigint"
    return map_hash_partitions(items, ["item", F.lit(seed)], n_tasks, best_fit, schema)


def _best_fit_decreasing(items: pa.Table, capacity: int) -> pa.Table:
    """Pack items by best-fit decreasing, using the id of each bin's first item as the bin id."""
    items = items.sort_by([("length", "descending"), ("item", "ascending")])
    item_ids = items["item"].to_numpy()
    lengths = items["length"].to_numpy()
    if lengths[0] > capacity or lengths[-1] < 0:
        raise ValueError(f"lengths must lie between 0 and {capacity}")
    bins = np.empty_like(item_ids)
    offsets = np.empty_like(item_ids)
    free_sizes = []
    bins_by_free_size = defaultdict(list)
    for item_idx, length in enumerate(lengths.tolist()):
        best_fit_idx = bisect_left(free_sizes, length)
        if best_fit_idx == len(free_sizes):
            free_size, bin_idx = capacity, item_idx
        else:
            free_size = free_sizes[best_fit_idx]
            bin_idx = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        bins[item_idx], offsets[item_idx] = bin_idx, capacity - free_size
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_idx)
    filled = np.bincount(bins, lengths).astype(np.int64)[bins]
    return pa.table(
        {"item": item_ids, "bin": item_ids[bins], "offset": offsets, "filled": filled}
    )


def _resolve_final_bins(rounds: list[DataFrame]) -> DataFrame:
    """Resolve each first-round item's final ``bin`` and ``offset`` across all packing rounds."""
    assignments = rounds[-1].select("item", "bin", "offset")
    for prev_round in reversed(rounds[:-1]):
        assignments = prev_round.join(
            assignments.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return assignments
