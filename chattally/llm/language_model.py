"""Score documents with a Stupid Backoff language model over hash-partitioned n-gram counts.

Scoring follows Brants et al., "Large language models in machine translation" (2007), and runs as a
join: n-grams are exploded and partitioned by hash, each partition aggregates its part of the count
table and joins it to its n-grams, and the results are summed per document. The full vocabulary and
model are never broadcast or held by a single task.

One row per word and n-gram order would be many times larger than the corpus. Instead, documents
are batched into chunks of a few megabytes, with one row holding all distinct n-grams of a (chunk,
partition) pair. This also pre-aggregates frequent n-grams per chunk before the shuffle.

The partition with the most frequent word would still receive a row from every chunk. To limit this
skew, chunks are assigned to shards of bounded size. With multiple shards, each shard merges its
rows, joins them as a single chunk, and then distributes the counts back to its own chunks.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    segment_ids,
    segment_positions,
    to_binary,
)
from chattally.llm.documents import select_id_and_text
from chattally.llm.tasks import (
    materialize_compressed,
    temporary_compressed_tables,
    split_batches,
)
from chattally.llm.words import index_words, hash_trailing_ngrams
from chattally.workers import Batches, map_batches, map_groups
from chattally.workspace import Materializer

ORDER = 3
NGRAMS_PER_PARTITION = 1_000_000
CHUNKS_PER_SHARD = 1_000_000

_CHUNKS_SCHEMA = "n_words bigint, doc_ids array<bigint>, bounds binary, vocabulary binary, words binary"
_NGRAMS_SCHEMA = "part bigint, chunk bigint, ngrams binary, counts binary"
_SHARD_KEYS = ["part", "shard"]
_COUNTS_SCHEMA = "ngram bigint, count bigint"
# Most counts fit in one byte. Larger ones are replaced by a sentinel and stored in large_counts.
_MATCHES_SCHEMA = "part bigint, chunk bigint, counts binary, large_counts binary"
_LARGE_COUNT_SENTINEL = 255
_SCORES_SCHEMA = "doc_id bigint, n_words bigint, log10_score double, n_backoffs bigint, n_unseen bigint"


def count_ngrams(
    corpus: DataFrame,
    order: int = ORDER,
    ngrams_per_part: int = NGRAMS_PER_PARTITION,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Count corpus n-grams up to ``order``, returning ``n``, the ``ngram`` hash and its ``count``.

    Counts are not pruned. Save the result to score other documents against this corpus later.
    """
    with temporary_compressed_tables(corpus.sparkSession, "ngrams") as materialize:
        chunks = materialize(_build_chunks(corpus))
        n_words, n_shards = _count_words_and_shards(chunks, chunks_per_shard)

        def build_count_table(n: int) -> DataFrame:
            ngrams = _assign_shards(
                _explode_ngrams(chunks, n, n_words // ngrams_per_part + 1), n_shards
            )
            counts = map_groups(
                ngrams, _SHARD_KEYS, _aggregate_partition_counts, _COUNTS_SCHEMA
            )
            if n_shards > 1:
                counts = counts.groupBy("ngram").agg(F.sum("count").alias("count"))
            return materialize_compressed(
                counts.select(F.lit(n).alias("n"), "*"), "ngram-counts"
            )

        return reduce(DataFrame.union, map(build_count_table, range(1, order + 1)))


def score_documents(
    docs: DataFrame,
    counts: DataFrame | None = None,
    order: int = ORDER,
    backoff: float = 0.4,
    ngrams_per_part: int = NGRAMS_PER_PARTITION,
    chunks_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Score each row of ``docs`` against the corpus ``counts`` from :func:`count_ngrams`.

    Without ``counts``, each row is scored against all *other* rows of ``docs`` (leave-one-out),
    since including its own counts would mark every n-gram as seen. The count tables are then built
    within the join's shuffle.

    A word scores ``count(n-gram) / count(context)`` for the longest seen n-gram of at most
    ``order`` words ending at that word, multiplied by ``backoff`` for each longer unseen n-gram. An
    unseen word backs off once more, to a count of 1. Text is split on ASCII whitespace and ``A-Z``
    is lowercased.

    Returns ``doc_id``, ``n_words``, the summed ``log10_score``, ``perplexity``, and the number of
    words that backed off (``n_backoffs``) or were unseen (``n_unseen``).

    A text with no words has score 0 and null perplexity. Duplicate rows are separate documents and
    contribute to each other's counts. An empty corpus is given a length of one word, and all words
    are unseen.
    """
    with temporary_compressed_tables(docs.sparkSession, "ngrams") as materialize:
        chunks = materialize(_build_chunks(docs))
        leave_one_out = counts is None
        n_words, n_shards = _count_words_and_shards(chunks, chunks_per_shard)
        n_partitions = (
            n_words if leave_one_out else n_words + counts.count()
        ) // ngrams_per_part + 1
        n_corpus_words = n_words if leave_one_out else _total_word_count(counts)

        def lookup_counts(n: int) -> DataFrame:
            table = (
                None
                if leave_one_out
                else _assign_partitions(counts.filter(F.col("n") == n), n_partitions)
            )
            matches = _join_counts_sharded(
                _explode_ngrams(chunks, n, n_partitions), table, n_shards, materialize
            )
            return materialize(matches.withColumn("n", F.lit(n)))

        def score_chunk(chunk: pa.Table, found: pa.Table) -> pa.Table:
            return _sum_scores(
                chunk, found, order, backoff, n_corpus_words, leave_one_out
            )

        matches_by_chunk = reduce(
            DataFrame.union, map(lookup_counts, range(1, order + 1))
        ).groupBy("chunk")
        cogrouped = chunks.groupBy("chunk").cogroup(matches_by_chunk)
        scores = materialize_compressed(
            cogrouped.applyInArrow(score_chunk, _SCORES_SCHEMA), "language-scores"
        )
    perplexity = F.pow(F.lit(10.0), -F.try_divide("log10_score", "n_words")).alias(
        "perplexity"
    )
    return scores.select(
        "doc_id", "n_words", "log10_score", perplexity, "n_backoffs", "n_unseen"
    )


class _Chunk:
    """The words of a batch of documents, dictionary-encoded against the batch's vocabulary.

    The indices are stored as byte planes so that the zero high bytes compress well.
    """

    def __init__(self, row: dict):
        self.bounds = np.frombuffer(row["bounds"], np.int64)
        self.positions = segment_positions(self.bounds)
        vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        byte_planes = np.frombuffer(row["words"], np.uint8).reshape(4, -1)
        self._words = vocabulary[np.frombuffer(byte_planes.T.tobytes(), np.int32)]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return all n-gram hashes and a mask of the words that end an n-gram."""
        is_ngram_end = self.positions >= n - 1
        return (
            hash_trailing_ngrams(self._words, self.positions, n)[is_ngram_end],
            is_ngram_end,
        )


def _build_chunks(docs: DataFrame) -> DataFrame:
    def encode_chunks(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            vocabulary, word_indices, offsets = index_words(batch["text"])
            yield pa.record_batch(
                {
                    "n_words": [len(word_indices)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "bounds": [offsets.tobytes()],
                    "vocabulary": [vocabulary.tobytes()],
                    "words": [word_indices.view(np.uint8).reshape(-1, 4).T.tobytes()],
                }
            )

    chunks = map_batches(select_id_and_text(docs), encode_chunks, _CHUNKS_SCHEMA)
    return chunks.withColumn("chunk", F.monotonically_increasing_id())


def _count_words_and_shards(
    chunks: DataFrame, chunks_per_shard: int
) -> tuple[int, int]:
    n_words, n_chunks = chunks.agg(F.sum("n_words"), F.count("*")).first()
    return n_words or 0, max(math.ceil(n_chunks / chunks_per_shard), 1)


def _total_word_count(counts: DataFrame) -> int:
    return counts.filter("n = 1").agg(F.sum("count")).first()[0] or 0


def _explode_ngrams(chunks: DataFrame, n: int, n_partitions: int) -> DataFrame:
    """Emit one row per (chunk, partition) with its sorted distinct n-grams and their counts."""

    def explode_chunks(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ngrams, counts = np.unique(_Chunk(row).ngrams(n)[0], return_counts=True)
            partition_ids, starts = np.unique(
                (ngrams >> 32) * n_partitions >> 32, return_index=True
            )
            offsets = np.append(starts, len(ngrams))
            yield pa.record_batch(
                {
                    "part": partition_ids.astype(np.int64),
                    "chunk": np.full(len(partition_ids), row["chunk"]),
                    "ngrams": to_binary(ngrams, offsets),
                    "counts": to_binary(counts.astype(np.int32), offsets),
                }
            )

    return map_batches(chunks, explode_chunks, _NGRAMS_SCHEMA)


def _assign_partitions(counts: DataFrame, n_partitions: int) -> DataFrame:
    partition_id = F.shiftright(F.shiftrightunsigned("ngram", 32) * n_partitions, 32)
    return counts.select(partition_id.alias("part"), "ngram", "count")


def _assign_shards(ngrams: DataFrame, n_shards: int) -> DataFrame:
    return ngrams.withColumn("shard", F.pmod(F.xxhash64("chunk"), F.lit(n_shards)))


def _join_counts_sharded(
    ngrams: DataFrame, table: DataFrame | None, n_shards: int, materialize: Materializer
) -> DataFrame:
    """Run :func:`_join_counts` with group sizes bounded by the shard count or chunks per shard."""
    if n_shards == 1:
        return _join_counts(ngrams, table, np.int32)
    sharded = _assign_shards(ngrams, n_shards)
    merged = map_groups(sharded, _SHARD_KEYS, _merge, _NGRAMS_SCHEMA)
    matches = materialize(_join_counts(merged, table, np.int64)).withColumnRenamed(
        "chunk", "shard"
    )
    cogrouped = sharded.groupBy(_SHARD_KEYS).cogroup(matches.groupBy(_SHARD_KEYS))
    return cogrouped.applyInArrow(_distribute_shard_counts, _MATCHES_SCHEMA)


def _join_counts(
    ngrams: DataFrame, table: DataFrame | None, count_type: type
) -> DataFrame:
    """Join n-grams by partition to ``table``, or to their own aggregated counts if it is None."""
    by_partition = ngrams.groupBy("part")
    if table is None:
        return by_partition.applyInArrow(
            lambda part: _join(part, _aggregate_partition_counts(part, count_type)),
            _MATCHES_SCHEMA,
        )
    return by_partition.cogroup(table.groupBy("part")).applyInArrow(
        _join, _MATCHES_SCHEMA
    )


def _aggregate_partition_counts(
    part: pa.Table, count_type: type = np.int32
) -> pa.Table:
    """Sum counts per n-gram to build one partition of the count table."""
    ngrams = pa.array(from_binary(part["ngrams"], np.int64)[0]).dictionary_encode()
    counts = np.bincount(ngrams.indices, from_binary(part["counts"], count_type)[0])
    return pa.table({"ngram": ngrams.dictionary, "count": counts.astype(np.int64)})


def _merge(shard: pa.Table) -> pa.Table:
    """Merge a shard's rows for one partition into a single row with 64-bit counts."""
    totals = _aggregate_partition_counts(shard).sort_by("ngram")
    merged = {
        "part": shard["part"][:1],
        "chunk": shard["shard"][:1],
        "ngrams": [totals["ngram"].to_numpy().tobytes()],
        "counts": [totals["count"].to_numpy().tobytes()],
    }
    return pa.table(merged)


def _distribute_shard_counts(shard: pa.Table, found: pa.Table) -> pa.Table:
    """Map the counts ``found`` for a shard's merged row back to its original rows."""
    ngrams = np.unique(from_binary(shard["ngrams"], np.int64)[0])
    return _join(shard, pa.table({"ngram": ngrams, "count": _decode_counts(found)}))


def _join(part: pa.Table, table: pa.Table) -> pa.Table:
    """Look up a partition's n-gram counts in ``table``, preserving order and defaulting to 0."""
    ngrams, offsets = from_binary(part["ngrams"], np.int64)
    row_indices = pc.index_in(ngrams, table["ngram"].combine_chunks())
    counts = table["count"].take(row_indices).fill_null(0).to_numpy()
    is_large = counts >= _LARGE_COUNT_SENTINEL
    matches = {
        "part": part["part"],
        "chunk": part["chunk"],
        "counts": to_binary(
            np.minimum(counts, _LARGE_COUNT_SENTINEL).astype(np.uint8), offsets
        ),
        "large_counts": to_binary(
            counts[is_large], sizes_to_offsets(is_large)[offsets]
        ),
    }
    return pa.table(matches)


def _decode_counts(matches: pa.Table) -> np.ndarray:
    counts = from_binary(matches["counts"], np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE_COUNT_SENTINEL] = from_binary(
        matches["large_counts"], np.int64
    )[0]
    return counts


def _sum_scores(
    chunk_rows: pa.Table,
    matches: pa.Table,
    order: int,
    backoff: float,
    n_corpus_words: int,
    leave_one_out: bool,
) -> pa.Table:
    (row,) = chunk_rows.to_pylist()
    chunk = _Chunk(row)
    matches = matches.sort_by("part")
    doc_indices = segment_ids(chunk.bounds)
    doc_lengths = np.diff(chunk.bounds)
    context_counts = np.maximum(n_corpus_words - doc_lengths * leave_one_out, 1)[
        doc_indices
    ]
    relative_freqs = 1 / context_counts
    matched_order = np.zeros(len(doc_indices), np.int64)
    for n in range(1, order + 1):
        count_table = _decode_counts(matches.filter(matches["n"].to_numpy() == n))
        ngrams, is_ngram_end = chunk.ngrams(n)
        table_indices = np.unique(ngrams, return_inverse=True)[1]
        counts = np.zeros(len(doc_indices), np.int64)
        counts[is_ngram_end] = count_table[table_indices]
        if leave_one_out:
            counts[is_ngram_end] -= _multiplicities(
                doc_indices[is_ngram_end] * len(count_table) + table_indices
            )
        is_seen = counts > 0
        np.divide(counts, context_counts, out=relative_freqs, where=is_seen)
        matched_order += is_seen
        context_counts = np.roll(counts, 1)
    backoff_steps = np.minimum(chunk.positions + 1, order) - matched_order

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values, len(doc_lengths)).astype(np.float64)

    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "n_words": doc_lengths,
            "log10_score": sum_per_document(
                np.log10(relative_freqs) + backoff_steps * math.log10(backoff)
            ),
            "n_backoffs": sum_per_document(backoff_steps > 0).astype(np.int64),
            "n_unseen": sum_per_document(matched_order == 0).astype(np.int64),
        }
    )


def _multiplicities(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]
