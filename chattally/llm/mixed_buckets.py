"""Find edges missed by the initial star pass in LSH buckets that still span multiple groups.

Each document outside a bucket's largest group becomes the centre of a new star of candidate edges
to the other groups. Candidates are filtered by signature and verified on full shingle sets within
tasks, in blocks of bounded size. Only edges that connect two groups are emitted.

A bucket can be oversized because its documents share only boilerplate. In such buckets, a
linear-time pass first uses each document's unique shingles to prune those that cannot have a match.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattally.llm.arrays import sizes_to_offsets
from chattally.llm.minhash import SimilarityConfig, shingle_sets_for_ids
from chattally.llm.tasks import group_consecutive_rows
from chattally.operators.skew import salted_join
from chattally.workers import Batches, map_batches
from chattally.workspace import Materializer

_BLOCK_KEYS = ["bucket", "centres", "partners"]
_BLOCK_SCHEMA = (
    "bucket bigint, centres bigint, partners bigint, is_centre boolean, "
    "doc_id bigint, root bigint, signature binary"
)
_EDGES_SCHEMA = "node bigint, root bigint"


def find_cross_group_edges(
    members: DataFrame,
    groups: DataFrame,
    signatures: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame | None:
    """Return root pairs of ``groups`` linked by bucket ``members``, or None without candidates."""
    labelled = members.join(groups.toDF("doc_id", "root"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("root", "doc_id").alias("root")
    )
    mixed_members, max_outsiders = _find_mixed_buckets(
        labelled.withColumn("may_be_smaller", F.lit(True)), materialize
    )
    if max_outsiders > similarity.block_size:
        mixed_members, max_outsiders = _find_mixed_buckets(
            _prune_large_buckets(mixed_members, texts, similarity, materialize),
            materialize,
        )
    if not max_outsiders:
        return None
    blocks = _in_blocks(mixed_members.join(signatures, "doc_id"), similarity)
    candidates = materialize(
        _map_blocks(blocks, _filter_candidates, similarity, _BLOCK_SCHEMA)
    )
    if candidates.isEmpty():
        return None
    doc_shingles = shingle_sets_for_ids(
        candidates.select("doc_id"), texts, similarity, materialize
    )
    return _map_blocks(
        candidates.join(doc_shingles, "doc_id"),
        _find_verified_edges,
        similarity,
        _EDGES_SCHEMA,
    )


def _find_mixed_buckets(
    members: DataFrame, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Return members of buckets that may have a cross-group edge, and the maximum ``outsiders``.

    ``outsiders`` is the number of a bucket's members outside its largest group.
    """
    members = materialize(members)
    bucket_stats = materialize(
        members.groupBy("bucket", "root")
        .agg(F.count("*").alias("count"), F.bool_or("may_be_smaller").alias("is_open"))
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.max_by("root", "count").alias("largest"),
            F.bool_or("is_open").alias("is_open"),
        )
        .filter("outsiders > 0 AND is_open")
    )
    mixed_members = salted_join(members, bucket_stats, "bucket", counts="size")
    return mixed_members, bucket_stats.agg(F.max("outsiders")).first()[0] or 0


def _prune_large_buckets(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Drop documents from oversized buckets if they have too many unique shingles to match.

    Only shingles that also occur in another document can be shared, which bounds the similarity.
    The best possible match contains exactly those shingles or, if the document must be the smaller
    of the pair, has the same size as the document.
    """
    is_oversized = F.col("outsiders") > similarity.block_size
    doc_shingles = shingle_sets_for_ids(
        members.filter(is_oversized).select("doc_id"), texts, similarity, materialize
    ).select(
        "doc_id",
        F.struct(
            F.size("shingles").cast("bigint").alias("n"), F.xxhash64("shingles")
        ).alias("set"),
        "shingles",
    )
    unique_counts = (
        doc_shingles.select("doc_id", "set", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("owners"),
            F.first(F.struct("doc_id", "set")).alias("owner"),
        )
        .filter("owners = 1")
        .groupBy("owner.doc_id", "owner.set")
        .count()
    )
    size = F.col("set.n")
    max_overlap = F.col("set.n") - F.zeroifnull("count")
    eligibility = doc_shingles.join(unique_counts, ["doc_id", "set"], "left").groupBy(
        "doc_id"
    )
    eligibility = eligibility.agg(
        F.bool_or(similarity.is_link(max_overlap, size + max_overlap)).alias(
            "may_link"
        ),
        F.bool_or(similarity.is_link(max_overlap, size + size)).alias("as_smaller"),
    )
    eligible_members = members.join(eligibility, "doc_id", "left").filter(
        ~is_oversized | F.col("may_link")
    )
    may_be_smaller = (~is_oversized | F.col("as_smaller")).alias("may_be_smaller")
    return eligible_members.select("bucket", "doc_id", "root", may_be_smaller)


def _in_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split each bucket into blocks of bounded size, one per (centre shard, partner shard) pair."""

    def explode_shard_ids(count_col: str, is_sharded_side: Column) -> Column:
        n_shards = F.ceil(F.col(count_col) / similarity.block_size)
        assigned_shard = F.array(F.pmod(F.xxhash64("doc_id"), n_shards))
        return F.explode(
            F.when(is_sharded_side, assigned_shard).otherwise(
                F.sequence(F.lit(0), n_shards - 1)
            )
        )

    centre_flags = F.array_distinct(
        F.array(F.lit(False), F.col("root") != F.col("largest"))
    )
    return (
        members.withColumn("is_centre", F.explode(centre_flags))
        .withColumn("centres", explode_shard_ids("outsiders", F.col("is_centre")))
        .withColumn("partners", explode_shard_ids("size", ~F.col("is_centre")))
        .select(*_BLOCK_KEYS, "is_centre", "doc_id", "root", "signature")
    )


def _map_blocks(
    df: DataFrame, block_fn: Callable, similarity: SimilarityConfig, schema: str
) -> DataFrame:
    """Apply ``block_fn`` to each block.

    Most blocks have only two or three rows, so each task streams many blocks through one call.
    """

    def process_batches(batches: Batches) -> Batches:
        blocks = (
            pa.concat_batches(list(slices))
            for slices in group_consecutive_rows(batches, _BLOCK_KEYS)
        )
        yield from filter(len, (block_fn(block, similarity) for block in blocks))

    return map_batches(
        df.repartition(*_BLOCK_KEYS).sortWithinPartitions(*_BLOCK_KEYS),
        process_batches,
        schema,
    )


def _candidate_stars(
    block: pa.RecordBatch, roots: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices of each centre and its cross-group partners that pass the signature filter.

    A pair can share many buckets, so it is compared only in the bucket of its first matching band.
    """
    is_centre = block["is_centre"].to_numpy(zero_copy_only=False)
    signatures = np.frombuffer(
        b"".join(block["signature"].to_pylist()), np.uint8
    ).reshape(len(block), -1)
    earlier_bands = signatures.view(np.uint64)[
        :, : block["bucket"][0].as_py() % similarity.bands
    ]
    for centre in np.flatnonzero(is_centre):
        candidates = np.flatnonzero(~is_centre & (roots != roots[centre]))
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[centre]).all(axis=1)
        ]
        candidates = candidates[
            (signatures[candidates] == signatures[centre]).sum(axis=1)
            >= similarity.min_agreement
        ]
        if len(candidates):
            yield centre, candidates


def _filter_candidates(
    block: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Return the rows that belong to at least one candidate edge."""
    is_candidate = np.zeros(len(block), bool)
    for centre, candidates in _candidate_stars(
        block, block["root"].to_numpy(), similarity
    ):
        is_candidate[centre] = is_candidate[candidates] = True
    return block.filter(is_candidate) if is_candidate.any() else block[:0]


def _find_verified_edges(
    block: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    """Return cross-group edges verified on full shingle sets, skipping pairs already merged."""
    roots, edges = block["root"].to_numpy().copy(), []
    offsets = block["shingles"].offsets.to_numpy()
    shingles = block["shingles"].values.to_numpy()
    distinct_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    sets = np.split(shingle_ids, offsets)[1:-1]
    sizes = np.diff(offsets).astype(np.int64)
    for centre, candidates in _candidate_stars(block, roots, similarity):
        in_centre = np.zeros(len(distinct_shingles), bool)
        in_centre[sets[centre]] = True
        is_shared = in_centre[
            np.concatenate([sets[candidate] for candidate in candidates])
        ]
        intersection_sizes = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matched_roots = np.unique(
            roots[
                candidates[
                    similarity.is_link(
                        intersection_sizes, sizes[candidates] + sizes[centre]
                    )
                ]
            ]
        )
        edges += ((root, roots[centre]) for root in matched_roots)
        roots[np.isin(roots, matched_roots)] = roots[centre]
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
    )
