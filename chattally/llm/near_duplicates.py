"""Group near-duplicate documents using MinHash LSH with star-shaped candidate edges.

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Signatures are split into bands, and documents that match in a band share a bucket.
3. Each bucket generates a star of edges around its smallest id, and each document keeps the edge
   that occurs in the most buckets. This yields fewer candidate edges than documents.
4. A star misses edges that do not involve its centre, so buckets that still span multiple groups
   are searched for the remaining edges; see :mod:`chattally.llm.mixed_buckets`.

Every candidate edge is verified against the full shingle sets before it is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.llm.components import connected_components
from chattally.llm.documents import select_id_and_text, anti_join_keys
from chattally.llm.minhash import (
    BINS_PER_BAND,
    SimilarityConfig,
    shingle_sets_for_ids,
    compute_sketches,
)
from chattally.llm.mixed_buckets import find_cross_group_edges
from chattally.llm.tasks import materialize_compressed, temporary_compressed_tables
from chattally.operators.keys import matching
from chattally.operators.ranking import first_per_group
from chattally.operators.skew import salted_join
from chattally.workspace import Materializer

# Shingle sets make for wide rows, so use small shards when salting the join for very large groups.
_SETS_PER_SHARD = 50_000


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and only that document is
    ``kept``. Text is split on ASCII whitespace and ``A-Z`` is lowercased. A text shorter than the
    shingle size yields a single shingle.

    Rows with no words or a null id are never matched and are always kept. Rows with the same id
    are treated as one document with the edges of all its texts.
    """
    texts = select_id_and_text(docs)
    with temporary_compressed_tables(
        docs.sparkSession, "near-duplicates"
    ) as materialize:
        sketches = materialize(compute_sketches(texts, similarity))
        valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        representatives = valid_sketches.groupBy("digest", "signature").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("copies")
        )
        representatives = materialize(representatives)
        duplicate_digests = representatives.filter("copies > 1").drop("signature")
        exact_edges = salted_join(
            valid_sketches.select("digest", "doc_id"),
            duplicate_digests,
            "digest",
            counts="copies",
        )
        exact_edges = exact_edges.select("doc_id", "original").filter(
            "doc_id != original"
        )

        signatures = representatives.select(
            F.col("original").alias("doc_id"), "signature"
        )
        members = materialize(
            _bucket_members(signatures, similarity.bands, materialize)
        )
        star_edges = _verify_star_edges(members, texts, similarity, materialize)
        groups = connected_components(
            materialize(exact_edges.union(star_edges)), materialize
        )

        cross_group_edges = find_cross_group_edges(
            members, groups, signatures, texts, similarity, materialize
        )
        if cross_group_edges is not None:
            groups = connected_components(
                materialize(groups.union(cross_group_edges)), materialize
            )

        assignments = sketches.join(
            groups.toDF("doc_id", "root"), "doc_id", "left"
        ).select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            F.col("root").isNull().alias("kept"),
        )
        return materialize_compressed(assignments, "duplicate-groups")


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows marked ``kept`` by :func:`near_duplicate_groups`.

    Rows with the same id are deduplicated, keeping the first when ordered by text.
    """
    id_counts = (
        near_duplicate_groups(docs, similarity)
        .dropna()
        .groupBy("doc_id", "kept")
        .count()
    )
    id_counts = materialize_compressed(
        id_counts.filter("NOT kept OR count > 1"), "duplicate-ids"
    )
    unique_docs = anti_join_keys(docs, F.col("doc_id"), id_counts.select("doc_id"))
    repeated_ids = id_counts.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = matching(
        docs.select("doc_id", "text", F.struct("*").alias("row")), repeated_ids
    )
    deduplicated = first_per_group(
        repeated_docs, ["doc_id"], [F.asc_nulls_last("text")]
    )
    return unique_docs.union(deduplicated.select(F.inline(F.array("row"))))


def _bucket_members(
    signatures: DataFrame, n_bands: int, materialize: Materializer
) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``centre`` for each member of a non-singleton bucket.

    The bucket id combines a hash of the band's bins with the band index, ``bucket % n_bands``.
    """
    band_bins = F.substring(
        "signature", F.col("band") * BINS_PER_BAND + 1, BINS_PER_BAND
    )
    bucket_id = F.shiftright(
        F.xxhash64(band_bins), n_bands.bit_length()
    ) * n_bands + F.col("band")
    members = signatures.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1)))
    )
    members = members.select(bucket_id.alias("bucket"), "doc_id")
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("size")
    )
    candidate_buckets = materialize(bucket_stats.filter("size > 1"))
    return salted_join(members, candidate_buckets, "bucket", counts="size").drop("size")


def _verify_star_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return each document's most frequent candidate edge if it meets the Jaccard threshold.

    Edges found in only one bucket rarely match, so they are left to the mixed-bucket pass.
    """
    candidates = members.filter("doc_id != centre").repartition("doc_id")
    edge_counts = candidates.groupBy("doc_id", "centre").count().filter("count > 1")
    top_centre = F.max(F.struct("count", "centre"))["centre"].alias("centre")
    edges = materialize(edge_counts.groupBy("doc_id").agg(top_centre))
    doc_shingles = shingle_sets_for_ids(
        edges.select(F.explode(F.array("doc_id", "centre"))),
        texts,
        similarity,
        materialize,
    )
    centre_shingles = doc_shingles.toDF("centre", "others")
    join_options = {"max_rows": edges.count(), "rows_per_shard": _SETS_PER_SHARD}
    pairs = salted_join(
        edges.join(doc_shingles, "doc_id"), centre_shingles, "centre", **join_options
    )
    intersection_size = F.size(F.array_intersect("shingles", "others")).cast("bigint")
    size_sum = F.size("shingles").cast("bigint") + F.size("others")
    return pairs.filter(similarity.is_link(intersection_size, size_sum)).select(
        "doc_id", "centre"
    )
