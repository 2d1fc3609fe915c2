"""Detection of benchmark items inside documents, using only built-in DataFrame functions.

1. Index each item by its anchors: enough of its highest-weight word shingles that the rest sum to
   less than the threshold. Any passage that reaches it must contain an anchor (prefix filtering).
2. Look up the shingle at every word position of every document in that index.
3. Around each anchor hit, compare all passages of the item's length with the item exactly.

The result equals a brute-force comparison of all passages and items, however a copy was edited.
Words are lowercased runs of letters and digits, so matching ignores case, punctuation and layout.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattally.llm.documents import row_key, text_or_empty, anti_join_keys
from chattally.llm.tasks import materialize_compressed, temporary_compressed_tables
from chattally.operators.skew import salted_join
from chattally.workspace import Materializer

# Weights are summed as decimals so that adding and then subtracting one leaves no rounding error.
_WEIGHT_TYPE = "decimal(20, 18)"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    entries_per_scan: int = 2_000_000,
) -> DataFrame:
    """Find the items of ``benchmark`` (``item_id``, ``text``) that occur in ``docs``.

    Returns one row per document and item: ``doc_id``, a ``text_hash`` to distinguish rows sharing
    an id, ``item_id``, the best ``similarity`` and that passage's zero-based ``first_word``.
    Similarity is weighted containment: the weight of the item's distinct shingles in the passage,
    divided by their total weight. A shingle shared by n distinct items has weight 1 / n, which
    downweights common instructions.

    The index is broadcast to avoid shuffling documents. An index larger than ``entries_per_scan``
    entries is hash-partitioned, and the documents are scanned once per partition.

    An item of fewer than ``shingle_words`` words is a single shingle, so it must match in full.
    Null texts and items without words match nothing. Duplicate documents and items are reported
    once, and ties go to the earliest passage.
    """
    with temporary_compressed_tables(docs.sparkSession, "benchmark") as store:
        items = store(_prepare_benchmark_items(benchmark, shingle_words))
        weights = _compute_shingle_weights(items, store)
        anchors = store(_anchors(weights, threshold))
        entries_by_size = dict(anchors.groupBy("size").count().collect()) or {
            shingle_words: 1
        }
        n_scans = math.ceil(sum(entries_by_size.values()) / entries_per_scan)
        windows = _document_windows(docs, sorted(entries_by_size))
        partition = F.pmod(F.xxhash64("item", "words"), F.lit(n_scans))
        regions = [
            store(
                _find_candidate_regions(
                    windows, anchors.filter(partition == scan), shingle_words
                )
            )
            for scan in range(n_scans)
        ]
        scored = _score_passages(reduce(DataFrame.union, regions).distinct(), weights)
        best = F.max(F.struct("similarity", (-F.col("first_word")).alias("earliness")))
        matches = (
            scored.filter(F.col("similarity") >= threshold)
            .groupBy("key.doc_id", "key.text_hash", "item_id")
            .agg(
                best["similarity"].alias("similarity"),
                (-best["earliness"]).alias("first_word"),
            )
        )
        return materialize_compressed(matches, "contamination")


def contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match for each input row.

    The match columns are ``item_id``, ``first_word`` (both null if none) and ``similarity`` (or 0).
    """
    best = F.min(
        F.struct((-F.col("similarity")).alias("distance"), "item_id", "first_word")
    )
    match_summary = matches.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        F.count("*").alias("n_items"), best.alias("best")
    )
    return (
        docs.select(row_key().alias("key"))
        .join(match_summary, "key", "left")
        .select(
            "key.doc_id",
            F.col("best").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce(-F.col("best.distance"), F.lit(0.0)).alias("similarity"),
            "best.item_id",
            "best.first_word",
        )
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` in which :func:`find_contamination` finds a benchmark item."""
    matches = find_contamination(docs, benchmark, **options)
    return anti_join_keys(
        docs, row_key(), matches.select(F.struct("doc_id", "text_hash"))
    )


def _words() -> Column:
    return F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _explode_shingle_windows(texts: DataFrame) -> DataFrame:
    """Emit one row per ``start`` position at which ``words`` has a shingle of length ``size``."""
    starts = F.sequence(F.lit(0), F.size("words") - F.col("size"))
    return texts.filter(F.size("words") >= F.col("size")).withColumn(
        "start", F.explode(starts)
    )


def _shingle() -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, F.col("size")), " ").alias(
        "shingle"
    )


def _shingle_hash(max_size: int) -> Column:
    """Hash a window's words directly to avoid building the shingle string."""
    words = [
        F.expr(f"if({i} < size, words[start + {i}], NULL)") for i in range(max_size)
    ]
    return F.xxhash64(*words).alias("hash")


def _similarity(weight_sum: Column) -> Column:
    return F.round(weight_sum, 9).cast("double")


def _prepare_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    n_words = F.size("words")
    items = benchmark.select("item_id", _words().alias("words")).distinct()
    size = F.least(n_words, F.lit(shingle_words))
    return items.filter(n_words > 0).withColumns(
        {"item": F.monotonically_increasing_id(), "n_words": n_words, "size": size}
    )


def _compute_shingle_weights(items: DataFrame, store: Materializer) -> DataFrame:
    """Return the normalized weight (``share``) of each distinct ``shingle`` in each ``item``."""
    item_cols = ["item", "item_id", "n_words", "size"]
    text_hash = F.xxhash64("words")
    shingles = (
        _explode_shingle_windows(items.withColumn("text", text_hash))
        .select(*item_cols, "text", _shingle())
        .distinct()
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (1 / F.count_distinct("text")).alias("weight"), F.count("*").alias("uses")
    )
    weighted = salted_join(shingles, store(shingle_stats), "shingle", counts="uses")
    share = F.expr("weight / sum(weight) OVER (PARTITION BY item)").cast(_WEIGHT_TYPE)
    return store(weighted.select(*item_cols, "shingle", share.alias("share")))


def _anchors(weights: DataFrame, threshold: float) -> DataFrame:
    """Return anchor windows, omitting the lowest-weight shingles that sum to below ``threshold``."""
    cumsum = F.sum("share").over(Window.partitionBy("item").orderBy("share", "shingle"))
    anchors = weights.withColumn("reach", _similarity(cumsum)).filter(
        F.col("reach") >= threshold
    )
    words = F.split("shingle", " ").alias("words")
    return anchors.select("item", "n_words", "size", words, F.lit(0).alias("start"))


def _document_windows(docs: DataFrame, sizes: list[int]) -> DataFrame:
    texts = docs.select(row_key().alias("key"), _words().alias("words"))
    return _explode_shingle_windows(texts.withColumn("size", F.explode(F.lit(sizes))))


def _find_candidate_regions(
    windows: DataFrame, anchors: DataFrame, max_size: int
) -> DataFrame:
    """Return the ``words`` from ``offset`` that cover all passages around an anchor of ``item``.

    Offsets are aligned to multiples of the item's length, so nearby anchors share a region.
    """
    index = anchors.select("item", "n_words", "size", _shingle_hash(max_size))
    hits = windows.select("*", _shingle_hash(max_size)).join(
        F.broadcast(index), ["hash", "size"]
    )
    start, length = F.col("start"), F.col("n_words")
    offset = F.greatest(start - start % length - length, F.lit(0))
    words = F.slice("words", offset + 1, 3 * length).alias("words")
    return hits.select("key", "item", "size", offset.alias("offset"), words).distinct()


def _score_passages(regions: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the sliding-window ``similarity`` at each ``first_word`` where it changes.

    A shingle contributes from the first passage that contains it but not its previous occurrence,
    through the passage that starts with it. Duplicates and overlapping regions thus count once.
    """
    pos = (F.col("offset") + F.col("start")).alias("at")
    shingles = _explode_shingle_windows(regions).select(
        "key", pos, F.struct("item", _shingle()).alias("pair")
    )
    join_key = F.struct("item", "shingle").alias("pair")
    keyed_weights = weights.select(
        join_key, "item", "item_id", "n_words", "size", "share"
    )
    hits = salted_join(shingles, keyed_weights, "pair", max_keys=weights.count())

    prev_pos = F.lag("at", 1, -1).over(
        Window.partitionBy("key", "item", "pair").orderBy("at")
    )
    span_start = F.greatest(
        F.col("at") + F.col("size") - F.col("n_words"), prev_pos + 1
    )
    spans = hits.repartition("key", "item").withColumn("enters", span_start)
    deltas = spans.selectExpr(
        "key",
        "item",
        "item_id",
        "stack(2, enters, share, at + 1, -share) AS (first_word, change)",
    )
    cumsum = F.sum("change").over(
        Window.partitionBy("key", "item").orderBy("first_word")
    )
    return deltas.withColumn("similarity", _similarity(cumsum))
