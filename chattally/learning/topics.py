"""Topic modelling of chat messages, with each topic's monthly share.

The model is probabilistic latent semantic analysis (Hofmann, 1999), fitted by expectation
maximisation (EM). Every iteration scans all conversations. The full vocabulary is hashed into a
fixed number of buckets and weighted by IDF, so the model size is independent of the vocabulary.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chattally.analytics.totals import filter_dated
from chattally.functions.text import tokenize
from chattally.functions.times import month_label, utc_day, utc_month
from chattally.operators.ranking import top_k_per_group
from chattally.operators.skew import salted_join
from chattally.operators.word_set import WordSet
from chattally.schemas import empty_dataframe
from chattally.workers import Batches, map_batches
from chattally.workspace import materialize, temporary_tables

TOPIC_SHARES_SCHEMA = (
    "month string, topic int, top_words string, messages double, share double"
)

NUM_TOPICS = 12
MESSAGES_PER_DOCUMENT = 50

# The model has one weight per topic and hash bucket, and is broadcast to every executor.
NUM_BUCKETS = 1 << 17

_STEPS = 12
_FITS_PER_STEP = 12
_BUCKETS_PER_ROW = 1 << 10
_SMOOTHING = 0.1
_WORDS_PER_LABEL = 8
_DAYS = 31


def build_conversations(messages: DataFrame, stop_words: WordSet) -> DataFrame:
    """Group messages into training documents with columns ``month``, ``messages`` and ``words``.

    A single message is too short to capture word co-occurrence. Each channel-month is split into
    day ranges of about :data:`MESSAGES_PER_DOCUMENT` messages, and sharded further by message id
    where single days exceed that. Every text belongs to exactly one document, and even a month
    whose messages all fall on one day yields documents of only 31 times the target size.
    """
    group_key = F.struct("server_id", "channel", utc_month("sent_at").alias("month"))
    dated = filter_dated(messages).select(
        group_key.alias("talk"), "message_id", "sent_at", "message"
    )
    sizes = dated.groupBy("talk").agg(
        F.ceil(F.count("*") / MESSAGES_PER_DOCUMENT).alias("pieces")
    )
    large_groups = materialize(sizes.filter(F.col("pieces") > 1), "busy-channels")

    n_docs = F.coalesce("pieces", F.lit(1))
    day_range = F.floor(
        (F.dayofmonth(utc_day("sent_at")) - 1) * F.least(n_docs, F.lit(_DAYS)) / _DAYS
    )
    shard = F.pmod(F.xxhash64("message_id"), F.ceil(n_docs / _DAYS))
    document_keys = ["talk", "run", "hand"]
    text = F.concat_ws(" ", F.collect_list("message"))
    documents = (
        salted_join(dated, large_groups, "talk", "left", max_keys=large_groups.count())
        .filter(F.col("message") != "")
        .select("talk", day_range.alias("run"), shard.alias("hand"), "message")
        .repartition(*document_keys)
        .groupBy(document_keys)
        .agg(
            F.count("*").alias("messages"),
            F.array_append(tokenize(text), "").alias("words"),
        )
    )
    # The empty-string sentinel preserves documents that contain only stop words.
    words = F.array_remove("words", "").alias("words")
    return stop_words.remove_from_lists(documents).select(
        "talk.month", "messages", words
    )


def topic_shares(
    messages: DataFrame, stop_words: WordSet, topics: int = NUM_TOPICS, seed: int = 1
) -> DataFrame:
    """Return one row per ``month`` and ``topic``, with the topic's ``top_words``.

    A conversation's ``messages`` are allocated by its topic mixture, or evenly if it has no words.
    They therefore sum to the number of dated messages with text, and each month's ``share`` values
    sum to 1. Topic numbering and boundaries may change with the seed.
    """
    spark = messages.sparkSession
    with temporary_tables(spark, "conversations") as store:
        documents = build_conversations(messages, stop_words)
        documents = store(
            documents.withColumn("buckets", F.transform("words", _bucket))
        )
        n_docs = documents.count()
        if not n_docs:
            return empty_dataframe(spark, TOPIC_SHARES_SCHEMA)
        model = _TopicModel(_compute_idf(documents, n_docs), topics, seed)
        for _ in range(_STEPS):
            model.update(_expected_counts(documents, model))
        monthly = _messages_by_month(documents, model)
        labelled = monthly.join(
            F.broadcast(_label_topics(documents, model)), "topic", "left"
        )
        share = F.col("messages") / F.sum("messages").over(Window.partitionBy("month"))
        shares = labelled.select(
            "month", "topic", "top_words", "messages", share.alias("share")
        )
        return materialize(shares.fillna({"top_words": ""}), "topic-months")


class _TopicModel:
    """PLSA parameters: ``chances`` holds P(bucket | topic) and ``rarity`` each bucket's IDF."""

    def __init__(self, idf: np.ndarray, topics: int, seed: int):
        self.rarity, self.topics = idf, topics
        self.update(np.random.default_rng(seed).gamma(10, size=(NUM_BUCKETS, topics)))

    def update(self, counts: np.ndarray) -> None:
        smoothed = counts + _SMOOTHING * (self.rarity > 0)[:, None]
        self.chances = (smoothed / np.maximum(smoothed.sum(axis=0), _SMOOTHING)).astype(
            np.float32
        )

    def fit(
        self, documents: pa.ListArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each document's topic mixture, its buckets, and their expected counts per topic."""
        values = documents.values.to_numpy()
        for start, end in pairwise(documents.offsets.to_pylist()):
            buckets, counts = np.unique(values[start:end], return_counts=True)
            probs = self.chances[buckets].astype(float)
            tf_idf = counts * self.rarity[buckets]
            mixture = np.ones(self.topics)
            for _ in range(_FITS_PER_STEP):
                mixture = mixture * (tf_idf / (probs @ mixture) @ probs) + _SMOOTHING
            topic_counts = probs * mixture * (tf_idf / (probs @ mixture))[:, None]
            yield mixture / mixture.sum(), buckets, topic_counts


def _bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), F.lit(NUM_BUCKETS))


def _compute_idf(documents: DataFrame, n_docs: int) -> np.ndarray:
    """Return the inverse document frequency of each bucket, or 0 for unused buckets."""
    buckets = documents.select(F.explode(F.array_distinct("buckets")).alias("bucket"))
    doc_freq = buckets.groupBy("bucket").count().toArrow()
    idf = np.zeros(NUM_BUCKETS)
    idf[doc_freq["bucket"].to_numpy()] = np.log(
        (n_docs + 1) / doc_freq["count"].to_numpy()
    )
    return idf


def _expected_counts(documents: DataFrame, model: _TopicModel) -> np.ndarray:
    """Run the E-step: compute partial counts in each task, then merge them by bucket range."""
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    def to_batches(ranges: dict[int, np.ndarray]) -> Batches:
        rows = [
            {"range": index, "counts": counts.tobytes()}
            for index, counts in ranges.items()
        ]
        return [pa.RecordBatch.from_pylist(rows)] if rows else []

    def compute_partial_counts(batches: Batches) -> Batches:
        counts = np.zeros(model_bc.value.chances.shape)
        for batch in batches:
            for _, buckets, topic_counts in model_bc.value.fit(batch["buckets"]):
                counts[buckets] += topic_counts
        yield from to_batches(
            dict(enumerate(np.split(counts, NUM_BUCKETS // _BUCKETS_PER_ROW)))
        )

    def merge(batches: Batches) -> Batches:
        sums = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["range"]] = sums.get(row["range"], 0) + np.frombuffer(
                row["counts"]
            )
        yield from to_batches(sums)

    schema = "range bigint, counts binary"
    partials = map_batches(documents.select("buckets"), compute_partial_counts, schema)
    total = (
        map_batches(partials.repartition("range"), merge, schema)
        .toArrow()
        .sort_by("range")
    )
    model_bc.destroy()
    return np.frombuffer(b"".join(total["counts"].to_pylist())).reshape(NUM_BUCKETS, -1)


def _messages_by_month(documents: DataFrame, model: _TopicModel) -> DataFrame:
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def infer_mixture(buckets: pa.Array) -> pa.Array:
        return pa.array([mixture for mixture, _, _ in model_bc.value.fit(buckets)])

    topic_weights = F.posexplode_outer(infer_mixture("buckets")).alias("topic", "part")
    return (
        documents.select(month_label("month").alias("month"), "messages", topic_weights)
        .groupBy("month", "topic")
        .agg(F.sum(F.col("messages") * F.col("part")).alias("messages"))
    )


def _label_topics(documents: DataFrame, model: _TopicModel) -> DataFrame:
    """Label each topic with the words that are both frequent in it and specific to it."""
    model_bc = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def score_specificity(buckets: pa.Array) -> pa.Array:
        probs, idf = (
            table[buckets] for table in (model_bc.value.chances, model_bc.value.rarity)
        )
        return pa.array(
            list(idf[:, None] * (probs / probs.sum(axis=1, keepdims=True)) ** 2)
        )

    counts = documents.select(F.explode("words").alias("word")).groupBy("word").count()
    scores = F.posexplode_outer(score_specificity(_bucket(F.col("word")))).alias(
        "topic", "part"
    )
    scored = counts.select("*", scores).withColumn(
        "relevance", F.col("count") * F.col("part")
    )
    top_words = top_k_per_group(
        scored, ["topic"], [F.desc("relevance"), "word"], _WORDS_PER_LABEL
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(ranked_words, " ").alias("top_words")
    )
