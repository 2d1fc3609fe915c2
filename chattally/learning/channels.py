"""Predict a message's channel from its words alone.

The model is multinomial naive Bayes with Laplace smoothing, stored as two tables with no size
limit. A channel's score for a message with ``n`` in-vocabulary words is::

    log(messages) - n * log(channel word total + vocabulary size) + sum of log(1 + word count)

Only words seen in the channel contribute to the sum, so it is computed with a join on words. Among
channels that share no words with a message, only the highest-scoring one for its ``n`` matters.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.analytics.totals import word_lists
from chattally.operators.skew import salted_join
from chattally.operators.word_set import WordSet
from chattally.schemas import empty_dataframe
from chattally.workspace import cached, materialize, temporary_tables

PREDICTIONS_SCHEMA = "message_id bigint, channel string, predicted_channel string"

_WORDS_SCHEMA = "word string, candidate string, count bigint"
_CHANNELS_SCHEMA = "candidate string, prior double, cost double"
# The join fans each word out to every channel that uses it, so salt hot keys at a low threshold.
_WORDS_PER_SHARD = 100_000


def train(messages: DataFrame, stop_words: WordSet, model_path: str) -> bool:
    """Count words per channel and save the model to a new folder at ``model_path``.

    Returns False without saving if no message has both a channel and at least one word.
    """
    examples = word_lists(
        messages.filter(F.col("channel").isNotNull()), stop_words, "channel"
    )
    # Append a null sentinel word to each message so the same aggregation also counts messages.
    word = F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word")
    word_channel_pairs = examples.select(word, F.col("channel").alias("candidate"))
    with cached(word_channel_pairs.groupBy("word", "candidate").count()) as counts:
        vocab_size = counts.agg(F.count_distinct("word")).first()[0]
        if not vocab_size:
            return False
        is_word = F.col("word").isNotNull()
        counts.filter(is_word).write.parquet(f"{model_path}/words")
        counts.groupBy("candidate").agg(
            F.log(F.sum(F.when(~is_word, F.col("count")))).alias("prior"),
            F.log(F.sum(F.when(is_word, F.col("count"))) + vocab_size).alias("cost"),
        ).write.parquet(f"{model_path}/channels")
    return True


def predict(messages: DataFrame, stop_words: WordSet, model_path: str) -> DataFrame:
    """Return the ``predicted_channel`` and actual ``channel`` of each message that has words.

    Out-of-vocabulary words are ignored. Ties are broken by ascending channel name.
    """
    spark = messages.sparkSession
    counts = spark.read.schema(_WORDS_SCHEMA).parquet(f"{model_path}/words")
    channels = spark.read.schema(_CHANNELS_SCHEMA).parquet(f"{model_path}/channels")
    join_options = {"max_keys": counts.count(), "rows_per_shard": _WORDS_PER_SHARD}
    with temporary_tables(spark, "channel-scores") as materializer:
        examples = materializer(word_lists(messages, stop_words, "channel"))
        words = examples.select("message_id", F.explode("words").alias("word"))
        known_words = salted_join(
            words, counts.select("word").distinct(), "word", "left_semi", **join_options
        )
        lengths = known_words.groupBy("message_id").agg(F.count("*").alias("n"))
        examples = materializer(
            examples.drop("words").join(lengths, "message_id", "left").fillna({"n": 0})
        )

        word_gains = salted_join(words, counts, "word", **join_options).withColumn(
            "gain", F.log1p("count")
        )
        baselines = examples.join(
            F.broadcast(_best_baseline_by_length(examples, channels)), "n"
        )
        gains = (
            word_gains.unionByName(
                baselines.withColumn("gain", F.lit(0.0)), allowMissingColumns=True
            )
            .groupBy("message_id", "candidate")
            .agg(F.sum("gain").alias("gain"))
        )
        scored = salted_join(gains, channels, "candidate", max_keys=channels.count())
        loss = F.col("n") * F.col("cost") - F.col("prior") - F.col("gain")
        best_channel = F.min(F.struct(loss, "candidate"))["candidate"].alias(
            "predicted_channel"
        )
        predictions = (
            scored.join(examples, "message_id")
            .groupBy("message_id", "channel")
            .agg(best_channel)
        )
        return materialize(predictions, "channel-predictions")


def backtest(
    messages: DataFrame, stop_words: WordSet, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on messages sent before ``cutoff`` and predict on labeled messages from then on."""
    if not train(messages.filter(F.col("sent_at") < cutoff), stop_words, model_path):
        return empty_dataframe(messages.sparkSession, PREDICTIONS_SCHEMA)
    test_df = messages.filter(
        (F.col("sent_at") >= cutoff) & F.col("channel").isNotNull()
    )
    return predict(test_df, stop_words, model_path)


def _best_baseline_by_length(examples: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the best baseline ``candidate`` per ``n``. Max message length bounds the row count."""
    lengths = examples.agg(F.collect_set("n")).scalar()
    loss = F.col("n") * F.col("cost") - F.col("prior")
    return (
        channels.withColumn("lengths", lengths)
        .withColumn("n", F.explode("lengths"))
        .groupBy("n")
        .agg(F.min(F.struct(loss, "candidate"))["candidate"].alias("candidate"))
    )
