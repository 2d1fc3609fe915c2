"""Live word rankings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chattally.analytics.reports import TOP_WORDS, ranking_order
from chattally.analytics.totals import filter_dated, word_counts
from chattally.functions.times import month_label, utc_month
from chattally.operators.ranking import top_k, top_k_per_group
from chattally.operators.word_set import WordSet
from chattally.streaming.live_table import LiveTable


class MonthlyTopWords(LiveTable):
    """The top ``k`` words per month; late messages count toward the month they were sent in.

    Totals only increase, so a month's new top k comes from its previous top k and the words updated
    in the batch. A batch therefore never ranks a month's whole vocabulary. Rows are keyed by rank,
    so a word that drops out of the top k is overwritten.
    """

    schema = "month string, place int, word string, count bigint"
    keys = ("month", "place")

    def __init__(
        self, spark: SparkSession, folder: str, stop_words: WordSet, k: int = TOP_WORDS
    ):
        super().__init__(spark, folder)
        self._stop_words, self._k = stop_words, k

    def changes(self, messages: DataFrame) -> DataFrame:
        return word_counts(
            filter_dated(messages),
            self._stop_words,
            utc_month("sent_at").alias("month"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_top_k = self._rank(batch).withColumns(
            {"month": month_label("month"), "new": F.lit(True)}
        )
        candidates = (
            self.table.read()
            .unionByName(batch_top_k, allowMissingColumns=True)
            .withColumn("touched", F.bool_or("new").over(Window.partitionBy("month")))
            .filter("touched")
            .groupBy("month", "word")
            .agg(F.max("count").alias("count"))
        )
        super().apply(self._rank(candidates), batch_id)

    def _rank(self, counts: DataFrame) -> DataFrame:
        return top_k_per_group(counts, ["month"], ranking_order("word"), self._k)


class FrequentWords(LiveTable):
    """The most frequent words in a stream, from a Misra-Gries summary of ``capacity`` counters.

    After ``total`` word occurrences, a stored count underestimates the true count by less than
    ``total / capacity``, regardless of batch boundaries (Agarwal et al., "Mergeable summaries",
    2012). The table is the only state; the row with a null word stores the exact total.
    """

    schema = "word string, count bigint"
    keys = ("word",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: WordSet,
        capacity: int = 2_000,
    ):
        super().__init__(spark, folder)
        self._stop_words = stop_words
        self._capacity = capacity

    def changes(self, messages: DataFrame) -> DataFrame:
        return messages.select("message")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts = word_counts(batch, self._stop_words)
        with_total = counts.withColumn("word", F.explode(F.array("word", F.lit(None))))
        merged = self.table.read().unionByName(with_total)
        merged = merged.groupBy("word").agg(F.sum("count").alias("count"))

        # Rank order: the total row, the counters to keep, then the counter that sets the decrement.
        cutoff_rank = self._capacity + 2
        ranked = top_k(
            merged, [F.desc("count"), F.asc_nulls_first("word")], cutoff_rank
        )
        cutoff = F.max(
            F.when(F.col("place") == cutoff_rank, F.col("count")).otherwise(0)
        )
        decrement = F.when(F.col("word").isNull(), 0).otherwise(
            cutoff.over(Window.partitionBy())
        )
        summary = ranked.withColumn("count", F.col("count") - decrement).filter(
            F.col("count") > 0
        )
        self.table.replace(summary, progress=batch_id)

    def read(self) -> DataFrame:
        """Return ``word``, ``count`` and ``total`` for the words guaranteed to be frequent.

        Includes every word with a relative frequency of at least ``2 / capacity``, and none below
        ``1 / capacity``.
        """
        summary = self.table.read().withColumn(
            "total", F.max("count").over(Window.partitionBy())
        )
        is_frequent = F.col("count") * self._capacity >= F.col("total")
        return summary.filter(F.col("word").isNotNull() & is_frequent)
