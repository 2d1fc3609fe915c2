"""Filter DataFrames against a word set of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.operators.columns import with_column_once
from chattally.operators.skew import salted_join
from chattally.workspace import materialize

INLINE_LIMIT = 10_000

# Only entries matching this pattern can equal a token. They need no escaping in SQL literals.
_VALID_WORD_PATTERN = r"^[\p{L}\p{M}\p{N}_]+\z"


class WordSet:
    """A snapshot of a ``word`` column, read once so that a running job sees a fixed set.

    Up to ``inline_limit`` words are inlined in the query plan as a hash set, avoiding a join.
    Larger sets are materialized and joined, with frequent words salted to mitigate skew.
    """

    def __init__(self, words: DataFrame, inline_limit: int = INLINE_LIMIT):
        valid_words = words.select("word").filter(
            F.col("word").rlike(_VALID_WORD_PATTERN)
        )
        head = valid_words.take(inline_limit + 1)
        self._table = self._test = None
        if len(head) > inline_limit:
            self._table = materialize(valid_words.distinct(), "word-set")
        else:
            in_list = ", ".join(sorted({f"'{row.word}'" for row in head}))
            self._test = f"word IN ({in_list})" if in_list else "false"

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``word`` is in the set."""
        if self._table is None:
            return df.filter(self._test)
        return self._join(df, "left_semi")

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``word`` is not in the set."""
        if self._table is None:
            return df.filter(f"NOT {self._test}")
        return self._join(df, "left_anti")

    def count_others(self, df: DataFrame) -> DataFrame:
        """Count rows whose ``word`` is not in the set, grouped by all columns. Supports streaming.

        If the set requires a join, it runs after aggregation, when the join key is no longer skewed.
        """
        if self._table is None:
            return self.remove(df).groupBy(df.columns).count()
        counts = df.groupBy(df.columns).count()
        return counts.join(self._table, "word", "left_anti").select(counts.columns)

    def remove_from_lists(self, df: DataFrame) -> DataFrame:
        """Remove the set's words from each row's ``words`` array, preserving order.

        Rows left with an empty array are dropped. The other columns must form a unique key.
        """
        if self._table is None:
            filtered = F.expr(f"filter(words, word -> NOT {self._test})")
            return with_column_once(df, "words", filtered).filter(F.size("words") > 0)
        key_cols = [name for name in df.columns if name != "words"]
        filtered = self.remove(
            df.select(*key_cols, F.posexplode("words").alias("position", "word"))
        )
        ordered_words = F.sort_array(F.collect_list(F.struct("position", "word")))[
            "word"
        ]
        return (
            filtered.groupBy(*key_cols)
            .agg(ordered_words.alias("words"))
            .select(df.columns)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return salted_join(df, self._table, "word", how).select(df.columns)
