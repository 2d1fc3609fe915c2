"""Named batch queries for message tokens and totals by word, month and user."""

from pyspark.sql import DataFrame, SparkSession

from chattally.analytics import totals
from chattally.plans import inputs, sql


def message_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize messages into one row per normalized word, with its position and event time."""
    return totals.message_tokens(inputs.messages(spark, data_dir))


MESSAGE_TOKENS_SQL = f"""
SELECT message_id, generate_subscripts(list, 1)::INT AS token_no, unnest(list) AS word, sent_at
FROM (SELECT *, {sql.tokenize("message")} AS list FROM chat_messages)
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across all messages, stripping non-ASCII characters and excluding stop words."""
    return totals.word_counts(*inputs.text(spark, data_dir))


WORD_COUNTS_SQL = (
    f"WITH {sql.words_cte()} SELECT word, count(*) AS count FROM words GROUP BY word"
)


def word_counts_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words, preserving accented and non-Latin letters so that all stop words can match."""
    return totals.word_counts(*inputs.text(spark, data_dir), alphabet="unicode")


_UNICODE_WORDS = sql.words_cte(breaks="\u2019", kept=r"\p{L}\p{N}")
UNICODE_WORD_COUNTS_SQL = f"""
WITH {_UNICODE_WORDS} SELECT word, count(*) AS count FROM words GROUP BY word
"""


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per UTC month."""
    return totals.monthly_counts(inputs.messages(spark, data_dir))


MONTHLY_COUNTS_SQL = f"""
SELECT {sql.month("sent_at")} AS month, count(*) AS count FROM chat_messages GROUP BY ALL
"""


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per user."""
    return totals.user_stats(inputs.messages(spark, data_dir))


USER_STATS_SQL = "SELECT user_id, count(*) AS count FROM chat_messages GROUP BY user_id"
