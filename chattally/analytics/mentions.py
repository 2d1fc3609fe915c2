"""Graph analytics on user mentions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.analytics.totals import filter_with_author
from chattally.functions.text import mentioned_ids
from chattally.operators.graph import connected_components, page_rank


def mention_edges(messages: DataFrame) -> DataFrame:
    """Count mentions (``weight``) from ``source`` to ``target`` user, excluding self-mentions."""
    return (
        filter_with_author(messages)
        .filter(F.col("message").contains("<@"))
        .select("user_id", F.explode(mentioned_ids("message")))
        .toDF("source", "target")
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def mention_pagerank(messages: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute ``mentions_received`` and a PageRank ``score`` for each user in the mention graph."""
    ranks = page_rank(mention_edges(messages), iterations)
    return ranks.toDF("user_id", "mentions_received", "score")


def mention_components(messages: DataFrame) -> DataFrame:
    """Return each user's connected component as ``group_id`` (smallest id) and ``group_size``."""
    components = connected_components(mention_edges(messages))
    return components.toDF("user_id", "group_id", "group_size")
