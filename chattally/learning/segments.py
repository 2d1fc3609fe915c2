"""Cluster users into segments by their hourly activity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.analytics.totals import filter_with_author, filter_dated
from chattally.functions.times import utc_hour
from chattally.operators.zero_fill import to_series
from chattally.workspace import materialize

NUM_SEGMENTS = 4
_MAX_FIT_ATTEMPTS = 20


def hour_profiles(messages: DataFrame) -> DataFrame:
    """Return each author's count of timestamped ``messages`` and their distribution by UTC hour."""
    counts = (
        filter_with_author(filter_dated(messages))
        .groupBy("user_id", utc_hour("sent_at").alias("hour"))
        .count()
    )
    total = F.aggregate(
        "series", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    proportions = F.transform("series", lambda count: count / F.col("messages"))
    return (
        to_series(counts, ["user_id"], "hour", range(24))
        .withColumn("messages", total)
        .select("user_id", "messages", proportions.alias("profile"))
    )


def user_segments(
    messages: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Assign each author a ``segment`` by k-means on hourly profiles, weighting users equally.

    Produces ``num_segments`` non-empty segments, unless there are fewer distinct profiles.
    """
    profiles = materialize(hour_profiles(messages), "hour-profiles")
    k = len(profiles.select("profile").distinct().take(num_segments))
    if k < 2:
        return profiles.select("user_id", "messages", F.lit(0).alias("segment"))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    return (
        _fit(features_df, k, seed)
        .transform(features_df)
        .select("user_id", "messages", "segment")
    )


def _fit(features_df: DataFrame, k: int, seed: int) -> KMeansModel:
    """Run k-means to convergence, retrying with a new initialization if any cluster is empty."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        kmeans = KMeans(
            k=k, initSteps=2 + attempt, maxIter=300, tol=1e-4, seed=seed + attempt
        )
        model = kmeans.setPredictionCol("segment").fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(
        f"found no {k} non-empty segments in {_MAX_FIT_ATTEMPTS} attempts"
    )
