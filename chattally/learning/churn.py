"""Predict user churn risk from historical message activity."""

import math
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chattally.analytics.totals import filter_with_author, filter_dated
from chattally.functions.times import to_micros
from chattally.workspace import materialize

HORIZON = timedelta(days=180)

_RECENT_DAYS = (30, 90, 180)


def build_churn_features(
    messages: DataFrame, cutoffs: list[datetime], horizon: timedelta
) -> DataFrame:
    """Build one row per ``cutoff`` and user active before it, in a single pass over the messages.

    ``messages_before``, ``silent_days`` and ``features`` describe activity before the cutoff. The
    ``churned`` label is true if the user sent no messages within ``horizon`` from the cutoff.
    """
    offset_micros = F.unix_micros("sent_at") - F.unix_micros("cutoff")
    age_days = F.when(offset_micros < 0, -offset_micros / to_micros(timedelta(days=1)))
    recent_counts = {
        f"last_{days}_days": F.count_if(age_days <= days) for days in _RECENT_DAYS
    }
    feature_exprs = {
        "messages_before": F.count(age_days),
        "silent_days": F.min(age_days),
        "known_days": F.max(age_days),
        **recent_counts,
    }
    return (
        filter_with_author(filter_dated(messages))
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .groupBy("user_id", "cutoff")
        .agg(
            (
                F.count_if((offset_micros >= 0) & (offset_micros < to_micros(horizon)))
                == 0
            ).alias("churned"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
        .filter(F.col("messages_before") > 0)
        .withColumn("features", F.array(*map(F.log1p, feature_exprs)))
        .drop("known_days", *recent_counts)
    )


def predict_churn_risk(
    messages: DataFrame, cutoff: datetime, horizon: timedelta = HORIZON
) -> DataFrame:
    """Return each user's churn ``risk`` and actual outcome over ``horizon`` from ``cutoff``.

    A logistic regression is trained on a cutoff one horizon earlier, so all training labels are
    known at ``cutoff``. Later messages determine ``churned`` but never leak into the risk. One
    synthetic example per class is added so the model can be fitted with any number of users.
    """
    train_cutoff = cutoff - horizon
    activity = materialize(
        build_churn_features(messages, [train_cutoff, cutoff], horizon), "user-activity"
    )
    train_df, test_df = (
        activity.filter(F.col("cutoff") == ts) for ts in (train_cutoff, cutoff)
    )
    return test_df.select(
        "user_id", "messages_before", "churned", _fit_risk_expression(train_df, horizon)
    )


def _fit_risk_expression(train_df: DataFrame, horizon: timedelta) -> Column:
    """Fit the model and return it as a column expression, so executors need no model object."""
    examples = train_df["features", "churned"].union(
        _prior_examples(train_df.sparkSession, horizon)
    )
    examples = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("churned").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(examples)
    terms = (
        F.get("features", i) * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return (1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))).alias("risk")


def _prior_examples(spark: SparkSession, horizon: timedelta) -> DataFrame:
    """Build two synthetic users: one retained and active daily, one churned after a single post."""
    days = horizon / timedelta(days=1)
    retained_user = [days, 1, days, *(min(lookback, days) for lookback in _RECENT_DAYS)]
    churned_user = [
        1,
        days,
        days,
        *(int(days <= lookback) for lookback in _RECENT_DAYS),
    ]
    features = F.lit(
        [[math.log1p(x) for x in user] for user in (retained_user, churned_user)]
    )
    return spark.range(2, numPartitions=1).select(
        features[F.col("id")], F.col("id") == 1
    )
