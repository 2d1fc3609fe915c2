"""Forecast each server's monthly message counts with a linear trend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattally.analytics.totals import filter_dated
from chattally.functions.times import month_label, month_number, utc_month
from chattally.workspace import materialize

MIN_HISTORY_MONTHS = 3
_EPSILON = 1e-6


def forecast_messages(messages: DataFrame, horizon_months: int = 3) -> DataFrame:
    """Return each server's monthly ``forecast``, starting with the latest (incomplete) month.

    A server's history spans its first month to the last complete month, with inactive months
    counted as 0. Zero counts add nothing to the least-squares sums, and the time-only sums have
    closed forms, so a single aggregation fits all servers without zero-filling missing months.
    """
    valid_messages = filter_dated(messages).filter(F.col("server_id").isNotNull())
    counts = valid_messages.groupBy(
        "server_id", utc_month("sent_at").alias("month")
    ).count()
    counts = materialize(counts, "server-months")
    latest_month = F.lit(counts.agg(F.max("month")).first()[0]).cast("date")

    # Offsets are relative to the latest month, so an n-month history spans -n to -1.
    month_offset = month_number("month") - month_number(latest_month)
    sums = (
        counts.filter(month_offset < 0)
        .groupBy("server_id")
        .agg(
            (-F.min(month_offset)).alias("history_months"),
            F.sum("count").alias("total"),
            F.sum(month_offset * F.col("count")).alias("moment"),
        )
        .filter(F.col("history_months") >= MIN_HISTORY_MONTHS)
    )
    n = F.col("history_months").cast("double")
    mean_offset = -(n + 1) / 2
    slope = (F.col("moment") - mean_offset * F.col("total")) / (n * (n * n - 1) / 12)
    prediction = F.col("total") / n + slope * (F.col("ahead") - mean_offset)
    return sums.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(horizon_months - 1)))
    ).select(
        "server_id",
        month_label(F.add_months(latest_month, F.col("ahead"))).alias("month"),
        "history_months",
        F.when(prediction < _EPSILON, 0.0).otherwise(prediction).alias("forecast"),
    )
