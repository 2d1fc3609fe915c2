"""Helpers to avoid re-evaluating expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``expression`` only once per row.

    Spark inlines a projected expression into the filters and lambdas that use it, which evaluates
    it again. It cannot inline across a generator, so the expression is wrapped in ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
