"""Helpers that prevent Spark from re-evaluating expensive per-row expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column whose expression is evaluated once per row, regardless of downstream use.

    Catalyst inlines a projected expression into every filter that references it, including those
    it infers before an ``explode``, so a line could be parsed several times. Wrapping the
    expression in a generator acts as an optimization barrier.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null, without re-evaluating its expression."""
    return with_column_once(df, column, F.col(column)).where(F.col(column).isNotNull())
