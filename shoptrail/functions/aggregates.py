"""Aggregate expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def most_frequent(column: str, count_column: str) -> Column:
    """Return the value of ``column`` with the highest ``count_column``, breaking ties by smallest value."""
    return F.min(
        F.struct((-F.col(count_column)).alias("order"), F.col(column).alias("value"))
    )["value"]
