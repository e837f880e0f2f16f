"""Exact integer quantiles computed from a distributed histogram."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.sequences import with_running_total
from shoptrail.workspace import materialize

VALUES_PER_SLICE = 1 << 16


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return one row per key and distinct value, with ``frequency``, its cumulative sum ``running``, and ``total``."""
    frequency = F.sum(weight_col) if weight_col else F.count("*")
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(frequency.alias("frequency"))
    )
    return with_running_total(
        histogram, keys, [value_col], "frequency", VALUES_PER_SLICE
    )


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a cumulative histogram."""
    return F.min(
        F.when(F.col("running") * 100 >= F.col("total") * percent, F.col(value_col))
    )
