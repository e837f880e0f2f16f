"""Top-N selection and row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_INDEX_BUCKETS = 1_024


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based ``rank``. Only those ``n`` rows are ranked in a single task."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group, regardless of
    group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def with_row_index(df: DataFrame, key: str, index_col: str) -> DataFrame:
    """Add a contiguous 0-based row index in an arbitrary but deterministic order.

    ``df`` must be materialized and unique on ``key``. Rows are numbered within hash buckets, so only the
    ``ROW_INDEX_BUCKETS`` bucket counts are processed in a single task.
    """
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(key), ROW_INDEX_BUCKETS))
    offset = F.sum("count").over(Window.orderBy("_bucket")) - F.col("count")
    bucket_offsets = (
        df.groupBy("_bucket").count().select("_bucket", offset.alias(index_col))
    )
    local_index = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    return (
        df.join(F.broadcast(bucket_offsets), "_bucket")
        .withColumn(index_col, F.col(index_col) + local_index)
        .drop("_bucket")
    )
