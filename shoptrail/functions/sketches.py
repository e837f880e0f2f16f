"""Mergeable distinct-count sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 HyperLogLog registers: at most 16 kB per sketch and a standard error of 0.8%. Exact at low cardinality.
HLL_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), HLL_BITS)
