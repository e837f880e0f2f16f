"""Skew-resistant equi-joins that spread hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.sizes import total_bytes
from shoptrail.settings import get_size_in_bytes
from shoptrail.workspace import materialize, get_materialization_info

ROWS_PER_SALT = 10_000
MAX_SALTED_KEYS = 100_000
ROWS_PER_TILE = 1_000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    part_of: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``facts`` to a ``dimension`` with few rows per key.

    Uses a broadcast join if the dimension's measured size allows, and a salted join otherwise. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. A materialized dimension's size is recorded at write time.
    If the dimension is only a renaming or subset of a materialized table, pass that table as ``part_of`` to reuse
    its size. Measuring any other dimension takes an extra scan.
    """
    if fits_broadcast_threshold(dimension if part_of is None else part_of):
        return facts.join(F.broadcast(dimension), list(keys), how)
    return salted_join(facts, dimension, keys, how)


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Hold the uncompressed size of ``rows`` against ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = broadcast_limit(df.sparkSession)
    if threshold <= 0:
        return False
    size = (
        info.size
        if (info := get_materialization_info(df))
        else df.agg(total_bytes(df)).first()[0]
    )
    return size is not None and size <= threshold


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    return get_size_in_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join, salting each hot key in ``facts`` to spread it across several tasks.

    Only dimension rows with hot keys are replicated. The broadcast list of hot keys is capped at ``MAX_SALTED_KEYS``
    hashes, so any key excluded by the cap accounts for less than 1 / ``MAX_SALTED_KEYS`` of the rows.
    """
    max_salts = 4 * get_shuffle_partitions(facts.sparkSession)
    key_hash = F.xxhash64(*keys)
    hot_keys = materialize(
        facts.groupBy(key_hash.alias("_key"))
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .select(
            "_key",
            F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(max_salts)).alias(
                "_salts"
            ),
        )
    )
    if not get_materialization_info(hot_keys).rows:
        return facts.join(dimension, list(keys), how)

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(hot_keys), key_hash == F.col("_key"), "left").fillna(
            {"_salts": 1}
        )

    # Hashing the partition id spreads duplicate rows and, unlike a random salt, is stable across task retries.
    row_hash = F.xxhash64(F.spark_partition_id(), *facts.columns)
    salted_facts = (
        with_salt_count(facts)
        .withColumn("_salt", F.pmod(row_hash, "_salts"))
        .drop("_key", "_salts")
    )
    replicated_dim = (
        with_salt_count(dimension)
        .withColumn("_salt", explode_range("_salts"))
        .drop("_key", "_salts")
    )
    return salted_facts.join(replicated_dim, [*keys, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Run a many-to-many inner join, splitting each hot key's cross product into tiles.

    Each tile has about ``rows_per_tile`` rows per side and is joined independently. Both inputs are scanned more
    than once, so materialize them first.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    hot_keys = materialize(
        tagged_keys.groupBy(*keys)
        .agg(
            F.ceil(F.count_if("_left") / rows_per_tile).alias("_rows"),
            F.ceil(F.count_if(~F.col("_left")) / rows_per_tile).alias("_columns"),
        )
        .filter(F.greatest("_rows", "_columns") > 1)
    )
    if not get_materialization_info(hot_keys).rows:
        return repartition_by_keys(left, *keys).join(right, list(keys))

    def assign_tiles(df: DataFrame, bucket_col: str, replica_col: str) -> DataFrame:
        return (
            lookup(df, hot_keys, keys, "left")
            .fillna({"_rows": 1, "_columns": 1})
            .withColumn(bucket_col, F.pmod(F.xxhash64(*df.columns), bucket_col))
            .withColumn(replica_col, explode_range(replica_col))
        )

    tile_keys = [*keys, "_rows", "_columns"]
    joined = repartition_by_keys(
        assign_tiles(left, "_rows", "_columns"), *tile_keys
    ).join(assign_tiles(right, "_columns", "_rows"), tile_keys)
    return joined.drop("_rows", "_columns")


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition ``df`` across all shuffle partitions before a step that is expensive for its input size.

    An explicit partition count stops adaptive query execution (AQE) from coalescing the partitions by size.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def explode_range(count: str) -> Column:
    """Generate one row for each integer from 0 to ``count`` - 1."""
    return F.explode(F.when(F.col(count) > 0, F.sequence(F.lit(0), F.col(count) - 1)))
