"""Helpers for Spark session defaults and temporary configuration overrides."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Rows take roughly 20x their Parquet size when sorted or grouped in memory.
SPLIT_BYTES = 8 << 20
ROWS_PER_PARTITION = 500_000

_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)


def apply_default_settings(spark: SparkSession, settings: dict[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    return unset_keys


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset settings. A query retains the settings it was started with."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for name in applied_keys:
            spark.conf.unset(name)


def get_size_in_bytes(spark: SparkSession, name: str) -> int:
    """Read a Spark size setting, such as ``10m``, and convert it to bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


@contextmanager
def bounded_tasks(table: DataFrame) -> Iterator[None]:
    """Temporarily limit the size of tasks that sort or group full rows of a stored ``table``, regardless of its size.

    Reduces input split sizes and increases the shuffle partition count, unless the session is already configured for
    smaller tasks. Parquet row groups are not splittable, so a task reads at least one.
    """
    spark = table.sparkSession
    overrides = {
        name: min(get_size_in_bytes(spark, name), SPLIT_BYTES)
        for name in _PARTITION_SIZE_SETTINGS
    }
    partitions_key = "spark.sql.shuffle.partitions"
    overrides[partitions_key] = max(
        int(spark.conf.get(partitions_key)),
        math.ceil(table.count() / ROWS_PER_PARTITION),
    )
    original_settings = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
