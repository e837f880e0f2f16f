"""Sink for serving results from a key-value store with Redis-compatible hashes and sets.

Results are published as entries of ``store_key``, ``field`` and ``value``. A non-null value sets a hash field, and a
null value adds ``field`` to a set. Totals are overwritten rather than incremented, so publishing is idempotent.
"""

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def hash_entries(
    df: DataFrame, store_key: Column, field_column: str, value_column: str
) -> DataFrame:
    """Build entries that map ``field_column`` to ``value_column`` in the hash at ``store_key``."""
    return df.select(store_key, field_column, F.col(value_column).cast("string")).toDF(
        "store_key", "field", "value"
    )


def set_entries(df: DataFrame, store_key: str, member_column: str) -> DataFrame:
    """Build entries that add the distinct values of ``member_column`` to the set at ``store_key``."""
    members = df.select(member_column).distinct()
    return members.select(
        F.lit(store_key), member_column, F.lit(None).cast("string")
    ).toDF("store_key", "field", "value")


@dataclass(frozen=True)
class KeyValueStore:
    """A key-value store accessed from the executors. ``connect`` creates a ``redis.Redis``-compatible client."""

    connect: Callable[[], Any]
    commands_per_call: int = 1000

    @classmethod
    def redis(cls, url: str) -> "KeyValueStore":
        """Create a store backed by the Redis server at ``url``. The executors need the ``redis`` package."""

        def connect() -> Any:
            try:
                import redis
            except ImportError as error:
                raise ImportError(
                    "serving from Redis needs the redis package on the executors"
                ) from error
            return redis.Redis.from_url(url, decode_responses=True)

        return cls(connect)

    def publish(self, entries: DataFrame) -> None:
        """Set hash fields and add set members."""

        def write_entry(
            pipeline: Any, store_key: str, field: str, value: str | None
        ) -> Any:
            return (
                pipeline.sadd(store_key, field)
                if value is None
                else pipeline.hset(store_key, field, value)
            )

        self._send(entries, write_entry)

    def withdraw(self, entries: DataFrame) -> None:
        """Remove set members."""
        self._send(
            entries,
            lambda pipeline, store_key, member, _: pipeline.srem(store_key, member),
        )

    def members(self, spark: SparkSession, store_key: str, column: str) -> DataFrame:
        """Read a set's members lazily. A single task runs ``SSCAN`` when the DataFrame is evaluated."""
        connect = self.connect
        batch_size = self.commands_per_call

        def scan_members(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as client:
                for batch in batched(
                    client.sscan_iter(store_key, count=batch_size), batch_size
                ):
                    yield pa.record_batch({column: pa.array(batch, pa.string())})

        return spark.range(1, numPartitions=1).mapInArrow(
            scan_members, f"{column} string"
        )

    def _send(self, entries: DataFrame, command: Callable[..., Any]) -> None:
        """Send a command for each entry in pipelined batches, using one connection per partition."""
        connect = self.connect
        batch_size = self.commands_per_call

        def send_partition(partition: Iterator[Row]) -> None:
            with closing(connect()) as client:
                for batch in batched(partition, batch_size):
                    pipeline = client.pipeline(transaction=False)
                    for entry in batch:
                        command(pipeline, *entry)
                    pipeline.execute()

        entries.foreachPartition(send_partition)
