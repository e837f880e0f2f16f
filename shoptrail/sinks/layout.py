"""Partitioning and sort order for stored tables, keeping key lookups cheap through pruning and data skipping."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructType, TimestampType

from shoptrail.functions.times import DAY, floor_div

MAX_LISTED_KEYS = 20_000
MAX_RANGES = 256
_HASH_BITS = 24


@dataclass(frozen=True)
class Layout:
    """The partitioning and sort order of a table.

    Each partition covers ``span`` values of the key column ``time``, or ``span`` days for a date or timestamp.

    Within a partition, rows are ordered by a numeric sort key (``place``) derived from the ``lookup`` columns, so
    reads can skip data using Parquet page statistics. If ``lookup`` includes ``time``, it forms the high bits of the
    sort key, which clusters recent keys together so that only late-arriving keys need additional pages.
    """

    time: str | None = None
    span: int = 1
    lookup: tuple[str, ...] = ()

    def period(self, schema: StructType) -> Column:
        """Return the expression for a row's partition number."""
        return floor_div(self._time(schema), self.span) if self.time else F.lit(0)

    def place_column(self, schema: StructType) -> str:
        """Return the name of the sort key column. A single bigint lookup key is used directly."""
        is_single_long_key = (
            len(self.lookup) == 1 and schema[self.lookup[0]].dataType == LongType()
        )
        return self.lookup[0] if is_single_long_key else "_place"

    def place(self, schema: StructType) -> Column:
        """Return the expression for a row's sort key."""
        if self.place_column(schema) in self.lookup:
            return F.col(self.lookup[0])
        hash_columns = [
            F.col(name).cast(schema[name].dataType)
            for name in self.lookup
            if name != self.time
        ]
        key_hash = F.pmod(F.xxhash64(*hash_columns), 1 << _HASH_BITS)
        return (
            F.shiftleft(self._time(schema), _HASH_BITS) + key_hash
            if self.time in self.lookup
            else key_hash
        )

    def locate(
        self, keys: DataFrame, schema: StructType, partitions: set[int]
    ) -> tuple[set[int], Column]:
        """Return the ``partitions`` that may contain ``keys`` and a sort key predicate matching at least those keys."""
        has_lookup_columns = self.lookup and set(self.lookup) <= set(keys.columns)
        if not has_lookup_columns and self.time not in keys.columns:
            return partitions, F.lit(True)
        partition = self.period(schema) if self.time in keys.columns else F.lit(0)
        key_locations = keys.select(
            partition.alias("period"),
            (self.place(schema) if has_lookup_columns else F.lit(0)).alias("place"),
        )
        for shift in (0, _HASH_BITS, 63):
            ranges = key_locations.groupBy("period", F.shiftright("place", shift)).agg(
                F.min("place"), F.max("place")
            )
            ranges = (
                ranges.toDF("period", "cell", "low", "high")
                .orderBy("low")
                .limit(MAX_LISTED_KEYS + 1)
                .toArrow()
            )
            if len(ranges) <= MAX_LISTED_KEYS:
                break
        else:
            return partitions, F.lit(True)
        if self.time in keys.columns:
            partitions = partitions.intersection(ranges["period"].to_pylist())
            ranges = ranges.filter(
                np.isin(ranges["period"].to_numpy(), list(partitions))
            )
        if not has_lookup_columns or not len(ranges):
            return partitions if len(ranges) else set(), F.lit(True)
        return partitions, _in_ranges(
            self.place_column(schema),
            ranges["low"].to_numpy(),
            ranges["high"].to_numpy(),
        )

    def _time(self, schema: StructType) -> Column:
        data_type = schema[self.time].dataType
        if data_type == TimestampType():
            return floor_div(F.unix_seconds(self.time), DAY)
        return (
            F.unix_date(self.time) if data_type == DateType() else F.col(self.time)
        ).cast("long")


UNPARTITIONED = Layout()
BY_DATE = Layout("date")


def _in_ranges(column: str, lows: np.ndarray, highs: np.ndarray) -> Column:
    """Merge sorted ranges into at most ``MAX_RANGES``, keeping the widest gaps, and build a binary search predicate."""
    highs = np.maximum.accumulate(highs)
    gaps = np.flatnonzero(lows[1:] > highs[:-1])
    gaps = np.sort(
        gaps[np.argsort(highs[gaps] - lows[gaps + 1].astype(float))[: MAX_RANGES - 1]]
    )

    def exclude_gaps(gaps: np.ndarray) -> str:
        if not len(gaps):
            return ""
        middle = len(gaps) // 2
        left_predicate = (
            f"{column} <= {highs[gaps[middle]]}L{exclude_gaps(gaps[:middle])}"
        )
        right_predicate = (
            f"{column} >= {lows[gaps[middle] + 1]}L{exclude_gaps(gaps[middle + 1 :])}"
        )
        return f" AND ({left_predicate} OR {right_predicate})"

    return F.expr(
        f"{column} >= {lows[0]}L AND {column} <= {highs[-1]}L{exclude_gaps(gaps)}"
    )
