"""Versioned Parquet tables that a job updates atomically, once per micro-batch or delivery.

An update only writes new directories, then commits a manifest listing the segments of each table. Readers use only
committed manifests, so they see all tables in a store change atomically, and a partially failed update can simply be
retried. Write cost scales with the size of the change, not the size of the table.

Tables are partitioned by time, and every ``MERGE_FACTOR`` segments in a partition are compacted into one. A partition
that no longer changes is never rewritten. A store supports one writer at a time.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail import files
from shoptrail.functions.aggregates import sum_columns
from shoptrail.sinks.layout import UNPARTITIONED, Layout
from shoptrail.sources.tables import read_folders

MERGE_FACTOR = 16
ROWS_PER_PAGE = 1_024
_LAST_WRITE = "/last_write"


class Segment(NamedTuple):
    """A directory of rows from one partition, with its compaction level."""

    period: int
    level: int
    parent: str


class VersionedStore:
    """A directory of tables that share a version sequence starting at 0."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.tables: list[AppendTable] = []
        self.open_version: int | None = None
        self.own_paths = files.OwnedPaths()
        self._superseded: dict[int, list[str]] = {}
        self._listing: tuple[int, dict[str, list[Segment]]] = (0, {})

    def next_version(self) -> int:
        """Return the next version number, which equals the number of committed versions."""
        names = files.list_names(self.spark, files.join(self.path, "_commits"))
        return max((int(name) + 1 for name in names if name.isdigit()), default=0)

    def committed(self) -> dict[str, list[Segment]]:
        """Return the segments of each table in the latest committed version."""
        version_count = (
            self.next_version() if self.open_version is None else self.open_version
        )
        if version_count != self._listing[0]:
            manifest = json.loads(
                files.read_text(self.spark, self._marker(version_count - 1) + ".json")
            )
            self._listing = version_count, {
                name: list(map(Segment._make, segments))
                for name, segments in manifest.items()
            }
        return self._listing[1]

    @contextmanager
    def update(self) -> Iterator[None]:
        """Open the next version for writing, and commit it if the block exits without an error."""
        version = self.open_version = self.next_version()
        try:
            yield
            manifest, updates = self.committed(), {
                table.name: table.finish() for table in self.tables
            }
            self._superseded[version] = [
                path
                for table in self.tables
                for path in table.outdated(updates[table.name])
            ]
            updates |= {
                table.name + _LAST_WRITE: table.written or [] for table in self.tables
            }
            manifest_path = self.own_paths.claim(
                self.spark, self._marker(version) + ".json"
            )
            files.write_text(self.spark, manifest_path, json.dumps(manifest | updates))
            files.touch(
                self.spark, self.own_paths.claim(self.spark, self._marker(version))
            )
        finally:
            self.open_version = None
            for table in self.tables:
                table.written = None
        # Retain superseded files for several more versions, since in-flight readers may still need them.
        expired_version = version - MERGE_FACTOR
        markers = [
            self._marker(expired_version),
            self._marker(expired_version) + ".json",
        ]
        self.own_paths.remove(
            self.spark, markers + self._superseded.pop(expired_version, [])
        )

    def _marker(self, version: int) -> str:
        return files.join(self.path, "_commits", str(version))


class AppendTable:
    """An append-only table that retains every row written to it."""

    def __init__(
        self,
        store: VersionedStore,
        name: str,
        columns: str,
        layout: Layout = UNPARTITIONED,
    ) -> None:
        self.store = store
        self.name = name
        self.path = files.join(store.path, name)
        self.schema = StructType.fromDDL(columns)
        self.layout = layout
        self.keys = self.schema.names[:1]
        self.written: list[Segment] | None = None
        store.tables.append(self)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the open version and return the rows as stored. Allowed once per update.

        Afterwards, ``written`` lists the new segments, and is empty if there were no rows.
        """
        if self.store.open_version is None or self.written is not None:
            raise RuntimeError(
                f"{self.path} takes one write inside each Store.update()"
            )
        version_dir = _version_dir_name(self.store.open_version)
        self.written = [
            Segment(period, 0, version_dir) for period in self._save(df, version_dir)
        ]
        return self._load(self.written)

    def read(
        self,
        matching: DataFrame | None = None,
        between: tuple[int, int] | None = None,
        before_write: bool = False,
    ) -> DataFrame:
        """Read the table, using the optional filters to prune partitions and skip Parquet pages.

        ``matching`` is a materialized table with a subset of the key columns, applied as a semi join.
        ``between`` is an inclusive range on the integer time column. An update reads its own write unless
        ``before_write`` is set.
        """
        committed_segments = self.store.committed().get(self.name, [])
        predicate = F.lit(True)
        segments = committed_segments if before_write else self._current()
        if between:
            first_period, last_period = (time // self.layout.span for time in between)
            segments = [
                segment
                for segment in segments
                if first_period <= segment.period <= last_period
            ]
            predicate = F.col(self.layout.time).between(*between)
        if matching is not None and committed_segments:
            periods, page_filter = self.layout.locate(
                matching, self.schema, {segment.period for segment in segments}
            )
            segments, predicate = [
                segment for segment in segments if segment.period in periods
            ], predicate & page_filter
        df = self._load(segments, predicate)
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi").select(
                *self.schema.names
            )
        return self._present(
            self._combine(df)
            if len({segment.period for segment in segments}) < len(segments)
            else df
        )

    def last_write(self) -> DataFrame:
        """Return the rows written by the latest committed version."""
        return self._present(
            self._load(self.store.committed().get(self.name + _LAST_WRITE, []))
        )

    def finish(self) -> list[Segment]:
        """Compact the eligible segments within each partition and return the table's resulting segments."""
        segments = self._current()
        to_compact = []
        levels = {}
        fully_compacted_periods = []
        for period, partition_segments in groupby(
            sorted(segments), lambda segment: segment.period
        ):
            partition_segments = list(partition_segments)
            selected, levels[period] = _select_segments_to_compact(partition_segments)
            to_compact += selected
            fully_compacted_periods += (
                [period] if selected == partition_segments else []
            )
        if not to_compact:
            return segments
        version_dir = _version_dir_name(self.store.open_version) + "-merged"
        compacted_df = self._combine(self._load(to_compact)).filter(
            self._is_live()
            | ~self.layout.period(self.schema).isin(fully_compacted_periods)
        )
        new_segments = [
            Segment(period, levels[period], version_dir)
            for period in self._save(compacted_df, version_dir)
        ]
        return sorted(set(segments) - set(to_compact)) + new_segments

    def outdated(self, retained: Sequence[Segment]) -> list[str]:
        """Return the paths that become obsolete when only the ``retained`` segments remain."""
        obsolete_segments = set(self._current()) - set(retained)
        obsolete_dirs = {segment.parent for segment in obsolete_segments} - {
            segment.parent for segment in retained
        }
        return [
            *map(self._path_of, obsolete_segments),
            *(files.join(self.path, version_dir) for version_dir in obsolete_dirs),
        ]

    def _combine(self, df: DataFrame) -> DataFrame:
        return df

    def _is_live(self) -> Column:
        return F.lit(True)

    def _present(self, df: DataFrame) -> DataFrame:
        return df

    def _current(self) -> list[Segment]:
        return self.store.committed().get(self.name, []) + (self.written or [])

    def _path_of(self, segment: Segment) -> str:
        return files.join(self.path, segment.parent, f"period={segment.period}")

    def _save(self, df: DataFrame, version_dir: str) -> list[int]:
        df = df.to(self.schema)
        sort_columns = self.keys
        options = {}
        if self.layout.lookup:
            sort_key = self.layout.place_column(self.schema)
            df = df.withColumn(sort_key, self.layout.place(self.schema))
            sort_columns = [sort_key]
            # Small pages allow fine-grained skipping. With dictionary encoding off, the sort key is delta-encoded.
            options = {
                "compression": "zstd",
                "parquet.page.row.count.limit": ROWS_PER_PAGE,
                "parquet.writer.version": "v2",
                f"parquet.enable.dictionary#{sort_key}": False,
            }
        df = df.withColumn(
            "period", self.layout.period(self.schema)
        ).sortWithinPartitions("period", *sort_columns)
        path = self.store.own_paths.claim(
            self.store.spark, files.join(self.path, version_dir)
        )
        df.write.options(**options).parquet(
            path, mode="overwrite", partitionBy="period"
        )
        names = files.list_names(self.store.spark, path)
        return [
            int(name.removeprefix("period="))
            for name in names
            if name.startswith("period=")
        ]

    def _load(
        self, segments: Sequence[Segment], predicate: Column | None = None
    ) -> DataFrame:
        schema = StructType(list(self.schema)).add("_place", "long")
        df = read_folders(
            self.store.spark, [self._path_of(segment) for segment in segments], schema
        )
        return (df if predicate is None else df.filter(predicate)).drop("_place")


class CounterTable(AppendTable):
    """A table of per-key counters that each write increments. Keys whose counters are all 0 are dropped."""

    def __init__(
        self,
        store: VersionedStore,
        name: str,
        key_schema: str,
        counters: Sequence[str],
        layout: Layout = UNPARTITIONED,
    ) -> None:
        super().__init__(
            store,
            name,
            ", ".join([key_schema, *(f"{counter} bigint" for counter in counters)]),
            layout,
        )
        self.keys = StructType.fromDDL(key_schema).names
        self.counters = list(counters)

    def write(self, df: DataFrame) -> DataFrame:
        """Add the deltas in ``df`` to the counters and return the net change per key."""
        return super().write(self._combine(df))

    def _combine(self, df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*self.keys).agg(*sum_columns(*self.counters))
        return totals_df.filter(sum(F.abs(counter) for counter in self.counters) > 0)


class KeyedTable(AppendTable):
    """A table in which each write upserts rows by key, or deletes them if ``deleted`` is true."""

    def __init__(
        self,
        store: VersionedStore,
        name: str,
        key_schema: str,
        value_schema: str,
        layout: Layout = UNPARTITIONED,
    ) -> None:
        super().__init__(
            store,
            name,
            f"{key_schema}, {value_schema}, deleted boolean, version bigint",
            layout,
        )
        self.keys = StructType.fromDDL(key_schema).names
        self.values = StructType.fromDDL(value_schema).names

    def write(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the written rows excluding tombstones."""
        is_deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
        versioned_df = df.withColumns(
            {"deleted": is_deleted, "version": F.lit(self.store.open_version)}
        )
        return self._present(super().write(versioned_df))

    def replace(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Upsert the rows of ``new_df`` that differ from ``old_df``, and delete the keys found only in ``old_df``."""
        values = F.struct(*self.values)
        old_df = old_df.select(*self.keys, values.alias("old"))
        new_df = new_df.select(*self.keys, values.alias("new"))
        changed_df = new_df.join(old_df, self.keys, "full").filter(
            ~F.col("new").eqNullSafe(F.col("old"))
        )
        return self.write(
            changed_df.select(
                *self.keys, "new.*", F.col("new").isNull().alias("deleted")
            )
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "version").alias(name)
            for name in (*self.values, "deleted", "version")
        ]
        return df.groupBy(*self.keys).agg(*latest_values)

    def _is_live(self) -> Column:
        return ~F.col("deleted").eqNullSafe(True)

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(self._is_live()).select(*self.keys, *self.values)


def _version_dir_name(version: int) -> str:
    return f"{version:010d}"


def _select_segments_to_compact(segments: list[Segment]) -> tuple[list[Segment], int]:
    """Return a partition's segments to compact and their target level, cascading upward as each level fills."""
    to_compact, level = [], 0
    while (
        len(
            level_segments := [
                segment for segment in segments if segment.level == level
            ]
        )
        + bool(to_compact)
        >= MERGE_FACTOR
    ):
        to_compact, level = to_compact + level_segments, level + 1
    return to_compact, level
