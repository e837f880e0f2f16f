"""Counts of identical lines in a text feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import HOUR, MILLIS, floor_to
from shoptrail.sinks.console import preview
from shoptrail.sinks.keyvalue import KeyValueStore, hash_entries
from shoptrail.sinks.layout import Layout
from shoptrail.sinks.store import CounterTable
from shoptrail.sources.schemas import LINES
from shoptrail.streaming.job import AVAILABLE_NOW, MicroBatch, MergeJob, Schedule

BATCH_SECONDS = 3
LINES_SHOWN = 10
LINE_COUNTS_KEY_PREFIX = "line_counts:"


class LineCounts(MergeJob):
    """Counts identical lines per tumbling window of arrival time, even if a window spans multiple micro-batches."""

    FEED = LINES

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        batch_seconds: int = BATCH_SECONDS,
        serving: KeyValueStore | None = None,
    ) -> None:
        super().__init__(spark, path, serving)
        self.batch_seconds = batch_seconds
        hourly_layout = Layout("start_ms", HOUR * MILLIS, lookup=("start_ms",))
        self.counts = CounterTable(
            self.store,
            "counts",
            "start_ms bigint, line string",
            ["line_count"],
            hourly_layout,
        )

    def merge(self, batch: MicroBatch) -> None:
        start_ms = floor_to(F.unix_millis("arrival_time"), self.batch_seconds * MILLIS)
        increments = self.counts.write(
            batch.rows.select(start_ms, "value", F.lit(1)).toDF(
                *self.counts.schema.names
            )
        )
        preview(
            _format_counts(increments).orderBy(
                F.desc("batch_start"), F.desc("line_count")
            ),
            "Lines received",
            LINES_SHOWN,
        )
        if self.serving:
            self.serving.publish(
                _entries(self.counts.read(increments.select("start_ms")))
            )

    def result(self) -> DataFrame:
        return _format_counts(self.counts.read())

    def served(self) -> DataFrame:
        """Return all entries that the job publishes to the key-value store: one hash per window."""
        return _entries(self.counts.read())


def line_counts(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    batch_seconds: int = BATCH_SECONDS,
    schedule: Schedule = AVAILABLE_NOW,
    serving: KeyValueStore | None = None,
) -> DataFrame:
    """Count identical lines per batch interval of a text feed, and stop gracefully at the schedule's stop marker."""
    return LineCounts(spark, store, batch_seconds, serving).run(source, schedule)


def _format_counts(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.timestamp_millis("start_ms").alias("batch_start"), "line", "line_count"
    )


def _entries(counts: DataFrame) -> DataFrame:
    store_key = F.concat(
        F.lit(LINE_COUNTS_KEY_PREFIX), F.col("start_ms").cast("string")
    )
    return hash_entries(counts, store_key, "line", "line_count")
