"""Click counts in sliding windows.

Counts are additive, so each micro-batch is aggregated independently and added to the store. Windows are not held in
memory and can be reported before they close. Clicks are pre-aggregated per pane, the interval between two window
boundaries, and only the panes are expanded into the windows that contain them.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.times import DAY, MILLIS, MINUTE, floor_to
from shoptrail.sinks.console import show
from shoptrail.sinks.layout import Layout
from shoptrail.sinks.store import CounterTable, KeyedTable
from shoptrail.sources.ad_log import is_within_arrival_tolerance
from shoptrail.streaming.job import AVAILABLE_NOW, AdLogJob, MicroBatch, Schedule

_BY_WINDOW = Layout("window_end")


class _SlidingWindowJob(AdLogJob):
    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        window_seconds: int,
        slide_seconds: int,
    ) -> None:
        super().__init__(spark, path)
        if not 0 < slide_seconds <= window_seconds:
            raise ValueError("the slide must be positive and no longer than the window")
        self.window_seconds = window_seconds
        self.slide_seconds = slide_seconds

    def pane_of(self, millis: Column | str) -> Column:
        return floor_to(
            millis, math.gcd(self.window_seconds, self.slide_seconds) * MILLIS
        ).alias("pane_ms")

    def in_windows(self, panes: DataFrame) -> DataFrame:
        # The offset makes the windows end, rather than start, at multiples of the slide.
        durations = (
            self.window_seconds,
            self.slide_seconds,
            -self.window_seconds % self.slide_seconds,
        )
        window = F.window(
            F.timestamp_millis("pane_ms"),
            *(f"{duration} seconds" for duration in durations),
        )
        return panes.withColumn("window", window).withColumn(
            "window_end", F.col("window.end")
        )


class ArrivalTrend(_SlidingWindowJob):
    """Counts clicks in sliding arrival-time windows, each split into event-time buckets.

    Each micro-batch fully rewrites the affected windows, with their buckets in ascending time order, and prints the
    first window that ends after its latest click.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        window_seconds: int,
        slide_seconds: int,
        bucket_seconds: int,
    ) -> None:
        super().__init__(spark, path, window_seconds, slide_seconds)
        self.bucket_seconds = bucket_seconds
        daily_layout = Layout("pane_ms", DAY * MILLIS, lookup=("pane_ms",))
        self.panes = CounterTable(
            self.store,
            "panes",
            "pane_ms bigint, bucket_start timestamp",
            ["click_count"],
            daily_layout,
        )
        self.windows = KeyedTable(
            self.store,
            "windows",
            "window_end timestamp, bucket_start timestamp",
            "click_count bigint",
            _BY_WINDOW,
        )

    def merge(self, batch: MicroBatch) -> None:
        increments = self.panes.write(
            batch.rows.select(
                self.pane_of(F.unix_millis("arrival_time")),
                F.timestamp_millis(
                    floor_to("event_ms", self.bucket_seconds * MILLIS)
                ).alias("bucket_start"),
                F.lit(1).alias("click_count"),
            )
        )
        min_pane_ms, max_pane_ms = increments.agg(
            F.min("pane_ms"), F.max("pane_ms")
        ).first()
        if min_pane_ms is None:
            return
        window_ms = self.window_seconds * MILLIS
        end_ms = F.unix_millis("window_end")
        windows = self.windows.write(
            self.in_windows(
                self.panes.read(
                    between=(min_pane_ms - window_ms, max_pane_ms + window_ms)
                )
            )
            .filter((end_ms > min_pane_ms) & (end_ms <= max_pane_ms + window_ms))
            .repartition("window_end")
            .groupBy("window_end", "bucket_start")
            .agg(*sum_columns("click_count"))
        )
        latest_window = windows.filter(
            (end_ms > max_pane_ms)
            & (end_ms <= max_pane_ms + self.slide_seconds * MILLIS)
        )
        show(latest_window.orderBy("bucket_start"), "Ad clicks in the latest window")

    def result(self) -> DataFrame:
        return self.windows.read().orderBy("window_end", "bucket_start")


class EventTimeTrend(_SlidingWindowJob):
    """Counts clicks per area in sliding event-time windows. Clicks outside the arrival tolerance go to ``diverted``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        window_seconds: int,
        slide_seconds: int,
        wait_seconds: int,
    ) -> None:
        super().__init__(spark, path, window_seconds, slide_seconds)
        self.wait_seconds = wait_seconds
        self.windows = CounterTable(
            self.store,
            "windows",
            "window_end timestamp, area string",
            ["click_count"],
            _BY_WINDOW,
        )

    def merge(self, batch: MicroBatch) -> None:
        self.divert(
            batch.rows.filter(~is_within_arrival_tolerance(self.wait_seconds)),
            "diverted",
            self.store.open_version,
        )
        panes = (
            batch.rows.filter(is_within_arrival_tolerance(self.wait_seconds))
            .groupBy(self.pane_of("event_ms"), "area")
            .agg(F.count("*").alias("click_count"))
        )
        self.windows.write(self.in_windows(panes))

    def result(self) -> DataFrame:
        return self.windows.read()


def ad_click_trend(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    window_seconds: int = MINUTE,
    slide_seconds: int = 10,
    bucket_seconds: int = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Count the ad clicks received in each sliding window, bucketed by event time."""
    return ArrivalTrend(
        spark, store, window_seconds, slide_seconds, bucket_seconds
    ).run(source, schedule)


def stream_event_time_trend(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    window_seconds: int = MINUTE,
    slide_seconds: int = 10,
    wait_seconds: int = 10 * MINUTE,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Count clicks per area in sliding event-time windows. Clicks arriving too early or late go to a side output."""
    return EventTimeTrend(
        spark, store, window_seconds, slide_seconds, wait_seconds
    ).run(source, schedule)
