"""Sessionization of each user's ad clicks into bursts separated by an inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.times import MILLIS, MINUTE, floor_div, floor_to
from shoptrail.operators.sequences import with_run_number
from shoptrail.sinks.layout import Layout
from shoptrail.sinks.store import CounterTable, KeyedTable
from shoptrail.streaming.job import AVAILABLE_NOW, AdLogJob, MicroBatch, Schedule
from shoptrail.workspace import materialize

GAPS_PER_BUCKET = 5
BUCKETS_PER_PARTITION = 288
_UNBOUNDED_BUCKET = -1


class ClickBursts(AdLogJob):
    """Stores every burst, however short, since an arbitrarily late click can extend one or merge two.

    A session window would have to drop late clicks to emit results, and would send all of a bot's clicks to one task.
    Instead, clicks are pre-aggregated into short spans, which are merged only with nearby stored bursts.

    For that lookup, each burst is indexed by the time bucket in which it ends (the ``shelf`` column). Short bursts use
    short buckets and long bursts long ones, so a span reads only a few buckets, however late or wrong its timestamps.
    """

    def __init__(
        self, spark: SparkSession, path: str | None, gap_seconds: int, min_clicks: int
    ) -> None:
        super().__init__(spark, path)
        self.gap_ms = gap_seconds * MILLIS
        self.min_clicks = min_clicks
        self.burst_ads = CounterTable(
            self.store,
            "burst_ads",
            "shelf bigint, user_id string, first_ms bigint, last_ms bigint, ad_id string",
            ["click_count"],
            Layout("shelf", BUCKETS_PER_PARTITION, lookup=("shelf", "user_id")),
        )
        self.bursts = KeyedTable(
            self.store,
            "bursts",
            "user_id string, burst_start timestamp",
            "burst_end timestamp, click_count bigint, ad_count bigint",
            Layout("burst_start"),
        )

    def merge(self, batch: MicroBatch) -> None:
        spans = materialize(
            batch.rows.groupBy(
                "user_id", "ad_id", floor_to("event_ms", self.gap_ms).alias("slice")
            )
            .agg(
                F.min("event_ms").alias("first_ms"),
                F.max("event_ms").alias("last_ms"),
                F.count("*").alias("click_count"),
            )
            .drop("slice")
        )
        stored = materialize(self._stored_near(spans))
        by_burst = Window.partitionBy("user_id", "run")
        merged = materialize(
            with_run_number(
                spans.union(stored), ["user_id"], "first_ms", "last_ms", self.gap_ms
            )
            .groupBy("user_id", "run", "ad_id")
            .agg(
                F.min("first_ms").alias("first_ms"),
                F.max("last_ms").alias("last_ms"),
                *sum_columns("click_count"),
            )
            .withColumns(
                {
                    "first_ms": F.min("first_ms").over(by_burst),
                    "last_ms": F.max("last_ms").over(by_burst),
                }
            )
            .drop("run")
        )
        deltas = merged.unionByName(
            stored.withColumn("click_count", -F.col("click_count"))
        )
        self.burst_ads.write(deltas.withColumn("shelf", self._shelf()))
        self.bursts.replace(self._long_bursts(stored), self._long_bursts(merged))

    def result(self) -> DataFrame:
        return self.bursts.read()

    def _shelf_lengths(self) -> tuple[int, int]:
        return (
            GAPS_PER_BUCKET * self.gap_ms,
            GAPS_PER_BUCKET * self.gap_ms * BUCKETS_PER_PARTITION,
        )

    def _shelf(self) -> Column:
        """Return a burst's bucket ID. Short buckets count up from 0, and long ones down from ``_UNBOUNDED_BUCKET``."""
        (short_bucket_ms, long_bucket_ms), duration_ms = self._shelf_lengths(), F.col(
            "last_ms"
        ) - F.col("first_ms")
        return (
            F.when(
                duration_ms <= short_bucket_ms, floor_div("last_ms", short_bucket_ms)
            )
            .when(
                duration_ms <= long_bucket_ms,
                _UNBOUNDED_BUCKET - floor_div("last_ms", long_bucket_ms),
            )
            .otherwise(_UNBOUNDED_BUCKET)
        )

    def _stored_near(self, spans: DataFrame) -> DataFrame:
        from_ms = F.col("first_ms") - self.gap_ms
        to_ms = F.col("last_ms") + self.gap_ms
        short_buckets, long_buckets = (
            F.sequence(floor_div(from_ms, size_ms), floor_div(to_ms, size_ms) + 1)
            for size_ms in self._shelf_lengths()
        )
        buckets = F.concat(
            short_buckets,
            F.transform(
                F.array_append(long_buckets, 0), lambda x: _UNBOUNDED_BUCKET - x
            ),
        )
        search_ranges = materialize(
            spans.withColumn("shelf", F.explode(buckets))
            .groupBy("shelf", "user_id")
            .agg(F.min(from_ms).alias("from_ms"), F.max(to_ms).alias("to_ms"))
        )
        return (
            self.burst_ads.read(search_ranges.select("shelf", "user_id"))
            .join(search_ranges, ["shelf", "user_id"])
            .filter(
                (F.col("last_ms") >= F.col("from_ms"))
                & (F.col("first_ms") <= F.col("to_ms"))
            )
            .select(*spans.columns)
        )

    def _long_bursts(self, burst_ads: DataFrame) -> DataFrame:
        return (
            burst_ads.groupBy(
                "user_id", F.timestamp_millis("first_ms").alias("burst_start")
            )
            .agg(
                F.timestamp_millis(F.max("last_ms")).alias("burst_end"),
                *sum_columns("click_count"),
                F.count("*").alias("ad_count"),
            )
            .filter(F.col("click_count") >= self.min_clicks)
        )


def stream_click_bursts(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    gap_seconds: int = MINUTE,
    min_clicks: int = 5,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each user's streaming ad clicks into bursts and report those with at least ``min_clicks`` clicks."""
    return ClickBursts(spark, store, gap_seconds, min_clicks).run(source, schedule)
