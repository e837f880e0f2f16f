"""Running daily metrics for the ad stream: clicks by location, top ads by area, and estimated reach."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.sketches import distinct_sketch
from shoptrail.functions.times import day_of, local_time
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.sinks.keyvalue import KeyValueStore, hash_entries
from shoptrail.sinks.layout import BY_DATE, Layout
from shoptrail.sinks.store import CounterTable, KeyedTable, VersionedStore
from shoptrail.streaming.job import AVAILABLE_NOW, AdLogJob, MicroBatch, Schedule
from shoptrail.streaming.state import (
    with_optional_watermark,
    filter_by_arrival_tolerance,
)
from shoptrail.workspace import materialize

TOTAL_KEYS = ("date", "area", "city", "ad_id")
AREA_AD_KEYS = ("date", "area", "ad_id")
AREA_AD_COLUMNS = "date date, area string, ad_id string"

# Keys under which consumers read the click totals and daily rankings from the key-value store.
CLICK_TOTALS_KEY = "date:area:city:ads"
TOP_ADS_KEY_PREFIX = "top3_ads_per_day:"


def store_field(*columns: str) -> Column:
    """Build a total's hash field name in the key-value store. Values containing underscores can cause collisions."""
    return F.concat_ws("_", *columns)


def total_entries(totals: DataFrame, store_key: str) -> DataFrame:
    """Convert totals to hash entries, summing those that share a field."""
    field_totals = totals.groupBy("store_field").agg(*sum_columns("click_count"))
    return hash_entries(field_totals, F.lit(store_key), "store_field", "click_count")


def running_daily_counts(
    clicks: DataFrame,
    keys: Sequence[str],
    late_hours: int | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Compute a streaming ``click_count`` by event ``date`` and two or more ``keys``, with its ``store_field``.

    Keys containing an underscore can collide on one hash field, so they are also counted in a field-level rollup row.
    ``own`` marks the per-key rows, and ``served`` marks the rows that hold a field's full count.

    By default, arbitrarily late clicks are counted and state is never evicted. With ``late_hours``, clicks whose
    event and arrival times differ by more than that many hours are dropped, and a day's counters are evicted once
    the watermark has passed that day.
    """
    may_collide, is_key_row = F.concat(*keys).contains("_"), F.col("own")
    clicks = (
        filter_by_arrival_tolerance(clicks, late_hours)
        .withColumn(
            "own",
            F.explode(
                F.when(may_collide, F.lit([True, False])).otherwise(F.lit([True]))
            ),
        )
        .withColumn(
            keys[0], F.when(is_key_row, F.col(keys[0])).otherwise(store_field(*keys))
        )
        .withColumns({key: F.when(is_key_row, F.col(key)) for key in keys[1:]})
    )
    click_count = F.count("*").alias("click_count")
    if late_hours is None:
        counts = clicks.groupBy("date", *keys).agg(click_count)
    else:
        # Add an hour to the watermark delay because local time moves back when daylight saving time ends.
        counts = (
            with_optional_watermark(
                clicks.withColumn("local_time", local_time("event_ms", time_zone)),
                "local_time",
                late_hours + 1,
            )
            .groupBy(F.window("local_time", "1 day"), *keys)
            .agg(click_count)
            .select(
                day_of(F.unix_seconds("window.start")).alias("date"),
                *keys,
                "click_count"
            )
        )
    is_key_row = F.col(keys[-1]).isNotNull()
    return counts.withColumns(
        {
            "store_field": store_field("date", *keys),
            "own": is_key_row,
            "served": ~is_key_row | ~may_collide,
        }
    )


def rank_updated_areas(totals: CounterTable, deltas: DataFrame, ads: int) -> DataFrame:
    """Return the current top ``ads`` for each date and area present in ``deltas``."""
    current_totals = totals.read(deltas.select("date", "area"))
    return top_n_per_group(
        current_totals, ["date", "area"], [F.desc("click_count"), "ad_id"], ads
    )


class ClickTotals(AdLogJob):
    """Adds each micro-batch's counts to the stored totals per date, area, city and ad.

    Corrections are written as deltas to a separate store, so they can be applied without stopping the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        serving: KeyValueStore | None = None,
        time_zone: str = "UTC",
    ) -> None:
        super().__init__(spark, path, serving, time_zone)
        key_schema = (
            "date date, area string, city string, ad_id string, store_field string"
        )
        self.totals, self.corrections = (
            CounterTable(
                store,
                "totals",
                key_schema,
                ["click_count"],
                Layout("date", lookup=("store_field",)),
            )
            for store in (
                self.store,
                VersionedStore(spark, files.join(self.path, "corrections")),
            )
        )

    def merge(self, batch: MicroBatch) -> None:
        self._add(
            self.totals,
            batch.rows.groupBy(*TOTAL_KEYS).agg(F.count("*").alias("click_count")),
        )

    def correct(self, deltas: DataFrame) -> None:
        """Apply ``click_count`` deltas, which may be negative, to the totals."""
        with self.corrections.store.update():
            self._add(self.corrections, deltas)

    def result(self) -> DataFrame:
        if not self.corrections.store.next_version():
            return self.totals.read()
        return (
            self.totals.read()
            .union(self.corrections.read())
            .groupBy(*self.totals.keys)
            .agg(*sum_columns("click_count"))
        )

    def served(self) -> DataFrame:
        """Return all entries that the job maintains in the key-value store."""
        return total_entries(self.result(), CLICK_TOTALS_KEY)

    def _add(self, table: CounterTable, counts: DataFrame) -> None:
        updated_keys = table.write(
            counts.withColumn("store_field", store_field(*TOTAL_KEYS))
        ).select("date", "store_field")
        if self.serving:
            totals = self.totals.read(updated_keys).union(
                self.corrections.read(updated_keys)
            )
            self.serving.publish(total_entries(totals, CLICK_TOTALS_KEY))


class AreaTopAds(AdLogJob):
    """Adds each micro-batch to the totals per date, area and ad, and re-ranks the affected areas."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        ads: int = 3,
        serving: KeyValueStore | None = None,
        time_zone: str = "UTC",
    ) -> None:
        super().__init__(spark, path, serving, time_zone)
        self.ads = ads
        self.totals = CounterTable(
            self.store, "totals", AREA_AD_COLUMNS, ["click_count"], BY_DATE
        )
        value_schema = "store_key string, top_ads_json string"
        self.rankings = KeyedTable(
            self.store,
            "rankings",
            "date date, area string",
            value_schema,
            Layout("date", 64),
        )

    def merge(self, batch: MicroBatch) -> None:
        deltas = self.totals.write(batch.rows.withColumn("click_count", F.lit(1)))
        sorted_ads = F.sort_array(
            F.collect_list(
                F.struct("rank", F.struct("ad_id", "click_count").alias("entry"))
            )
        )
        rankings = (
            rank_updated_areas(self.totals, deltas, self.ads)
            .groupBy("date", "area")
            .agg(
                F.to_json(F.map_from_entries(sorted_ads["entry"])).alias("top_ads_json")
            )
            .withColumn(
                "store_key",
                F.concat(F.lit(TOP_ADS_KEY_PREFIX), F.col("date").cast("string")),
            )
        )
        updated_rankings = self.rankings.write(rankings)
        if self.serving:
            self.serving.publish(self._entries(updated_rankings))

    def result(self) -> DataFrame:
        return self.rankings.read()

    def served(self) -> DataFrame:
        """Return all entries that the job maintains in the key-value store."""
        return self._entries(self.result())

    @staticmethod
    def _entries(rankings: DataFrame) -> DataFrame:
        return hash_entries(rankings, F.col("store_key"), "area", "top_ads_json")


class AdReach(AdLogJob):
    """Maintains a bounded-size HyperLogLog sketch per date, area and ad instead of storing user IDs."""

    def __init__(self, spark: SparkSession, path: str | None) -> None:
        super().__init__(spark, path)
        self.reach = KeyedTable(
            self.store,
            "reach",
            AREA_AD_COLUMNS,
            "click_count bigint, user_estimate bigint, sketch binary",
            BY_DATE,
        )

    def merge(self, batch: MicroBatch) -> None:
        batch_reach = materialize(
            batch.rows.groupBy(*AREA_AD_KEYS).agg(
                F.count("*").alias("click_count"),
                distinct_sketch("user_id").alias("sketch"),
            )
        )
        stored_reach = self.reach.read(batch_reach.select(*AREA_AD_KEYS))
        merged = (
            batch_reach.union(stored_reach.select(*batch_reach.columns))
            .groupBy(*AREA_AD_KEYS)
            .agg(*sum_columns("click_count"), F.hll_union_agg("sketch").alias("sketch"))
        )
        self.reach.write(
            merged.withColumn("user_estimate", F.hll_sketch_estimate("sketch"))
        )

    def result(self) -> DataFrame:
        return self.reach.read().drop("sketch")


def ad_click_counts(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    serving: KeyValueStore | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Maintain running daily click totals per area, city and ad."""
    return ClickTotals(spark, store, serving, time_zone).run(source, schedule)


def area_top_ads(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    ads: int = 3,
    schedule: Schedule = AVAILABLE_NOW,
    serving: KeyValueStore | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Maintain the most-clicked ads per area and day as JSON."""
    return AreaTopAds(spark, store, ads, serving, time_zone).run(source, schedule)


def approx_ad_reach(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an approximate distinct count of clicking users per day, area and ad, without storing user IDs."""
    return AdReach(spark, store).run(source, schedule)
