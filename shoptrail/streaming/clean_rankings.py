"""Ad rankings per area that retroactively exclude clicks from fraudulent users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup
from shoptrail.plans.fraud.rules import (
    BAN_THRESHOLD,
    daily_user_counts,
    reaches_ban_threshold,
)
from shoptrail.sinks.layout import BY_DATE, Layout
from shoptrail.sinks.members import UserIdStore
from shoptrail.sinks.store import AppendTable, CounterTable, KeyedTable
from shoptrail.streaming.blacklists import require_blacklist
from shoptrail.streaming.counts import AREA_AD_COLUMNS, AREA_AD_KEYS, rank_updated_areas
from shoptrail.streaming.job import AVAILABLE_NOW, AdLogJob, MicroBatch, Schedule
from shoptrail.workspace import materialize


class FraudFilteredTopAds(AdLogJob):
    """Tracks each user's contribution to the totals so that it can be retracted when the user is excluded.

    Offenders are detected in Spark's keyed state. Contributions are stored in ``shares``, sorted by user, and read only
    for newly excluded users. Exclusions, totals and rankings are committed atomically in one store version, so readers
    always see a consistent snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        blacklist: UserIdStore,
        threshold: int,
        ads: int,
        time_zone: str = "UTC",
    ) -> None:
        super().__init__(spark, path, time_zone=time_zone)
        self.blacklist = blacklist
        self.threshold = threshold
        self.ads = ads
        self.exclusions = AppendTable(self.store, "exclusions", "user_id string")
        by_user = Layout("date", lookup=("user_id",))
        self.shares = CounterTable(
            self.store,
            "shares",
            f"{AREA_AD_COLUMNS}, user_id string",
            ["click_count"],
            by_user,
        )
        self.totals = CounterTable(
            self.store, "totals", AREA_AD_COLUMNS, ["click_count"], BY_DATE
        )
        key_schema = "date date, area string, rank int"
        value_schema = "ad_id string, click_count bigint"
        self.rankings = KeyedTable(
            self.store, "rankings", key_schema, value_schema, Layout("date", 64)
        )

    def track(self, clicks: DataFrame) -> DataFrame:
        return daily_user_counts(clicks).filter(reaches_ban_threshold(self.threshold))

    def merge(self, batch: MicroBatch) -> None:
        to_exclude = (
            batch.state.select("user_id")
            .union(self.blacklist.read())
            .withColumn("is_new", F.lit(True))
        )
        stored = self.exclusions.read().withColumn("is_new", F.lit(False))
        excluded = materialize(
            to_exclude.union(stored)
            .groupBy("user_id")
            .agg(F.min("is_new").alias("is_new"))
        )
        newly_excluded = self.exclusions.write(excluded.filter("is_new"))

        counts = batch.rows.groupBy(*AREA_AD_KEYS, "user_id").agg(
            F.count("*").alias("click_count")
        )
        deltas = self.shares.write(lookup(counts, excluded, ["user_id"], "left_anti"))
        if self.exclusions.written:
            deltas = deltas.union(
                self.shares.read(newly_excluded).withColumn(
                    "click_count", -F.col("click_count")
                )
            )

        total_deltas = self.totals.write(deltas)
        stale_rankings = self.rankings.read(total_deltas.select("date", "area"))
        self.rankings.replace(
            stale_rankings, rank_updated_areas(self.totals, total_deltas, self.ads)
        )

    def result(self) -> DataFrame:
        return self.rankings.read()


def stream_clean_top_ads(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    blacklist: str | None = None,
    threshold: int = BAN_THRESHOLD,
    ads: int = 3,
    schedule: Schedule = AVAILABLE_NOW,
    time_zone: str = "UTC",
) -> DataFrame:
    """Detect fraud and rank each area's ads in one stream, excluding all clicks from blacklisted or flagged users."""
    external_blacklist = require_blacklist(spark, source, blacklist)
    return FraudFilteredTopAds(
        spark, store, external_blacklist, threshold, ads, time_zone
    ).run(source, schedule)
