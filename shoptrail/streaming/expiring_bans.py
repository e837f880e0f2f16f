"""Expiring click-fraud bans and their history."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.times import DAY, HOUR, MILLIS, floor_div
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.plans.fraud.rules import (
    BAN_THRESHOLD,
    COUNTER_KEYS,
    daily_user_counts,
    reaches_ban_threshold,
)
from shoptrail.sinks.layout import Layout
from shoptrail.sinks.store import AppendTable, KeyedTable
from shoptrail.streaming.blacklists import COUNTER_COLUMNS
from shoptrail.streaming.job import AVAILABLE_NOW, AdLogJob, MicroBatch, Schedule
from shoptrail.workspace import (
    materialize,
    materialize_with_metrics,
    get_materialization_info,
)

# Processing order of a user's clicks. The last two columns are tie-breakers for feeds without offsets.
_LOG_ORDER = ("arrival_us", "log_partition", "log_offset", "ad_id", "date")


class ExpiringBans(AdLogJob):
    """Bans a user at the click that brings a counter to the threshold. The feed must be ordered by arrival time.

    A ban resets the user's counters and drops their clicks until it expires, so each ban depends on the previous one.
    To avoid scanning a bot's clicks sequentially in one task, each iteration finds the next ban for all users at once.
    Iterations are capped at the number of consecutive bans that fit in the micro-batch: one, unless the job is lagging.

    Spark's keyed state counts all clicks, including dropped ones. Only when that count reaches the threshold for a user
    with no active ban does the job look up the stored ``counted`` clicks since the user's last ban.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        threshold: int,
        ban_hours: int,
        time_zone: str = "UTC",
    ) -> None:
        super().__init__(spark, path, time_zone=time_zone)
        if ban_hours < 1:
            raise ValueError("a ban must last at least an hour")
        self.threshold = threshold
        self.ban_us = ban_hours * HOUR * MILLIS * MILLIS
        self.counted = AppendTable(
            self.store,
            "counted",
            f"{COUNTER_COLUMNS}, arrival_us bigint, click_count bigint",
            Layout("date", lookup=("user_id",)),
        )
        self.bans = KeyedTable(
            self.store,
            "bans",
            "user_id string, start_us bigint",
            "ad_id string, dropped_count bigint",
            Layout("start_us", DAY * MILLIS * MILLIS, lookup=("user_id",)),
        )

    def track(self, clicks: DataFrame) -> DataFrame:
        return daily_user_counts(clicks).filter(reaches_ban_threshold(self.threshold))

    def merge(self, batch: MicroBatch) -> None:
        clicks, arrival_range = materialize_with_metrics(
            batch.rows.withColumn("arrival_us", F.unix_micros("arrival_time"))
            .groupBy("user_id", *_LOG_ORDER)
            .agg(F.count("*").alias("click_count")),
            first=F.min("arrival_us"),
            last=F.max("arrival_us"),
        )
        if arrival_range["first"] is None:
            return
        # Every record in this micro-batch comes after the click that triggered an already active ban.
        null_cause_fields = [
            F.lit(None).cast(clicks.schema[name].dataType).alias(name)
            for name in _LOG_ORDER[1:]
        ]
        active_bans = materialize(
            self.bans.read(
                between=(
                    arrival_range["first"] - self.ban_us + 1,
                    arrival_range["last"],
                )
            )
            .join(clicks.select("user_id").distinct(), "user_id", "left_semi")
            .withColumn(
                "cause",
                F.struct(F.col("start_us").alias("arrival_us"), *null_cause_fields),
            )
        )
        admitted = materialize(self._after(clicks, active_bans, "left"))
        candidate_keys = materialize(
            batch.state.select(*COUNTER_KEYS).intersect(
                admitted.select(*COUNTER_KEYS).distinct()
            )
        )

        bans = active_bans
        max_iterations = (
            arrival_range["last"] - arrival_range["first"]
        ) // self.ban_us + 1
        if get_materialization_info(candidate_keys).rows and (
            new_bans := list(self._new_bans(admitted, candidate_keys, max_iterations))
        ):
            bans = materialize(reduce(DataFrame.unionByName, new_bans, active_bans))
            admitted = self._after(
                admitted, materialize(_get_latest_bans(bans)), "left"
            )
        if get_materialization_info(bans).rows:
            self.bans.write(self._with_dropped(bans, clicks))
        first_arrival = F.min("arrival_us").alias("arrival_us")
        self.counted.write(
            admitted.groupBy(*COUNTER_KEYS).agg(
                first_arrival, *sum_columns("click_count")
            )
        )

    def result(self) -> DataFrame:
        ban_start = F.timestamp_micros("start_us").alias("ban_start")
        return self.bans.read().select("user_id", ban_start, "ad_id", "dropped_count")

    def _new_bans(
        self, admitted: DataFrame, candidate_keys: DataFrame, max_iterations: int
    ) -> Iterator[DataFrame]:
        """Yield each user's first new ban, then their second, and so on."""
        previous_bans = materialize(
            _get_latest_bans(self.bans.read(candidate_keys.select("user_id")))
        )
        stored_clicks = self._after(
            self.counted.read(candidate_keys), previous_bans, "left"
        )
        batch_clicks = lookup(admitted, candidate_keys, COUNTER_KEYS, "left_semi")
        remaining_clicks = clicks = materialize(
            batch_clicks.unionByName(stored_clicks, allowMissingColumns=True)
        )
        for _ in range(max_iterations):
            bans = materialize(self._first_bans(remaining_clicks))
            if not get_materialization_info(bans).rows:
                return
            yield bans
            remaining_clicks = self._after(clicks, bans, "inner")

    def _first_bans(self, clicks: DataFrame) -> DataFrame:
        # Duplicates of the triggering record in excess of the threshold count as the ban's first dropped clicks.
        excess_count = (
            F.sum("click_count").over(Window.partitionBy(*COUNTER_KEYS).orderBy("rank"))
            - self.threshold
        )
        return (
            top_n_per_group(clicks, COUNTER_KEYS, _LOG_ORDER, self.threshold)
            .withColumn("dropped_count", excess_count)
            .filter(F.col("dropped_count") >= 0)
            .groupBy("user_id")
            .agg(
                F.min(
                    F.struct(F.struct(*_LOG_ORDER).alias("cause"), "dropped_count")
                ).alias("ban")
            )
            .select(
                "user_id",
                F.col("ban.cause.arrival_us").alias("start_us"),
                "ban.cause.ad_id",
                "ban.*",
            )
        )

    def _after(self, clicks: DataFrame, bans: DataFrame, how: str) -> DataFrame:
        """Keep clicks arriving at or after ban expiry. ``bans`` must be materialized, with at most one row per user."""
        expirations = bans.select(
            "user_id", (F.col("start_us") + self.ban_us).alias("free_us")
        )
        is_admitted = F.col("free_us").isNull() | (
            F.col("arrival_us") >= F.col("free_us")
        )
        return (
            lookup(clicks, expirations, ["user_id"], how, part_of=bans)
            .filter(is_admitted)
            .drop("free_us")
        )

    def _with_dropped(self, bans: DataFrame, clicks: DataFrame) -> DataFrame:
        # Bin the range join by ban duration: a ban spans at most two periods, so each click matches at most two bans.
        period = floor_div("start_us", self.ban_us)
        periods = bans.select(
            "user_id",
            "start_us",
            "cause",
            F.explode(F.array(period, period + 1)).alias("period"),
        )
        cause_columns = [
            F.col(f"cause.{name}").alias(f"cause_{name}") for name in _LOG_ORDER
        ]
        periods = periods.select("user_id", "start_us", "period", *cause_columns)
        is_after_cause = F.struct(*_LOG_ORDER) > F.struct(
            *(F.col(f"cause_{name}").alias(name) for name in _LOG_ORDER)
        )
        dropped = (
            lookup(
                clicks.withColumn("period", floor_div("arrival_us", self.ban_us)),
                periods,
                ["user_id", "period"],
            )
            .filter(
                is_after_cause & (F.col("arrival_us") < F.col("start_us") + self.ban_us)
            )
            .select("user_id", "start_us", F.col("click_count").alias("dropped_count"))
        )
        return (
            bans.unionByName(dropped, allowMissingColumns=True)
            .groupBy("user_id", "start_us")
            .agg(F.max("ad_id").alias("ad_id"), *sum_columns("dropped_count"))
        )


def stream_expiring_bans(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    threshold: int = BAN_THRESHOLD,
    ban_hours: int = 24,
    schedule: Schedule = AVAILABLE_NOW,
    time_zone: str = "UTC",
) -> DataFrame:
    """Enforce click-fraud bans that expire after ``ban_hours`` hours, and record the ban history."""
    return ExpiringBans(spark, store, threshold, ban_hours, time_zone).run(
        source, schedule
    )


def _get_latest_bans(bans: DataFrame) -> DataFrame:
    return bans.groupBy("user_id").agg(F.max("start_us").alias("start_us"))
