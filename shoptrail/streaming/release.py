"""Blacklist enforcement with revocable bans and a one-time review that unbans users with no violations."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.times import epoch_second
from shoptrail.operators.joins import lookup
from shoptrail.plans.fraud.rules import (
    BAN_THRESHOLD,
    COUNTER_KEYS,
    reaches_ban_threshold,
)
from shoptrail.plans.periods import BAN_REVIEW
from shoptrail.sinks.keyvalue import KeyValueStore, set_entries
from shoptrail.sinks.layout import Layout
from shoptrail.sinks.members import UserIdStore
from shoptrail.sinks.store import AppendTable, CounterTable, KeyedTable
from shoptrail.sources.tables import create_single_row_df
from shoptrail.streaming.blacklists import (
    BANNED_KEY,
    COUNTER_COLUMNS,
    filter_before_bans,
    interval_counts,
    find_blacklist,
)
from shoptrail.streaming.job import AVAILABLE_NOW, AdLogJob, MicroBatch, Schedule
from shoptrail.workspace import (
    materialize,
    materialize_with_metrics,
    get_materialization_info,
)


class ReviewedBlacklist(AdLogJob):
    """Drops clicks from banned users, and bans users whose admitted clicks reach the threshold.

    With a key-value store, its set is the source of truth for bans, including external edits, and ``blacklist`` mirrors
    it. ``blacklist_store`` only seeds the set. Just before the first click at or after ``review``, banned users who
    have not reached the threshold over all their clicks are unbanned. This runs once, committed with its micro-batch.

    Spark's keyed state counts all clicks. Admitted counts are only looked up for keys where an unbanned user's total
    reaches the threshold. The feed must be ordered by arrival time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        blacklist_store: UserIdStore | None,
        review: str,
        threshold: int = BAN_THRESHOLD,
        serving: KeyValueStore | None = None,
        time_zone: str = "UTC",
    ) -> None:
        super().__init__(spark, path, serving, time_zone)
        self.listed = blacklist_store
        self.review = F.timestamp_seconds(F.lit(epoch_second(review)))
        self.threshold = threshold
        self.blacklist = KeyedTable(
            self.store, "blacklist", "user_id string", "banned_at timestamp"
        )
        clicks_layout = Layout("date", lookup=("user_id",))
        self.clicks = CounterTable(
            self.store,
            "clicks",
            COUNTER_COLUMNS,
            ["seen_count", "click_count"],
            clicks_layout,
        )
        self.proven = AppendTable(self.store, "proven", "user_id string")
        self.released = AppendTable(self.store, "released", "user_id string")
        self.reviews = AppendTable(self.store, "reviews", "held_at timestamp")

    def track(self, df: DataFrame) -> DataFrame:
        count_exprs = F.count("*").alias("click_count"), F.count_if(
            F.col("arrival_time") < self.review
        ).alias("early_count")
        return (
            df.groupBy(*COUNTER_KEYS)
            .agg(*count_exprs)
            .filter(reaches_ban_threshold(self.threshold))
        )

    def merge(self, batch: MicroBatch) -> None:
        is_after_review = F.col("interval_end") > self.review
        counts, metrics = materialize_with_metrics(
            interval_counts(batch.rows), late=F.count_if(is_after_review)
        )
        bans = materialize(self._standing())
        admitted_dfs = []
        pending_counts = counts
        if not self.store.committed().get(self.reviews.name):
            pre_review_offenders = batch.state.filter(
                F.col("early_count") >= self.threshold
            ).select("user_id")
            self.proven.write(pre_review_offenders.subtract(self.proven.read()))
            if metrics["late"]:
                bans = self._admit(
                    counts.filter(~is_after_review), bans, batch, admitted_dfs
                )
                pending_counts = counts.filter(is_after_review)
                released = self.released.write(
                    bans.select("user_id").subtract(self.proven.read())
                )
                bans = materialize(bans.join(released, "user_id", "left_anti"))
                self.reviews.write(
                    create_single_row_df(self.spark, held_at=self.review)
                )
        self.blacklist.replace(
            self.blacklist.read(),
            self._admit(pending_counts, bans, batch, admitted_dfs),
        )

        seen_counts = counts.select(
            *COUNTER_KEYS,
            F.col("click_count").alias("seen_count"),
            F.lit(0).alias("click_count")
        )
        self.clicks.write(
            seen_counts.union(
                reduce(DataFrame.union, admitted_dfs).select(
                    *COUNTER_KEYS, F.lit(0), "click_count"
                )
            )
        )

    def commit(self, batch: MicroBatch, batch_id: int) -> bool:
        # The banned set is also an input, so update it only after the commit. A replay completes a partial update.
        is_new = super().commit(batch, batch_id)
        if self.serving:
            self.serving.withdraw(
                set_entries(self.released.last_write(), BANNED_KEY, "user_id")
            )
            self.serving.publish(
                set_entries(self.blacklist.last_write(), BANNED_KEY, "user_id")
            )
        return is_new

    def result(self) -> DataFrame:
        counts = (
            self.clicks.read()
            .groupBy("user_id")
            .agg(*sum_columns("seen_count", "click_count"))
        )
        released = self.released.read().withColumn("released", F.lit(True))
        banned = self.blacklist.read().withColumn("banned", F.lit(True))
        all_users = (
            counts.join(released, "user_id", "full")
            .join(banned, "user_id", "full")
            .fillna(0)
            .fillna(False)
        )
        dropped_count = (F.col("seen_count") - F.col("click_count")).alias(
            "dropped_count"
        )
        return all_users.select(
            "user_id",
            "released",
            F.col("click_count").alias("admitted_count"),
            dropped_count,
            "banned",
        )

    def _standing(self) -> DataFrame:
        """Return the bans active at the start of the micro-batch. ``banned_at`` is null for externally added bans."""
        bans = self.blacklist.read()
        users = (
            self.serving.members(self.spark, BANNED_KEY, "user_id")
            if self.serving
            else bans.select("user_id")
        )
        if self.listed and self.store.open_version == 0:
            users = users.union(self.listed.read())
        return users.distinct().join(bans, "user_id", "left")

    def _admit(
        self,
        counts: DataFrame,
        bans: DataFrame,
        batch: MicroBatch,
        admitted_dfs: list[DataFrame],
    ) -> DataFrame:
        """Append the ``counts`` that pass the ban filter to ``admitted_dfs``, and return the updated bans."""
        allowed_counts = filter_before_bans(counts, bans, bans)
        unbanned_keys = (
            allowed_counts.join(bans, "user_id", "left_anti")
            .select(*COUNTER_KEYS)
            .distinct()
        )
        candidate_keys = materialize(
            batch.state.select(*COUNTER_KEYS).intersect(unbanned_keys)
        )
        if get_materialization_info(candidate_keys).rows:
            stored_counts = (
                self.clicks.read(candidate_keys)
                .withColumn("interval_end", F.lit(None))
                .select(*allowed_counts.columns)
            )
            batch_counts = lookup(
                reduce(DataFrame.union, admitted_dfs, allowed_counts),
                candidate_keys,
                COUNTER_KEYS,
                "left_semi",
            )
            cumulative_window = Window.partitionBy(*COUNTER_KEYS).orderBy(
                F.asc_nulls_first("interval_end")
            )
            offenders = (
                batch_counts.unionByName(stored_counts)
                .withColumn("click_count", F.sum("click_count").over(cumulative_window))
                .filter(reaches_ban_threshold(self.threshold))
                .groupBy("user_id")
                .agg(F.min("interval_end").alias("banned_at"))
            )
            bans = materialize(bans.unionByName(offenders))
        admitted_dfs.append(filter_before_bans(counts, bans, bans))
        return bans


def blacklist_release(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    review: str = BAN_REVIEW,
    threshold: int = BAN_THRESHOLD,
    blacklist: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    serving: KeyValueStore | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Enforce bans and, at the ``review`` time, unban users who have never reached the threshold."""
    blacklist_store = find_blacklist(spark, source, blacklist)
    return ReviewedBlacklist(
        spark, store, blacklist_store, review, threshold, serving, time_zone
    ).run(source, schedule)
