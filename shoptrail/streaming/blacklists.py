"""Streaming jobs that flag or ban users who click one ad too often in a day. Banned users' clicks are dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import MILLIS, floor_to
from shoptrail.operators.joins import lookup
from shoptrail.plans.fraud.rules import (
    BAN_THRESHOLD,
    COUNTER_KEYS,
    daily_user_counts,
    reaches_ban_threshold,
    blacklisted_users,
)
from shoptrail.sinks.keyvalue import KeyValueStore, set_entries
from shoptrail.sinks.layout import BY_DATE
from shoptrail.sinks.members import UserIdStore
from shoptrail.sinks.store import AppendTable, CounterTable, KeyedTable
from shoptrail.sources.feeds import is_data_folder
from shoptrail.sources.schemas import BLACKLIST
from shoptrail.sources.tables import table_path
from shoptrail.streaming.counts import running_daily_counts, total_entries
from shoptrail.streaming.job import AVAILABLE_NOW, AdLogJob, MicroBatch, Schedule
from shoptrail.workspace import materialize, materialize_with_metrics

COUNTER_COLUMNS = "date date, ad_id string, user_id string"
BAN_INTERVAL_SECONDS = 5

# Keys under which consumers read banned users, flagged users and per-user counters from the key-value store.
BANNED_KEY = "blacklist"
FLAGGED_KEY = "blacklist1"
USER_COUNTERS_KEY = "date:ads:user:click"


def find_blacklist(
    spark: SparkSession, source: str, path: str | None
) -> UserIdStore | None:
    """Return the blacklist at ``path``, falling back to the one in ``source`` if it is a data folder, else ``None``."""
    if path or is_data_folder(str(source)):
        return UserIdStore(spark, path or table_path(source, BLACKLIST))
    return None


def require_blacklist(
    spark: SparkSession, source: str, path: str | None
) -> UserIdStore:
    """Like ``find_blacklist``, but raise ``ValueError`` if there is no blacklist."""
    blacklist = find_blacklist(spark, source, path)
    if blacklist is None:
        raise ValueError(f"{source} holds no blacklist: give the path of one")
    return blacklist


def find_violations(batch: MicroBatch, threshold: int) -> DataFrame:
    """Return the running counts per date, ad and user that changed in this micro-batch and reach the threshold."""
    return batch.state.filter(
        F.col("user_id").isNotNull() & reaches_ban_threshold(threshold)
    ).select(*COUNTER_KEYS, "click_count")


def interval_counts(clicks: DataFrame) -> DataFrame:
    """Count clicks per date, ad, user and fixed arrival-time interval, identified by ``interval_end``."""
    interval_ms = BAN_INTERVAL_SECONDS * MILLIS
    interval_end = F.timestamp_millis(
        floor_to(F.unix_millis("arrival_time"), interval_ms) + interval_ms
    )
    return clicks.groupBy(*COUNTER_KEYS, interval_end.alias("interval_end")).agg(
        F.count("*").alias("click_count")
    )


def filter_before_bans(
    counts: DataFrame, bans: DataFrame, bans_source: DataFrame
) -> DataFrame:
    """Keep the interval counts that precede the user's ban, if any. ``bans`` derives from the table ``bans_source``."""
    ban_flags = bans.select("user_id", "banned_at", F.lit(True).alias("banned"))
    joined = lookup(counts, ban_flags, ["user_id"], "left", bans_source)
    is_before_ban = F.col("banned").isNull() | (
        F.col("interval_end") <= F.col("banned_at")
    )
    return joined.filter(is_before_ban).select(*counts.columns)


class OffenderDetection(AdLogJob):
    """Counts every click in Spark's keyed state and appends users who reach the threshold to ``offenders``."""

    NEEDS_CLICKS = False

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        threshold: int = BAN_THRESHOLD,
        late_hours: int | None = None,
        serving: KeyValueStore | None = None,
        time_zone: str = "UTC",
    ) -> None:
        super().__init__(spark, path, serving, time_zone)
        self.threshold = threshold
        self.late_hours = late_hours
        self.offenders = AppendTable(self.store, "offenders", "user_id string")

    def track(self, clicks: DataFrame) -> DataFrame:
        return running_daily_counts(
            clicks, COUNTER_KEYS[1:], self.late_hours, self.time_zone
        )

    def merge(self, batch: MicroBatch) -> None:
        offenders = find_violations(batch, self.threshold).select("user_id")
        new_offenders = self.offenders.write(offenders.subtract(self.offenders.read()))
        if self.serving:
            self.serving.publish(set_entries(new_offenders, FLAGGED_KEY, "user_id"))

    def result(self) -> DataFrame:
        return self.offenders.read()


class UserClickCounters(OffenderDetection):
    """Detects offenders and also persists the counters to a table that can be queried while the job runs."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        threshold: int = BAN_THRESHOLD,
        late_hours: int | None = None,
        serving: KeyValueStore | None = None,
        time_zone: str = "UTC",
    ) -> None:
        super().__init__(spark, path, threshold, late_hours, serving, time_zone)
        value_schema = "store_field string, click_count bigint"
        self.counters = KeyedTable(
            self.store, "counters", COUNTER_COLUMNS, value_schema, BY_DATE
        )

    def merge(self, batch: MicroBatch) -> None:
        self.counters.write(batch.state.filter("own"))
        super().merge(batch)
        if self.serving:
            self.serving.publish(
                total_entries(batch.state.filter("served"), USER_COUNTERS_KEY)
            )

    def result(self) -> DataFrame:
        joined = self.counters.read().join(
            blacklisted_users(self.offenders.read()), "user_id", "left"
        )
        return joined.select(
            *COUNTER_KEYS,
            "store_field",
            "click_count",
            F.col("listed").isNotNull().alias("flagged"),
        )

    def served(self) -> DataFrame:
        """Return all entries that the job maintains in the key-value store."""
        flagged_entries = set_entries(self.offenders.read(), FLAGGED_KEY, "user_id")
        return total_entries(self.counters.read(), USER_COUNTERS_KEY).union(
            flagged_entries
        )


class EnforcedBlacklist(AdLogJob):
    """Permanently bans offenders and stops counting their clicks. The feed must be ordered by arrival time.

    A ban takes effect at the end of the fixed arrival-time interval in which the threshold is reached, and is
    stored in ``blacklist`` with that timestamp. A click is admitted if it arrived before its user's ban, so the
    result is independent of micro-batch size and boundaries.

    The running counters live in Spark's keyed state and ``admitted`` is only incremented, so a micro-batch reads no
    stored counts. The counters include dropped clicks, which has no effect before a user's ban.

    Every micro-batch also reloads the external blacklist ``listed`` and the key-value store's banned set, and drops
    clicks from users currently in either. ``listed`` is synced to ``blacklist`` as rows with a null ``banned_at``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        external_blacklist: UserIdStore | None = None,
        threshold: int = BAN_THRESHOLD,
        serving: KeyValueStore | None = None,
        time_zone: str = "UTC",
    ) -> None:
        super().__init__(spark, path, serving, time_zone)
        self.listed = external_blacklist
        self.threshold = threshold
        self.blacklist = KeyedTable(
            self.store, "blacklist", "user_id string", "banned_at timestamp"
        )
        self.admitted = CounterTable(
            self.store, "admitted", COUNTER_COLUMNS, ["click_count"], BY_DATE
        )

    def track(self, clicks: DataFrame) -> DataFrame:
        return daily_user_counts(clicks).filter(reaches_ban_threshold(self.threshold))

    def merge(self, batch: MicroBatch) -> None:
        ban_status, ban_metrics = materialize_with_metrics(
            self._standing(), changes=F.count_if("changed")
        )
        counts, count_metrics = materialize_with_metrics(
            filter_before_bans(
                self._interval_counts(batch),
                ban_status.filter(~F.col("deleted")),
                ban_status,
            ),
            offences=F.count("total"),
        )
        changes = ban_status.filter("changed").select("user_id", "banned_at", "deleted")
        if self.serving and ban_metrics["changes"]:
            self.serving.withdraw(
                set_entries(changes.filter("deleted"), BANNED_KEY, "user_id")
            )
        if count_metrics["offences"]:
            offenders = materialize(self._offenders(counts))
            counts = filter_before_bans(counts, offenders, offenders)
            changes = changes.unionByName(offenders, allowMissingColumns=True)
        if count_metrics["offences"] or ban_metrics["changes"]:
            self.blacklist.write(changes)
        self.admitted.write(counts)

    def commit(self, batch: MicroBatch, batch_id: int) -> bool:
        # Publish after committing: the banned set is read back, so an uncommitted ban would drop clicks on a retry.
        is_new = super().commit(batch, batch_id)
        if self.serving:
            self.serving.publish(
                set_entries(self.blacklist.last_write(), BANNED_KEY, "user_id")
            )
        return is_new

    def result(self) -> DataFrame:
        counts = self.admitted.read().join(self.blacklist.read(), "user_id", "left")
        return counts.select(*COUNTER_KEYS, "click_count", "banned_at")

    def served(self) -> DataFrame:
        """Return all entries that the job maintains in the key-value store."""
        return set_entries(self.blacklist.read(), BANNED_KEY, "user_id")

    def _standing(self) -> DataFrame:
        """Combine stored, external and key-value store bans, flagging users added to or removed from ``listed``."""
        # Without an external blacklist, no user is treated as removed from it.
        users = self.blacklist.read().withColumns(
            {"is_stored": F.lit(True), "is_listed": F.lit(not self.listed)}
        )
        if self.listed:
            users = users.union(
                self.listed.read().select(
                    "user_id", F.lit(None), F.lit(False), F.lit(True)
                )
            )
        if self.serving:
            published_bans = self.serving.members(self.spark, BANNED_KEY, "user_id")
            users = users.union(
                published_bans.select(
                    "user_id", F.lit(None), F.lit(False), F.lit(False)
                )
            )
        banned_at, is_stored, is_listed = (F.max(name) for name in users.columns[1:])
        is_removed = is_stored & ~is_listed & banned_at.isNull()
        is_added = is_listed & ~is_stored
        return users.groupBy("user_id").agg(
            banned_at.alias("banned_at"),
            is_removed.alias("deleted"),
            (is_removed | is_added).alias("changed"),
        )

    def _interval_counts(self, batch: MicroBatch) -> DataFrame:
        """Return click counts per interval, plus a row with the running ``total`` and no interval per violation."""
        totals = find_violations(batch, self.threshold).withColumnRenamed(
            "click_count", "total"
        )
        return interval_counts(batch.rows).unionByName(totals, allowMissingColumns=True)

    def _offenders(self, counts: DataFrame) -> DataFrame:
        """Return each user's earliest interval end at which a total, excluding later clicks, reaches the threshold."""
        latest_first = Window.partitionBy(*COUNTER_KEYS).orderBy(
            F.desc_nulls_first("interval_end")
        )
        later_click_count = F.sum("click_count").over(latest_first) - F.col(
            "click_count"
        )
        return (
            counts.withColumn(
                "click_count", F.max("total").over(latest_first) - later_click_count
            )
            .filter(reaches_ban_threshold(self.threshold))
            .groupBy("user_id")
            .agg(F.min("interval_end").alias("banned_at"))
        )


def ad_blacklist_detect(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    threshold: int = BAN_THRESHOLD,
    late_hours: int | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    serving: KeyValueStore | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Flag users who click one ad too often in a day, without dropping their clicks."""
    return OffenderDetection(
        spark, store, threshold, late_hours, serving, time_zone
    ).run(source, schedule)


def ad_user_click_counters(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    threshold: int = BAN_THRESHOLD,
    late_hours: int | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    serving: KeyValueStore | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Maintain queryable click counters per day, ad and user, and flag users who reach the threshold."""
    return UserClickCounters(
        spark, store, threshold, late_hours, serving, time_zone
    ).run(source, schedule)


def ad_blacklist_enforced(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    threshold: int = BAN_THRESHOLD,
    blacklist: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    serving: KeyValueStore | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Ban users who click one ad too often in a day, and drop their later clicks from the stream.

    Users listed at the ``blacklist`` path, which defaults to the data folder's blacklist, are also banned.
    """
    external_blacklist = find_blacklist(spark, source, blacklist)
    return EnforcedBlacklist(
        spark, store, external_blacklist, threshold, serving, time_zone
    ).run(source, schedule)
