"""The live ad service: all serving jobs in one application."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import files
from shoptrail.plans.fraud.rules import BAN_THRESHOLD
from shoptrail.sinks.keyvalue import KeyValueStore
from shoptrail.sinks.members import UserIdStore
from shoptrail.sources.feeds import is_data_folder
from shoptrail.streaming.blacklists import (
    EnforcedBlacklist,
    UserClickCounters,
    find_blacklist,
)
from shoptrail.streaming.counts import AreaTopAds, ClickTotals
from shoptrail.streaming.job import AVAILABLE_NOW, AdLogJob, MicroBatch, Schedule
from shoptrail.streaming.lines import LineCounts


class LiveService(AdLogJob):
    """Reads the ad feed once and fans each micro-batch out to the ban, user counter, click total and ranking jobs.

    The sub-jobs share the feed's offsets and the running counters, but each has its own store directory. On recovery,
    sub-jobs that already committed the last micro-batch skip it. ``lines``, if given, is counted by a separate query.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        blacklist_store: UserIdStore | None,
        threshold: int,
        lines: str | None,
        serving: KeyValueStore | None,
        time_zone: str = "UTC",
    ) -> None:
        super().__init__(spark, path, serving, time_zone)
        self.counters = UserClickCounters(
            spark, files.join(self.path, "counters"), threshold, serving=serving
        )
        self.parts = [
            EnforcedBlacklist(
                spark,
                files.join(self.path, "bans"),
                blacklist_store,
                threshold,
                serving,
            ),
            self.counters,
            ClickTotals(spark, files.join(self.path, "totals"), serving),
            AreaTopAds(spark, files.join(self.path, "rankings"), serving=serving),
        ]
        self.lines = lines
        self.line_counts = LineCounts(
            spark, files.join(self.path, "lines"), serving=serving
        )

    def track(self, df: DataFrame) -> DataFrame:
        return self.counters.track(df)

    def merge(self, batch: MicroBatch) -> None:
        for job in self.parts:
            job.commit(batch, self.store.open_version)

    def writers(
        self, source: str, batch_limit: int | None
    ) -> dict[str, DataStreamWriter]:
        line_writers = (
            {"lines": self.line_counts.writers(self.lines, batch_limit)["merge"]}
            if self.lines
            else {}
        )
        return super().writers(source, batch_limit) | line_writers

    def result(self) -> DataFrame:
        """Return all served entries. Republishing them rebuilds the key-value store after data loss."""
        return reduce(
            DataFrame.union, (job.served() for job in [*self.parts, self.line_counts])
        )


def live_feed_serving(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    threshold: int = BAN_THRESHOLD,
    blacklist: str | None = None,
    lines: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
    serving: KeyValueStore | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Run the serving jobs on the ad feed and a text feed, and return their counters, sets and rankings as entries.

    If ``source`` is a data directory, it also provides the defaults for ``blacklist`` and ``lines``.
    """
    lines = lines or (str(source) if is_data_folder(str(source)) else None)
    blacklist_store = find_blacklist(spark, source, blacklist)
    return LiveService(
        spark, store, blacklist_store, threshold, lines, serving, time_zone
    ).run(source, schedule)
