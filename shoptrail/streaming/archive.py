"""Streaming jobs that archive decoded ad clicks, filter out blacklisted users, or deduplicate clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail.operators.joins import lookup
from shoptrail.sinks.layout import Layout
from shoptrail.sinks.members import UserIdStore
from shoptrail.sinks.store import AppendTable
from shoptrail.sources.ad_log import (
    CLICK_FIELDS,
    TEXT_FIELDS,
    decode_clicks,
    event_time,
    malformed_records,
)
from shoptrail.sources.feeds import read_stream
from shoptrail.sources.schemas import AD_LOG
from shoptrail.streaming.blacklists import require_blacklist
from shoptrail.streaming.job import (
    AVAILABLE_NOW,
    AdLogJob,
    MicroBatch,
    Schedule,
    StreamJob,
)
from shoptrail.streaming.state import (
    with_optional_watermark,
    deduplicate_within_batches,
    filter_by_arrival_tolerance,
)

_POSITION_SCHEMA = "log_partition bigint, log_offset bigint"
_CLICK_SCHEMA = (
    "event_time timestamp, area string, city string, user_id string, ad_id string"
)


class ClickArchive(StreamJob):
    """Appends decoded clicks to ``archive``, partitioned by event date, and malformed records to ``quarantine``."""

    def writers(
        self, source: str, batch_limit: int | None
    ) -> dict[str, DataStreamWriter]:
        log_df = read_stream(self.spark, source, AD_LOG, batch_limit)
        clicks_df = (
            decode_clicks(log_df)
            .withColumn("event_time", event_time())
            .drop("event_ms")
        )
        return {
            "archive": self.appending(clicks_df, "archive").partitionBy("date"),
            "quarantine": self.appending(
                malformed_records(log_df), "quarantine"
            ).partitionBy("status"),
        }

    def result(self) -> DataFrame:
        clicks_df = self.appended(
            "archive", f"{_POSITION_SCHEMA}, {_CLICK_SCHEMA}, date date"
        ).drop("date")
        malformed_df = self.appended("quarantine", f"{_POSITION_SCHEMA}, status string")
        return malformed_df.unionByName(
            clicks_df.withColumn("status", F.lit("ok")), allowMissingColumns=True
        )


class BlacklistFilter(AdLogJob):
    """Appends clicks from non-blacklisted users to ``passed``. The blacklist is reloaded for every micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str | None, blacklist: UserIdStore
    ) -> None:
        super().__init__(spark, path)
        self.blacklist = blacklist
        self.passed = AppendTable(
            self.store,
            "passed",
            f"{_POSITION_SCHEMA}, {_CLICK_SCHEMA}",
            Layout("event_time"),
        )

    def merge(self, batch: MicroBatch) -> None:
        clicks_df = lookup(batch.rows, self.blacklist.read(), ["user_id"], "left_anti")
        self.passed.write(clicks_df.withColumn("event_time", event_time()))

    def result(self) -> DataFrame:
        return self.passed.read()


class ClickDeduplicator(StreamJob):
    """Appends each click's first occurrence to ``clicks``, retaining state for ``late_hours`` or indefinitely."""

    def __init__(
        self, spark: SparkSession, path: str | None, late_hours: int | None
    ) -> None:
        super().__init__(spark, path)
        self.late_hours = late_hours

    def writers(
        self, source: str, batch_limit: int | None
    ) -> dict[str, DataStreamWriter]:
        clicks_df = filter_by_arrival_tolerance(
            decode_clicks(read_stream(self.spark, source, AD_LOG, batch_limit)),
            self.late_hours,
        )
        batch_deduped_df = deduplicate_within_batches(
            clicks_df.select(*CLICK_FIELDS)
        ).select(event_time(), *TEXT_FIELDS)
        return {
            "clicks": self.appending(
                with_optional_watermark(
                    batch_deduped_df, "event_time", self.late_hours
                ).dropDuplicates(),
                "clicks",
            )
        }

    def result(self) -> DataFrame:
        return self.appended("clicks", _CLICK_SCHEMA)


def ad_log_archive(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Decode the ad stream into a typed archive partitioned by date, and quarantine malformed records."""
    return ClickArchive(spark, store).run(source, schedule)


def ad_blacklist_filter(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    blacklist: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Filter out clicks from users on a blacklist that is maintained externally while the stream runs."""
    return BlacklistFilter(
        spark, store, require_blacklist(spark, source, blacklist)
    ).run(source, schedule)


def stream_ad_dedup(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    late_hours: int | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate redelivered and resent clicks in the ad stream, so that each click is emitted once."""
    return ClickDeduplicator(spark, store, late_hours).run(source, schedule)
