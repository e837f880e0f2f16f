"""Ad clicks matched with the orders that follow them."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shoptrail import files
from shoptrail.functions.times import MILLIS, MINUTE, floor_div
from shoptrail.sources.actions import order_times
from shoptrail.sources.ad_log import decode_clicks, read_clicks
from shoptrail.sources.feeds import read_stream
from shoptrail.sources.schemas import ACTIONS, AD_LOG
from shoptrail.sources.tables import read_table, table_path
from shoptrail.streaming.job import AVAILABLE_NOW, Schedule, StreamJob
from shoptrail.streaming.state import (
    with_optional_watermark,
    deduplicate_within_batches,
    filter_by_arrival_tolerance,
)

# A user is a hot key if their clicks meet both minimums. The minimum share caps detected hot keys at 200.
HOT_KEY_MIN_SHARE = 0.005
HOT_KEY_MIN_CLICKS = 1_000
# Time slice length for non-hot users, in match windows. Only orders in a slice's first window are stored twice.
WINDOWS_PER_SLICE = 48

_MATCH_SCHEMA = "user_id bigint, ad_id string, click_time timestamp, order_time timestamp, delay_ms bigint"


class AdOrderMatches(StreamJob):
    """A stream-stream join of clicks and orders. State is kept indefinitely unless ``late_hours`` sets a watermark.

    Both inputs are deduplicated first, so the output needs no deduplication state. The join key is the user and a long
    time slice. To reduce skew, hot users get short slices, each salted into ``salts`` keys, and only their orders are
    replicated per salt. Hot users are fixed on the first run, and ``salts`` must not change afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        actions: str,
        within_seconds: int,
        salts: int,
        late_hours: int | None,
        hot_users: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path)
        self.actions = actions
        self.within_ms = within_seconds * MILLIS
        self.late_hours = late_hours
        self.is_hot = F.col("user_id").isin(self._settle_hot_users(hot_users))
        self.salts = F.when(self.is_hot, salts).otherwise(1)

    def writers(
        self, source: str, batch_limit: int | None
    ) -> dict[str, DataStreamWriter]:
        clicks = self._clicks(
            read_stream(self.spark, source, AD_LOG, batch_limit)
        ).alias("click")
        orders = self._orders(
            read_stream(self.spark, self.actions, ACTIONS, batch_limit)
        ).alias("order")
        join_conditions = [
            F.col(f"click.{name}") == F.col(f"order.{name}")
            for name in ("user_id", "slice", "salt")
        ]
        window_end = F.col("click_time") + F.expr(
            f"INTERVAL {self.within_ms} MILLISECONDS"
        )
        matches = clicks.join(
            orders,
            [
                *join_conditions,
                F.col("order_time").between(F.col("click_time"), window_end),
            ],
        ).select(
            F.col("order.user_id").cast("long"),
            "ad_id",
            F.timestamp_millis("event_ms").alias("click_time"),
            "order_time",
            (F.col("order_ms") - F.col("event_ms")).alias("delay_ms"),
        )
        return {"matches": self.appending(matches, "matches")}

    def result(self) -> DataFrame:
        return self.appended("matches", _MATCH_SCHEMA)

    def _settle_hot_users(self, configured_users: Sequence[str]) -> list[str]:
        """Return the hot users saved on the first run: ``configured_users`` plus those in the ``actions`` ad log."""
        hot_users_path = files.join(self.path, "_hot_users.json")
        if not files.exists(self.spark, files.join(self.path, "_checkpoints")):
            files.write_text(
                self.spark,
                hot_users_path,
                json.dumps([*configured_users, *self._dominant_users()]),
            )
        return json.loads(files.read_text(self.spark, hot_users_path))

    def _dominant_users(self) -> list[str]:
        if not files.exists(self.spark, table_path(self.actions, AD_LOG)):
            return []
        min_clicks = max(
            HOT_KEY_MIN_CLICKS,
            HOT_KEY_MIN_SHARE * read_table(self.spark, self.actions, AD_LOG).count(),
        )
        counts = read_clicks(self.spark, self.actions).groupBy("user_id").count()
        return [
            row.user_id for row in counts.filter(F.col("count") >= min_clicks).collect()
        ]

    def _slice(self, millis: Column) -> Column:
        window_index = floor_div(millis, self.within_ms)
        return F.when(self.is_hot, window_index).otherwise(
            floor_div(window_index, WINDOWS_PER_SLICE)
        )

    def _distinct(
        self, df: DataFrame, millis_col: str, event_time_col: str
    ) -> DataFrame:
        timestamped_df = deduplicate_within_batches(df).withColumn(
            event_time_col, F.timestamp_millis(millis_col)
        )
        return with_optional_watermark(
            timestamped_df, event_time_col, self.late_hours
        ).dropDuplicates()

    def _clicks(self, log_df: DataFrame) -> DataFrame:
        has_numeric_user_id = F.col("user_id").try_cast("long").cast("string") == F.col(
            "user_id"
        )
        clicks = filter_by_arrival_tolerance(
            decode_clicks(log_df), self.late_hours
        ).filter(has_numeric_user_id)
        return self._distinct(
            clicks.select("user_id", "ad_id", "event_ms"), "event_ms", "click_time"
        ).withColumns(
            {
                "slice": self._slice(F.col("event_ms")),
                "salt": F.pmod(F.hash("event_ms", "ad_id"), self.salts),
            }
        )

    def _orders(self, actions: DataFrame) -> DataFrame:
        slices = F.sequence(
            self._slice(F.col("order_ms") - self.within_ms),
            self._slice(F.col("order_ms")),
        )
        return (
            self._distinct(order_times(actions), "order_ms", "order_time")
            .withColumn("slice", F.explode(slices))
            .withColumn("salt", F.explode(F.sequence(F.lit(0), self.salts - 1)))
        )


def stream_ad_order_matches(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    actions: str | None = None,
    within_seconds: int = 30 * MINUTE,
    salts: int = 16,
    hot_users: str = "",
    late_hours: int | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Match each ad click with the orders that the same user places up to ``within_seconds`` later.

    ``actions`` is the data directory of the action stream and defaults to ``source``. ``hot_users`` is a
    comma-separated list of users to salt across ``salts`` tasks, besides those detected in that directory's ad log.
    """
    configured_users = [user for user in hot_users.split(",") if user]
    job = AdOrderMatches(
        spark,
        store,
        actions or str(source),
        within_seconds,
        salts,
        late_hours,
        configured_users,
    )
    return job.run(source, schedule)
