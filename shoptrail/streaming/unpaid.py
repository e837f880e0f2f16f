"""Alerts for ordered products that are not paid in time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click
from shoptrail.functions.times import DAY, MINUTE, floor_div
from shoptrail.sinks.layout import Layout
from shoptrail.sinks.store import KeyedTable
from shoptrail.sources.actions import explode_products, filter_valid_times
from shoptrail.sources.schemas import ACTIONS
from shoptrail.sources.tables import create_single_row_df
from shoptrail.streaming.job import AVAILABLE_NOW, MicroBatch, MergeJob, Schedule
from shoptrail.workspace import materialize_with_metrics


class UnpaidOrders(MergeJob):
    """Track open orders as ``waiting`` until they time out, then as ``unpaid``. A matching payment deletes the order.

    Event time is split into tumbling windows as long as the timeout. For each user, product and window, Spark's keyed
    state holds the order times and two bounds: payments in the same window cover all orders up to the latest of them,
    and payments in the next window cover all orders from one timeout before the earliest. The clock is the maximum
    event time seen, and a micro-batch reads only the stored orders that expire as it advances the clock.
    """

    FEED = ACTIONS

    def __init__(
        self, spark: SparkSession, path: str | None, limit_seconds: int
    ) -> None:
        super().__init__(spark, path)
        self.limit = limit_seconds
        self.clock = KeyedTable(self.store, "clock", "feed string", "latest bigint")
        self.orders = KeyedTable(
            self.store,
            "orders",
            "second bigint, user_id bigint, product_id string",
            "status string",
            Layout("second", DAY, lookup=("second",)),
        )

    def decode(self, feed_df: DataFrame) -> DataFrame:
        return filter_valid_times(feed_df)

    def carry(self, df: DataFrame) -> None:
        return None

    def track(self, df: DataFrame) -> DataFrame:
        event_time = F.col("second")
        window_id = floor_div("second", self.limit)
        is_payment = F.col("kind") == "pay"
        windows = F.explode(
            F.when(is_payment, F.array(window_id - 1, window_id)).otherwise(
                F.array(window_id)
            )
        ).alias("slice")
        line_items_df = explode_products(df.filter(~is_click())).select(
            "user_id", "product_id", windows, "kind", "second"
        )
        # Also aggregate every action under the null key, since any action advances the event-time clock.
        return (
            line_items_df.unionByName(df.select("second"), allowMissingColumns=True)
            .groupBy("user_id", "product_id", "slice")
            .agg(
                F.collect_set(F.when(F.col("kind") == "order", event_time)).alias(
                    "ordered"
                ),
                F.max(
                    F.when(is_payment & (window_id == F.col("slice")), event_time)
                ).alias("paid_until"),
                F.min(
                    F.when(
                        is_payment & (window_id > F.col("slice")),
                        event_time - self.limit,
                    )
                ).alias("paid_from"),
                F.max(event_time).alias("latest"),
            )
        )

    def merge(self, batch: MicroBatch) -> None:
        state_df, metrics = materialize_with_metrics(batch.state, now=F.max("latest"))
        if (current_time := metrics["now"]) is None:
            return
        previous_time = next(
            (row.latest for row in self.clock.read().collect()), current_time
        )
        self.clock.write(
            create_single_row_df(self.spark, feed=ACTIONS, latest=current_time)
        )

        event_time = F.col("second")
        is_paid = F.coalesce(
            (event_time <= F.col("paid_until")) | (event_time >= F.col("paid_from")),
            F.lit(False),
        )
        orders_df = state_df.withColumn("second", F.explode("ordered"))
        changes_df = orders_df.select(*self.orders.keys, is_paid.alias("deleted"))
        expired_df = self.orders.read(
            between=(previous_time - self.limit, current_time - self.limit - 1)
        )
        self.orders.write(
            changes_df.union(expired_df.select(*self.orders.keys, F.lit(False)))
            .groupBy(*self.orders.keys)
            .agg(F.max("deleted").alias("deleted"))
            .withColumn(
                "status",
                F.when(event_time >= current_time - self.limit, "waiting").otherwise(
                    "unpaid"
                ),
            )
        )

    def result(self) -> DataFrame:
        order_time = F.timestamp_seconds("second").alias("order_time")
        return self.orders.read().select("user_id", "product_id", order_time, "status")


def stream_unpaid_orders(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    limit_seconds: int = 30 * MINUTE,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Raise an alert for each ordered product that is not paid in time, and retract it if a matching payment arrives."""
    return UnpaidOrders(spark, store, limit_seconds).run(source, schedule)
