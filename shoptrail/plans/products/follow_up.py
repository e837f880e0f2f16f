"""Product conversion analysis: order-to-payment delays and unconverted clicks for retargeting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click
from shoptrail.functions.times import day_of
from shoptrail.operators.quantiles import cumulative_histogram, histogram_percentile
from shoptrail.operators.sequences import SLICE_SECONDS, as_of_join
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.actions import explode_products, filter_valid_times
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize, new_scratch_path

PERCENTILES = (50, 90, 99)


def daily_payment_delays(actions: DataFrame) -> DataFrame:
    """Compute exact quantiles, per payment date, of the seconds since the user's latest order of the paid product.

    Orders and payments are each deduplicated by user, product and timestamp. Payments with no order at or before
    their timestamp are excluded.
    """
    join_keys = ["user_id", "product_id"]
    product_actions = explode_products(filter_valid_times(actions.filter(~is_click())))
    line_items = materialize(
        product_actions.select("kind", *join_keys, "second").distinct()
    )
    payments, orders = (
        line_items.filter(F.col("kind") == kind).drop("kind")
        for kind in ("pay", "order")
    )
    delays = (
        as_of_join(payments, orders, join_keys, "second", SLICE_SECONDS)
        .filter(F.col("latest").isNotNull())
        .select(
            day_of("second").alias("day"),
            (F.col("second") - F.col("latest.second")).alias("delay"),
        )
    )
    return (
        cumulative_histogram(delays, ["day"], "delay")
        .groupBy("day")
        .agg(
            F.max("total").alias("payment_count"),
            *(
                histogram_percentile("delay", percentile).alias(f"p{percentile}_s")
                for percentile in PERCENTILES
            ),
            F.max("delay").alias("max_s"),
        )
    )


def find_unconverted_interests(actions: DataFrame, min_days: int = 2) -> DataFrame:
    """Find user-product pairs with clicks on at least ``min_days`` distinct days but no order or payment."""
    is_click_action = F.col("kind") == "click"
    return (
        explode_products(filter_valid_times(actions))
        .groupBy("user_id", "product_id")
        .agg(
            F.count("*").alias("click_count"),
            F.count_distinct(day_of("second")).alias("day_count"),
            F.timestamp_seconds(F.max("second")).alias("last_clicked"),
            F.bool_and(is_click_action).alias("only_clicked"),
        )
        .filter(F.col("only_clicked") & (F.col("day_count") >= min_days))
        .drop("only_clicked")
    )


def payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure order-to-payment delays, to help choose the timeout for unpaid-order alerts."""
    return daily_payment_delays(read_actions(spark, data_dir))


def retargeting_audience(
    spark: SparkSession, data_dir: str, output: str | None = None, min_days: int = 2
) -> DataFrame:
    """Write a retargeting audience of users and the products they repeatedly click without ordering."""
    audience = find_unconverted_interests(read_actions(spark, data_dir), min_days)
    return replace_table(
        audience, output or new_scratch_path(spark, "retargeting_audience")
    )
