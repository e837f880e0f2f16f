"""Billable click counts for advertisers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_if, sum_columns
from shoptrail.plans.fraud.rules import (
    BAN_THRESHOLD,
    COUNTER_KEYS,
    reaches_ban_threshold,
    blacklisted_users,
)
from shoptrail.sinks.tables import replace_partitions
from shoptrail.sources.ad_log import CLICK_FIELDS, read_clicks
from shoptrail.sources.schemas import BLACKLIST
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialize, new_scratch_path


def classify_billable_clicks(
    clicks: DataFrame, blacklist: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Count duplicate, fraudulent and billable clicks for each date and ad.

    If a user is blacklisted or reaches the daily ban threshold after deduplication, all their distinct clicks count as
    fraud, including earlier ones.
    """
    user_counts = materialize(
        clicks.groupBy("date", *CLICK_FIELDS)
        .agg(F.count("*").alias("raw_count"))
        .groupBy(*COUNTER_KEYS)
        .agg(*sum_columns("raw_count"), F.count("*").alias("click_count"))
    )
    fraud_users = (
        blacklisted_users(user_counts.filter(reaches_ban_threshold(threshold)))
        .union(blacklisted_users(blacklist))
        .distinct()
    )
    return (
        user_counts.join(fraud_users, "user_id", "left")
        .groupBy("date", "ad_id")
        .agg(
            *sum_columns("raw_count"),
            F.sum(F.col("raw_count") - F.col("click_count")).alias("repeat_count"),
            sum_if(F.col("listed").isNotNull(), "click_count").alias("fraud_count"),
            sum_if(F.col("listed").isNull(), "click_count").alias("billable_count"),
        )
    )


def ad_billable_clicks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Write each ad's daily billable clicks to the billing table, overwriting the date partitions the log covers."""
    billing = classify_billable_clicks(
        read_clicks(spark, data_dir), read_table(spark, data_dir, BLACKLIST), threshold
    )
    return replace_partitions(
        billing.hint("rebalance", "date"),
        output or new_scratch_path(spark, "billing"),
        "date",
    )
