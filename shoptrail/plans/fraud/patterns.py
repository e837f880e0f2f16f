"""Detect fraud that the daily ban rule misses: impossible travel and coordinated clicks across accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import MILLIS, MINUTE, floor_div
from shoptrail.operators.joins import lookup
from shoptrail.operators.sequences import SLICE_MILLIS, with_next
from shoptrail.operators.similarity import overlap_components
from shoptrail.plans.fraud.rules import blacklisted_users
from shoptrail.sources.ad_log import read_clicks
from shoptrail.sources.schemas import BLACKLIST
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialize

# Placeholder values that clients send when the area is unknown.
MISSING_AREA_VALUES = ("", "null")


def find_area_hoppers(
    clicks: DataFrame, min_hops: int = 3, within_seconds: int = MINUTE
) -> DataFrame:
    """Find users with at least ``min_hops`` area changes between consecutive clicks at most ``within_seconds`` apart."""
    locations = (
        clicks.filter(~F.col("area").isin(*MISSING_AREA_VALUES))
        .select("user_id", "event_ms", "area")
        .distinct()
    )
    next_event_ms = F.col("next.event_ms")
    is_hop = (F.col("next.area") != F.col("area")) & (
        next_event_ms - F.col("event_ms") <= within_seconds * MILLIS
    )
    return (
        with_next(locations, ["user_id"], ["event_ms", "area"], SLICE_MILLIS)
        .groupBy("user_id")
        .agg(
            F.count_if(is_hop).alias("hop_count"),
            F.timestamp_millis(F.min(F.when(is_hop, next_event_ms))).alias(
                "first_hop_at"
            ),
            F.count_distinct("area").alias("area_count"),
        )
        .filter(F.col("hop_count") >= min_hops)
    )


def find_fraud_rings(
    clicks: DataFrame, blacklist: DataFrame, min_moments: int = 3
) -> DataFrame:
    """Find fraud rings as connected components, linking users who share at least ``min_moments`` click keys.

    A click key combines the epoch second, ad, area and city. Each ring is identified by its smallest user ID.
    """
    click_key = F.concat_ws(" ", floor_div("event_ms", MILLIS), "ad_id", "area", "city")
    user_click_keys = clicks.select(
        F.col("user_id").alias("owner"), click_key.alias("item")
    )
    members = overlap_components(user_click_keys, min_moments).toDF(
        "user_id", "ring_id"
    )
    rings = materialize(
        members.join(blacklisted_users(blacklist), "user_id", "left")
        .groupBy("ring_id")
        .agg(F.count("*").alias("ring_size"), F.count("listed").alias("listed_count"))
    )
    return lookup(members, rings, ["ring_id"]).select(
        "user_id", "ring_id", "ring_size", "listed_count"
    )


def ad_area_hopping(
    spark: SparkSession, data_dir: str, min_hops: int = 3, within_seconds: int = MINUTE
) -> DataFrame:
    """Flag users whose ad clicks indicate impossible travel between areas."""
    return find_area_hoppers(read_clicks(spark, data_dir), min_hops, within_seconds)


def fraud_rings(spark: SparkSession, data_dir: str, min_moments: int = 3) -> DataFrame:
    """Detect groups of accounts with coordinated clicks, even if each account stays below the ban threshold."""
    return find_fraud_rings(
        read_clicks(spark, data_dir),
        read_table(spark, data_dir, BLACKLIST),
        min_moments,
    )
