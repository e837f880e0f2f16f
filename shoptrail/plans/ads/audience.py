"""Ad audience reports: demographics, geography, reach and overlap."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.demographics import age_band, segment_label
from shoptrail.operators.joins import explode_range, lookup, repartition_by_keys
from shoptrail.sources.ad_log import read_clicks
from shoptrail.sources.schemas import BLACKLIST, USERS
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialize

ROLLUP_KEYS = ("ad_id", "date", "area", "city")
ROLLUP_LEVELS = ("city", "area", "date", "ad")

# Each theta sketch samples about 2^12 users. Unions are sized to hold two full sketches.
_THETA_BITS = 12
_THETA_UNION_BITS = _THETA_BITS + 2


def roll_up_clicks(clicks: DataFrame) -> DataFrame:
    """Roll up each ad's click count and exact distinct user count by city, by area, by date and overall."""
    grouping_sets = [
        list(ROLLUP_KEYS[:length]) for length in range(len(ROLLUP_KEYS), 0, -1)
    ]
    level = F.get(F.lit(list(ROLLUP_LEVELS)), F.bit_count(F.grouping_id()))
    return (
        clicks.groupBy(*ROLLUP_KEYS, "user_id")
        .agg(F.count("*").alias("click_count"))
        .groupingSets(grouping_sets, *ROLLUP_KEYS)
        .agg(
            level.alias("level"),
            *sum_columns("click_count"),
            F.count_distinct("user_id").alias("user_count")
        )
        .select("level", *ROLLUP_KEYS, "click_count", "user_count")
    )


def reach_and_frequency(clicks: DataFrame) -> DataFrame:
    """Compute cumulative reach (distinct users) and frequency (mean clicks per user) by ad and date.

    Each user is counted only on the date of their first click, so reach is a running sum over the ad's dates.
    """
    running_window = Window.partitionBy("ad_id").orderBy("date")
    return (
        clicks.groupBy("ad_id", "user_id", "date")
        .agg(F.count("*").alias("click_count"))
        .withColumn(
            "is_new",
            F.row_number().over(Window.partitionBy("ad_id", "user_id").orderBy("date"))
            == 1,
        )
        .groupBy("ad_id", "date")
        .agg(*sum_columns("click_count"), F.count_if("is_new").alias("new_users"))
        .withColumns(
            {
                "reach": F.sum("new_users").over(running_window),
                "clicks": F.sum("click_count").over(running_window),
            }
        )
        .withColumn("frequency", F.col("clicks") / F.col("reach"))
        .drop("clicks")
    )


def profile_audiences(
    clicks: DataFrame, users: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Count each ad's clicks and users by gender and age band, excluding blacklisted users."""
    return (
        clicks.groupBy("ad_id", "user_id")
        .agg(F.count("*").alias("click_count"))
        .join(blacklist, "user_id", "left_anti")
        .join(
            users.withColumn("user_id", F.col("user_id").cast("string")),
            "user_id",
            "left",
        )
        .groupBy(
            "ad_id",
            segment_label("gender").alias("gender"),
            age_band().alias("age_band"),
        )
        .agg(*sum_columns("click_count"), F.count("*").alias("user_count"))
        .withColumn(
            "user_share",
            F.col("user_count") / F.sum("user_count").over(Window.partitionBy("ad_id")),
        )
    )


def estimate_overlaps(clicks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate audience intersection and union sizes for each pair of high-reach ads.

    An ad qualifies if it reaches at least ``min_share`` of all clicking users. To avoid a user-level self-join, each
    audience is aggregated into a theta sketch. Two sketches give a Jaccard similarity, which is converted to counts
    using the exact audience sizes. The number of qualifying ads stays small at any data volume: at most the mean
    number of ads per user divided by ``min_share``.
    """
    threshold = Fraction(str(min_share))
    ad_users = materialize(clicks.select("ad_id", "user_id").distinct())
    total_users = ad_users.select("user_id").distinct().count()
    high_reach_ads = materialize(
        ad_users.groupBy("ad_id")
        .agg(
            F.count("*").alias("size"),
            F.theta_sketch_agg(F.xxhash64("user_id"), _THETA_BITS).alias("sketch"),
        )
        .filter(
            F.col("size") * threshold.denominator >= total_users * threshold.numerator
        )
        .withColumn("number", F.row_number().over(Window.orderBy(F.desc("ad_id"))) - 1)
    )
    pairs = repartition_by_keys(
        high_reach_ads.select("number", explode_range("number").alias("other_number")),
        "number",
        "other_number",
    )
    pairs = lookup(pairs, high_reach_ads, ["number"])
    pairs = lookup(
        pairs,
        high_reach_ads.toDF("other_id", "other_size", "other_sketch", "other_number"),
        ["other_number"],
    )

    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "other_sketch")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch", "other_sketch", _THETA_UNION_BITS)
    )
    size_sum = F.col("size") + F.col("other_size")
    shared_estimate = F.least(
        F.round(size_sum * F.col("jaccard") / (1 + F.col("jaccard"))).cast("long"),
        "size",
        "other_size",
    )
    return (
        pairs.withColumn("jaccard", intersection_size / union_size)
        .withColumn("shared_estimate", shared_estimate)
        .select(
            "ad_id",
            "other_id",
            "shared_estimate",
            (size_sum - F.col("shared_estimate")).alias("combined_estimate"),
        )
    )


def ad_click_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each ad's clicks and distinct users by city, by area, by day and overall."""
    return roll_up_clicks(read_clicks(spark, data_dir))


def ad_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ad's cumulative reach and click frequency by day."""
    return reach_and_frequency(read_clicks(spark, data_dir))


def ad_audience_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ad's audience by gender and age, excluding blacklisted users."""
    users = read_table(spark, data_dir, USERS)
    blacklist = read_table(spark, data_dir, BLACKLIST)
    return profile_audiences(read_clicks(spark, data_dir), users, blacklist)


def approx_ad_overlap(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Estimate the audience overlap of each pair of high-reach ads for campaign planning."""
    return estimate_overlaps(read_clicks(spark, data_dir), min_share)
