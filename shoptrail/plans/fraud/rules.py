"""Apply, tune and extend the rule that bans users for too many clicks on one ad in one day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.times import DAY, MILLIS
from shoptrail.operators.joins import lookup
from shoptrail.operators.sequences import SLICE_MILLIS, trailing_totals
from shoptrail.sinks.members import UserIdStore
from shoptrail.sources.ad_log import read_clicks
from shoptrail.sources.schemas import BLACKLIST
from shoptrail.sources.tables import create_single_row_df, read_table
from shoptrail.workspace import materialize, new_scratch_path

BAN_THRESHOLD = 10
COUNTER_KEYS = ("date", "ad_id", "user_id")


def daily_user_counts(clicks: DataFrame) -> DataFrame:
    """Return the ``click_count`` per date, ad and user that the ban rule evaluates."""
    return clicks.groupBy(*COUNTER_KEYS).agg(F.count("*").alias("click_count"))


def reaches_ban_threshold(threshold: int) -> Column:
    """Return a predicate that is true when the daily click count reaches the ban threshold."""
    return F.col("click_count") >= threshold


def merge_offenders(
    clicks: DataFrame, blacklist: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Merge detected offenders with the blacklist, setting each user's ``origin`` to ``listed``, ``new`` or ``both``."""
    offenders = (
        daily_user_counts(clicks)
        .filter(reaches_ban_threshold(threshold))
        .groupBy("user_id")
        .agg(F.count("*").alias("offence_count"), F.min("date").alias("first_offence"))
    )
    origin = (
        F.when(F.col("listed").isNull(), "new")
        .when(F.col("offence_count").isNull(), "listed")
        .otherwise("both")
    )
    return (
        offenders.join(blacklisted_users(blacklist), "user_id", "full")
        .select("user_id", origin.alias("origin"), "offence_count", "first_offence")
        .fillna({"offence_count": 0})
    )


def blacklisted_users(blacklist: DataFrame) -> DataFrame:
    """Return blacklisted user IDs with a ``listed`` flag, which is null for unmatched users after an outer join."""
    return blacklist.select("user_id", F.lit(True).alias("listed"))


def sweep_thresholds(
    clicks: DataFrame, blacklist: DataFrame, lowest: int = 2, highest: int = 50
) -> DataFrame:
    """For each threshold, count the users it would flag, their total clicks, and how many are already blacklisted."""
    counts_by_peak = (
        daily_user_counts(clicks)
        .groupBy("user_id")
        .agg(
            F.least(F.max("click_count"), F.lit(highest)).cast("int").alias("peak"),
            *sum_columns("click_count")
        )
        .filter(F.col("peak") >= lowest)
        .join(blacklisted_users(blacklist), "user_id", "left")
        .groupBy("peak")
        .agg(
            F.count("*").alias("flagged_users"),
            F.count("listed").alias("listed_users"),
            F.sum("click_count").alias("flagged_clicks"),
        )
    )
    # Add a zero-count row at the highest threshold so thresholds that flag no users still appear in the output.
    zero_row = create_single_row_df(
        clicks.sparkSession,
        peak=highest,
        flagged_users=0,
        listed_users=0,
        flagged_clicks=0,
    )
    return (
        counts_by_peak.unionByName(zero_row)
        .withColumn("threshold", F.explode(F.sequence(F.lit(lowest), "peak")))
        .groupBy("threshold")
        .agg(*sum_columns("flagged_users", "listed_users", "flagged_clicks"))
    )


def find_rolling_offenders(
    clicks: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Find user-ad pairs that reach ``threshold`` clicks in any 24-hour window, marking those the daily rule detects.

    A 24-hour window spans at most two calendar days, so pairs are prefiltered by their two-day totals before exact
    rolling counts are computed.
    """
    keys = ["user_id", "ad_id"]
    two_day_window = (
        Window.partitionBy(*keys).orderBy(F.unix_date("date")).rangeBetween(-1, 0)
    )
    candidates = materialize(
        daily_user_counts(clicks)
        .withColumn("two_day_count", F.sum("click_count").over(two_day_window))
        .filter(F.col("two_day_count") >= threshold)
        .groupBy(*keys)
        .agg(F.bool_or(reaches_ban_threshold(threshold)).alias("caught_daily"))
    )
    event_counts = materialize(
        lookup(clicks.select(*keys, "event_ms"), candidates, keys)
        .groupBy(*keys, "event_ms")
        .count()
    )
    return (
        trailing_totals(
            event_counts, keys, "event_ms", "count", DAY * MILLIS, SLICE_MILLIS
        )
        .filter(F.col("trailing") >= threshold)
        .groupBy(*keys)
        .agg(
            F.timestamp_millis(F.min("event_ms")).alias("reached_at"),
            F.max("trailing").alias("peak_count"),
        )
        .join(candidates, keys)
    )


def blacklist_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Scan the stored ad log for offenders and add them, along with blacklisted users, to the store at ``output``."""
    blacklist = read_table(spark, data_dir, BLACKLIST)
    merged = materialize(
        merge_offenders(read_clicks(spark, data_dir), blacklist, threshold)
    )
    UserIdStore(spark, output or new_scratch_path(spark, "blacklist")).add(merged)
    return merged


def blacklist_threshold_sweep(
    spark: SparkSession, data_dir: str, lowest: int = 2, highest: int = 50
) -> DataFrame:
    """Report how many users and clicks each candidate ban threshold would flag."""
    return sweep_thresholds(
        read_clicks(spark, data_dir),
        read_table(spark, data_dir, BLACKLIST),
        lowest,
        highest,
    )


def ad_rolling_offenders(
    spark: SparkSession, data_dir: str, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Detect users who reach the threshold in any rolling 24-hour window, including windows that span midnight."""
    return find_rolling_offenders(read_clicks(spark, data_dir), threshold)
