"""Active user and retention metrics. Both aggregate to one row per user and day or week before windowing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_payment
from shoptrail.functions.aggregates import sum_if
from shoptrail.functions.times import day_of, week_of
from shoptrail.operators.joins import explode_range
from shoptrail.sources.actions import filter_valid_times
from shoptrail.sources.tables import read_actions

WEEK_DAYS = 7


def active_users_by_day(actions: DataFrame) -> DataFrame:
    """Return exact daily counts of active, new and paying users, plus rolling 7-day active users.

    Each active day counts toward the rolling total until the user's next active day, for at most seven days.
    A user's intervals never overlap, so they can be summed, which avoids a 7-day distinct count.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    is_activity_day = F.col("offset") == 0
    return (
        filter_valid_times(actions)
        .groupBy("user_id", day_of("second").alias("day"))
        .agg(F.bool_or(is_payment()).alias("paid"))
        .withColumn("is_new", F.lag("day").over(user_window).isNull())
        .withColumn(
            "stands_for",
            F.least(
                F.datediff(F.lead("day").over(user_window), "day"), F.lit(WEEK_DAYS)
            ),
        )
        .groupBy("day", "stands_for")
        .agg(
            F.count("*").alias("users"),
            F.count_if("is_new").alias("new"),
            F.count_if("paid").alias("paying"),
        )
        .withColumn("offset", explode_range("stands_for"))
        .groupBy(F.date_add("day", "offset").alias("day"))
        .agg(
            sum_if(is_activity_day, "users").alias("active_users"),
            sum_if(is_activity_day, "new").alias("new_users"),
            sum_if(is_activity_day, "paying").alias("paying_users"),
            F.sum("users").alias("active_users_7d"),
        )
        .filter(F.col("active_users") > 0)
    )


def weekly_retention(actions: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week and compute weekly retention from that week onward."""
    week_offset = (F.datediff("week", "cohort_week") / WEEK_DAYS).cast("int")
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        filter_valid_times(actions)
        .select("user_id", week_of("second").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_users",
            (F.col("active_users") / cohort_size).alias("retention"),
        )
    )


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily and weekly active users, new users and paying users."""
    return active_users_by_day(read_actions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many users in each weekly cohort are retained in subsequent weeks."""
    return weekly_retention(read_actions(spark, data_dir))
