"""Category conversion rates, weekly rank changes and rankings by demographic segment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click
from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.demographics import age_band, segment_label
from shoptrail.functions.times import week_of
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.plans.categories.ranking import count_categories, popularity_order
from shoptrail.sources.actions import explode_categories, filter_valid_times
from shoptrail.sources.schemas import USERS
from shoptrail.sources.tables import read_actions, read_table


def conversion_rates_by_category(actions: DataFrame) -> DataFrame:
    """Compute per-category session counts and conversion rates for the click, order and payment funnel."""
    clicked = F.col("click")
    ordered = F.col("order")
    paid = F.col("pay")
    return (
        explode_categories(actions.filter(F.col("session_id").isNotNull()))
        .groupBy("category_id", "session_id")
        .agg(
            *(
                F.bool_or(F.col("kind") == kind).alias(kind)
                for kind in ("click", "order", "pay")
            )
        )
        .groupBy("category_id")
        .agg(
            F.count_if(clicked).alias("click_sessions"),
            F.count_if(ordered).alias("order_sessions"),
            F.count_if(paid).alias("pay_sessions"),
            F.try_divide(F.count_if(clicked & ordered), F.count_if(clicked)).alias(
                "order_rate"
            ),
            F.try_divide(F.count_if(ordered & paid), F.count_if(ordered)).alias(
                "pay_rate"
            ),
        )
    )


def weekly_rank_changes(actions: DataFrame) -> DataFrame:
    """Rank all categories within each week and compare each with the previous calendar week."""
    category_window = Window.partitionBy("category_id").orderBy("week_start")

    def previous_week_value(column: str) -> Column:
        is_consecutive_week = F.lag("week_start").over(category_window) == F.date_sub(
            "week_start", 7
        )
        return F.when(is_consecutive_week, F.lag(column).over(category_window))

    return (
        count_categories(
            filter_valid_times(actions), week_of("second").alias("week_start")
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("week_start").orderBy(*popularity_order())
            ),
        )
        .select(
            "week_start",
            "category_id",
            "rank",
            "click_count",
            previous_week_value("rank").alias("previous_rank"),
            (
                F.col("click_count")
                - F.coalesce(previous_week_value("click_count"), F.lit(0))
            ).alias("click_change"),
        )
    )


def user_category_clicks(actions: DataFrame) -> DataFrame:
    """Return the ``click_count`` for each ``user_id`` and ``category_id``."""
    return (
        actions.filter(is_click())
        .groupBy("user_id", F.col("click_category_id").alias("category_id"))
        .agg(F.count("*").alias("click_count"))
    )


def top_categories_by_segment(
    actions: DataFrame, users: DataFrame, categories: int = 5
) -> DataFrame:
    """Return the most clicked categories for each gender, occupation and age band.

    ``lift`` is the category's share of the segment's clicks divided by its share of all clicks.
    """
    segments = {
        "gender": segment_label("gender"),
        "professional": segment_label("professional"),
        "age": age_band(),
    }

    def sum_clicks_by(*keys: str) -> Column:
        return F.sum("click_count").over(Window.partitionBy("dimension", *keys))

    counts = (
        user_category_clicks(actions)
        .join(users, "user_id", "left")
        .withColumns(segments)
        .unpivot(["category_id", "click_count"], list(segments), "dimension", "segment")
        .groupBy("dimension", "segment", "category_id")
        .agg(*sum_columns("click_count"))
    )
    total_clicks = actions.filter(is_click()).agg(F.count("*")).scalar()
    lift = (F.col("click_count") / sum_clicks_by("segment")) / (
        sum_clicks_by("category_id") / total_clicks
    )
    ranked = top_n_per_group(
        counts.withColumn("lift", lift),
        ["dimension", "segment"],
        [F.desc("click_count"), "category_id"],
        categories,
    )
    return ranked.select(
        "dimension", "segment", "rank", "category_id", "click_count", "lift"
    )


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session-level click-to-order and order-to-payment conversion rates for each category."""
    return conversion_rates_by_category(read_actions(spark, data_dir))


def category_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week changes in category rank."""
    return weekly_rank_changes(read_actions(spark, data_dir))


def demographic_top_categories(
    spark: SparkSession, data_dir: str, categories: int = 5
) -> DataFrame:
    """Report the top categories for each gender, occupation and age band."""
    return top_categories_by_segment(
        read_actions(spark, data_dir), read_table(spark, data_dir, USERS), categories
    )
