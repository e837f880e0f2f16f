"""Search keyword popularity, click attribution and query refinements."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click, is_search
from shoptrail.functions.aggregates import most_frequent, sum_columns
from shoptrail.functions.text import normalize_search_term
from shoptrail.functions.times import MINUTE, day_of
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sequences import SLICE_SECONDS, as_of_join, with_next
from shoptrail.sources.actions import filter_session_actions, filter_valid_times
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize

# A frequent-items sketch that tracks k items over n rows has a count error below _SKETCH_ERROR * n / k.
_SKETCH_ERROR = 3.5
_SKETCH_GROUPS = 64


def extract_searches(actions: DataFrame) -> DataFrame:
    """Filter to search actions and add a normalized ``keyword`` column."""
    return actions.filter(is_search()).withColumn(
        "keyword", normalize_search_term("search_keyword")
    )


def rank_daily_keywords(actions: DataFrame, per_day: int = 10) -> DataFrame:
    """Return each day's top keywords, ranked by search count and then by distinct user count."""
    counts = (
        filter_valid_times(extract_searches(actions))
        .groupBy(day_of("second").alias("day"), "keyword")
        .agg(
            F.count("*").alias("search_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    ranked = top_n_per_group(
        counts,
        ["day"],
        [F.desc("search_count"), F.desc("user_count"), "keyword"],
        per_day,
    )
    return ranked.select("day", "rank", "keyword", "search_count", "user_count")


def attribute_clicks_to_searches(actions: DataFrame) -> DataFrame:
    """Return each keyword's search count, attributed click count and most clicked category.

    Uses last-touch attribution within each session. Ties between searches in the same second go to the keyword
    that sorts first.
    """
    search_counts = materialize(
        filter_session_actions(extract_searches(actions))
        .groupBy("session_id", "second", "keyword")
        .agg(F.count("*").alias("search_count"))
    )
    deduplicated_searches = search_counts.groupBy("session_id", "second").agg(
        F.min("keyword").alias("keyword")
    )
    click_counts = materialize(
        filter_session_actions(actions.filter(is_click()))
        .groupBy("session_id", "second", "click_category_id")
        .agg(F.count("*").alias("click_count"))
    )
    attributed_clicks = (
        as_of_join(
            click_counts, deduplicated_searches, ["session_id"], "second", SLICE_SECONDS
        )
        .groupBy(F.col("latest.keyword").alias("keyword"), "click_category_id")
        .agg(*sum_columns("click_count"))
        .groupBy("keyword")
        .agg(
            *sum_columns("click_count"),
            most_frequent("click_category_id", "click_count").alias("top_category_id"),
        )
    )
    keyword_totals = search_counts.groupBy("keyword").agg(*sum_columns("search_count"))
    return keyword_totals.join(attributed_clicks, "keyword", "left").fillna(
        {"click_count": 0}
    )


def count_refinements(
    actions: DataFrame, within_seconds: int = 2 * MINUTE
) -> DataFrame:
    """Count sessions where a keyword is followed by a different one within ``within_seconds``, with no click between.

    Within the same second, clicks sort first, followed by searches in keyword order.
    """
    # Use the empty keyword as a sentinel for clicks, since no search can have it.
    keyword = (
        F.when(is_click(), "")
        .otherwise(normalize_search_term("search_keyword"))
        .alias("keyword")
    )
    events = (
        filter_session_actions(actions.filter(is_click() | is_search()))
        .select("session_id", "second", keyword)
        .distinct()
    )
    return (
        with_next(events, ["session_id"], ["second", "keyword"], SLICE_SECONDS)
        .filter(
            (F.col("keyword") != "") & ~F.col("next.keyword").isin("", F.col("keyword"))
        )
        .filter(F.col("next.second") - F.col("second") <= within_seconds)
        .groupBy("keyword", F.col("next.keyword").alias("next_keyword"))
        .agg(F.count_distinct("session_id").alias("session_count"))
    )


def sketch_frequent_keywords(actions: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate which keywords account for at least ``min_share`` of all searches, using a fixed-size sketch.

    There are no false negatives, no keyword below half that share is reported, and the count error is less than
    half that share of all searches. Only sketches are shuffled, and they are merged in a two-stage aggregation.
    """
    max_items_tracked = math.ceil(2 * _SKETCH_ERROR / min_share)
    return (
        extract_searches(actions)
        .withColumn("group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("keyword"), F.lit(max_items_tracked)
            ).alias("sketch"),
            F.count("*").alias("total_searches"),
        )
        # Group by a constant: a global aggregation would combine zero sketches in empty partitions, which fails.
        .groupBy(F.lit(True))
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
            ).alias("sketch"),
            *sum_columns("total_searches"),
        )
        .select(
            F.inline(
                F.call_function(
                    "approx_top_k_estimate", F.col("sketch"), F.lit(max_items_tracked)
                )
            ),
            "total_searches",
        )
        .filter(F.col("count") >= F.col("total_searches") * min_share)
        .toDF("keyword", "search_estimate", "total_searches")
    )


def daily_top_keywords(
    spark: SparkSession, data_dir: str, per_day: int = 10
) -> DataFrame:
    """List each day's most searched keywords."""
    return rank_daily_keywords(read_actions(spark, data_dir), per_day)


def search_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute clicks to the preceding search, to show which keywords drive clicks and in which category."""
    return attribute_clicks_to_searches(read_actions(spark, data_dir))


def search_refinements(
    spark: SparkSession, data_dir: str, within_seconds: int = 2 * MINUTE
) -> DataFrame:
    """Find query refinements after searches with no click, to identify synonyms and misspellings."""
    return count_refinements(read_actions(spark, data_dir), within_seconds)


def approx_frequent_keywords(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate which keywords account for at least ``min_share`` of all searches, using fixed memory."""
    return sketch_frequent_keywords(read_actions(spark, data_dir), min_share)
