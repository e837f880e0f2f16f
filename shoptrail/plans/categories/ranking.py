"""Rankings of the most popular categories and their top sessions by click count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import counts_by_kind, is_click
from shoptrail.operators.ranking import top_n, top_n_per_group
from shoptrail.plans.periods import REPORT_END, REPORT_START
from shoptrail.sinks.reports import (
    CatalogReports,
    Reports,
    append_run,
    default_report_sink,
)
from shoptrail.sources.actions import explode_categories, filter_date_range
from shoptrail.sources.schemas import ACTIONS
from shoptrail.sources.tables import register_actions_table, read_catalog_table

COUNTS = ("click_count", "order_count", "pay_count")


def popularity_order() -> list[Column]:
    """Return the sort order: clicks, orders and payments descending, with ``category_id`` as the tiebreaker."""
    return [*map(F.desc, COUNTS), F.asc("category_id")]


def count_categories(actions: DataFrame, *keys: Column | str) -> DataFrame:
    """Count clicks, orders and payments in one pass, grouped by ``keys`` and category."""
    return (
        explode_categories(actions)
        .groupBy(*keys, "category_id")
        .agg(*counts_by_kind("click", "order", "pay"))
    )


def rank_categories(actions: DataFrame, num_categories: int = 10) -> DataFrame:
    """Return the most popular categories with their ``rank`` and counts."""
    return top_n(count_categories(actions), popularity_order(), num_categories).select(
        "rank", "category_id", *COUNTS
    )


def rank_category_sessions(
    actions: DataFrame, num_categories: int = 10, num_sessions: int = 10
) -> DataFrame:
    """Return the top sessions by click count for each of the most popular categories."""
    top_category_ids = F.broadcast(
        rank_categories(actions, num_categories).select("category_id")
    )
    counts = (
        actions.filter(is_click() & F.col("session_id").isNotNull())
        .select(
            F.col("click_category_id").cast("string").alias("category_id"), "session_id"
        )
        .join(top_category_ids, "category_id", "left_semi")
        .groupBy("category_id", "session_id")
        .agg(F.count("*").alias("click_count"))
    )
    ranked = top_n_per_group(
        counts, ["category_id"], [F.desc("click_count"), "session_id"], num_sessions
    )
    return ranked.select("category_id", "session_id", "rank", "click_count")


def report_top_categories(
    spark: SparkSession,
    database: str,
    start_date: str | None = None,
    end_date: str | None = None,
    reports: Reports | None = None,
) -> DataFrame:
    """Rank the ten most popular categories in a date range and append them to ``category_top10``."""
    actions = filter_date_range(
        read_catalog_table(spark, database, ACTIONS), start_date, end_date
    )
    return append_run(
        rank_categories(actions), reports or CatalogReports(database), "category_top10"
    )


def report_top_category_sessions(
    spark: SparkSession,
    database: str,
    start_date: str | None = None,
    end_date: str | None = None,
    reports: Reports | None = None,
) -> DataFrame:
    """Append the top ten sessions by click count for each top category to ``category_top10_session_count``."""
    actions = filter_date_range(
        read_catalog_table(spark, database, ACTIONS), start_date, end_date
    )
    ranked = rank_category_sessions(actions)
    return append_run(
        ranked, reports or CatalogReports(database), "category_top10_session_count"
    )


def top_categories(
    spark: SparkSession,
    data_dir: str,
    start_date: str | None = REPORT_START,
    end_date: str | None = REPORT_END,
    reports: Reports | None = None,
) -> DataFrame:
    """Rank the ten most popular categories directly from a data directory, without a separate load step."""
    database = register_actions_table(spark, data_dir)
    return report_top_categories(
        spark, database, start_date, end_date, reports or default_report_sink(data_dir)
    )


def top_category_sessions(
    spark: SparkSession,
    data_dir: str,
    start_date: str | None = REPORT_START,
    end_date: str | None = REPORT_END,
    reports: Reports | None = None,
) -> DataFrame:
    """Rank the top ten sessions for each top category directly from a data directory, without a separate load step."""
    database = register_actions_table(spark, data_dir)
    return report_top_category_sessions(
        spark, database, start_date, end_date, reports or default_report_sink(data_dir)
    )
