"""Page navigation metrics: transitions, entries and exits, common paths and click depth."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_order
from shoptrail.functions.aggregates import sum_columns
from shoptrail.operators.graphs import shortest_hops
from shoptrail.operators.ranking import top_n
from shoptrail.operators.sequences import SLICE_SECONDS, with_next
from shoptrail.plans.pages.steps import count_moves, link_steps, page_steps
from shoptrail.sources.actions import filter_session_actions
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize


def transition_rates(actions: DataFrame) -> DataFrame:
    """Count transitions per page pair, with ``conversion`` as their share of the source page's views."""
    source_page_views = F.sum("move_count").over(Window.partitionBy("from_page"))
    return (
        count_moves(actions)
        .withColumn("conversion", F.col("move_count") / source_page_views)
        .filter(F.col("to_page").isNotNull())
    )


def entries_and_exits(actions: DataFrame) -> DataFrame:
    """Count each page's views, entries, exits, bounces and entries whose session includes an order."""
    session_actions = filter_session_actions(actions)
    sort_key = F.struct("second", "page_id")
    sessions = session_actions.groupBy("session_id").agg(
        F.min(sort_key)["page_id"].alias("entry"),
        F.max(sort_key)["page_id"].alias("exit"),
        (F.count("*") == 1).alias("bounced"),
        F.bool_or(is_order()).alias("ordered"),
    )
    is_entry = F.col("end") == "entry"
    entry_exit_counts = (
        sessions.unpivot(["bounced", "ordered"], ["entry", "exit"], "end", "page_id")
        .groupBy("page_id")
        .agg(
            F.count_if(is_entry).alias("entry_count"),
            F.count_if(~is_entry).alias("exit_count"),
            F.count_if(is_entry & F.col("bounced")).alias("bounce_count"),
            F.count_if(is_entry & F.col("ordered")).alias("ordering_entries"),
        )
    )
    return (
        session_actions.groupBy("page_id")
        .agg(F.count("*").alias("view_count"))
        .join(entry_exit_counts, "page_id", "left")
        .fillna(0)
    )


def common_paths(actions: DataFrame, paths: int = 100) -> DataFrame:
    """Return the top three-page paths by session count, collapsing consecutive views of the same page."""
    page_changes = (
        link_steps(page_steps(actions).drop("views"))
        .filter(F.col("page_id") != F.col("next.page_id"))
        .select(
            "session_id",
            "second",
            F.col("page_id").alias("page_1"),
            F.col("next.page_id").alias("page_2"),
        )
    )
    path_cols = ["page_1", "page_2", "page_3"]
    path_counts = (
        with_next(
            page_changes, ["session_id"], ["second", "page_1", "page_2"], SLICE_SECONDS
        )
        .filter(F.col("next").isNotNull())
        .groupBy("session_id", "page_1", "page_2", F.col("next.page_2").alias("page_3"))
        .agg(F.count("*").alias("path_count"))
        .groupBy(*path_cols)
        .agg(F.count("*").alias("session_count"), *sum_columns("path_count"))
    )
    ranked = top_n(
        path_counts, [F.desc("session_count"), F.desc("path_count"), *path_cols], paths
    )
    return ranked.select("rank", *path_counts.columns)


def click_depths(actions: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Compute each page's shortest-path distance from the most viewed page, and its predecessor on that path.

    A page has an edge to another if at least ``min_share`` of its transitions to other pages go there.
    """
    transitions = materialize(count_moves(actions))
    page_views = transitions.groupBy(F.col("from_page").alias("node")).agg(
        F.sum("move_count").alias("views")
    )
    threshold = Fraction(str(min_share))
    edges = (
        transitions.filter(F.col("from_page") != F.col("to_page"))
        .withColumn(
            "leaving", F.sum("move_count").over(Window.partitionBy("from_page"))
        )
        .filter(
            F.col("move_count") * threshold.denominator
            >= F.col("leaving") * threshold.numerator
        )
        .select(F.col("from_page").alias("source"), F.col("to_page").alias("target"))
    )
    root = page_views.orderBy(F.desc("views"), "node").limit(1).select("node")
    return page_views.join(shortest_hops(edges, root), "node", "left").select(
        F.col("node").alias("page_id"),
        F.col("hops").alias("depth"),
        F.col("via").alias("via_page"),
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and compute their conversion rates."""
    return transition_rates(read_actions(spark, data_dir))


def page_entry_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries, exits and bounces per page, and which landing pages lead to orders."""
    return entries_and_exits(read_actions(spark, data_dir))


def top_page_paths(spark: SparkSession, data_dir: str, paths: int = 100) -> DataFrame:
    """Find the top three-page paths by session count."""
    return common_paths(read_actions(spark, data_dir), paths)


def page_click_depth(
    spark: SparkSession, data_dir: str, min_share: float = 0.05
) -> DataFrame:
    """Compute click depth from the most viewed page along frequent transitions, to find hard-to-reach pages."""
    return click_depths(read_actions(spark, data_dir), min_share)
