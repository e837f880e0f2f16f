"""Product-to-product click transitions: next-product rankings, PageRank and community detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_product_click
from shoptrail.functions.aggregates import most_frequent
from shoptrail.operators.joins import lookup
from shoptrail.operators.propagation import page_rank, propagate_labels
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sequences import SLICE_SECONDS, distinct_with_next
from shoptrail.sources.actions import filter_session_actions
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize


def session_product_clicks(actions: DataFrame) -> DataFrame:
    """Return product clicks that have a session and a valid timestamp, with the clicked ``product_id``."""
    return filter_session_actions(actions.filter(is_product_click())).withColumnRenamed(
        "click_product_id", "product_id"
    )


def product_moves(actions: DataFrame) -> DataFrame:
    """Return one row per click transition within a session from product ``source`` to a different ``target``.

    Clicks in the same second are ordered by product id.
    """
    return (
        distinct_with_next(
            session_product_clicks(actions),
            ["session_id"],
            ["second", "product_id"],
            SLICE_SECONDS,
        )
        .filter(F.col("product_id") != F.col("next.product_id"))
        .select(
            "session_id",
            F.col("product_id").alias("source"),
            F.col("next.product_id").alias("target"),
        )
    )


def build_browse_graph(actions: DataFrame) -> DataFrame:
    """Materialize bidirectional edges between consecutively clicked products, weighted by distinct session count."""
    pairs = (
        product_moves(actions)
        .groupBy(
            F.least("source", "target").alias("low"),
            F.greatest("source", "target").alias("high"),
        )
        .agg(F.count_distinct("session_id").alias("weight"))
    )
    bidirectional_edges = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "source", "target"
    )
    return materialize(pairs.select(bidirectional_edges, "weight"))


def primary_categories(clicks: DataFrame) -> DataFrame:
    """Return the most clicked ``category_id`` for each ``product_id``, breaking ties by smallest id."""
    counts = clicks.groupBy("product_id", "click_category_id").count()
    return counts.groupBy("product_id").agg(
        most_frequent("click_category_id", "count").alias("category_id")
    )


def rank_next_products(actions: DataFrame, per_product: int = 5) -> DataFrame:
    """Return the top products clicked directly after each product, ranked by distinct session count."""
    counts = (
        product_moves(actions)
        .groupBy(
            F.col("source").alias("product_id"),
            F.col("target").alias("next_product_id"),
        )
        .agg(F.count_distinct("session_id").alias("session_count"))
    )
    ranked = top_n_per_group(
        counts,
        ["product_id"],
        [F.desc("session_count"), "next_product_id"],
        per_product,
    )
    return ranked.select("product_id", "rank", "next_product_id", "session_count")


def compute_product_page_rank(
    actions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every clicked product, with transition counts as edge weights. Scores sum to 1."""
    nodes = materialize(
        session_product_clicks(actions)
        .select(F.col("product_id").alias("node"))
        .distinct()
    )
    edges = materialize(
        product_moves(actions)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(nodes, edges, iterations, damping).toDF("product_id", "score")


def find_communities(actions: DataFrame, iterations: int = 10) -> DataFrame:
    """Cluster clicked products by label propagation on the browse graph, independently of their categories.

    Each row has the product's own category, its community's most common category, and the latter's share of the
    community (``category_share``). Products where the two categories differ are candidates for recategorization.
    """
    categories = materialize(primary_categories(session_product_clicks(actions)))
    labels = propagate_labels(
        categories.select(F.col("product_id").alias("node")),
        build_browse_graph(actions),
        iterations,
    )
    members = materialize(
        labels.toDF("product_id", "label").join(categories, "product_id")
    )
    communities = materialize(
        members.groupBy("label", "category_id")
        .agg(F.count("*").alias("products"), F.min("product_id").alias("smallest"))
        .groupBy("label")
        .agg(
            F.min("smallest").alias("community_id"),
            F.sum("products").alias("community_size"),
            most_frequent("category_id", "products").alias("main_category_id"),
            (F.max("products") / F.sum("products")).alias("category_share"),
        )
    )
    return lookup(members, communities, ["label"]).select(
        "product_id",
        "community_id",
        "community_size",
        "category_id",
        "main_category_id",
        "category_share",
    )


def products_viewed_next(
    spark: SparkSession, data_dir: str, per_product: int = 5
) -> DataFrame:
    """For each product, list the products that users most often click next."""
    return rank_next_products(read_actions(spark, data_dir), per_product)


def product_importance(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score products by their PageRank centrality in the click transition graph."""
    return compute_product_page_rank(read_actions(spark, data_dir), iterations, damping)


def product_communities(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Detect communities of products that are browsed together, for validating the category tree."""
    return find_communities(read_actions(spark, data_dir), iterations)
