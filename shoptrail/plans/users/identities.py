"""Identity resolution and detection of accounts with similar behavior."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_product_click
from shoptrail.functions.text import is_filled
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import lookup
from shoptrail.operators.similarity import jaccard_pairs
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize


def resolve_identities(actions: DataFrame) -> DataFrame:
    """Label each user with the minimum user ID and size of their connected component in the shared-session graph.

    Users are linked only to each session's minimum user ID, which yields the same components as linking all pairs.
    """
    session_users = actions.select("session_id", "user_id")
    shared_sessions = materialize(
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("target"), F.max("user_id").alias("largest"))
        .filter((F.col("target") < F.col("largest")) & is_filled("session_id"))
        .drop("largest")
    )
    edges = lookup(session_users, shared_sessions, ["session_id"]).select(
        F.col("user_id").alias("source"), "target"
    )
    components = connected_components(edges).toDF("user_id", "identity_id")
    component_sizes = materialize(
        components.groupBy("identity_id").agg(F.count("*").alias("identity_size"))
    )
    return (
        actions.select("user_id")
        .distinct()
        .join(lookup(components, component_sizes, ["identity_id"]), "user_id", "left")
        .select(
            "user_id",
            F.coalesce("identity_id", "user_id").alias("identity_id"),
            F.coalesce("identity_size", F.lit(1)).alias("identity_size"),
        )
    )


def find_similar_shoppers(
    actions: DataFrame, min_similarity: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Return all user pairs whose sets of clicked products have a Jaccard similarity of at least ``min_similarity``."""
    product_clicks = actions.filter(is_product_click()).select(
        F.col("user_id").alias("owner"), F.col("click_product_id").alias("item")
    )
    return jaccard_pairs(product_clicks, min_similarity, min_products).toDF(
        "user_id", "other_id", "similarity"
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve accounts that share browser sessions to one identity to avoid double-counting people."""
    return resolve_identities(read_actions(spark, data_dir))


def approx_similar_shoppers(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.5,
    min_products: int = 5,
) -> DataFrame:
    """Find potential look-alike or duplicate accounts by the similarity of their clicked product sets."""
    return find_similar_shoppers(
        read_actions(spark, data_dir), min_similarity, min_products
    )
