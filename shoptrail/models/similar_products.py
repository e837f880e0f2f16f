"""Product embeddings learned from sessions, and each product's nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.neighbours import nearest_neighbours
from shoptrail.operators.propagation import diffuse_vectors
from shoptrail.plans.products.browsing import build_browse_graph, session_product_clicks
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize, new_scratch_path


def fit_product_embeddings(
    actions: DataFrame, min_sessions: int = 5, dimensions: int = 16, iterations: int = 5
) -> DataFrame:
    """Learn a unit ``vector`` from the browse graph for each product clicked in at least ``min_sessions`` sessions."""
    products = materialize(
        session_product_clicks(actions)
        .groupBy(F.col("product_id").alias("node"))
        .agg(F.count_distinct("session_id").alias("sessions"))
    )
    embeddings = diffuse_vectors(
        products, build_browse_graph(actions), dimensions, iterations
    )
    frequent_products = products.filter(F.col("sessions") >= min_sessions)
    return embeddings.join(frequent_products, "node", "left_semi").toDF(
        "product_id", "vector"
    )


def similar_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    neighbours: int = 5,
    min_sessions: int = 5,
) -> DataFrame:
    """Write product embeddings to ``output``, and return each product's nearest neighbours by cosine similarity."""
    embeddings = fit_product_embeddings(read_actions(spark, data_dir), min_sessions)
    saved_embeddings = replace_table(
        embeddings, output or new_scratch_path(spark, "product_vectors")
    )
    return nearest_neighbours(saved_embeddings.toDF("id", "vector"), neighbours).select(
        F.col("id").alias("product_id"),
        F.col("neighbour").alias("neighbour_id"),
        "rank",
        "similarity",
    )
