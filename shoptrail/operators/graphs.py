"""Graph algorithms on edge lists with the columns ``source`` and ``target``.

Each iteration is materialized to shared storage, which truncates lineage and limits recomputation after an executor
failure to one step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup
from shoptrail.workspace import discard, materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another with its ``component``, the smallest reachable node id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never increases, and even a long chain converges in a few iterations.
    """
    links = materialize(
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.greatest("source", "target").alias("high"),
            F.least("source", "target").alias("low"),
        )
        .distinct()
    )
    while True:
        endpoints = links.select(F.col("high").alias("node"), "low").union(
            links.select("low", "low")
        )
        num_smaller = F.count_if(F.col("low") < F.col("node"))
        degree = F.count("*")
        nodes, metrics = materialize_with_metrics(
            endpoints.groupBy("node").agg(
                F.min("low").alias("component"),
                ((num_smaller > 0) & (degree > 1)).alias("unsettled"),
            ),
            unsettled=F.count_if("unsettled"),
        )
        components = nodes.select("node", "component")
        if not metrics["unsettled"]:
            return components

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star = lookup(links, components.toDF("low", "to"), ["low"], part_of=nodes)
        large_star = materialize(large_star.select("high", "to").distinct())
        discard(links, nodes)
        # Small-star: connect each node and its smaller neighbours to their minimum.
        min_neighbours = materialize(
            large_star.groupBy("high").agg(F.min("to").alias("low"))
        )
        new_high = F.when(F.col("to") == F.col("low"), F.col("high")).otherwise(
            F.col("to")
        )
        links = materialize(
            lookup(large_star, min_neighbours, ["high"])
            .select(new_high.alias("high"), "low")
            .distinct()
        )
        discard(large_star, min_neighbours)


def shortest_hops(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Run a breadth-first search from the nodes in ``roots``.

    Returns each reachable ``node`` with its shortest distance (``hops``) and its smallest predecessor on a shortest
    path (``via``).
    """
    edges = materialize(edges)
    null_node = F.lit(None).cast(edges.schema["source"].dataType)
    visited = materialize(
        roots.select("node", F.lit(0).alias("hops"), null_node.alias("via"))
    )
    hops = 0
    while True:
        frontier = visited.filter(F.col("hops") == hops).select(
            F.col("node").alias("source")
        )
        hops += 1
        candidates = edges.join(frontier, "source").select(
            "target", F.lit(hops), "source"
        )
        shortest = (
            visited.union(candidates)
            .groupBy("node")
            .agg(F.min(F.struct("hops", "via")).alias("best"))
        )
        previous_visited = visited
        visited, metrics = materialize_with_metrics(
            shortest.select("node", "best.*"), deepest=F.max("hops")
        )
        discard(previous_visited)
        if metrics["deepest"] != hops:
            return visited
