"""Iterative message-passing graph algorithms.

Each takes distinct ``nodes`` and materialized, distinct ``edges`` with ``source``, ``target`` and ``weight``. Edges
are partitioned once, with salting for high-degree nodes, so only node states are shuffled for the join.
Partitions form a 2D grid, with sources as rows and targets as columns. States are replicated across one grid row, and
messages to a node are pre-aggregated in the cells of one grid column, so neither is shuffled once per edge.
States are checkpointed to shared storage every few iterations to bound both plan size and failure recovery cost.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import most_frequent
from shoptrail.operators.joins import (
    ROWS_PER_SALT,
    explode_range,
    lookup,
    get_shuffle_partitions,
)
from shoptrail.workspace import discard, materialize, materialize_with_metrics

CHECKPOINT_INTERVAL = 5
MIN_EDGES_PER_TASK = 50_000
MAX_EDGES_PER_TASK = 12_000_000


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` over a fixed number of iterations.

    Scores are initialized uniformly. Dangling nodes distribute their score evenly across all nodes.
    """
    with Graph(nodes, edges, own_weight=0) as graph:
        # A score is ``received`` plus ``base_score``, an equal share of the rank mass not propagated along edges.
        states, base_score = (
            graph.nodes.withColumn("received", F.lit(0.0)),
            1 / graph.size,
        )
        for _ in range(iterations):
            contribution = (
                (F.col("received") + base_score)
                * damping
                * F.coalesce(F.try_divide("weight", "out_weight"), F.lit(0))
            )
            previous_states = states
            states, metrics = materialize_with_metrics(
                graph.gather(graph.send(states), F.sum(contribution).alias("received")),
                carried=F.sum("received"),
            )
            discard(previous_states)
            base_score = (1 - (metrics["carried"] or 0)) / graph.size
    return states.select("node", (F.col("received") + base_score).alias("score"))


def propagate_labels(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Assign each ``node`` a community ``label`` by a weighted vote of its neighbours.

    In each iteration, a different eighth of the nodes is frozen and keeps its label. Fully synchronous updates
    could make labels oscillate between neighbours indefinitely.
    """

    def update_labels(messages: DataFrame, iteration: int) -> DataFrame:
        is_frozen = F.pmod(F.xxhash64("target", F.lit(iteration)), F.lit(8)) == 0
        active_messages = messages.filter(
            ~is_frozen | (F.col("node") == F.col("target"))
        )
        votes = F.round(F.sum(graph.influence()), 9).alias("votes")
        label_votes = active_messages.groupBy("target", "label").agg(
            votes, F.max("own_parts").alias("own_parts")
        )
        return graph.gather(label_votes, most_frequent("label", "votes").alias("label"))

    with Graph(nodes, edges, own_weight=1) as graph:
        return graph.iterate(
            graph.nodes.withColumn("label", F.col("node")), update_labels, iterations
        ).select("node", "label")


def diffuse_vectors(
    nodes: DataFrame, edges: DataFrame, dimensions: int, iterations: int, seed: int = 0
) -> DataFrame:
    """Embed each ``node`` as a unit ``vector``, so that nodes with similar neighbourhoods are close together.

    Vectors are initialized randomly and repeatedly averaged over neighbours. This is a random projection of each
    node's random-walk endpoint distribution (Chen et al., "Fast and Accurate Network Embeddings", 2019).
    """
    axes = [f"x{axis}" for axis in range(dimensions)]
    initial_coords = {
        axis: F.xxhash64(F.lit(seed), F.lit(axis), "node") / float(1 << 63)
        for axis in axes
    }
    weighted_means = [
        (F.sum(F.col(axis) * F.col("pull")) / F.sum("pull")).alias(axis)
        for axis in axes
    ]

    def average_neighbours(messages: DataFrame, iteration: int) -> DataFrame:
        # Initial vectors are derived from node ids, so compute them on the edge partitions to avoid shuffling them.
        messages = messages.withColumns(initial_coords) if iteration == 1 else messages
        return graph.gather(
            messages.withColumn("pull", graph.influence()), *weighted_means
        )

    with Graph(nodes, edges, own_weight=1) as graph:
        embeddings = graph.iterate(graph.nodes, average_neighbours, iterations)
    # All embeddings converge towards one point, so subtract the centroid to keep them distinguishable.
    centroid = embeddings.agg(*map(F.avg, axes)).first()
    centred = embeddings.select(
        "node",
        *((F.col(axis) - mean).alias(axis) for axis, mean in zip(axes, centroid)),
    )
    norm = F.col("length")
    fallback_vector = F.lit([1.0] + [0.0] * (dimensions - 1))
    unit_vector = F.when(
        norm > 0, F.array(*(F.col(axis) / norm for axis in axes))
    ).otherwise(fallback_vector)
    with_norm = centred.withColumn(
        "length", F.sqrt(sum(F.col(axis) ** 2 for axis in axes))
    )
    return with_norm.select("node", unit_vector.alias("vector"))


class Graph:
    """A cached edge list with a self-loop of weight ``own_weight`` added to each node.

    The self-loop ensures that every node receives a message, and passes its salt count (``parts``) to its next state.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame, own_weight: float) -> None:
        edges = edges.toDF("node", "target", "weight").union(
            nodes.select("node", "node", F.lit(own_weight))
        )
        node_stats, metrics = materialize_with_metrics(
            edges.groupBy("node")
            .agg(F.sum("weight").alias("out_weight"), F.count("*").alias("degree"))
            .withColumn("parts", F.ceil(F.col("degree") / ROWS_PER_SALT)),
            nodes=F.count("*"),
            edges=F.sum("degree"),
            weight=F.sum("out_weight"),
        )
        self.nodes = node_stats.select("node", "parts")
        self.size = max(metrics["nodes"], 1)
        self.total_weight = metrics["weight"] or 0
        # AQE does not coalesce the partitions of cached data, so use fewer partitions for small graphs up front.
        self.rows, self.columns = _choose_grid_shape(
            edges.sparkSession, self.size, metrics["edges"] or 0
        )
        self.edges = self._in_cells(
            lookup(edges, node_stats.drop("degree"), ["node"])
            .withColumn("part", F.pmod(F.xxhash64("target"), "parts"))
            .withColumn(
                "own_parts", F.when(F.col("node") == F.col("target"), F.col("parts"))
            )
            .withColumn("column", F.pmod(F.hash("target", F.lit(1)), self.columns))
            .drop("parts")
        ).sortWithinPartitions("cell", "node", "part")

    def _in_cells(self, df: DataFrame) -> DataFrame:
        """Repartition by grid ``cell``, given by ``column`` and a grid row hashed from ``node`` and ``part``."""
        cell = F.pmod(F.xxhash64("node", "part"), self.rows) * self.columns + F.col(
            "column"
        )
        with_cell = df.withColumn("cell", cell.cast("int")).drop("column")
        return with_cell.repartitionById(self.rows * self.columns, "cell")

    def __enter__(self) -> "Graph":
        self.edges.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.edges.unpersist()

    def send(self, states: DataFrame) -> DataFrame:
        """Return one message per edge, containing the state of its source ``node``."""
        grid_columns = F.explode(F.sequence(F.lit(0), F.lit(self.columns - 1)))
        replicated = states.withColumn("part", explode_range("parts")).withColumn(
            "column", grid_columns
        )
        return self.edges.join(
            self._in_cells(replicated).hint("merge"), ["cell", "node", "part"]
        ).drop("cell")

    def influence(self) -> Column:
        """Return the message weight, scaled down for hubs so that they do not dominate the graph.

        A hub is a node whose out-weight exceeds the square root of the total weight. Above that threshold, edges to
        it are expected by chance alone.
        """
        return F.col("weight") * F.least(
            math.sqrt(self.total_weight) / F.col("out_weight"), F.lit(1)
        )

    def gather(
        self, messages: DataFrame, *aggregates: Column, also_by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute the next states by applying ``aggregates`` to messages grouped by target node and ``also_by``."""
        grouped = messages.groupBy(F.col("target").alias("node"), *also_by)
        return grouped.agg(F.max("own_parts").alias("parts"), *aggregates)

    def iterate(
        self,
        states: DataFrame,
        step: Callable[[DataFrame, int], DataFrame],
        iterations: int,
    ) -> DataFrame:
        """Run ``step``, which maps messages to states, ``iterations`` times and return the materialized result."""
        checkpoints = []
        for iteration in range(1, iterations + 1):
            states = step(self.send(states), iteration)
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                states = materialize(states)
                discard(*checkpoints)
                checkpoints = [states]
        return states


def _choose_grid_shape(spark: SparkSession, nodes: int, edges: int) -> tuple[int, int]:
    """Return (rows, columns) for a grid with about one cell per core, or more if cells would be too large.

    Fewer cells reduce shuffle volume. The column count is capped at the average degree, since further replicas of a
    state would mostly match no edges.
    """
    num_cells = min(
        get_shuffle_partitions(spark),
        spark.sparkContext.defaultParallelism,
        edges // MIN_EDGES_PER_TASK + 1,
    )
    num_cells = max(num_cells, math.ceil(edges / MAX_EDGES_PER_TASK))
    num_columns = max(1, min(math.isqrt(num_cells), edges // nodes))
    return math.ceil(num_cells / num_columns), num_columns
