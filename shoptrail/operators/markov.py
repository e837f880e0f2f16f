"""Success probabilities for random walks on a Markov chain.

A chain is defined by materialized transition counts: ``source``, ``target`` (null for terminal transitions),
``count``, and ``successes``, the number of walks that end there in success. Every target must also be a source.

Probabilities propagate backwards along the cached sparse transitions, with one join per step. Multiple scenarios
are batched into arrays for each state, so a step produces one row per transition and batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup
from shoptrail.operators.propagation import Graph
from shoptrail.operators.ranking import with_row_index
from shoptrail.workspace import materialize, get_materialization_info

SCENARIOS_PER_ROW = 64


class MarkovChain:
    """A Markov chain built from transition counts.

    ``states`` holds each state's immediate success probability (``direct``), and ``moves`` holds the transition
    probabilities between states (``share``).
    """

    def __init__(self, transitions: DataFrame) -> None:
        transitions = transitions.withColumnRenamed("source", "state")
        outgoing = F.sum("count")
        self.states = materialize(
            transitions.groupBy("state").agg(
                outgoing.alias("leaving"),
                (F.sum("successes") / outgoing).alias("direct"),
            )
        )
        self.moves = lookup(
            transitions.filter(F.col("target").isNotNull()), self.states, ["state"]
        ).select("state", "target", (F.col("count") / F.col("leaving")).alias("share"))

    def success_chances(self, steps: int) -> DataFrame:
        """Return the probability (``chance``) that a walk from each ``state`` succeeds within ``steps`` steps."""
        return self._walk(
            self.states.withColumn("blocked_in", F.lit(-1)), 1, steps
        ).select("state", "chance")

    def chances_when_blocked(self, start: object, steps: int) -> DataFrame:
        """Return the success probability (``chance``) from ``start`` with each other state ``blocked`` in turn.

        A walk fails if it enters the blocked state. The row where ``blocked`` is null is the unblocked baseline.
        """
        states = materialize(with_row_index(self.states, "state", "scenario"))
        is_blockable = F.col("state") != start
        blocked_in = F.when(is_blockable, F.col("scenario")).otherwise(-1)
        probs = self._walk(
            states.withColumn("blocked_in", blocked_in),
            get_materialization_info(states).rows,
            steps,
        )
        scenarios = states.select(
            "scenario", F.when(is_blockable, F.col("state")).alias("blocked")
        )
        return scenarios.join(probs.filter(~is_blockable), "scenario").select(
            "blocked", "chance"
        )

    def _walk(self, states: DataFrame, num_scenarios: int, steps: int) -> DataFrame:
        """Compute the success probability per ``state`` and ``scenario``. It is 0 in the ``blocked_in`` scenario."""
        block_size = max(1, min(num_scenarios, SCENARIOS_PER_ROW))
        direct = F.col("direct")
        blocked_in = F.col("blocked_in")
        first_scenario = F.col("block") * block_size
        initial = (
            states.select(F.col("state").alias("node"), direct, blocked_in)
            .withColumn(
                "block",
                F.explode(
                    F.sequence(F.lit(0), F.lit((num_scenarios - 1) // block_size))
                ),
            )
            .withColumn("blocked_in", blocked_in - first_scenario)
            .withColumn("chances", F.array_repeat(F.lit(0.0), block_size))
        )
        is_self_loop = F.col("node") == F.col("target")
        node_attrs = [
            F.max(F.when(is_self_loop, F.col(name))).alias(name)
            for name in ("direct", "blocked_in")
        ]
        indirect = F.array(
            *(F.sum(F.col("weight") * F.col("chances")[i]) for i in range(block_size))
        ).alias("chances")
        total_probs = F.transform(
            "chances",
            lambda prob, i: F.when(i == blocked_in, 0.0).otherwise(prob + direct),
        )

        def propagate(messages: DataFrame, _iteration: int) -> DataFrame:
            return graph.gather(
                messages, *node_attrs, indirect, also_by=["block"]
            ).withColumn("chances", total_probs)

        reversed_edges = self.moves.select("target", "state", "share")
        with Graph(
            self.states.select(F.col("state").alias("node")),
            reversed_edges,
            own_weight=0,
        ) as graph:
            final_probs = graph.iterate(
                graph.nodes.join(initial, "node"), propagate, steps
            )
        exploded = final_probs.select(
            "node", "block", F.posexplode("chances").alias("place", "chance")
        )
        return exploded.select("node", first_scenario + F.col("place"), "chance").toDF(
            "state", "scenario", "chance"
        )
