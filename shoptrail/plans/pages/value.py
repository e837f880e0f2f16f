"""Page value, measured as the probability that a visitor to the page goes on to order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_order
from shoptrail.operators.joins import lookup
from shoptrail.operators.markov import MarkovChain
from shoptrail.plans.pages.steps import link_steps, page_moves, page_steps
from shoptrail.sources.actions import filter_session_actions
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize


def order_probabilities(actions: DataFrame, steps: int = 30) -> DataFrame:
    """Estimate each page's probability of an order within ``steps`` transitions, using a Markov chain.

    The chain is fitted to each session's path before its first order. A path ends in that order or in an exit.
    """
    first_orders = materialize(
        filter_session_actions(actions.filter(is_order()))
        .groupBy("session_id")
        .agg(F.min("second").alias("first_order"))
    )
    has_order = F.col("first_order").isNotNull()
    path_steps = lookup(
        page_steps(actions), first_orders, ["session_id"], "left"
    ).filter(~has_order | (F.col("second") < F.col("first_order")))
    transitions = materialize(
        page_moves(link_steps(path_steps))
        .groupBy(F.col("from_page").alias("source"), F.col("to_page").alias("target"))
        .agg(
            F.sum("moves").alias("count"),
            F.count_if(has_order & F.col("to_page").isNull()).alias("successes"),
        )
    )
    chain = MarkovChain(transitions)
    page_probabilities = chain.states.join(
        chain.success_chances(steps), "state"
    ).select("state", "leaving", "chance")
    return page_probabilities.toDF("page_id", "step_count", "order_probability")


def page_order_probability(
    spark: SparkSession, data_dir: str, steps: int = 30
) -> DataFrame:
    """Score each page by the probability that a visitor goes on to order."""
    return order_probabilities(read_actions(spark, data_dir), steps)
