"""Sessions as sequences of page steps, the basis of all page reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.sequences import SLICE_SECONDS, with_next
from shoptrail.sources.actions import filter_session_actions


def page_steps(actions: DataFrame) -> DataFrame:
    """Count ``views`` per ``session_id``, ``second`` and ``page_id``. Each output row is one page step."""
    return (
        filter_session_actions(actions)
        .groupBy("session_id", "second", "page_id")
        .agg(F.count("*").alias("views"))
    )


def link_steps(steps: DataFrame) -> DataFrame:
    """Add ``next``, the ``second`` and ``page_id`` of the session's next step. Ties are broken by ``page_id``.

    A step's last view transitions to ``next``. Its other views are self-transitions within the same second.
    """
    return with_next(steps, ["session_id"], ["second", "page_id"], SLICE_SECONDS)


def page_moves(linked_steps: DataFrame) -> DataFrame:
    """Convert linked steps to transition counts (``moves``) from ``from_page`` to ``to_page`` (null on exit)."""
    next_transition = F.struct(
        F.col("next.page_id").alias("to_page"), F.lit(1).cast("long").alias("moves")
    )
    self_transition = F.struct(
        F.col("page_id").alias("to_page"), (F.col("views") - 1).alias("moves")
    )
    transitions = linked_steps.select(
        "*", F.inline(F.array(next_transition, self_transition))
    ).filter(F.col("moves") > 0)
    return transitions.withColumnRenamed("page_id", "from_page")


def count_moves(actions: DataFrame) -> DataFrame:
    """Count transitions per ``from_page`` and ``to_page``. A source page's ``move_count`` values sum to its views."""
    transitions = page_moves(link_steps(page_steps(actions)))
    return transitions.groupBy("from_page", "to_page").agg(
        F.sum("moves").alias("move_count")
    )
