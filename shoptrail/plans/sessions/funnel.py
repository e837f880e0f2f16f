"""The ordered conversion funnel from search to click to order to payment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import action_kind, is_click, is_order
from shoptrail.functions.times import day_of
from shoptrail.operators.joins import lookup
from shoptrail.sources.actions import filter_session_actions
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize

STAGES = ("searched", "clicked", "ordered", "paid")


def daily_funnel(actions: DataFrame) -> DataFrame:
    """Count the sessions that reach each stage in order, by session start date. Equal timestamps count as in order.

    Two aggregations avoid sorting each session. The first finds its first search and last payment. The second
    finds the first click at or after that search and the last order at or before that payment. The session
    completes the funnel if that click is no later than that order.
    """
    event_time = F.col("second")

    def get_event_time(kind: str) -> Column:
        return F.when(F.col("kind") == kind, event_time)

    events = filter_session_actions(actions).withColumn("kind", action_kind())
    sessions = materialize(
        events.groupBy("session_id").agg(
            day_of(F.min(event_time)).alias("day"),
            F.min(get_event_time("search")).alias("first_search"),
            *(
                F.max(get_event_time(kind)).alias(f"last_{kind}")
                for kind in ("click", "order", "pay")
            ),
        )
    )
    first_search = F.col("first_search")
    early_stages = sessions.select(
        "day",
        F.lit(True).alias("started"),
        first_search.isNotNull().alias("searched"),
        (first_search <= F.col("last_click")).alias("clicked"),
    )

    candidate_sessions = sessions.filter(
        (first_search <= F.col("last_click")) & (first_search <= F.col("last_order"))
    )
    clicks_and_orders = events.filter(is_click() | is_order()).select(
        "session_id", "second", "kind"
    )
    first_eligible_click = F.min(
        F.when(event_time >= first_search, get_event_time("click"))
    )
    last_eligible_order = F.max(
        F.when(event_time <= F.col("last_pay"), get_event_time("order"))
    )
    late_stages = (
        lookup(clicks_and_orders, candidate_sessions, ["session_id"])
        .groupBy("session_id", "day")
        .agg(
            (first_eligible_click <= F.max("last_order")).alias("ordered"),
            (first_eligible_click <= last_eligible_order).alias("paid"),
        )
    )
    return (
        early_stages.unionByName(late_stages, allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.count_if("started").alias("session_count"),
            *(F.count_if(stage).alias(stage) for stage in STAGES),
        )
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per day that progress from search to click to order to payment."""
    return daily_funnel(read_actions(spark, data_dir))
