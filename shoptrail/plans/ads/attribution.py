"""Attribution of shop orders to preceding ad clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.times import HOUR, MILLIS
from shoptrail.operators.joins import lookup
from shoptrail.operators.markov import MarkovChain
from shoptrail.operators.sequences import SLICE_MILLIS, as_of_join, with_next
from shoptrail.sources.actions import order_times
from shoptrail.sources.ad_log import read_clicks
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize

# This cannot collide with an ad id, since the log is space-delimited.
_START_STATE = "journey start"


def attribute_last_click(
    clicks: DataFrame, actions: DataFrame, lookback_hours: int = 24
) -> DataFrame:
    """Count each ad's clicks, and the orders and buyers attributed to it by last click within ``lookback_hours``.

    Ties between ads clicked in the same millisecond are broken by the smallest ad id.
    """
    touchpoints = _build_touchpoints(clicks)
    deduplicated_clicks = touchpoints.groupBy("user_id", "event_ms").agg(
        F.min("ad_id").alias("ad_id")
    )
    orders = materialize(
        order_times(actions)
        .groupBy("user_id", F.col("order_ms").alias("event_ms"))
        .agg(F.count("*").alias("order_count"))
    )
    attributed = (
        as_of_join(orders, deduplicated_clicks, ["user_id"], "event_ms", SLICE_MILLIS)
        .filter(
            F.col("event_ms") - F.col("latest.event_ms")
            <= lookback_hours * HOUR * MILLIS
        )
        .groupBy(F.col("latest.ad_id").alias("ad_id"))
        .agg(
            *sum_columns("order_count"),
            F.count_distinct("user_id").alias("buyer_count")
        )
    )
    return (
        touchpoints.groupBy("ad_id")
        .agg(*sum_columns("click_count"))
        .join(attributed, "ad_id", "left")
        .fillna(0)
    )


def journey_transitions(clicks: DataFrame, actions: DataFrame) -> DataFrame:
    """Count transitions across all user journeys, in the schema expected by ``operators.markov``.

    A journey is a user's sequence of ad clicks. It converts on their first order at or after their first click.
    """
    touchpoints = _build_touchpoints(clicks)
    first_click = F.min(F.struct(F.col("event_ms").alias("first_ms"), "ad_id")).alias(
        "first"
    )
    journey_starts = materialize(
        touchpoints.groupBy("user_id").agg(first_click).select("user_id", "first.*")
    )
    conversions = materialize(
        lookup(
            order_times(actions),
            journey_starts.select("user_id", "first_ms"),
            ["user_id"],
        )
        .filter(F.col("order_ms") >= F.col("first_ms"))
        .groupBy("user_id")
        .agg(F.min("order_ms").alias("won_ms"))
    )
    is_converted = F.col("won_ms").isNotNull()
    journeys = lookup(touchpoints, conversions, ["user_id"], "left").filter(
        ~is_converted | (F.col("event_ms") <= F.col("won_ms"))
    )

    transition_schema = "struct<target: string, count: bigint, successes: bigint>"
    next_transition = F.struct(
        "next.ad_id", F.lit(1), is_converted & F.col("next").isNull()
    ).cast(transition_schema)
    self_transition = F.struct("ad_id", F.col("click_count") - 1, F.lit(0)).cast(
        transition_schema
    )
    return (
        with_next(journeys, ["user_id"], ["event_ms", "ad_id"], SLICE_MILLIS)
        .select(
            F.col("ad_id").alias("source"),
            F.inline(F.array(next_transition, self_transition)),
        )
        .filter(F.col("count") > 0)
        .union(journey_starts.select(F.lit(_START_STATE), "ad_id", F.lit(1), F.lit(0)))
        .groupBy("source", "target")
        .agg(*sum_columns("count", "successes"))
    )


def removal_effects(
    clicks: DataFrame, actions: DataFrame, steps: int = 30
) -> DataFrame:
    """Compute the probability of conversion within ``steps`` transitions, with and without each ad."""
    chain = MarkovChain(materialize(journey_transitions(clicks, actions)))
    probabilities = materialize(chain.chances_when_blocked(_START_STATE, steps))
    is_baseline = F.col("blocked").isNull()
    return probabilities.filter(~is_baseline).select(
        F.col("blocked").alias("ad_id"),
        probabilities.filter(is_baseline)
        .select("chance")
        .scalar()
        .alias("base_chance"),
        F.col("chance").alias("chance_without"),
    )


def ad_order_attribution(
    spark: SparkSession, data_dir: str, lookback_hours: int = 24
) -> DataFrame:
    """Attribute each shop order to the user's last ad click within the lookback window."""
    return attribute_last_click(
        read_clicks(spark, data_dir), read_actions(spark, data_dir), lookback_hours
    )


def ad_removal_effects(
    spark: SparkSession, data_dir: str, steps: int = 30
) -> DataFrame:
    """Compute multi-touch attribution from the drop in conversion probability when each ad is removed."""
    return removal_effects(
        read_clicks(spark, data_dir), read_actions(spark, data_dir), steps
    )


def _build_touchpoints(clicks: DataFrame) -> DataFrame:
    return materialize(
        clicks.groupBy("user_id", "event_ms", "ad_id").agg(
            F.count("*").alias("click_count")
        )
    )
