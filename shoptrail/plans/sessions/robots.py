"""Rate-based detection of bot sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import most_frequent
from shoptrail.functions.times import MINUTE
from shoptrail.operators.joins import lookup
from shoptrail.operators.sequences import SLICE_SECONDS, trailing_totals
from shoptrail.sources.actions import filter_session_actions
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize


def find_robot_sessions(
    actions: DataFrame, min_actions: int = 30, span_seconds: int = MINUTE
) -> DataFrame:
    """Find sessions with at least ``min_actions`` in a sliding window of ``span_seconds``, and their peak window."""
    candidate_sessions = materialize(
        actions.groupBy("session_id")
        .count()
        .filter(F.col("count") >= min_actions)
        .select("session_id")
    )
    counts_per_second = materialize(
        filter_session_actions(
            lookup(
                actions.select("session_id", "action_time"),
                candidate_sessions,
                ["session_id"],
                "left_semi",
            )
        )
        .groupBy("session_id", "second")
        .count()
    )
    # Negate the timestamps so that the trailing window looks forward from each action.
    reversed_counts = counts_per_second.withColumn("countdown", -F.col("second"))
    peaks = (
        trailing_totals(
            reversed_counts,
            ["session_id"],
            "countdown",
            "count",
            span_seconds,
            SLICE_SECONDS,
        )
        .filter(F.col("trailing") >= min_actions)
        .withColumn("start", F.timestamp_seconds(-F.col("countdown")))
        .groupBy("session_id")
        .agg(
            F.max("trailing").alias("peak_count"),
            most_frequent("start", "trailing").alias("peak_start"),
        )
    )
    return peaks.join(
        counts_per_second.groupBy("session_id").agg(
            F.sum("count").alias("action_count")
        ),
        "session_id",
    )


def robot_sessions(
    spark: SparkSession,
    data_dir: str,
    min_actions: int = 30,
    span_seconds: int = MINUTE,
) -> DataFrame:
    """Detect likely bot sessions, which distort the rankings, by their peak action rate in a sliding window."""
    return find_robot_sessions(read_actions(spark, data_dir), min_actions, span_seconds)
