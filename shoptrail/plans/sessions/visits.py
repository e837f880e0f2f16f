"""Sessionization by inactivity gap, for when session ids are unreliable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.times import MINUTE, floor_to
from shoptrail.operators.sequences import with_run_number
from shoptrail.sources.actions import filter_valid_times
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize

GAP_SECONDS = 30 * MINUTE


def sessionize_visits(actions: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Return one row per user and visit. An inactivity gap longer than ``gap_seconds`` starts a new visit."""
    activity_intervals = materialize(
        filter_valid_times(actions)
        .groupBy(
            "user_id", "session_id", floor_to("second", gap_seconds).alias("slice")
        )
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.count("*").alias("action_count"),
        )
    )
    return (
        with_run_number(activity_intervals, ["user_id"], "first", "last", gap_seconds)
        .groupBy("user_id", F.col("run").cast("int").alias("visit_number"))
        .agg(
            F.timestamp_seconds(F.min("first")).alias("start_time"),
            F.timestamp_seconds(F.max("last")).alias("end_time"),
            *sum_columns("action_count"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )


def user_visits_by_gap(
    spark: SparkSession, data_dir: str, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Sessionize each user's actions into visits based on inactivity gaps."""
    return sessionize_visits(read_actions(spark, data_dir), gap_seconds)
