"""Session summaries, session length distributions and stratified sampling."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import action_kind, counts_by_kind
from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.times import hour_of
from shoptrail.operators.joins import lookup
from shoptrail.operators.sequences import with_running_total
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.actions import filter_session_actions
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize, new_scratch_path

KINDS = ("search", "click", "order", "pay")

# Inclusive lower bound of each session length bucket.
LENGTH_BANDS = {
    "seconds": (0, 10, 60, 180, 600, 1800),
    "actions": (1, 2, 4, 10, 30, 60),
}

# Splits each hour's 64-bit sampling hashes into 1,024 ranges.
_HASH_SLICE_WIDTH = 1 << 54


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Return each session's first user, start and end times, duration, distinct page count and action counts."""
    return (
        filter_session_actions(actions)
        .withColumn("kind", action_kind())
        .groupBy("session_id", "user_id", "page_id")
        .agg(*_session_bounds_aggregates(), *counts_by_kind(*KINDS))
        .groupBy("session_id")
        .agg(
            F.min(F.struct("first", "user_id"))["user_id"].alias("user_id"),
            F.timestamp_seconds(F.min("first")).alias("start_time"),
            F.timestamp_seconds(F.max("last")).alias("end_time"),
            (F.max("last") - F.min("first")).alias("duration_s"),
            *sum_columns("action_count"),
            F.count_distinct("page_id").alias("page_count"),
            *sum_columns(*(f"{kind}_count" for kind in KINDS)),
        )
    )


def session_bounds(actions: DataFrame) -> DataFrame:
    """Return each session's ``first`` and ``last`` epoch second and its ``action_count``."""
    return (
        filter_session_actions(actions)
        .groupBy("session_id")
        .agg(*_session_bounds_aggregates())
    )


def length_distribution(actions: DataFrame) -> DataFrame:
    """Compute the count and share of sessions in each ``LENGTH_BANDS`` bucket, including empty buckets."""
    length_exprs = {
        "seconds": F.col("last") - F.col("first"),
        "actions": F.col("action_count"),
    }

    def aggregate_bucket(measure: str, start: int, end: int | None) -> Column:
        meets_lower_bound = length_exprs[measure] >= start
        session_count = F.count_if(
            meets_lower_bound
            if end is None
            else meets_lower_bound & (length_exprs[measure] < end)
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(start).alias("band_start"),
            session_count.alias("session_count"),
            F.try_divide(session_count, F.count("*")).alias("share"),
        )

    buckets = [
        aggregate_bucket(measure, start, end)
        for measure, lower_bounds in LENGTH_BANDS.items()
        for start, end in zip(lower_bounds, (*lower_bounds[1:], None))
    ]
    return (
        session_bounds(actions)
        .agg(F.array(*buckets).alias("bands"))
        .select(F.inline("bands"))
    )


def sample_sessions(actions: DataFrame, one_in: int = 10, seed: int = 0) -> DataFrame:
    """Sample ``1 / one_in`` of the sessions, stratified by start hour, rounding each hour's sample size up.

    Sessions are ranked by a hash of the seed and session id, and the lowest hashes in each hour are selected. The
    sample is therefore independent of row order and session size.
    """
    hashed_sessions = session_bounds(actions).select(
        "session_id",
        hour_of("first").alias("start_hour"),
        "action_count",
        F.xxhash64(F.lit(seed), "session_id").alias("ticket"),
        F.lit(1).alias("one"),
    )
    sort_cols = ["ticket", "session_id"]
    ranked = with_running_total(
        materialize(hashed_sessions),
        ["start_hour"],
        sort_cols,
        "one",
        _HASH_SLICE_WIDTH,
    )
    sampled_sessions = ranked.filter((F.col("running") - 1) * one_in < F.col("total"))
    return sampled_sessions.select("session_id", "start_hour", "action_count")


def session_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the session summary table with each session's user, timing and action counts."""
    sessions = summarize_sessions(read_actions(spark, data_dir))
    return replace_table(sessions, output or new_scratch_path(spark, "session_summary"))


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of sessions by duration and by action count."""
    return length_distribution(read_actions(spark, data_dir))


def session_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    one_in: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Take a deterministic sample of each hour's sessions and write all their actions to ``output``."""
    actions = read_actions(spark, data_dir)
    sampled_sessions = materialize(sample_sessions(actions, one_in, seed))
    sampled_actions = filter_session_actions(
        lookup(
            actions, sampled_sessions.select("session_id"), ["session_id"], "left_semi"
        )
    )
    replace_table(
        sampled_actions.select(*actions.columns),
        output or new_scratch_path(spark, "session_sample"),
    )
    return sampled_sessions


def _session_bounds_aggregates() -> list[Column]:
    return [
        F.min("second").alias("first"),
        F.max("second").alias("last"),
        F.count("*").alias("action_count"),
    ]
