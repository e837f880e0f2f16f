"""Order propensity prediction from the first minute of a session."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.actions import action_kind
from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.times import MINUTE, day_of, epoch_second
from shoptrail.models.learning import (
    feature_vector,
    fit_classifier,
    positive_probability,
    evaluate_ranking,
    report_metrics,
    save_and_reload,
)
from shoptrail.operators.joins import lookup
from shoptrail.plans.periods import LATEST_WEEK
from shoptrail.plans.sessions.summary import KINDS
from shoptrail.sources.actions import filter_session_actions
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize, new_scratch_path

DECISION_SECONDS = MINUTE


def build_early_session_features(actions: DataFrame) -> DataFrame:
    """Build session features as of a minute after ``start``, plus ``ordered_at``, the first order time from then on.

    Features cover that minute's actions, and how many of the user's sessions started and converted on earlier days.
    """
    events = filter_session_actions(actions).select(
        "session_id", "user_id", "second", action_kind().alias("kind")
    )
    session_starts = materialize(
        events.groupBy("session_id").agg(F.min("second").alias("start"))
    )
    elapsed = F.col("second") - F.col("start")
    kind = F.col("kind")
    is_early = elapsed < DECISION_SECONDS
    sessions = materialize(
        lookup(events, session_starts, ["session_id"])
        .groupBy("session_id", "start", day_of("start").alias("day"))
        .agg(
            F.min(F.when(is_early, F.col("user_id"))).alias("user_id"),
            F.max(F.when(is_early, elapsed)).alias("active_seconds"),
            *(F.count_if(is_early & (kind == name)).alias(name) for name in KINDS),
            F.min(F.when(~is_early & (kind == "order"), F.col("second"))).alias(
                "ordered_at"
            ),
        )
    )

    started = sessions.select(
        "user_id", "day", F.lit(1).alias("sessions"), F.lit(0).alias("orders")
    )
    converted = sessions.dropna(subset="ordered_at").select(
        "user_id", day_of("ordered_at"), F.lit(0), F.lit(1)
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    history = (
        started.union(converted)
        .groupBy("user_id", "day")
        .agg(*sum_columns("sessions", "orders"))
        .withColumns(
            {
                f"earlier_{name}": F.sum(name).over(user_window) - F.col(name)
                for name in ("sessions", "orders")
            }
        )
        .drop("sessions", "orders")
    )
    return lookup(sessions, materialize(history), ["user_id", "day"])


def predict_orders(
    actions: DataFrame, output: str, cutoff: str = LATEST_WEEK
) -> DataFrame:
    """Train on data before ``cutoff``, and predict the order ``probability`` of sessions starting at or after it."""
    cutoff_second = epoch_second(cutoff)
    features = _build_features()
    sessions = build_early_session_features(actions).select(
        "session_id", "start", "ordered_at", feature_vector(features)
    )
    train_sessions = sessions.filter(F.col("start") + DECISION_SECONDS <= cutoff_second)
    examples = train_sessions.withColumn(
        "label", F.coalesce(F.col("ordered_at") < cutoff_second, F.lit(False))
    )
    model = save_and_reload(fit_classifier(examples, len(features)), output)
    predictions = model.transform(
        sessions.filter(F.col("start") >= cutoff_second)
    ).select(
        "session_id",
        F.col("ordered_at").isNotNull().alias("ordered"),
        positive_probability().alias("probability"),
    )
    report_metrics(
        evaluate_ranking(predictions, "ordered", "probability"),
        output,
        f"Sessions from {cutoff} on",
    )
    return predictions


def session_order_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = LATEST_WEEK,
) -> DataFrame:
    """Predict order propensity from each session's first minute. Write the model and metrics to ``output``."""
    return predict_orders(
        read_actions(spark, data_dir),
        output or new_scratch_path(spark, "order_propensity"),
        cutoff,
    )


def _build_features() -> list[Column]:
    # Smooth with a prior of one order in four sessions, which is the rate for users with no history.
    order_rate = (F.col("earlier_orders") + 1) / (F.col("earlier_sessions") + 4)
    return [
        *map(F.log1p, KINDS),
        F.col("active_seconds"),
        F.log(order_rate),
        F.log1p("earlier_sessions"),
    ]
