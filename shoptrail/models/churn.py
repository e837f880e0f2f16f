"""User churn prediction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_payment
from shoptrail.functions.times import DAY, epoch_second, floor_div
from shoptrail.models.learning import (
    feature_vector,
    fit_classifier,
    positive_probability,
    evaluate_ranking,
    report_metrics,
    save_and_reload,
)
from shoptrail.plans.periods import CHURN_START
from shoptrail.sources.actions import filter_valid_times
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize, new_scratch_path


def predict_churn(
    actions: DataFrame,
    output: str,
    start_date: str = CHURN_START,
    horizon_days: int = 14,
) -> DataFrame:
    """For each user seen before ``start_date``, predict the ``risk`` of no activity for ``horizon_days`` from that date.

    The model is trained on a cutoff one horizon earlier, so its labels are fully observed by ``start_date``.
    Later rows are used only for the ground-truth ``churned`` column.
    """
    daily_activity = materialize(
        filter_valid_times(actions)
        .groupBy("user_id", floor_div("second", DAY).alias("day"))
        .agg(F.count("*").alias("actions"), F.count_if(is_payment()).alias("payments"))
    )
    features = _build_features()

    def build_dataset(cutoff_day: int) -> DataFrame:
        days_ago = F.col("days_ago")
        return (
            daily_activity.withColumn("days_ago", cutoff_day - F.col("day"))
            .filter(days_ago > -horizon_days)
            .groupBy("user_id")
            .agg(
                F.max(days_ago).alias("known_for"),
                (F.min(days_ago) > 0).alias("label"),
                *(feature.alias(name) for name, feature in features.items()),
            )
            .filter(F.col("known_for") > 0)
            .select("user_id", "label", feature_vector(map(F.col, features)))
        )

    start_day = epoch_second(start_date) // DAY
    model = save_and_reload(
        fit_classifier(build_dataset(start_day - horizon_days), len(features)), output
    )
    scored = model.transform(build_dataset(start_day))
    risk_scores = scored.select(
        "user_id", F.col("label").alias("churned"), positive_probability().alias("risk")
    )
    report_metrics(
        evaluate_ranking(risk_scores, "churned", "risk"),
        output,
        f"Churn from {start_date} on",
    )
    return risk_scores


def user_churn_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_date: str = CHURN_START,
    horizon_days: int = 14,
) -> DataFrame:
    """Predict each user's churn risk, saving the model and its evaluation metrics to ``output``."""
    return predict_churn(
        read_actions(spark, data_dir),
        output or new_scratch_path(spark, "churn"),
        start_date,
        horizon_days,
    )


def _build_features() -> dict[str, Column]:
    """Build aggregates of a user's past activity. Exponential decay keeps a longer history from shifting them."""
    days_before_cutoff = F.when(F.col("days_ago") > 0, F.col("days_ago"))

    def log_decayed_sum(amount: Column, decay_days: int) -> Column:
        return F.log(0.1 + F.sum(amount * F.exp(-days_before_cutoff / decay_days)))

    return {
        "absence": F.log(F.min(days_before_cutoff)),
        "recent_days": log_decayed_sum(F.lit(1), 7),
        "usual_days": log_decayed_sum(F.lit(1), 21),
        "usual_actions": log_decayed_sum(F.col("actions"), 21),
        "usual_payments": log_decayed_sum(F.col("payments"), 21),
    }
