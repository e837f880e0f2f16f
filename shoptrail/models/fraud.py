"""Click fraud classification, with blacklisted users as positive labels."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.times import MILLIS
from shoptrail.models.learning import (
    cross_fit,
    feature_vector,
    fit_classifier,
    model_path,
    positive_probability,
    evaluate_ranking,
    report_metrics,
)
from shoptrail.plans.fraud.rules import COUNTER_KEYS, blacklisted_users
from shoptrail.sources.ad_log import read_clicks
from shoptrail.sources.schemas import BLACKLIST
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialize, new_scratch_path


def build_user_click_features(clicks: DataFrame) -> DataFrame:
    """Return each user's ``click_count``, first click time, and timing, ad and location ``features``."""
    locations = (
        clicks.select("user_id", "area", "city")
        .distinct()
        .groupBy("user_id")
        .agg(F.count("*").alias("places"))
    )
    return (
        clicks.groupBy(*COUNTER_KEYS)
        .agg(
            F.count("*").alias("click_count"),
            F.min("event_ms").alias("first_ms"),
            (F.max("event_ms") - F.min("event_ms")).alias("span_ms"),
        )
        .groupBy("user_id")
        .agg(
            *sum_columns("click_count", "span_ms"),
            F.min("first_ms").alias("first_ms"),
            F.max("click_count").alias("peak"),
            F.count("*").alias("ad_days"),
            F.count_distinct("date").alias("days"),
        )
        .join(locations, "user_id")
        .select("user_id", "click_count", "first_ms", feature_vector(_build_features()))
    )


def predict_fraud_scores(
    clicks: DataFrame, blacklist: DataFrame, output: str
) -> DataFrame:
    """Compute an out-of-fold fraud score for each user with clicks, so their own label cannot leak into it."""
    labelled = build_user_click_features(clicks).join(
        blacklisted_users(blacklist), "user_id", "left"
    )
    examples = materialize(labelled.withColumn("label", F.col("listed").isNotNull()))
    num_features = len(_build_features())
    scores = materialize(
        cross_fit(
            examples,
            lambda train_df: fit_classifier(train_df, num_features),
            F.col("first_ms"),
            output,
        ).select(
            "user_id",
            "click_count",
            F.col("label").alias("listed"),
            positive_probability().alias("score"),
        )
    )
    report_metrics(
        evaluate_ranking(scores, "listed", "score"),
        output,
        "Held-out users against the blacklist",
    )
    return scores


def click_fraud_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score users by how closely their clicks resemble those of blacklisted users. Save the model to ``output``."""
    blacklist = read_table(spark, data_dir, BLACKLIST)
    return predict_fraud_scores(
        read_clicks(spark, data_dir),
        blacklist,
        output or new_scratch_path(spark, "fraud_scores"),
    )


def score_new_clickers(spark: SparkSession, data_dir: str, trained: str) -> DataFrame:
    """Score the users in an ad log with the model that ``click_fraud_scores`` saved in the ``trained`` directory."""
    model = LogisticRegressionModel.load(model_path(trained))
    scored = model.transform(build_user_click_features(read_clicks(spark, data_dir)))
    return scored.select(
        "user_id", "click_count", positive_probability().alias("score")
    )


def _build_features() -> list[Column]:
    repeat_clicks = F.col("click_count") - F.col("ad_days")
    seconds_between_repeats = F.try_divide("span_ms", repeat_clicks) / MILLIS
    return [
        F.log("click_count"),
        F.log("peak"),
        repeat_clicks / F.col("click_count"),
        F.coalesce(1 / F.log(2 + seconds_between_repeats), F.lit(0)),
        F.log("places"),
        F.log("days"),
    ]
