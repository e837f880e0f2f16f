"""User segmentation and age estimation from category clicks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.demographics import (
    MAX_AGE,
    MIN_AGE,
    plausible_age,
    segment_label,
)
from shoptrail.models.learning import (
    cross_fit,
    model_path,
    report_metrics,
    build_sparse_features,
    with_prior,
)
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import with_row_index
from shoptrail.plans.categories.insights import user_category_clicks
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.schemas import USERS
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.workspace import materialize, new_scratch_path, get_materialization_info

# Added to the denominator of click shares, so that one or two clicks do not imply a strong preference.
_SMOOTHING_CLICKS = 3


def segment_users(
    actions: DataFrame, output: str, segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster users by their click share per category, and write the segment centroids and sizes.

    ``distance`` is a user's Euclidean distance from their segment's centroid.
    """
    shares = materialize(
        _count_category_clicks(actions).withColumn(
            "value", F.col("click_count") / F.col("total")
        )
    )
    features = shares.select("user_id", F.col("category_id").alias("trait"), "value")
    indices = materialize(_assign_feature_indices(features))
    vectors = _build_feature_vectors(
        features, indices, max(get_materialization_info(indices).rows, 1)
    )
    vector_hash = F.xxhash64("features")
    if not vectors.agg(F.min(vector_hash) != F.max(vector_hash)).first()[0]:
        assignments = vectors.select("user_id", F.lit(0).alias("segment"))
    else:
        estimator = KMeans(
            k=segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
        )
        assignments = materialize(
            estimator.fit(vectors).transform(vectors).select("user_id", "segment")
        )

    segmented_shares = shares.join(assignments, "user_id")
    centroids = replace_table(
        segmented_shares.groupBy("segment", "category_id")
        .agg(*sum_columns("value"))
        .join(
            assignments.groupBy("segment").agg(F.count("*").alias("segment_size")),
            "segment",
        )
        .select(
            "segment",
            "segment_size",
            "category_id",
            (F.col("value") / F.col("segment_size")).alias("mean_share"),
        ),
        output,
    )
    squared_mean = F.col("mean_share") ** 2
    centroids = centroids.withColumn(
        "mean_squares", F.sum(squared_mean).over(Window.partitionBy("segment"))
    )
    unclicked_sq_distance = F.greatest(
        F.max("mean_squares") - F.sum(squared_mean), F.lit(0)
    )
    distance = F.sqrt(
        F.sum((F.col("value") - F.col("mean_share")) ** 2) + unclicked_sq_distance
    )
    return (
        lookup(segmented_shares, centroids, ["segment", "category_id"])
        .groupBy("user_id")
        .agg(
            *sum_columns("click_count"),
            F.max("segment").alias("segment"),
            distance.alias("distance"),
        )
    )


def predict_ages(actions: DataFrame, users: DataFrame, output: str) -> DataFrame:
    """Compute out-of-fold age estimates for users with clicks, from their categories, occupation and gender."""
    features = materialize(_build_age_features(actions, users))
    indices = replace_table(
        _assign_feature_indices(features), files.join(output, "slots")
    )
    width = max(indices.count(), 1)
    ages = users.select("user_id", plausible_age().alias("label"))
    examples = materialize(
        _build_feature_vectors(features, indices, width).join(ages, "user_id", "left")
    )

    def fit(train_df: DataFrame) -> LinearRegressionModel:
        estimator = LinearRegression(weightCol="weight", regParam=1.0)
        return estimator.fit(
            with_prior(train_df, width, [float(MIN_AGE), float(MAX_AGE)])
        )

    estimates = materialize(
        cross_fit(examples, fit, F.col("user_id"), output).select(
            "user_id", F.col("label").alias("known_age"), _estimated_age()
        )
    )
    median = estimates.agg(F.median("known_age")).scalar()
    errors = estimates.withColumn("median", median).agg(
        F.count("known_age").alias("known_ages"),
        F.avg(F.abs(F.col("estimated_age") - F.col("known_age"))).alias("mean_error"),
        F.avg(F.abs(F.col("median") - F.col("known_age"))).alias(
            "mean_error_of_median"
        ),
    )
    report_metrics(errors, output, "Held-out error in years")
    return estimates


def user_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    segments: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster users by the categories they click. Write the segment centroids and sizes to ``output``."""
    return segment_users(
        read_actions(spark, data_dir),
        output or new_scratch_path(spark, "segments"),
        segments,
        seed,
    )


def user_age_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate ages from clicks to impute missing or implausible values in reports. Save the model to ``output``."""
    users = read_table(spark, data_dir, USERS)
    return predict_ages(
        read_actions(spark, data_dir), users, output or new_scratch_path(spark, "ages")
    )


def estimate_new_ages(spark: SparkSession, data_dir: str, trained: str) -> DataFrame:
    """Estimate ages with the model that ``user_age_estimates`` saved in the ``trained`` directory."""
    model = LinearRegressionModel.load(model_path(trained))
    features = _build_age_features(
        read_actions(spark, data_dir), read_table(spark, data_dir, USERS)
    )
    vectors = _build_feature_vectors(
        features, spark.read.parquet(files.join(trained, "slots")), model.numFeatures
    )
    return model.transform(vectors).select("user_id", _estimated_age())


def _count_category_clicks(actions: DataFrame) -> DataFrame:
    return user_category_clicks(actions).withColumn(
        "total", F.sum("click_count").over(Window.partitionBy("user_id"))
    )


def _build_age_features(actions: DataFrame, users: DataFrame) -> DataFrame:
    counts = _count_category_clicks(actions)
    shares = counts.select(
        "user_id",
        F.concat(F.lit("category "), F.col("category_id").cast("string")).alias(
            "trait"
        ),
        (F.col("click_count") / (F.col("total") + _SMOOTHING_CLICKS)).alias("value"),
    )
    demographics = F.array(
        *(
            F.concat(F.lit(f"{name} "), segment_label(name))
            for name in ("professional", "gender")
        )
    )
    return shares.union(
        users.join(counts, "user_id", "left_semi").select(
            "user_id", F.explode(demographics), F.lit(1.0)
        )
    )


def _assign_feature_indices(features: DataFrame) -> DataFrame:
    """Assign a unique vector index (``slot``) to each feature name (``trait``)."""
    return with_row_index(
        materialize(features.select("trait").distinct()), "trait", "slot"
    )


def _build_feature_vectors(
    features: DataFrame, indices: DataFrame, width: int
) -> DataFrame:
    """Build a sparse feature vector per user. Features not seen in training have no index and are ignored."""
    return build_sparse_features(
        lookup(features, indices, ["trait"], "left"), "user_id", width
    )


def _estimated_age() -> Column:
    return F.least(F.greatest("prediction", F.lit(MIN_AGE)), F.lit(MAX_AGE)).alias(
        "estimated_age"
    )
