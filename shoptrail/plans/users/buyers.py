"""Recency, frequency and volume scores of paying users."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_payment
from shoptrail.functions.text import split_ids
from shoptrail.operators.quantiles import cumulative_histogram
from shoptrail.sources.actions import filter_valid_times
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize

SCORED_MEASURES = {
    "recency_score": "last_second",
    "frequency_score": "pay_count",
    "volume_score": "unit_count",
}


def score_buyers(actions: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``num_buckets`` per measure by the fraction of buyers with a strictly smaller value.

    Exact quantile thresholds are computed from a cumulative histogram to avoid sorting the buyers.
    """
    buyers = materialize(
        filter_valid_times(actions.filter(is_payment()))
        .groupBy("user_id")
        .agg(
            F.max("second").alias("last_second"),
            F.count("*").alias("pay_count"),
            F.coalesce(
                F.sum(F.array_size(split_ids("pay_product_ids"))), F.lit(0)
            ).alias("unit_count"),
        )
    )
    measure_values = buyers.unpivot(
        [], list(SCORED_MEASURES.values()), "measure", "value"
    )
    count_below = F.col("running") - F.col("frequency")
    threshold_exprs = [
        F.min(F.when(count_below * num_buckets >= F.col("total") * i, F.col("value")))
        for i in range(1, num_buckets)
    ]
    histogram = cumulative_histogram(measure_values, ["measure"], "value")
    thresholds_df = histogram.groupBy("measure").agg(
        F.array_compact(F.array(*threshold_exprs))
    )
    thresholds = dict(thresholds_df.take(len(SCORED_MEASURES)))

    def score_measure(measure: str) -> Column:
        return sum(
            (
                (F.col(measure) >= threshold).cast("int")
                for threshold in thresholds.get(measure, [])
            ),
            F.lit(1),
        )

    return buyers.select(
        "user_id",
        F.timestamp_seconds("last_second").alias("last_paid"),
        "pay_count",
        "unit_count",
        *(
            score_measure(measure).alias(score_column)
            for score_column, measure in SCORED_MEASURES.items()
        ),
    )


def buyer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every paying user from 1 to 5 on purchase recency, frequency and volume."""
    return score_buyers(read_actions(spark, data_dir))
