"""Reconcile the click totals served by ``ad_click_counts`` against counts recomputed from the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sinks.keyvalue import KeyValueStore
from shoptrail.sources.ad_log import read_clicks
from shoptrail.streaming.counts import TOTAL_KEYS, ClickTotals
from shoptrail.workspace import materialize, get_materialization_info


def repair_totals(clicks: DataFrame, totals: ClickTotals) -> DataFrame:
    """Correct the served totals and return those that were incorrect or missing.

    ``clicks`` must be the complete source log for the totals and is deduplicated by partition and offset. Deltas are
    stored as corrections, so they persist across later streaming updates. Totals with no matching clicks are set to 0.
    """
    deduplicated = clicks.select("log_partition", "log_offset", *TOTAL_KEYS).distinct()
    mismatches = materialize(
        totals.result()
        .select(*TOTAL_KEYS, F.col("click_count").alias("served_count"))
        .join(
            deduplicated.groupBy(*TOTAL_KEYS).agg(F.count("*").alias("true_count")),
            list(TOTAL_KEYS),
            "full",
        )
        .fillna(0)
        .filter(F.col("served_count") != F.col("true_count"))
    )
    if get_materialization_info(mismatches).rows:
        totals.correct(
            mismatches.withColumn(
                "click_count", F.col("true_count") - F.col("served_count")
            )
        )
    return mismatches


def repair_click_totals(
    spark: SparkSession,
    data_dir: str,
    store: str,
    serving: KeyValueStore | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Recompute counts from the stored log and correct served totals affected by redelivered or missed records.

    ``store`` is the store used by ``ad_click_counts``, which must have processed exactly up to the end of the stored log.
    """
    totals = ClickTotals(spark, store, serving=serving)
    if not totals.store.next_version():
        raise FileNotFoundError(f"{store} holds no click totals")
    return repair_totals(read_clicks(spark, data_dir, time_zone), totals)
