"""Data quality checks for the ad log: missing and redelivered records, late clicks and traffic spikes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_if, sum_columns
from shoptrail.functions.times import HOUR, MILLIS, MINUTE, floor_div, hour_of_millis
from shoptrail.operators.quantiles import cumulative_histogram, histogram_percentile
from shoptrail.sources.ad_log import decode_clicks, read_clicks
from shoptrail.sources.schemas import AD_LOG
from shoptrail.sources.tables import read_table

OFFSETS_PER_BLOCK = 1 << 16
LATE_AFTER_MS = MINUTE * MILLIS
BASELINE_HOURS = 24


def offset_runs(
    log: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return each partition's maximal runs of consecutive offsets, with redelivery counts and the gap after each run.

    A log has few partitions, so runs are computed within blocks of offsets to increase parallelism. Only the first and
    last run of each block go through a partition-wide window, which merges runs that cross block boundaries.
    """
    first_offset = F.col("first_offset")
    last_offset = F.col("last_offset")
    next_offset = F.col("following")
    block_window = Window.partitionBy("log_partition", "block")
    block_runs = (
        log.groupBy("log_partition", "log_offset")
        .agg((F.count("*") - 1).alias("redelivered"))
        .withColumn("block", floor_div("log_offset", offsets_per_block))
        .withColumn(
            "run",
            F.col("log_offset")
            - F.row_number().over(block_window.orderBy("log_offset")),
        )
        .groupBy("log_partition", "block", "run")
        .agg(
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            *sum_columns("redelivered"),
        )
        .select(
            "*",
            F.lag(last_offset).over(block_window.orderBy(first_offset)).alias("before"),
            F.lead(first_offset)
            .over(block_window.orderBy(first_offset))
            .alias("following"),
        )
    )
    is_interior = F.col("before").isNotNull() & next_offset.isNotNull()

    partition_window = Window.partitionBy("log_partition").orderBy(first_offset)
    merged_runs = (
        block_runs.filter(~is_interior)
        .withColumn(
            "following",
            F.coalesce(next_offset, F.lead(first_offset).over(partition_window)),
        )
        .withColumn(
            "run",
            F.count_if(next_offset > last_offset + 1).over(
                partition_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .groupBy("log_partition", "run")
        .agg(
            F.min(first_offset).alias("first_offset"),
            F.max(last_offset).alias("last_offset"),
            *sum_columns("redelivered"),
            F.max_by(next_offset, last_offset).alias("following"),
        )
    )
    return (
        block_runs.filter(is_interior)
        .unionByName(merged_runs, allowMissingColumns=True)
        .select(
            "log_partition",
            first_offset,
            last_offset,
            "redelivered",
            (next_offset - last_offset - 1).alias("missing_after"),
        )
    )


def hourly_lateness(clicks: DataFrame) -> DataFrame:
    """Compute exact statistics of the lag between event time and arrival time for each arrival hour."""
    arrival_ms = F.unix_millis("arrival_time")
    lag = F.col("lag")
    lags = clicks.withColumns(
        {
            "arrival_hour": hour_of_millis(arrival_ms),
            "lag": arrival_ms - F.col("event_ms"),
        }
    )
    return (
        cumulative_histogram(lags, ["arrival_hour"], "lag")
        .groupBy("arrival_hour")
        .agg(
            F.max("total").alias("click_count"),
            sum_if(lag < 0, "frequency").alias("early_count"),
            sum_if(lag > LATE_AFTER_MS, "frequency").alias("late_count"),
            histogram_percentile("lag", 50).alias("median_lag_ms"),
            histogram_percentile("lag", 99).alias("p99_lag_ms"),
            F.max(lag).alias("max_lag_ms"),
        )
    )


def find_spikes(log: DataFrame, factor: int = 5, min_clicks: int = 10) -> DataFrame:
    """Find hours in which an ad's click count reaches both ``min_clicks`` and ``factor`` times its baseline.

    The baseline is the ad's hourly mean over the preceding 24 hours. Hours with less than 24 hours of log history
    are skipped.
    """
    baseline_window = (
        Window.partitionBy("ad_id").orderBy("hour").rangeBetween(-BASELINE_HOURS, -1)
    )
    log_start = log.agg(F.min("arrival_time")).scalar()
    click_count = F.col("click_count")
    baseline_total = F.col("earlier")
    return (
        decode_clicks(log)
        .groupBy("ad_id", floor_div("event_ms", HOUR * MILLIS).alias("hour"))
        .agg(F.count("*").alias("click_count"))
        .withColumn(
            "earlier", F.coalesce(F.sum(click_count).over(baseline_window), F.lit(0))
        )
        .filter(
            F.timestamp_seconds((F.col("hour") - BASELINE_HOURS) * HOUR) >= log_start
        )
        .filter(
            (click_count >= min_clicks)
            & (click_count * BASELINE_HOURS >= baseline_total * factor)
        )
        .select(
            "ad_id",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            click_count,
            (baseline_total / BASELINE_HOURS).alias("baseline"),
        )
    )


def ad_log_offset_audit(
    spark: SparkSession, data_dir: str, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Audit ad log offsets for missing and redelivered records."""
    return offset_runs(read_table(spark, data_dir, AD_LOG), offsets_per_block)


def ad_log_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ad click arrival lag to help choose the allowed lateness for streaming jobs."""
    return hourly_lateness(read_clicks(spark, data_dir))


def ad_click_spikes(
    spark: SparkSession, data_dir: str, factor: int = 5, min_clicks: int = 10
) -> DataFrame:
    """Detect hourly click spikes for each ad relative to the preceding 24 hours."""
    return find_spikes(read_table(spark, data_dir, AD_LOG), factor, min_clicks)
