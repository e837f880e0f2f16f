"""A day-ahead forecast of hourly ad clicks per area."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.times import DAY, HOUR, MILLIS, epoch_second, floor_div
from shoptrail.models.learning import report_metrics
from shoptrail.plans.periods import FORECAST_DAY
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.ad_log import read_clicks
from shoptrail.workspace import materialize, new_scratch_path

HOURS_PER_DAY = DAY // HOUR

# Smoothing strength: at this many clicks, an area's hourly profile has the same weight as the global profile.
PRIOR_CLICKS = 10_000


def forecast_clicks(
    clicks: DataFrame, day: str = FORECAST_DAY, history_days: int = 6
) -> DataFrame:
    """Forecast each hour of ``day`` for every area with clicks in the preceding ``history_days``.

    ``forecast`` distributes the area's mean daily clicks by its smoothed hourly profile, using only events that
    arrived before the day began. ``flat`` is a uniform baseline, and ``actual_count`` is the observed hourly count.
    """
    start = epoch_second(day)
    offset_ms = F.col("event_ms") - start * MILLIS
    is_history = (offset_ms < 0) & (F.unix_seconds("arrival_time") < start)
    counts = materialize(
        clicks.filter(
            (offset_ms >= -history_days * DAY * MILLIS) & (offset_ms < DAY * MILLIS)
        )
        .groupBy(
            "area",
            F.pmod(floor_div(offset_ms, HOUR * MILLIS), F.lit(HOURS_PER_DAY))
            .cast("int")
            .alias("hour"),
        )
        .agg(
            F.count_if(is_history).alias("history"),
            F.count_if(offset_ms >= 0).alias("actual_count"),
        )
    )
    by_hour = dict(counts.groupBy("hour").sum("history").take(HOURS_PER_DAY))
    global_profile = F.lit(
        [
            by_hour.get(hour, 0) / max(sum(by_hour.values()), 1)
            for hour in range(HOURS_PER_DAY)
        ]
    )

    areas = counts.select("area").distinct()
    all_hours = areas.select(
        "area", F.explode(F.lit(list(range(HOURS_PER_DAY)))), F.lit(0), F.lit(0)
    )
    total = F.col("total")
    hourly_share = (F.col("history") + PRIOR_CLICKS * F.get(global_profile, "hour")) / (
        total + PRIOR_CLICKS
    )
    return (
        counts.union(all_hours)
        .groupBy("area", "hour")
        .agg(*sum_columns("history", "actual_count"))
        .withColumn("total", F.sum("history").over(Window.partitionBy("area")))
        .filter(total > 0)
        .select(
            "area",
            F.timestamp_seconds(F.col("hour").cast("long") * HOUR + start).alias(
                "hour_start"
            ),
            (total / history_days * hourly_share).alias("forecast"),
            "actual_count",
            (total / history_days / HOURS_PER_DAY).alias("flat"),
        )
    )


def ad_click_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: str = FORECAST_DAY,
    history_days: int = 6,
) -> DataFrame:
    """Forecast a day's hourly ad clicks per area for budget pacing. Write forecasts and errors to ``output``."""
    output = output or new_scratch_path(spark, "click_forecast")
    forecasts = forecast_clicks(read_clicks(spark, data_dir), day, history_days)
    forecasts = replace_table(forecasts, files.join(output, "forecasts"))
    errors = [
        F.sum(F.abs(F.col(name) - F.col("actual_count"))).alias(f"{name}_error")
        for name in ("forecast", "flat")
    ]
    report_metrics(
        forecasts.agg(*sum_columns("actual_count"), *errors),
        output,
        f"Total absolute error on {day}",
    )
    return forecasts.drop("flat")
