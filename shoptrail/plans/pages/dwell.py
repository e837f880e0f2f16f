"""Dwell time: the time from a page view to the session's next action. Undefined for a session's last view."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import MILLIS
from shoptrail.operators.quantiles import cumulative_histogram, histogram_percentile
from shoptrail.plans.pages.steps import link_steps, page_steps
from shoptrail.plans.periods import REPORT_END, REPORT_START
from shoptrail.sinks.console import show
from shoptrail.sources.actions import filter_date_range
from shoptrail.sources.schemas import ACTIONS
from shoptrail.sources.tables import (
    register_actions_table,
    read_actions,
    read_catalog_table,
)
from shoptrail.workspace import materialize

PERCENTILES = (50, 90, 99)


def dwell_samples(steps: DataFrame) -> DataFrame:
    """Convert page steps to ``dwell_ms`` values, each weighted by its count in ``samples``."""
    next_step_sample = F.struct(
        ((F.col("next.second") - F.col("second")) * MILLIS).alias("dwell_ms"),
        F.col("next").isNotNull().cast("long").alias("samples"),
    )
    zero_dwell_sample = F.struct(
        F.lit(0).cast("long").alias("dwell_ms"), (F.col("views") - 1).alias("samples")
    )
    samples = link_steps(steps).select(
        "page_id", "second", F.inline(F.array(next_step_sample, zero_dwell_sample))
    )
    return samples.filter(F.col("samples") > 0)


def dwell_totals(samples: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Aggregate dwell samples into ``sample_count`` and ``total_ms`` per group."""
    return samples.groupBy(*group_keys).agg(
        F.sum("samples").alias("sample_count"),
        F.sum(F.col("dwell_ms") * F.col("samples")).alias("total_ms"),
    )


def mean_dwell_ms() -> Column:
    """Return the mean dwell time from the ``dwell_totals`` columns, rounded down to whole milliseconds."""
    return F.expr("total_ms div sample_count").alias("avg_dwell_ms")


def mean_dwell(actions: DataFrame) -> DataFrame:
    """Compute the mean dwell time per page. Zero durations are included and long ones are not capped."""
    return dwell_totals(dwell_samples(page_steps(actions)), "page_id").select(
        "page_id", mean_dwell_ms()
    )


def dwell_quantiles(actions: DataFrame) -> DataFrame:
    """Compute the median and tail percentiles of dwell time per page.

    Dwell times are whole seconds, so a page's histogram stays small at any volume and the quantiles are exact.
    """
    histogram = cumulative_histogram(
        dwell_samples(page_steps(actions)), ["page_id"], "dwell_ms", "samples"
    )
    return histogram.groupBy("page_id").agg(
        F.max("total").alias("sample_count"),
        *(
            histogram_percentile("dwell_ms", percentile).alias(f"p{percentile}_ms")
            for percentile in PERCENTILES
        ),
    )


def report_page_dwell(
    spark: SparkSession,
    database: str,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Print the mean dwell time per page for a date range. The date filter runs first and can truncate sessions."""
    actions = filter_date_range(
        read_catalog_table(spark, database, ACTIONS), start_date, end_date
    )
    page_means = materialize(mean_dwell(actions))
    show(page_means.orderBy("page_id"), "Mean time on page")
    return page_means


def page_avg_dwell(
    spark: SparkSession,
    data_dir: str,
    start_date: str | None = REPORT_START,
    end_date: str | None = REPORT_END,
) -> DataFrame:
    """Print the mean dwell time per page directly from a data directory, without a separate load step."""
    return report_page_dwell(
        spark, register_actions_table(spark, data_dir), start_date, end_date
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and tail percentiles of dwell time per page, since long idle gaps skew the mean."""
    return dwell_quantiles(read_actions(spark, data_dir))
