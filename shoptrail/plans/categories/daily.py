"""Daily category counts, updated incrementally from each delivery (batch) of actions."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from shoptrail import files
from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.times import day_of
from shoptrail.plans.categories.ranking import COUNTS, count_categories
from shoptrail.plans.periods import LATEST_WEEK
from shoptrail.sinks.tables import replace_partitions, replace_table
from shoptrail.sources.actions import split_deliveries, filter_valid_times
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import new_scratch_path


def merge_category_delivery(
    actions: DataFrame, delivery: str, output: str
) -> DataFrame:
    """Merge a named delivery into ``output/daily``, overwriting only the affected day partitions, and return the table.

    Counts are stored per delivery and summed into daily totals, so earlier actions are never reread. The merge is
    idempotent: rerunning a delivery or retrying it after a failure does not double-count.
    """
    deliveries_path = files.join(output, "deliveries")
    counts = count_categories(
        filter_valid_times(actions), day_of("second").alias("day")
    )
    delivery_counts = replace_table(
        counts, files.join(deliveries_path, f"delivery={quote(delivery, safe='')}")
    )
    daily_totals = (
        actions.sparkSession.read.schema(counts.schema)
        .parquet(deliveries_path)
        .join(delivery_counts.select("day").distinct(), "day", "left_semi")
        .groupBy("day", "category_id")
        .agg(*sum_columns(*COUNTS))
    )
    return replace_partitions(
        daily_totals.hint("rebalance", "day"), files.join(output, "daily"), "day"
    )


def category_daily_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delivery: str | None = None,
    split_date: str = LATEST_WEEK,
) -> DataFrame:
    """Merge actions into the table of daily clicks, orders and payments per category.

    If ``delivery`` is set, the input is one delivery with that name. Otherwise it is split into two at ``split_date``.
    """
    output = output or new_scratch_path(spark, "category_daily")
    actions = read_actions(spark, data_dir)
    deliveries = (
        {delivery: actions} if delivery else split_deliveries(actions, split_date)
    )
    return [
        merge_category_delivery(df, name, output) for name, df in deliveries.items()
    ][-1]
