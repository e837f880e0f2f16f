"""Streaming hourly category rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import DAY, HOUR, floor_to
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.plans.categories.ranking import (
    COUNTS,
    count_categories,
    popularity_order,
)
from shoptrail.sinks.layout import Layout
from shoptrail.sinks.store import CounterTable, KeyedTable
from shoptrail.sources.actions import filter_valid_times
from shoptrail.sources.schemas import ACTIONS
from shoptrail.streaming.job import AVAILABLE_NOW, MicroBatch, MergeJob, Schedule


class HourlyTopCategories(MergeJob):
    """Adds each micro-batch to the counts per hour and category, and re-ranks the affected hours."""

    FEED = ACTIONS

    def __init__(self, spark: SparkSession, path: str | None, categories: int) -> None:
        super().__init__(spark, path)
        self.categories = categories
        by_week = Layout("hour_second", 7 * DAY, lookup=("hour_second",))
        self.counts = CounterTable(
            self.store,
            "counts",
            "hour_second bigint, category_id string",
            COUNTS,
            by_week,
        )
        value_schema = ", ".join(
            ["category_id string", *(f"{name} bigint" for name in COUNTS)]
        )
        self.rankings = KeyedTable(
            self.store,
            "rankings",
            "hour_start timestamp, rank int",
            value_schema,
            Layout("hour_start", 7),
        )

    def merge(self, batch: MicroBatch) -> None:
        deltas = self.counts.write(
            count_categories(
                filter_valid_times(batch.rows),
                floor_to("second", HOUR).alias("hour_second"),
            )
        )
        hourly_counts = self.counts.read(deltas.select("hour_second"))
        ranked = top_n_per_group(
            hourly_counts, ["hour_second"], popularity_order(), self.categories
        )
        self.rankings.write(
            ranked.withColumn("hour_start", F.timestamp_seconds("hour_second"))
        )

    def result(self) -> DataFrame:
        return self.rankings.read()


def stream_top_categories(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    categories: int = 10,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an hourly ranking of the top categories from the stream of shop actions."""
    return HourlyTopCategories(spark, store, categories).run(source, schedule)
