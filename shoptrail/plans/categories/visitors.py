"""Rolling distinct visitor counts per category, estimated from compact daily HyperLogLog (HLL) sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.functions.actions import is_click
from shoptrail.functions.sketches import distinct_sketch
from shoptrail.functions.times import day_of
from shoptrail.operators.joins import repartition_by_keys
from shoptrail.sinks.tables import replace_partitions
from shoptrail.sources.actions import filter_valid_times
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize, new_scratch_path

SPANS_IN_DAYS = (1, 7, 28)


def sketch_daily_visitors(actions: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of the users who clicked each category on each day."""
    return (
        filter_valid_times(actions.filter(is_click()))
        .groupBy(
            F.col("click_category_id").alias("category_id"),
            day_of("second").alias("day"),
        )
        .agg(distinct_sketch("user_id").alias("sketch"))
    )


def merge_sketches(sketches: DataFrame, path: str) -> DataFrame:
    """Merge sketches by category and day into the table at ``path``, overwriting only the affected week partitions."""
    sketches = sketches.withColumn("week", F.trunc("day", "week"))
    if files.exists(sketches.sparkSession, path):
        sketches = materialize(sketches)
        weeks = [
            row.week
            for row in sketches.select(F.unix_date("week").alias("week"))
            .distinct()
            .collect()
        ]
        table = sketches.sparkSession.read.schema(sketches.schema).parquet(path)
        existing_sketches = table.filter(F.unix_date("week").isin(weeks))
        grouped = sketches.unionByName(existing_sketches).groupBy(
            "category_id", "day", "week"
        )
        sketches = materialize(grouped.agg(F.hll_union_agg("sketch").alias("sketch")))
    return replace_partitions(sketches, path, "week")


def rolling_visitors(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct visitors over rolling windows ending on each day that has a sketch."""
    window = Window.partitionBy("category_id").orderBy("day_number")

    def estimate_visitors(days: int) -> Column:
        merged = (
            F.hll_union_agg("sketch").over(window.rangeBetween(1 - days, 0))
            if days > 1
            else F.col("sketch")
        )
        return F.hll_sketch_estimate(merged).alias(f"visitors_{days}d")

    return (
        repartition_by_keys(sketches, "category_id")
        .withColumn("day_number", F.unix_date("day"))
        .select("category_id", "day", *map(estimate_visitors, SPANS_IN_DAYS))
    )


def approx_rolling_visitors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store daily visitor sketches in ``output`` and estimate distinct visitors over 1, 7 and 28 days.

    Sketches from previous runs are retained and merged, so each run needs only new actions. Reprocessing actions does
    not inflate the counts.
    """
    sketches = sketch_daily_visitors(read_actions(spark, data_dir))
    return rolling_visitors(
        merge_sketches(sketches, output or new_scratch_path(spark, "visitor_sketches"))
    )
