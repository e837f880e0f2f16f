"""Daily page dwell time from the action stream, corrected when late actions fall within a session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.times import DAY, day_of, floor_div
from shoptrail.operators.sequences import SLICE_SECONDS
from shoptrail.plans.pages.dwell import dwell_samples, dwell_totals, mean_dwell_ms
from shoptrail.sinks.layout import Layout
from shoptrail.sinks.store import CounterTable, KeyedTable
from shoptrail.sources.actions import filter_session_actions
from shoptrail.sources.schemas import ACTIONS
from shoptrail.streaming.job import AVAILABLE_NOW, MicroBatch, MergeJob, Schedule
from shoptrail.workspace import materialize

_SLICE_KEYS = ["slice", "session_id"]
_STEP_KEYS = ["session_id", "second", "page_id"]
_METRIC_KEYS = ["day", "page_id"]
_TOTAL_COLUMNS = ("sample_count", "total_ms")


class DailyPageDwell(MergeJob):
    """Computes the affected dwell samples with and without a micro-batch's actions, and applies the delta.

    A new action only changes the gaps adjacent to it. Its stored neighbours are in the same time slice or in the
    session's previous or next slice, as tracked in Spark's keyed state. Only those steps are read back, so long
    sessions are never replayed in full. Gaps spanning omitted slices are wrong, but the errors cancel in the delta.
    """

    FEED = ACTIONS
    FANS_OUT = True

    def __init__(self, spark: SparkSession, path: str | None) -> None:
        super().__init__(spark, path)
        self.steps = CounterTable(
            self.store,
            "steps",
            "slice bigint, session_id string, second bigint, page_id bigint",
            ["views"],
            Layout("slice", DAY // SLICE_SECONDS, lookup=tuple(_SLICE_KEYS)),
        )
        self.figures = KeyedTable(
            self.store,
            "figures",
            "day date, page_id bigint",
            "sample_count bigint, total_ms bigint, avg_dwell_ms bigint",
            Layout("day", 16, lookup=tuple(_METRIC_KEYS)),
        )

    def decode(self, feed: DataFrame) -> DataFrame:
        return filter_session_actions(feed).select(
            floor_div("second", SLICE_SECONDS).alias("slice"), *_STEP_KEYS
        )

    def track(self, actions: DataFrame) -> DataFrame:
        return actions.groupBy("session_id").agg(
            F.sort_array(F.collect_set("slice")).alias("slices")
        )

    def merge(self, batch: MicroBatch) -> None:
        new_steps = self.steps.write(batch.rows.withColumn("views", F.lit(1)))
        with_neighbours = F.transform(
            "slices",
            lambda x, i: F.array(x, F.get("slices", i - 1), F.get("slices", i + 1)),
        )
        affected_slices = (
            batch.state.select("session_id", F.explode(with_neighbours).alias("around"))
            .withColumn("slice", F.col("around")[0])
            .join(new_steps.select(*_SLICE_KEYS).distinct(), _SLICE_KEYS, "left_semi")
            .select(F.explode(F.array_compact("around")).alias("slice"), "session_id")
        )
        stored_steps = materialize(
            self.steps.read(materialize(affected_slices), before_write=True)
        )

        retractions = _daily_totals(stored_steps).withColumns(
            {name: -F.col(name) for name in _TOTAL_COLUMNS}
        )
        deltas = materialize(
            _daily_totals(stored_steps.union(new_steps)).union(retractions)
        )
        stored_totals = self.figures.read(deltas.select(*_METRIC_KEYS)).select(
            *deltas.columns
        )
        totals = (
            deltas.union(stored_totals)
            .groupBy(*_METRIC_KEYS)
            .agg(*sum_columns(*_TOTAL_COLUMNS))
        )
        self.figures.write(totals.select("*", mean_dwell_ms()))

    def result(self) -> DataFrame:
        return self.figures.read().drop("total_ms")


def stream_page_dwell(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily page dwell time from the action stream, including arbitrarily late actions."""
    return DailyPageDwell(spark, store).run(source, schedule)


def _daily_totals(steps: DataFrame) -> DataFrame:
    distinct_steps = steps.groupBy(*_STEP_KEYS).agg(*sum_columns("views"))
    return dwell_totals(
        dwell_samples(distinct_steps), day_of("second").alias("day"), "page_id"
    )
