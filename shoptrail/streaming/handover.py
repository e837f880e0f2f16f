"""Hourly ad click totals, initialized by a batch backfill and then updated by a stream."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import epoch_second, floor_div, hour_of_millis
from shoptrail.operators.joins import lookup
from shoptrail.plans.periods import STREAM_HANDOVER
from shoptrail.sinks.layout import Layout
from shoptrail.sinks.store import AppendTable, CounterTable, KeyedTable
from shoptrail.sources.ad_log import decode_clicks
from shoptrail.sources.feeds import read_stream
from shoptrail.sources.schemas import AD_LOG
from shoptrail.sources.tables import read_table
from shoptrail.streaming.job import AVAILABLE_NOW, AdLogJob, MicroBatch, Schedule
from shoptrail.workspace import materialize, materialize_with_metrics

OFFSETS_PER_BLOCK = 4_096
OFFSETS_PER_PARTITION = 1 << 26

_RECORD_COLUMNS = ("log_partition", "log_offset", "event_ms", "ad_id")


class BackfilledTotals(AdLogJob):
    """Splits the log between backfill and stream by offset rather than time, so each record belongs to exactly one.

    The backfill and its handover offsets are the store's first version. Records are deduplicated by partition and
    offset. ``seen`` stores processed offsets as contiguous ranges, so it grows with the number of gaps, not records.
    """

    FIRST_BATCH_VERSION = 1

    def __init__(self, spark: SparkSession, path: str | None) -> None:
        super().__init__(spark, path)
        self.offsets = AppendTable(
            self.store, "handover", "log_partition bigint, handover_offset bigint"
        )
        end_offset_layout = Layout("last", OFFSETS_PER_PARTITION, lookup=("last",))
        self.seen = KeyedTable(
            self.store,
            "seen",
            "log_partition bigint, last bigint",
            "first bigint",
            end_offset_layout,
        )
        self.totals = CounterTable(
            self.store,
            "totals",
            "hour_start timestamp, ad_id string",
            ["backfill_count", "stream_count"],
            Layout("hour_start", 7),
        )

    def backfill(self, log_df: DataFrame, handover: str) -> None:
        """Count each partition's clicks up to the highest offset received before ``handover``. Runs only once."""
        if self.store.next_version() > 0:
            return
        with self.store.update():
            pre_handover = log_df.filter(
                F.col("arrival_time")
                < F.timestamp_seconds(F.lit(epoch_second(handover)))
            )
            self.offsets.write(
                pre_handover.groupBy("log_partition").agg(
                    F.max("log_offset").alias("handover_offset")
                )
            )
            self._count(
                decode_clicks(self._side(log_df, backfilled=True))
                .select(*_RECORD_COLUMNS)
                .distinct(),
                "backfill_count",
            )

    def open(self, source: str, batch_limit: int | None) -> DataFrame:
        return read_stream(self.spark, source, AD_LOG, batch_limit, from_start=True)

    def merge(self, batch: MicroBatch) -> None:
        records, metrics = materialize_with_metrics(
            self._side(batch.rows, backfilled=False)
            .select(*_RECORD_COLUMNS)
            .distinct(),
            lowest=F.min("log_offset"),
        )
        if metrics["lowest"] is None:
            return
        bound_exprs = F.min("log_offset").alias("low"), F.max("log_offset").alias(
            "high"
        )
        offset_bounds = records.groupBy("log_partition").agg(*bound_exprs)
        seen_runs = lookup(
            self.seen.read(between=(metrics["lowest"] - 1, 2**63 - 1)),
            materialize(offset_bounds),
            ["log_partition"],
        )
        seen_runs = materialize(
            seen_runs.filter(
                (F.col("last") >= F.col("low") - 1)
                & (F.col("first") <= F.col("high") + 1)
            )
        )

        records = records.withColumn(
            "block", floor_div("log_offset", OFFSETS_PER_BLOCK)
        )
        self._count(
            _exclude_offset_runs(records, seen_runs).filter(
                F.col("event_ms").isNotNull()
            ),
            "stream_count",
        )
        self.seen.replace(
            seen_runs,
            _merge_offset_runs(
                _find_offset_runs(records).union(
                    seen_runs.select("log_partition", "first", "last")
                )
            ),
        )

    def result(self) -> DataFrame:
        return self.totals.read().withColumn(
            "click_count", F.col("backfill_count") + F.col("stream_count")
        )

    def _usable(self, df: DataFrame) -> DataFrame:
        # Keep malformed records: dropping them would leave gaps in the processed offset ranges.
        return df

    def _side(self, log_df: DataFrame, backfilled: bool) -> DataFrame:
        is_backfilled = F.coalesce(
            F.col("log_offset") <= F.col("handover_offset"), F.lit(False)
        )
        return lookup(log_df, self.offsets.read(), ["log_partition"], "left").filter(
            is_backfilled == backfilled
        )

    def _count(self, clicks: DataFrame, counter_name: str) -> None:
        increments = {
            name: F.lit(int(name == counter_name)) for name in self.totals.counters
        }
        self.totals.write(
            clicks.withColumn("hour_start", hour_of_millis("event_ms")).withColumns(
                increments
            )
        )


def stream_backfill_handover(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    source: str | None = None,
    handover: str = STREAM_HANDOVER,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Backfill hourly ad totals from the stored log, then switch to streaming without gaps or double counting.

    ``source`` is the feed to stream from and defaults to ``data_dir``. It must provide offsets.
    """
    if source and source.startswith("text:"):
        raise ValueError("text files have no offsets to hand over at")
    job = BackfilledTotals(spark, store)
    job.backfill(read_table(spark, data_dir, AD_LOG), handover)
    return job.run(source or data_dir, schedule)


def _exclude_offset_runs(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Anti-join records against offset runs. Each run is clipped to ``low``..``high`` and exploded into join blocks."""
    bounds = F.greatest("first", "low"), F.least("last", "high")
    blocks = runs.withColumn(
        "block",
        F.explode(
            F.sequence(*(floor_div(bound, OFFSETS_PER_BLOCK) for bound in bounds))
        ),
    )
    join_conditions = [
        records[name] == blocks[name] for name in ("log_partition", "block")
    ]
    return records.join(
        blocks,
        [*join_conditions, F.col("log_offset").between(F.col("first"), F.col("last"))],
        "left_anti",
    )


def _find_offset_runs(records: DataFrame) -> DataFrame:
    """Return the runs of consecutive offsets within each block."""
    run_id = F.col("log_offset") - F.dense_rank().over(
        Window.partitionBy("log_partition", "block").orderBy("log_offset")
    )
    runs = records.withColumn("run", run_id).groupBy("log_partition", "block", "run")
    return runs.agg(
        F.min("log_offset").alias("first"), F.max("log_offset").alias("last")
    ).drop("block", "run")


def _merge_offset_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping offset runs."""
    window = Window.partitionBy("log_partition").orderBy("first", "last")
    previous_max_offset = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("opens", F.col("first") > previous_max_offset + 1)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy("log_partition", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
