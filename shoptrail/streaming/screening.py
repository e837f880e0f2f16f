"""Approximate fraud screening with a sketch that stores no user or ad IDs and is smaller than exact counters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_columns
from shoptrail.operators.joins import lookup
from shoptrail.plans.fraud.rules import (
    BAN_THRESHOLD,
    COUNTER_KEYS,
    daily_user_counts,
    reaches_ban_threshold,
)
from shoptrail.sinks.layout import Layout
from shoptrail.sinks.store import CounterTable, KeyedTable
from shoptrail.streaming.job import AVAILABLE_NOW, AdLogJob, MicroBatch, Schedule
from shoptrail.workspace import materialize

# Each daily sketch has at least 2 ** MIN_BITS cells, and at least 2 ** SPARE_BITS cells per inserted entry.
MIN_BITS = 22
SPARE_BITS = 9


class FraudScreen(AdLogJob):
    """Counts each day's clicks in a single-row count-min sketch shared by all users and ads.

    Each user-ad pair maps to a cell by its hash prefix. The sketch grows with its load: the prefix widens two bits at a
    time for later clicks, and an estimate sums the cells of all widths in use. It never undercounts, so there are no
    false negatives, and the collision probability per width is below 1 in 500, however many ads a user clicks.
    Storage is sparse and sorted, taking about two bytes per non-empty cell.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        threshold: int,
        time_zone: str = "UTC",
    ) -> None:
        super().__init__(spark, path, time_zone=time_zone)
        self.threshold = threshold
        self.loads = KeyedTable(
            self.store, "loads", "date date", "entries bigint, widths array<int>"
        )
        self.sketches = CounterTable(
            self.store,
            "sketches",
            "date date, cell bigint",
            ["click_count"],
            Layout("date", lookup=("cell",)),
        )
        self.suspects = KeyedTable(
            self.store, "suspects", "user_id string", "peak_estimate bigint"
        )

    def merge(self, batch: MicroBatch) -> None:
        counts = materialize(daily_user_counts(batch.rows))
        loads = materialize(self._loads_with(counts))
        self.loads.write(loads)
        counts_with_widths = lookup(counts, loads, ["date"])
        self.sketches.write(
            counts_with_widths.withColumn(
                "cell", _sketch_cell_id(F.array_max("widths"))
            )
        )

        probes = counts_with_widths.withColumn("bits", F.explode("widths"))
        probes = materialize(
            probes.select(*COUNTER_KEYS, _sketch_cell_id(F.col("bits")).alias("cell"))
        )
        suspects = (
            probes.join(
                self.sketches.read(probes.select("date", "cell")), ["date", "cell"]
            )
            .groupBy(*COUNTER_KEYS)
            .agg(*sum_columns("click_count"))
            .filter(reaches_ban_threshold(self.threshold))
            .groupBy("user_id")
            .agg(F.max("click_count").alias("peak_estimate"))
        )
        with_previous_peak = suspects.join(
            self.suspects.read().toDF("user_id", "so_far"), "user_id", "left"
        )
        self.suspects.write(
            with_previous_peak.filter(
                F.col("peak_estimate") > F.coalesce("so_far", F.lit(0))
            )
        )

    def result(self) -> DataFrame:
        return self.suspects.read()

    def _loads_with(self, counts: DataFrame) -> DataFrame:
        daily_loads = (
            counts.groupBy("date").count().join(self.loads.read(), "date", "left")
        )
        entry_count = F.col("count") + F.coalesce("entries", F.lit(0))
        bits = F.greatest(
            2 * F.ceil((F.log2(entry_count) + SPARE_BITS) / 2), F.lit(MIN_BITS)
        ).cast("int")
        widths = F.coalesce(F.array_union("widths", F.array(bits)), F.array(bits))
        return daily_loads.select(
            "date", entry_count.alias("entries"), widths.alias("widths")
        )


def approx_fraud_screen(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    threshold: int = BAN_THRESHOLD,
    schedule: Schedule = AVAILABLE_NOW,
    time_zone: str = "UTC",
) -> DataFrame:
    """Screen the ad stream for click fraud using compact state, with no false negatives and few false positives."""
    return FraudScreen(spark, store, threshold, time_zone).run(source, schedule)


def _sketch_cell_id(bits: Column) -> Column:
    """Return a ``bits``-wide hash prefix with a leading sentinel bit, so that IDs of different widths never collide."""
    hash_with_sentinel = F.xxhash64(F.concat_ws(" ", *COUNTER_KEYS)).bitwiseOR(
        -(1 << 63)
    )
    return F.call_function("shiftrightunsigned", hash_with_sentinel, 63 - bits)
