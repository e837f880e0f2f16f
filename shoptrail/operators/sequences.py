"""Skew-resistant window operations for keys with too many rows to sort in one task.

A standard window shuffles all rows of a key to one task, and a hot key such as the guest session or a click bot can
account for a third of a table. These operators partition each key's rows into fixed-width slices of the ordering
column and process the slices independently. One or two boundary rows per slice then propagate state between slices,
so the results match those of a standard window.

Callers pre-aggregate duplicate rows into counts. This happens before the shuffle and bounds slice size by its width.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.times import MILLIS, MINUTE, floor_to

SLICE_SECONDS = 15 * MINUTE
SLICE_MILLIS = SLICE_SECONDS * MILLIS


def with_next(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str], width: int
) -> DataFrame:
    """Add ``next``, a struct of the ``order_by`` columns from the key's next row, or null for its last row.

    ``order_by`` must be unique within a key. Each slice spans ``width`` units of the first ordering column.
    """
    return _with_next_in_slices(
        events.withColumn("_slice", floor_to(order_by[0], width)), keys, order_by
    )


def distinct_with_next(
    events: DataFrame, keys: Sequence[str], order_by: Sequence[str], width: int
) -> DataFrame:
    """Deduplicate on ``keys`` and ``order_by``, then add ``next`` as in ``with_next``.

    Both steps share one shuffle, which transfers each key once per slice.
    """
    slices = events.groupBy(*keys, floor_to(order_by[0], width).alias("_slice"))
    deduplicated = slices.agg(F.collect_set(F.struct(*order_by)).alias("_rows")).select(
        *keys, "_slice", F.inline("_rows")
    )
    return _with_next_in_slices(deduplicated, keys, order_by)


def _with_next_in_slices(
    sliced: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    sort_key = F.struct(*order_by)
    columns = sliced.drop("_slice").columns
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    with_lead = sliced.withColumns(
        {
            "next": F.lead(sort_key).over(slice_window),
            "_opens": F.row_number().over(slice_window) == 1,
        }
    )
    is_slice_end = F.col("next").isNull()
    slice_ends = (
        with_lead.filter(F.col("_opens") | is_slice_end)
        .withColumn(
            "_across",
            F.lead(sort_key).over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
        .filter(is_slice_end)
        .select(*columns, F.col("_across").alias("next"))
    )
    return (
        with_lead.filter(~is_slice_end).select(*columns, "next").unionByName(slice_ends)
    )


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str, width: int
) -> DataFrame:
    """Add ``latest``, a struct of the key's most recent ``right`` row at or before each ``left`` row, or null.

    ``right`` must be unique on ``keys`` and ``time_col``.
    """
    payload = F.struct(
        time_col, *(name for name in right.columns if name not in (*keys, time_col))
    )
    combined = left.unionByName(
        right.select(*keys, time_col, payload.alias("_marker")),
        allowMissingColumns=True,
    )
    combined = combined.withColumn("_slice", floor_to(time_col, width))

    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        combined.groupBy(*keys, "_slice")
        .agg(F.max("_marker").alias("_marker"))
        .withColumn(
            "_marker", F.last("_marker", ignorenulls=True).over(preceding_slices)
        )
        .filter(F.col("_marker").isNotNull())
        .withColumn(time_col, F.col("_marker")[time_col])
    )

    is_left_row = F.col("_marker").isNull()
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(time_col, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        combined.unionByName(carried_forward, allowMissingColumns=True)
        .withColumn("latest", F.last("_marker", ignorenulls=True).over(running_window))
        .filter(is_left_row)
        .select(*left.columns, "latest")
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    width: int,
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``value_col`` per key, and ``total``, the key's overall sum.

    Keys must not be null, and ``order_by`` must be unique within a key.
    """
    sliced = df.withColumn("_slice", floor_to(order_by[0], width))
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum(value_col).alias("_amount"))
        .select(
            *keys,
            "_slice",
            (F.sum("_amount").over(key_window) - F.col("_amount")).alias("_before"),
            F.sum("_amount").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(offsets, [*keys, "_slice"]).select(
        *df.columns,
        (F.col("_before") + F.sum(value_col).over(running_window)).alias("running"),
        "total",
    )


def trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    duration: int,
    width: int,
) -> DataFrame:
    """Compute ``trailing``, the rolling sum of ``value_col`` over (time - duration, time], for each key and time.

    Each value is added to a running total at its timestamp and subtracted ``duration`` later. This is linear in the
    row count, whereas a range frame recomputes the sum of the whole frame for every row.
    """
    increment = F.struct(
        F.col(time_col), F.col(value_col).alias("_change"), F.lit(True).alias("_asked")
    )
    decrement = F.struct(
        (F.col(time_col) + duration).alias(time_col),
        (-F.col(value_col)).alias("_change"),
        F.lit(False).alias("_asked"),
    )
    deltas = (
        df.select(*keys, F.inline(F.array(increment, decrement)))
        .groupBy(*keys, time_col)
        .agg(F.sum("_change").alias("_change"), F.bool_or("_asked").alias("_asked"))
    )
    return (
        with_running_total(deltas, keys, [time_col], "_change", width)
        .filter("_asked")
        .select(*keys, time_col, F.col("running").alias("trailing"))
    )


def with_run_number(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
) -> DataFrame:
    """Sessionize each key's intervals, adding a 1-based ``run`` that increments after a gap longer than ``max_gap``.

    Intervals that start in the same slice of width ``max_gap`` always share a run, so only the slices are sorted.
    """
    sliced = intervals.withColumn("_slice", floor_to(start_col, max_gap))
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    max_previous_end = F.max("_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.min(start_col).alias("_start"), F.max(end_col).alias("_end"))
        .withColumn(
            "_opens",
            F.coalesce(F.col("_start") - max_previous_end > max_gap, F.lit(True)),
        )
        .select(*keys, "_slice", F.count_if("_opens").over(key_window).alias("run"))
    )
    return sliced.join(runs, [*keys, "_slice"]).drop("_slice")
