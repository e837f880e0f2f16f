"""Transformations that limit the size and skew of Spark's streaming state."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.functions.times import HOUR
from shoptrail.sources.ad_log import is_within_arrival_tolerance


def filter_by_arrival_tolerance(clicks: DataFrame, late_hours: int | None) -> DataFrame:
    """Drop clicks whose event time is over ``late_hours`` from arrival, so clock skew cannot advance the watermark."""
    return (
        clicks
        if late_hours is None
        else clicks.filter(is_within_arrival_tolerance(late_hours * HOUR))
    )


def with_optional_watermark(
    stream: DataFrame, event_time_col: str, late_hours: int | None
) -> DataFrame:
    """Add a watermark so that Spark can evict expired state. Without ``late_hours``, all state is retained."""
    # Double the delay because event time can be up to ``late_hours`` ahead of or behind arrival time.
    return (
        stream
        if late_hours is None
        else stream.withWatermark(event_time_col, f"{2 * late_hours} hours")
    )


def deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    A streaming ``dropDuplicates`` or join shuffles every duplicate to the task that owns its key. Map-side
    deduplication reduces thousands of duplicates to one row before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)
