"""Helpers for running NumPy and Arrow code on batches bounded by byte size rather than row count."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.corpus import sanitize_text
from shoptrail.operators.joins import repartition_by_keys

BATCH_BYTES = 2 << 20
# Spark's default buffer sizes suit narrow rows. With full documents, a task would hold several buffers of tens of MB.
TEXT_BUFFER_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BATCH_BYTES * 7 // 8),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "parquet.block.size": str(8 << 20),
}
_INITIAL_POOL = pa.default_memory_pool()

Columns = Sequence[pa.Array | np.ndarray | list]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes total at most ``max_size``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each string."""
    return pc.binary_length(texts).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of equal rows in sorted columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unnest(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into ``(parent_indices, values)``."""
    sizes = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(sizes)), sizes), pc.list_flatten(lists).to_numpy()


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks.

    Also switch Arrow to the system allocator used by NumPy, so that the two do not each retain their peak allocation.
    """
    _INITIAL_POOL.release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF returning one value per text, processing ``BATCH_BYTES`` of text at a time."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice])
            for row_slice in slice_by_size(byte_sizes(texts), BATCH_BYTES)
        ]
        release_memory()
        return pa.concat_arrays(results)

    return apply_in_batches(sanitize_text(text))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func``, which yields columns, to batches of up to ``batch_bytes`` of ``text``, or one oversized row."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_in_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(byte_sizes(batch["text"]), batch_bytes):
                for columns in func(batch[row_slice]):
                    yield pa.record_batch(list(columns), schema=arrow_schema)
            release_memory()

    return df.mapInArrow(apply_in_batches, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller must ensure that group sizes are bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.table(list(func(group)), schema=arrow_schema)

    return (
        repartition_by_keys(df, *keys)
        .groupBy(*keys)
        .applyInArrow(apply_to_group, schema)
    )
