"""Helpers for testing streaming jobs across micro-batches, compaction and restarts."""

import shutil
from collections.abc import Callable
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shoptrail.sources.schemas import ACTIONS, AD_LOG, BLACKLIST, LINES
from shoptrail.sources.tables import table_path
from shoptrail.streaming.job import Schedule
from tests.shop import append_table_file


@mock.patch("shoptrail.sinks.store.MERGE_FACTOR", 2)
def run_in_pieces(
    run: Callable[[str, str, Schedule], DataFrame], data_dir: str, scratch: Path
) -> DataFrame:
    """Feed a dataset to ``run(source, store, schedule)`` in three micro-batches.

    The second batch triggers store compaction. The job is then restarted and replays that batch.
    """
    source_dir = scratch / "source"
    store_dir = scratch / "store"
    source_dir.mkdir()
    shutil.copy(table_path(data_dir, BLACKLIST), source_dir)

    def append_batch(start_fraction: float, end_fraction: float) -> None:
        for table_name in (ACTIONS, AD_LOG, LINES):
            rows = pq.read_table(table_path(data_dir, table_name))
            append_table_file(
                source_dir,
                table_name,
                rows[int(start_fraction * len(rows)) : int(end_fraction * len(rows))],
            )

    append_batch(0, 0.15)
    append_batch(0.15, 0.55)
    run(str(source_dir), str(store_dir), Schedule(batch_limit=1))
    remove_last_batch_commit(store_dir)
    append_batch(0.55, 1)
    return run(str(source_dir), str(store_dir), Schedule(batch_limit=1))


def remove_last_batch_commit(store_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just before Spark commits the micro-batch."""
    for commits_dir in store_dir.glob("_checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
