"""Intermediate results, stored in the shared checkpoint directory so that they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.functions.sizes import total_bytes


class MaterializationInfo(NamedTuple):
    """The path, row count and uncompressed size (if measurable) of a materialized DataFrame."""

    path: str
    rows: int
    size: int | None
    owner: files.OwnedPaths


_materializations: WeakKeyDictionary[DataFrame, MaterializationInfo] = (
    WeakKeyDictionary()
)
_scope: ContextVar[files.OwnedPaths | None] = ContextVar("intermediates", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without one, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory. Jobs write there when no output path is given."""
    return files.join(
        get_checkpoint_dir(spark), "shoptrail", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Writing to Parquet instead of calling ``checkpoint()`` lets downstream steps prune columns
    and be planned with accurate size statistics.
    """
    return materialize_with_metrics(df)[0]


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute global aggregates in the same pass."""
    spark = df.sparkSession
    owner = _scope.get() or files.OwnedPaths()
    observation = Observation()
    path = owner.claim(spark, new_scratch_path(spark, "intermediate"))
    metric_exprs = {"_rows": F.count("*"), "_size": total_bytes(df), **aggregates}
    df.observe(
        observation,
        *(aggregate.alias(name) for name, aggregate in metric_exprs.items()),
    ).write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    metrics = observation.get
    _materializations[materialized_df] = MaterializationInfo(
        path, metrics.pop("_rows"), metrics.pop("_size"), owner
    )
    return materialized_df, metrics


def get_materialization_info(df: DataFrame) -> MaterializationInfo | None:
    """Return the recorded metadata if ``materialize`` returned this exact DataFrame object, otherwise None."""
    return _materializations.get(df)


def discard(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that will not be read again, such as those of earlier iterations."""
    for df in dfs:
        if info := _materializations.pop(df, None):
            info.owner.remove(df.sparkSession, [info.path])


@contextmanager
def temporary_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized inside the block on exit. DataFrames that depend on it become unreadable."""
    scope = files.OwnedPaths()
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)
        scope.remove_all(spark)
