"""Base classes for streaming jobs: result storage, checkpointing, scheduling and graceful shutdown."""

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail import files
from shoptrail.settings import default_settings
from shoptrail.sinks.keyvalue import KeyValueStore
from shoptrail.sinks.store import VersionedStore
from shoptrail.sources.ad_log import decode_records
from shoptrail.sources.feeds import read_stream
from shoptrail.sources.schemas import AD_LOG, SCHEMAS
from shoptrail.workspace import new_scratch_path, temporary_intermediates

POLL_SECONDS = 0.1

# Default to the RocksDB state store so that state can exceed executor memory. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Trigger and termination settings for a job.

    Without ``interval_seconds``, the job processes the available input and stops. With it, the job triggers a
    micro-batch at that interval until a file exists at ``stop_marker``, then drains the received input and stops.
    ``batch_limit`` is the maximum number of files or Kafka records per micro-batch.
    """

    interval_seconds: float | None = None
    stop_marker: str | None = None
    batch_limit: int | None = None


AVAILABLE_NOW = Schedule()


class MicroBatch(NamedTuple):
    """A micro-batch's input ``rows`` and, for stateful jobs, the rows of Spark's keyed ``state`` that they updated."""

    rows: DataFrame
    state: DataFrame | None = None


class StreamJob(ABC):
    """One or more streaming queries that store their results and checkpoints in a single directory.

    Rerunning a job on the same directory resumes it with exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, path: str | None) -> None:
        self.spark = spark
        self.path = path or new_scratch_path(spark, type(self).__name__)

    @abstractmethod
    def writers(
        self, source: str, batch_limit: int | None
    ) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, with no trigger or checkpoint location set."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result. Safe to read while the job runs, including from another application."""

    def run(self, source: str, schedule: Schedule = AVAILABLE_NOW) -> DataFrame:
        """Process ``source`` (see ``sources.feeds`` for the format) until the schedule ends, and return the result."""
        self._execute(str(source), schedule)
        if schedule.interval_seconds is not None and schedule.batch_limit:
            # Drain any backlog that rate-limited micro-batches left at shutdown.
            self._execute(str(source), Schedule(batch_limit=schedule.batch_limit))
        return self.result()

    def appending(self, df: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends a stream exactly once to the Parquet directory ``name``."""
        return df.writeStream.format("parquet").option(
            "path", files.join(self.path, name)
        )

    def appended(self, name: str, schema: str) -> DataFrame:
        """Read the rows committed by the ``appending`` writer."""
        return self.spark.read.schema(schema).parquet(files.join(self.path, name))

    def _execute(self, source: str, schedule: Schedule) -> None:
        with ExitStack() as cleanup:
            queries = []
            with default_settings(self.spark, STATE_SETTINGS):
                for name, writer in self.writers(source, schedule.batch_limit).items():
                    checkpoint = files.join(self.path, "_checkpoints", name)
                    queries.append(
                        _with_trigger(writer, schedule)
                        .option("checkpointLocation", checkpoint)
                        .start()
                    )
                    cleanup.callback(queries[-1].stop)
            _await_queries(
                self.spark,
                queries,
                None if schedule.interval_seconds is None else schedule.stop_marker,
            )


class MergeJob(StreamJob):
    """A job that consumes one feed with one query and merges each micro-batch into the tables of a ``VersionedStore``.

    State needed for every key belongs in Spark's keyed state, defined by ``track``. The store holds results and data
    that is only looked up for a few keys at a time.
    """

    FEED: str
    FIRST_BATCH_VERSION = 0
    # Whether to cache each micro-batch because it is read more than once.
    FANS_OUT = False

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        serving: KeyValueStore | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.store = VersionedStore(spark, self.path)
        self.serving = serving

    def open(self, source: str, batch_limit: int | None) -> DataFrame:
        """Open the job's feed as a streaming DataFrame."""
        return read_stream(self.spark, source, self.FEED, batch_limit)

    def decode(self, raw_df: DataFrame) -> DataFrame:
        """Decode the raw feed into the job's input rows."""
        return raw_df

    def carry(self, df: DataFrame) -> DataFrame | None:
        """Return the input rows to pass to ``merge``, or None if it needs none."""
        return df

    def track(self, df: DataFrame) -> DataFrame | None:
        """Return an optional streaming aggregation whose updated rows are also passed to ``merge``."""
        return None

    @abstractmethod
    def merge(self, batch: MicroBatch) -> None:
        """Write one micro-batch's changes to the store's tables."""

    def writers(
        self, source: str, batch_limit: int | None
    ) -> dict[str, DataStreamWriter]:
        decoded_df = self.decode(self.open(source, batch_limit))
        stream = self.carry(decoded_df)
        state = self.track(self._usable(decoded_df))
        if state is not None:
            state = state.select(F.struct("*").alias("state"))
            stream = (
                state
                if stream is None
                else stream.unionByName(state, allowMissingColumns=True)
            )
        return {
            "merge": stream.writeStream.outputMode("update").foreachBatch(self.deliver)
        }

    def deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. This is the ``foreachBatch`` callback."""
        with ExitStack() as cleanup:
            if self.FANS_OUT:
                cleanup.callback(batch_df.persist().unpersist)
            records, state = batch_df, None
            if "state" in batch_df.columns:
                records = batch_df.filter(F.col("state").isNull()).drop("state")
                state = batch_df.filter(F.col("state").isNotNull()).select("state.*")
            self._set_aside(records, batch_id)
            if not self.commit(MicroBatch(self._usable(records), state), batch_id):
                # Force evaluation of a replayed batch, as Spark only updates its state store if the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    def commit(self, batch: MicroBatch, batch_id: int) -> bool:
        """Merge a micro-batch as one version of the store. Return False if that version was already committed."""
        version = batch_id + self.FIRST_BATCH_VERSION
        expected_version = self.store.next_version()
        if version not in (expected_version, expected_version - 1):
            raise RuntimeError(
                f"batch {batch_id} does not continue {self.path}: its checkpoint was lost or replaced"
            )
        if version == expected_version:
            with temporary_intermediates(self.spark), self.store.update():
                self.merge(batch)
        return version == expected_version

    def divert(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write rows to the Parquet side output ``name``. Replays are idempotent: the batch partition is replaced."""
        writer = df.withColumn("batch", F.lit(batch_id)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            files.join(self.path, name), mode="overwrite", partitionBy="batch"
        )

    def _usable(self, df: DataFrame) -> DataFrame:
        return df

    def _set_aside(self, df: DataFrame, batch_id: int) -> None:
        return None


class AdLogJob(MergeJob):
    """A merge job over ad clicks, with dates in ``time_zone``. Invalid records are quarantined in ``malformed``."""

    FEED = AD_LOG
    FANS_OUT = True
    # Whether ``merge`` receives the click rows. Set to False for jobs that only use their keyed state.
    NEEDS_CLICKS = True

    def __init__(
        self,
        spark: SparkSession,
        path: str | None,
        serving: KeyValueStore | None = None,
        time_zone: str = "UTC",
    ) -> None:
        super().__init__(spark, path, serving)
        self.time_zone = time_zone

    def decode(self, raw_df: DataFrame) -> DataFrame:
        return decode_records(raw_df, self.time_zone)

    def carry(self, df: DataFrame) -> DataFrame:
        return df if self.NEEDS_CLICKS else df.filter(F.col("status") != "ok")

    def _usable(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("status") == "ok").drop("status", "value")

    def _set_aside(self, df: DataFrame, batch_id: int) -> None:
        self.divert(
            df.filter(F.col("status") != "ok").select(*SCHEMAS[AD_LOG].names, "status"),
            "malformed",
            batch_id,
        )


def _with_trigger(writer: DataStreamWriter, schedule: Schedule) -> DataStreamWriter:
    if schedule.interval_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{schedule.interval_seconds} seconds")


def _await_queries(
    spark: SparkSession, queries: Sequence[StreamingQuery], stop_marker: str | None
) -> None:
    """Block until every query has terminated or has drained after a stop request. Raise as soon as one fails."""
    stop_requested_at = None
    while queries := [
        query for query in queries if not query.awaitTermination(POLL_SECONDS)
    ]:
        if stop_marker and not stop_requested_at and files.exists(spark, stop_marker):
            stop_requested_at = dt.datetime.now(dt.timezone.utc)
        for query in queries:
            # Right after reporting progress, a query that is not lagging is idle between micro-batches.
            if stop_requested_at and _has_caught_up(query, stop_requested_at):
                query.stop()


def _has_caught_up(query: StreamingQuery, cutoff: dt.datetime) -> bool:
    """Return whether a trigger started after ``cutoff`` has reported progress, and so has seen all earlier input."""
    progress = query.lastProgress
    return (
        progress is not None and dt.datetime.fromisoformat(progress.timestamp) > cutoff
    )
