"""Streaming readers.

A source is specified as a single string:

- ``kafka://broker:9092,other:9092/topic`` subscribes to a topic. It requires Spark's Kafka connector on the classpath.
  Connector and client options go in the query string, as in ``?kafka.group.id=ads&startingOffsets=earliest``.
- ``socket://host:port`` reads lines from a socket. They cannot be replayed after a restart.
- ``text:folder`` streams a directory of text files. Arrival time is the file modification time, with no offsets.
- Anything else is treated as a data directory from which the table's Parquet files are streamed.

Every source produces a stream with the table's declared schema.
"""

import re
from typing import NamedTuple
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.sources.schemas import SCHEMAS, enforce_schema
from shoptrail.sources.tables import table_path


class KafkaAddress(NamedTuple):
    """A Kafka topic and its connector options."""

    topic: str
    options: dict[str, str]


def read_stream(
    spark: SparkSession,
    source: str,
    table: str,
    batch_limit: int | None = None,
    from_start: bool = False,
) -> DataFrame:
    """Read ``source`` as a stream with the schema of ``table``.

    ``batch_limit`` is the maximum number of files or Kafka records per micro-batch. A new query reads a topic
    from the latest offsets unless ``from_start`` is set. A restarted job resumes from its checkpoint.
    """
    if parse_kafka_address(source):
        options = kafka_options(source, batch_limit, from_start)
        return enforce_schema(
            from_kafka(spark.readStream.format("kafka").options(**options).load()),
            table,
        )
    if match := re.fullmatch(r"socket://(.+):(\d+)", source):
        lines_df = spark.readStream.load(
            format="socket", host=match[1], port=match[2], includeTimestamp=True
        )
        return enforce_schema(
            lines_df.withColumnRenamed("timestamp", "arrival_time"), table
        )

    reader = spark.readStream.options(
        **({"maxFilesPerTrigger": batch_limit} if batch_limit else {})
    )
    if source.startswith("text:"):
        return enforce_schema(
            _from_text(
                reader.text(source.removeprefix("text:"), recursiveFileLookup=True)
            ),
            table,
        )
    if not files.exists(spark, table_path(source, table)):
        raise FileNotFoundError(table_path(source, table))
    # The file source rejects a path to a single file, but accepts a glob that matches either a file or a directory.
    return reader.schema(SCHEMAS[table]).parquet(table_path(source, "{" + table + "}"))


def is_data_folder(source: str) -> bool:
    """Return whether ``source`` is a directory of tables rather than a single feed."""
    return not source.startswith(("kafka://", "socket://", "text:"))


def parse_kafka_address(source: str) -> KafkaAddress | None:
    """Parse a ``kafka://`` address, returning None for any other string."""
    match = re.fullmatch(r"kafka://([^/]+)/([^/?]+)(?:\?(.*))?", source)
    return match and KafkaAddress(
        match[2], {"kafka.bootstrap.servers": match[1], **dict(parse_qsl(match[3]))}
    )


def kafka_options(
    source: str, batch_limit: int | None = None, from_start: bool = False
) -> dict[str, str]:
    """Build the Spark Kafka source options for a ``kafka://`` address."""
    topic, address_options = parse_kafka_address(source)
    options = {
        "subscribe": topic,
        "startingOffsets": "earliest" if from_start else "latest",
    }
    return (
        options
        | ({"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {})
        | address_options
    )


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Map records from Spark's Kafka source to the stored log schema."""
    return records_df.select(
        F.col("offset").alias("log_offset"),
        F.col("partition").cast("long").alias("log_partition"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("value"),
    )


def _from_text(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(
        F.lit(None).cast("long").alias("log_offset"),
        F.lit(None).cast("long").alias("log_partition"),
        F.col("_metadata.file_modification_time").alias("arrival_time"),
        "value",
    )
