"""Publish text lines to a directory or Kafka topic for streaming consumers."""

from urllib.parse import quote

from pyspark.sql import DataFrame

from shoptrail import files
from shoptrail.sources.feeds import parse_kafka_address


def publish_lines(lines: DataFrame, destination: str, export_name: str) -> None:
    """Write the ``value`` column to a directory as UTF-8 text files, or append it to a ``kafka://`` topic.

    Directory writes are idempotent per ``export_name``: completed exports are skipped and partial ones overwritten.
    Kafka writes do not track export names, so publishing again produces duplicates.
    """
    if address := parse_kafka_address(destination):
        lines.write.format("kafka").options(
            **address.options, topic=address.topic
        ).save()
        return
    export_dir = files.join(destination, f"export={quote(export_name, safe='')}")
    if not files.exists(lines.sparkSession, files.join(export_dir, "_PUBLISHED")):
        lines.write.mode("overwrite").text(export_dir)
        files.touch(lines.sparkSession, files.join(export_dir, "_PUBLISHED"))
