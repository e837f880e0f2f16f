"""The wire format of the ad log: ``<epoch milliseconds> <area> <city> <user id> <ad id>``.

Trailing spaces are ignored, each remaining space is a field delimiter, and fields after the fifth are dropped.
The four text fields are preserved verbatim, even when empty.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.times import MILLIS, day_of_millis
from shoptrail.sources.schemas import AD_LOG
from shoptrail.sources.tables import read_table

TEXT_FIELDS = ("area", "city", "user_id", "ad_id")
CLICK_FIELDS = ("event_ms", *TEXT_FIELDS)

_TIME_FIELD_PATTERN = r"^[0-9]{1,13}"
_TEXT_FIELDS_PATTERN = r"(?: [^ ]*+){3} ++[^ ]"


def record_status() -> Column:
    """Classify a record's ``value`` as ``empty``, ``too_few_fields``, ``bad_time`` or ``ok``."""
    value = F.col("value")
    return (
        F.when(_is_click(), "ok")
        .when(value.rlike("^[^ ]*+" + _TEXT_FIELDS_PATTERN), "bad_time")
        .when(value.rlike("[^ ]"), "too_few_fields")
        .otherwise("empty")
    )


def decode_records(log_df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``status`` to each batch or streaming record, plus the five click fields and ``date`` for ``ok`` records.

    ``date`` is the click's event date in ``time_zone``. Only malformed records keep their ``value``.
    """
    is_ok = F.col("status") == "ok"
    records_df = _with_click_fields(
        log_df.withColumn("status", record_status()),
        F.when(is_ok, F.col("value")),
        time_zone,
    )
    return records_df.withColumn("value", F.when(~is_ok, F.col("value")))


def decode_clicks(log_df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Decode only well-formed records, replacing ``value`` with the five click fields and ``date``."""
    return _with_click_fields(
        log_df.filter(_is_click()), F.col("value"), time_zone
    ).drop("value")


def malformed_records(log_df: DataFrame) -> DataFrame:
    """Return the raw records that ``decode_clicks`` rejects, with a ``status`` column added."""
    return log_df.filter(F.col("value").isNull() | ~_is_click()).withColumn(
        "status", record_status()
    )


def encode_click() -> Column:
    """Serialize the five click fields as a log line."""
    return F.concat_ws(" ", *CLICK_FIELDS)


def event_time() -> Column:
    """Return a decoded click's event time as a timestamp."""
    return F.timestamp_millis("event_ms").alias("event_time")


def is_within_arrival_tolerance(seconds: int) -> Column:
    """Check whether a decoded click's event time is within ``seconds`` of its arrival time, in either direction."""
    lag_micros = F.unix_micros("arrival_time") - F.col("event_ms") * MILLIS
    return F.abs(lag_micros) <= seconds * MILLIS * MILLIS


def read_clicks(
    spark: SparkSession, data_dir: str, time_zone: str = "UTC"
) -> DataFrame:
    """Read and decode the stored ad log."""
    return decode_clicks(read_table(spark, data_dir, AD_LOG), time_zone)


def _with_click_fields(log_df: DataFrame, line: Column, time_zone: str) -> DataFrame:
    fields = F.col("fields")
    return (
        log_df.withColumn("fields", F.split(line, " ", len(CLICK_FIELDS) + 1))
        .withColumn("event_ms", F.get(fields, 0).try_cast("long"))
        .withColumns(
            {
                name: F.get(fields, index)
                for index, name in enumerate(TEXT_FIELDS, start=1)
            }
        )
        .withColumn("date", day_of_millis("event_ms", time_zone))
        .drop("fields")
    )


def _is_click() -> Column:
    return F.col("value").rlike(_TIME_FIELD_PATTERN + _TEXT_FIELDS_PATTERN)
