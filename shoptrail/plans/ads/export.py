"""Export stored product clicks as ad log lines for replay through the streaming jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.functions.actions import is_product_click
from shoptrail.functions.times import MILLIS, epoch_second, parse_second
from shoptrail.operators.joins import lookup
from shoptrail.sinks.lines import publish_lines
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.ad_log import encode_click
from shoptrail.sources.schemas import CITIES
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.workspace import materialize_with_metrics, new_scratch_path

# Log timestamps are unsigned epoch milliseconds of at most 13 digits, which covers dates through the year 2285.
_MAX_EVENT_MS = epoch_second("2286-01-01") * MILLIS


def encode_product_clicks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Encode each product click as an ad log line, using the product ID as ``ad_id``.

    ``status`` is ``written`` if ``value`` is a line that decodes back to the same click. Otherwise it is
    ``bad_time`` or ``bad_place``, and ``value`` is null.
    """
    clicks = actions.filter(is_product_click()).select(
        "user_id",
        F.col("click_product_id").alias("ad_id"),
        "city_id",
        (parse_second("action_time") * MILLIS).alias("event_ms"),
    )
    locations = cities.withColumnRenamed("city_name", "city").filter(
        _is_valid_log_field("area") & _is_valid_log_field("city")
    )
    event_ms = F.col("event_ms")
    status = (
        F.when(
            event_ms.isNull() | (event_ms < 0) | (event_ms >= _MAX_EVENT_MS), "bad_time"
        )
        .when(F.col("city").isNull(), "bad_place")
        .otherwise("written")
    )
    return (
        lookup(clicks, locations, ["city_id"], "left")
        .withColumn("status", status)
        .select(
            "user_id",
            "ad_id",
            "status",
            F.when(F.col("status") == "written", encode_click()).alias("value"),
        )
    )


def click_log_export(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    rejects: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Publish product clicks as ad log lines and write clicks that cannot be encoded to ``rejects``.

    ``destination`` is a directory for text files or a ``kafka://`` topic. Each ``name`` is written to a directory only
    once. It defaults to a checksum of the lines, so rerunning the same export to a directory is idempotent.
    """
    scratch_dir = new_scratch_path(spark, "click_log_export")
    is_valid = F.col("status") == "written"
    encoded, metrics = materialize_with_metrics(
        encode_product_clicks(
            read_actions(spark, data_dir), read_table(spark, data_dir, CITIES)
        ),
        digest=F.sum(F.xxhash64("value").cast("decimal(28)")).cast("string"),
    )
    replace_table(
        encoded.filter(~is_valid).drop("value"),
        rejects or files.join(scratch_dir, "rejects"),
    )
    lines = encoded.filter(is_valid).select("value")
    publish_lines(
        lines,
        destination or files.join(scratch_dir, "lines"),
        name or f"sum{metrics['digest']}",
    )
    return encoded


def _is_valid_log_field(column: str) -> Column:
    return F.col(column).rlike(r"^[^\x00-\x20]+\z")
