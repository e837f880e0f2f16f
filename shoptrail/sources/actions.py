"""Common transformations of the action table. Each supports both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.actions import id_or_null, is_order, shopping_kind
from shoptrail.functions.text import BLANK_CHARACTERS, split_ids
from shoptrail.functions.times import MILLIS, parse_second


def filter_date_range(
    actions_df: DataFrame, start_date: str | None, end_date: str | None
) -> DataFrame:
    """Keep rows with ``date`` from ``start_date`` to ``end_date`` inclusive. A missing or blank bound is ignored.

    Dates are compared as raw strings to allow predicate pushdown.
    """
    if start_date and start_date.strip(BLANK_CHARACTERS):
        actions_df = actions_df.filter(F.col("date") >= start_date)
    if end_date and end_date.strip(BLANK_CHARACTERS):
        actions_df = actions_df.filter(F.col("date") <= end_date)
    return actions_df


def split_deliveries(actions_df: DataFrame, split_date: str) -> dict[str, DataFrame]:
    """Split into two named deliveries: rows dated before ``split_date``, and the rest, including null dates."""
    date = F.col("date")
    return {
        f"before-{split_date}": actions_df.filter(date < split_date),
        f"from-{split_date}": actions_df.filter(date.isNull() | (date >= split_date)),
    }


def filter_valid_times(actions_df: DataFrame) -> DataFrame:
    """Keep rows with a valid, well-formed ``action_time`` and add its value in epoch seconds as ``second``."""
    # Wrapping the expression in a generator parses the time once. A plain column would be parsed again for the filter.
    parsed_df = actions_df.withColumn(
        "second", F.explode(F.array(parse_second("action_time")))
    )
    return parsed_df.filter(F.col("second").isNotNull())


def filter_session_actions(actions_df: DataFrame) -> DataFrame:
    """Keep rows with a valid time and a non-null ``session_id``. An empty string is a valid session ID."""
    return filter_valid_times(actions_df.filter(F.col("session_id").isNotNull()))


def order_times(actions_df: DataFrame) -> DataFrame:
    """Return one row per order with a valid time, using the ad log's types: a string ``user_id`` and ``order_ms``."""
    return filter_valid_times(actions_df.filter(is_order())).select(
        F.col("user_id").cast("string").alias("user_id"),
        (F.col("second") * MILLIS).alias("order_ms"),
    )


def explode_categories(actions_df: DataFrame) -> DataFrame:
    """Return one row per category referenced by a click, order or payment, adding ``kind`` and ``category_id``."""
    return _explode_ids(actions_df, "category").drop("position")


def explode_products(actions_df: DataFrame) -> DataFrame:
    """Return one row per product referenced by a click, order or payment.

    Adds ``kind``, ``product_id`` as a string, and the zero-based ``position`` in the row's product list.
    """
    return _explode_ids(actions_df, "product")


def _explode_ids(actions_df: DataFrame, entity: str) -> DataFrame:
    kind = F.col("kind")
    ids = (
        F.when(
            kind == "click", F.array(id_or_null(f"click_{entity}_id").cast("string"))
        )
        .when(kind == "order", split_ids(f"order_{entity}_ids"))
        .when(kind == "pay", split_ids(f"pay_{entity}_ids"))
    )
    return (
        actions_df.withColumn("kind", shopping_kind())
        .select("*", F.posexplode(ids).alias("position", f"{entity}_id"))
        .filter(F.col(f"{entity}_id").isNotNull())
    )
