"""The declared schema of every input table."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ACTIONS = "user_visit_action"
USERS = "user_info"
PRODUCTS = "product_info"
CITIES = "city_info"
AD_LOG = "ads_log"
BLACKLIST = "blacklist"
LINES = "socket_lines"
CONDITIONS = "report_conditions"

SCHEMAS = {
    ACTIONS: _build_schema(
        date=StringType(),
        user_id=LongType(),
        session_id=StringType(),
        page_id=LongType(),
        action_time=StringType(),
        search_keyword=StringType(),
        click_category_id=LongType(),
        click_product_id=LongType(),
        order_category_ids=StringType(),
        order_product_ids=StringType(),
        pay_category_ids=StringType(),
        pay_product_ids=StringType(),
        city_id=LongType(),
    ),
    USERS: _build_schema(
        user_id=LongType(),
        username=StringType(),
        name=StringType(),
        age=IntegerType(),
        professional=StringType(),
        gender=StringType(),
    ),
    PRODUCTS: _build_schema(
        product_id=LongType(), product_name=StringType(), extend_info=StringType()
    ),
    CITIES: _build_schema(
        city_id=LongType(), city_name=StringType(), area=StringType()
    ),
    AD_LOG: _build_schema(
        log_offset=LongType(),
        log_partition=LongType(),
        arrival_time=TimestampType(),
        value=StringType(),
    ),
    BLACKLIST: _build_schema(user_id=StringType()),
    LINES: _build_schema(arrival_time=TimestampType(), value=StringType()),
    CONDITIONS: _build_schema(condition_id=LongType(), params_json=StringType()),
}

# Action table columns that contain comma-separated IDs.
ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` by name, or raise ``SchemaMismatchError``."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: " + "; ".join(mismatches))
    return df.select(*SCHEMAS[table].names)
