"""Product sales reports by line item, area and seller type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import counts_by_kind, is_click, is_product_click
from shoptrail.functions.aggregates import most_frequent, sum_columns
from shoptrail.functions.demographics import UNKNOWN
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.actions import explode_products
from shoptrail.sources.schemas import CITIES, PRODUCTS
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.workspace import new_scratch_path


def expand_line_items(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Explode orders and payments into line items, adding catalog details where the product id matches exactly."""
    line_item_cols = [
        "user_id",
        "session_id",
        "action_time",
        "kind",
        "position",
        "product_id",
    ]
    line_items = (
        explode_products(actions.filter(~is_click()))
        .withColumn("position", F.col("position") + 1)
        .select(*line_item_cols)
    )
    product_catalog = _with_string_product_id(products).withColumn("known", F.lit(True))
    return lookup(line_items, product_catalog, ["product_id"], "left").select(
        *line_item_cols,
        F.col("known").isNotNull().alias("known"),
        "product_name",
        "extend_info"
    )


def rank_area_products(
    actions: DataFrame, cities: DataFrame, products: DataFrame, per_area: int = 3
) -> DataFrame:
    """Return each area's most clicked products, with each product's top city and that city's share of its clicks."""
    city_clicks = (
        actions.filter(is_product_click())
        .groupBy("city_id", F.col("click_product_id").alias("product_id"))
        .count()
    )
    area_clicks = (
        lookup(
            city_clicks,
            cities.select("city_id", "area").filter(F.col("area").isNotNull()),
            ["city_id"],
        )
        .groupBy("area", "product_id")
        .agg(
            F.sum("count").alias("click_count"),
            most_frequent("city_id", "count").alias("top_city_id"),
            (F.max("count") / F.sum("count")).alias("top_city_share"),
        )
    )
    return (
        top_n_per_group(
            area_clicks, ["area"], [F.desc("click_count"), "product_id"], per_area
        )
        .join(products, "product_id", "left")
        .select(
            "area",
            "rank",
            "product_id",
            "product_name",
            "click_count",
            "top_city_id",
            "top_city_share",
        )
    )


def totals_by_seller_and_area(
    actions: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count product clicks, orders and payments by seller and area, with subtotals for each and a grand total."""
    counts = (
        explode_products(actions)
        .groupBy("product_id", "city_id")
        .agg(*counts_by_kind("click", "order", "pay"))
    )
    grouping_level = F.get(
        F.lit(["seller_area", "seller", "area", "all"]), F.grouping_id().cast("int")
    )
    measure_cols = ["click_count", "order_count", "pay_count"]
    return (
        lookup(counts, cities.select("city_id", "area"), ["city_id"], "left")
        .join(
            _with_string_product_id(products).select(
                "product_id", F.col("extend_info").alias("seller")
            ),
            "product_id",
            "left",
        )
        .fillna(UNKNOWN, ["seller", "area"])
        .cube("seller", "area")
        .agg(grouping_level.alias("level"), *sum_columns(*measure_cols))
        .select("level", "seller", "area", *measure_cols)
    )


def order_line_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the table of order and payment line items."""
    line_items = expand_line_items(
        read_actions(spark, data_dir), read_table(spark, data_dir, PRODUCTS)
    )
    return replace_table(
        line_items, output or new_scratch_path(spark, "order_line_items")
    )


def area_top_products(
    spark: SparkSession, data_dir: str, per_area: int = 3
) -> DataFrame:
    """Find each area's most clicked products and the city that contributes the most clicks to each."""
    cities = read_table(spark, data_dir, CITIES)
    products = read_table(spark, data_dir, PRODUCTS)
    return rank_area_products(read_actions(spark, data_dir), cities, products, per_area)


def seller_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product clicks, orders and payments by seller type and area."""
    cities = read_table(spark, data_dir, CITIES)
    products = read_table(spark, data_dir, PRODUCTS)
    return totals_by_seller_and_area(read_actions(spark, data_dir), products, cities)


def _with_string_product_id(products: DataFrame) -> DataFrame:
    return products.withColumn("product_id", F.col("product_id").cast("string"))
