"""Load the shop tables into a catalog database."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.functions.aggregates import sum_if
from shoptrail.sources.schemas import ACTIONS, CITIES, PRODUCTS, USERS
from shoptrail.sources.tables import (
    create_database,
    quoted,
    read_catalog_table,
    read_table,
    working_database_name,
)

SHOP_TABLES = (ACTIONS, USERS, PRODUCTS, CITIES)


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """Count the rows, nulls and exact distinct values of every column in one scan."""
    exploded_values = F.posexplode(
        F.array(*(F.col(name).cast("string") for name in df.columns))
    ).alias("index", "value")
    value_counts = df.select(exploded_values).groupBy("index", "value").count()
    # Add a zero-count row per column so that every column is profiled even if the table is empty.
    placeholder_rows = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    return (
        value_counts.union(placeholder_rows)
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(F.col("value").isNull(), "count").alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
        .select(
            F.lit(table).alias("table_name"),
            F.get(F.lit(df.columns), "index").alias("column_name"),
            (F.col("index") + 1).alias("position"),
            "row_count",
            "null_count",
            "distinct_count",
        )
    )


def warehouse_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Overwrite the four shop tables in a database, then read them back and profile their columns.

    All four inputs are validated before any table is written. ``database`` defaults to one in the shared directory.
    """
    source_dfs = {table: read_table(spark, data_dir, table) for table in SHOP_TABLES}
    if database is None:
        database = working_database_name(spark, "shop", data_dir)
    else:
        create_database(spark, database)
    # An explicit path also overwrites orphaned table files left by an earlier run without a metastore.
    location = spark.catalog.getDatabase(quoted(database)).locationUri
    for table, df in source_dfs.items():
        df.write.saveAsTable(
            quoted(database, table),
            "parquet",
            "overwrite",
            path=files.join(location, table),
        )
    profiles = [
        profile_columns(read_catalog_table(spark, database, table), table)
        for table in SHOP_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)
