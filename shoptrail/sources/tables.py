"""Batch readers for a directory of Parquet tables and for a catalog database."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail import files
from shoptrail.sources.schemas import ACTIONS, enforce_schema
from shoptrail.workspace import new_scratch_path


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path in a data directory. It can be a single Parquet file or a directory of them."""
    return files.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from a data directory and validate it against its declared schema."""
    return enforce_schema(spark.read.parquet(table_path(data_dir, table)), table)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read Parquet directories with a known schema. With no paths, return a DataFrame the optimizer knows is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals without using a Python worker."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def read_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the action table from a data directory."""
    return read_table(spark, data_dir, ACTIONS)


def quoted(*parts: str) -> str:
    """Quote and escape a multipart identifier, such as a database and table name, for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table by name from a database and validate it against its declared schema."""
    return enforce_schema(spark.table(quoted(database, table)), table)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, at ``location`` or by default in the catalog's warehouse."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quoted(database)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(statement + " LOCATION :location", args={"location": location})


def database_name(prefix: str, data_dir: str) -> str:
    """Return a database name for ``data_dir`` that is deterministic across processes."""
    return f"{prefix}_{hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]}"


def working_database_name(spark: SparkSession, prefix: str, data_dir: str) -> str:
    """Get or create a working database for ``data_dir`` in the shared scratch directory, and return its name."""
    database = database_name(prefix, data_dir)
    create_database(spark, database, new_scratch_path(spark, database))
    return database


def register_actions_table(spark: SparkSession, data_dir: str) -> str:
    """Register the actions in ``data_dir`` as an external table, without copying them, and return the database name."""
    database = working_database_name(spark, "shop_actions", data_dir)
    table_name = quoted(database, ACTIONS)
    if spark.catalog.tableExists(table_name):
        spark.catalog.refreshTable(table_name)
    else:
        spark.catalog.createTable(
            table_name,
            path=files.qualify_path(spark, table_path(data_dir, ACTIONS)),
            source="parquet",
        )
    return database
