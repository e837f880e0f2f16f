"""Append-only report tables that retain every run, in the Spark catalog or a JDBC database."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.sources.tables import create_database, database_name, quoted
from shoptrail.workspace import materialize

# Column names used by the report tables in existing MySQL deployments.
MYSQL_COLUMN_NAMES = {
    "category_top10": {"task_id": "taskId"},
    "category_top10_session_count": {
        "task_id": "taskId",
        "category_id": "categoryId",
        "session_id": "sessionId",
        "click_count": "clickCount",
    },
}


class Reports(Protocol):
    """A database that reports are appended to."""

    def append(self, df: DataFrame, table: str) -> None:
        """Append ``df`` to ``table``, creating the table if needed."""


@dataclass(frozen=True)
class CatalogReports:
    """Report tables in a Spark catalog database, which is created in the warehouse if needed.

    Tables are stored under the database directory. Without a metastore, catalog entries are lost when the process
    exits, so the next process re-registers the table directory, preserving all previous runs.
    """

    database: str

    def append(self, df: DataFrame, table: str) -> None:
        spark = df.sparkSession
        qualified_name = quoted(self.database, table)
        create_database(spark, self.database)
        if spark.catalog.tableExists(qualified_name):
            df.write.saveAsTable(qualified_name, format="parquet", mode="append")
            return
        table_dir = files.join(
            spark.catalog.getDatabase(quoted(self.database)).locationUri, table
        )
        df.write.parquet(table_dir, mode="append")
        spark.catalog.createTable(qualified_name, path=table_dir, source="parquet")


@dataclass(frozen=True)
class JdbcReportSink:
    """Report tables in an external database.

    ``options``, such as ``user`` and ``password``, are passed to Spark's JDBC writer. With ``mysql_layout``, writes
    to the tables in ``MYSQL_COLUMN_NAMES`` drop ``rank`` and rename columns to match the existing MySQL schema.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    mysql_layout: bool = False

    def append(self, df: DataFrame, table: str) -> None:
        if self.mysql_layout and table in MYSQL_COLUMN_NAMES:
            df = df.drop("rank").withColumnsRenamed(MYSQL_COLUMN_NAMES[table])
        df.write.jdbc(self.url, table, mode="append", properties=dict(self.options))


def default_report_sink(data_dir: str) -> CatalogReports:
    """Return the default report sink for a data directory."""
    return CatalogReports(database_name("shop_reports", data_dir))


def append_run(df: DataFrame, sink: Reports, table: str) -> DataFrame:
    """Tag all rows with one new ``task_id``, append them to a report table and return exactly those rows."""
    run_df = materialize(df.select(F.lit(str(uuid.uuid4())).alias("task_id"), "*"))
    sink.append(run_df, table)
    return run_df
