"""Writers for Parquet result tables. Each reads the table back after writing and returns it."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.sources.tables import quoted


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the entire table at ``path``."""
    df.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return _read_back(df, path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite the partitions present in ``df``, leaving the others unchanged."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return _read_back(df, path)


def replace_table_with_staging(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table only after the new data is fully staged, so that a failed job leaves it readable.

    All rows go to the single partition ``edition=current``: Spark stages a dynamic overwrite alongside the old
    files and swaps the partition on commit. An empty result would not trigger a swap, so it is written in place.
    """
    observation = Observation()
    observed_df = df.observe(observation, F.count("*").alias("rows"))
    replace_partitions(
        observed_df.withColumn("edition", F.lit("current")), path, "edition"
    )
    partition_path = files.join(path, "edition=current")
    return (
        _read_back(df, partition_path)
        if observation.get["rows"]
        else replace_table(df.limit(0), partition_path)
    )


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )
