"""Normalization and deduplication of the action table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.functions.actions import action_kind, id_or_null
from shoptrail.functions.text import null_if_blank, split_ids
from shoptrail.functions.times import parse_day, parse_second
from shoptrail.settings import bounded_tasks
from shoptrail.sinks.tables import replace_table, replace_table_with_staging
from shoptrail.sources.actions import filter_session_actions
from shoptrail.sources.schemas import ACTIONS, ID_LIST_COLUMNS, SCHEMAS
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import new_scratch_path


def normalize_actions(actions: DataFrame) -> DataFrame:
    """Return valid rows with typed dates and timestamps, a ``kind``, nulls for placeholders and arrays for ID lists."""
    return filter_session_actions(actions.filter(parse_day("date").isNotNull())).select(
        F.col("date").try_cast("date").alias("date"),
        "user_id",
        "session_id",
        "page_id",
        F.timestamp_seconds("second").alias("action_time"),
        action_kind().alias("kind"),
        null_if_blank("search_keyword").alias("search_keyword"),
        id_or_null("click_category_id").alias("click_category_id"),
        id_or_null("click_product_id").alias("click_product_id"),
        *(split_ids(null_if_blank(name)).alias(name) for name in ID_LIST_COLUMNS),
        "city_id",
    )


def invalid_actions(actions: DataFrame) -> DataFrame:
    """Return the raw rows rejected by ``normalize_actions``, each with the first matching ``reason``."""
    reason = (
        F.when(F.col("session_id").isNull(), "no_session")
        .when(parse_day("date").isNull(), "bad_date")
        .when(parse_second("action_time").isNull(), "bad_time")
    )
    return actions.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def deduplicate_actions(actions: DataFrame) -> DataFrame:
    """Return one row per distinct action, with its occurrence count in ``copies``."""
    return actions.groupBy(*SCHEMAS[ACTIONS].names).agg(F.count("*").alias("copies"))


def actions_normalize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write normalized actions to ``output/actions``, partitioned by date, and invalid rows to ``output/quarantine``."""
    output = output or new_scratch_path(spark, "actions_normalize")
    actions = read_actions(spark, data_dir)
    replace_table(invalid_actions(actions), files.join(output, "quarantine"))
    # Actions are stored in arrival order, so each task writes few date partitions and no shuffle is needed.
    # The writer still sorts all of a task's rows by date.
    with bounded_tasks(actions):
        return replace_table(
            normalize_actions(actions),
            files.join(output, "actions"),
            partition_by="date",
        )


def actions_deduplicate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated action table. The existing table is preserved if the run fails."""
    actions = read_actions(spark, data_dir)
    with bounded_tasks(actions):
        return replace_table_with_staging(
            deduplicate_actions(actions),
            output or new_scratch_path(spark, "actions_deduplicate"),
        )
