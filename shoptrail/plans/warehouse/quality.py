"""Data quality and referential integrity checks for the action table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import has_id, is_click
from shoptrail.functions.text import split_ids, is_filled
from shoptrail.functions.times import day_of, parse_day, parse_second
from shoptrail.operators.joins import lookup
from shoptrail.settings import bounded_tasks
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.schemas import CITIES, ID_LIST_COLUMNS, PRODUCTS, USERS
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.workspace import materialize, new_scratch_path

REPEATED_ROW = "repeated_row"


def find_failing_rows(
    actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return each distinct action that fails validation, with its count in ``copies`` and the violated ``rules``."""
    flagged_actions = actions
    dimensions = {
        "user_id": users.select("user_id"),
        "click_product_id": products.select("product_id"),
        "city_id": cities.select("city_id"),
    }
    for column, dimension_keys in dimensions.items():
        # Orphan keys are usually few enough to broadcast, even when the dimension table is too large.
        orphan_keys = materialize(
            actions.select(column)
            .distinct()
            .join(dimension_keys.toDF(column), column, "left_anti")
        )
        flagged_actions = lookup(
            flagged_actions,
            orphan_keys.withColumn(f"orphan_{column}", F.lit(True)),
            [column],
            "left",
        )
    violated_rules = F.concat_ws(
        ",", *(F.when(is_violated, rule) for rule, is_violated in _row_rules().items())
    )
    duplicate_rule = F.when(F.col("copies") > 1, REPEATED_ROW)
    return (
        flagged_actions.groupBy(*actions.columns, violated_rules.alias("broken"))
        .agg(F.count("*").alias("copies"))
        .filter((F.col("broken") != "") | duplicate_rule.isNotNull())
        .select(
            *actions.columns,
            "copies",
            split_ids(F.concat_ws(",", "broken", duplicate_rule)).alias("rules"),
        )
    )


def count_failures(failures: DataFrame, total_rows: int) -> DataFrame:
    """Return the number of failing actions per rule, including rules with no failures."""

    def count_failed_rows(rule: str) -> Column:
        weight = F.col("copies") - 1 if rule == REPEATED_ROW else F.col("copies")
        return F.coalesce(
            F.sum(F.when(F.array_contains("rules", rule), weight)), F.lit(0)
        ).alias(rule)

    rules = [*_row_rules(), REPEATED_ROW]
    return (
        failures.agg(*map(count_failed_rows, rules))
        .unpivot([], rules, "rule", "failed_rows")
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
    )


def action_quality_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the actions that violate each data quality rule, and write those actions to ``output``."""
    actions = read_actions(spark, data_dir)
    dimensions = [
        read_table(spark, data_dir, table) for table in (USERS, PRODUCTS, CITIES)
    ]
    with bounded_tasks(actions):
        failures = replace_table(
            find_failing_rows(actions, *dimensions),
            output or new_scratch_path(spark, "action_quality_report"),
        )
    return count_failures(failures, actions.count())


def _row_rules() -> dict[str, Column]:
    day = parse_day("date")
    epoch_seconds = parse_second("action_time")
    kind_flags = [
        is_click(),
        *map(is_filled, ("order_category_ids", "pay_category_ids", "search_keyword")),
    ]
    return {
        "bad_date": day.isNull(),
        "bad_time": epoch_seconds.isNull(),
        "date_mismatch": day != day_of(epoch_seconds),
        "no_session": ~is_filled("session_id"),
        "mixed_kinds": _count_true(kind_flags) > 1,
        "half_click": is_click() != has_id("click_product_id"),
        "bad_list": _count_true(
            [
                is_filled(name) & F.col(name).rlike(r"[^0-9,]|^,|,,|,\z")
                for name in ID_LIST_COLUMNS
            ]
        )
        > 0,
        "unknown_user": F.col("user_id").isNull() | F.col("orphan_user_id"),
        "unknown_city": F.col("city_id").isNull() | F.col("orphan_city_id"),
        "unknown_product": has_id("click_product_id")
        & F.col("orphan_click_product_id"),
    }


def _count_true(conditions: list[Column]) -> Column:
    return sum(condition.cast("int") for condition in conditions)
