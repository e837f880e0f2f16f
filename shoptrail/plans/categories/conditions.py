"""Category rankings for multiple saved date ranges, computed in a single scan of the actions."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.text import null_if_blank
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.plans.categories.ranking import (
    COUNTS,
    count_categories,
    popularity_order,
)
from shoptrail.sinks.reports import Reports, append_run, default_report_sink
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.schemas import CONDITIONS
from shoptrail.sources.tables import read_actions, read_table
from shoptrail.workspace import new_scratch_path

# Date string prefix lengths for day, month and year, plus the empty prefix that matches every date.
_PERIOD_LENGTHS = (10, 7, 4, 0)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_conditions(conditions: DataFrame) -> DataFrame:
    """Parse ``start_date`` and ``end_date`` (null if unbounded) and add a rejection ``reason`` for invalid rows."""
    # The parser ignores anything after the first JSON value. Wrap the input in an array with a random sentinel:
    # the input is exactly one value if the sentinel is parsed as the second element.
    raw_json = F.col("params_json")
    sentinel = uuid.uuid4().hex
    values = F.from_json(
        F.concat(F.lit("["), raw_json, F.lit(f',"{sentinel}"]')),
        "array<string>",
        _STRICT_JSON,
    )
    # The sentinel also names the corrupt record column, set when a bound fails to parse (e.g. duplicate object keys).
    schema = f"startDate variant, endDate variant, `{sentinel}` string"
    parsed_params = F.from_json(
        raw_json, schema, _STRICT_JSON | {"columnNameOfCorruptRecord": sentinel}
    )
    bounds = {
        "start_date": F.col("members.startDate"),
        "end_date": F.col("members.endDate"),
    }

    def is_invalid_bound(bound: Column) -> Column:
        return (
            ~F.schema_of_variant(bound).isin("STRING", "VOID")
            | F.col("members")[sentinel].isNotNull()
        )

    reason = (
        F.when(raw_json.isNull(), "missing")
        .when(~F.get(values, 1).eqNullSafe(sentinel), "not_json")
        .when(~raw_json.rlike(r"^\s*\{"), "not_an_object")
        .when(
            is_invalid_bound(bounds["start_date"])
            | is_invalid_bound(bounds["end_date"]),
            "bound_not_text",
        )
    )
    return (
        conditions.withColumn("members", parsed_params)
        .withColumn("reason", reason)
        .withColumns(
            {
                name: F.try_variant_get(bound, "$", "string")
                for name, bound in bounds.items()
            }
        )
        .withColumns({name: null_if_blank(name) for name in bounds})
        .drop("members")
    )


def rank_categories_per_range(
    actions: DataFrame, ranges: DataFrame, num_categories: int = 10
) -> DataFrame:
    """Rank categories between ``start_date`` and ``end_date`` for each ``condition_id``.

    Actions are pre-aggregated by date once. Every date in a range shares the common prefix of its bounds, so using
    that prefix as the join key limits each range to the counts of its enclosing day, month or year.
    """
    date = F.col("date")
    start = F.col("start_date")
    end = F.col("end_date")
    date_prefixes = F.array(
        *(
            F.left(F.coalesce(date, F.lit("")), F.lit(length))
            for length in _PERIOD_LENGTHS
        )
    )
    daily_counts = count_categories(actions, "date").withColumn(
        "period", F.explode(F.array_distinct(date_prefixes))
    )
    common_prefixes = [
        F.when(
            F.left(start, F.lit(length)) == F.left(end, F.lit(length)),
            F.left(start, F.lit(length)),
        )
        for length in _PERIOD_LENGTHS
    ]
    totals = (
        daily_counts.join(
            ranges.withColumn("period", F.coalesce(*common_prefixes, F.lit(""))),
            "period",
        )
        .filter((start.isNull() | (date >= start)) & (end.isNull() | (date <= end)))
        .groupBy("condition_id", "category_id")
        .agg(*sum_columns(*COUNTS))
    )
    ranked = top_n_per_group(
        totals, ["condition_id"], popularity_order(), num_categories
    )
    return ranked.select("condition_id", "rank", "category_id", *COUNTS)


def top_categories_by_condition(
    spark: SparkSession,
    data_dir: str,
    rejects: str | None = None,
    reports: Reports | None = None,
) -> DataFrame:
    """Append the top ten categories of every saved date range to ``category_top10_by_condition``.

    Invalid conditions are written to the ``rejects`` directory with their rejection reason.
    """
    conditions = parse_conditions(read_table(spark, data_dir, CONDITIONS))
    is_valid = F.col("reason").isNull()
    invalid_conditions = conditions.filter(~is_valid).select(
        "condition_id", "params_json", "reason"
    )
    replace_table(
        invalid_conditions, rejects or new_scratch_path(spark, "unusable_conditions")
    )
    rankings = rank_categories_per_range(
        read_actions(spark, data_dir), conditions.filter(is_valid)
    )
    reports = reports or default_report_sink(data_dir)
    return append_run(rankings, reports, "category_top10_by_condition").drop("task_id")
