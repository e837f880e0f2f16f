"""Autocomplete suggestions for the shop's search box."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.joins import repartition_by_keys
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.plans.search.keywords import extract_searches
from shoptrail.sinks.tables import replace_table_with_staging
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import new_scratch_path


def suggest_completions(
    actions: DataFrame, per_prefix: int = 5, min_users: int = 3
) -> DataFrame:
    """Return the top keywords for each prefix (``typed``), ranked by distinct user count.

    A keyword must have at least ``min_users`` distinct users, to avoid exposing private searches.
    """
    keyword_counts = (
        extract_searches(actions)
        .groupBy("keyword")
        .agg(F.count_distinct("user_id").alias("user_count"))
    )
    completions = (
        repartition_by_keys(
            keyword_counts.filter(F.col("user_count") >= min_users), "keyword"
        )
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.length("keyword"))))
        .select(F.left("keyword", "length").alias("typed"), "keyword", "user_count")
    )
    ranked = top_n_per_group(
        completions, ["typed"], [F.desc("user_count"), "keyword"], per_prefix
    )
    return ranked.select("typed", "rank", "keyword", "user_count")


def search_suggestions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    per_prefix: int = 5,
    min_users: int = 3,
) -> DataFrame:
    """Overwrite the autocomplete table with the most popular completions for each search prefix."""
    suggestions = suggest_completions(
        read_actions(spark, data_dir), per_prefix, min_users
    )
    return replace_table_with_staging(
        suggestions, output or new_scratch_path(spark, "search_suggestions")
    )
