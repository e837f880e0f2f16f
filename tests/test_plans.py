"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame

from shoptrail.plans.categories.conditions import (
    parse_conditions,
    rank_categories_per_range,
)
from shoptrail.plans.categories.ranking import rank_categories, rank_category_sessions
from shoptrail.plans.pages.dwell import mean_dwell
from shoptrail.sources.actions import filter_date_range
from shoptrail.sources.schemas import CONDITIONS
from shoptrail.sources.tables import read_actions, read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_category_ranking_prunes_scan_and_avoids_global_sort(spark, odd_shop, plan_of):
    plan = plan_of(
        rank_categories(
            filter_date_range(read_actions(spark, odd_shop), "2024-02-06", "2024-03-16")
        )
    )
    assert (
        "GreaterThanOrEqual(date,2024-02-06), LessThanOrEqual(date,2024-03-16)" in plan
    )
    assert (
        "struct<date:string,click_category_id:bigint,order_category_ids:string,pay_category_ids:string>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan and "Python" not in plan


def test_top_sessions_apply_window_group_limit_before_shuffle(spark, odd_shop, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        rank_category_sessions(read_actions(spark, odd_shop))
    )


def test_dwell_scans_once_and_partitions_by_session_and_time_bucket(
    spark, odd_shop, plan_of
):
    plan = plan_of(mean_dwell(read_actions(spark, odd_shop)))
    final_plan = plan.split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1 and "ReusedExchange" in final_plan
    assert re.search(r"hashpartitioning\(session_id#\d+, _slice#", plan)
    assert "struct<session_id:string,page_id:bigint,action_time:string>" in plan


def test_date_range_ranking_avoids_nested_loop_and_cartesian_joins(
    spark, odd_shop, plan_of
):
    ranges_df = parse_conditions(read_table(spark, odd_shop, CONDITIONS))
    plan = plan_of(rank_categories_per_range(read_actions(spark, odd_shop), ranges_df))
    assert "NestedLoop" not in plan and "Cartesian" not in plan
