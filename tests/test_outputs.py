"""Tests for the outputs that batch jobs write and how reruns affect them."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoptrail.plans.ads.export import click_log_export
from shoptrail.plans.ads.repair import repair_click_totals
from shoptrail.plans.categories.conditions import (
    parse_conditions,
    top_categories_by_condition,
)
from shoptrail.plans.categories.daily import merge_category_delivery
from shoptrail.plans.categories.ranking import (
    report_top_categories,
    report_top_category_sessions,
    top_categories,
)
from shoptrail.plans.fraud.billing import ad_billable_clicks
from shoptrail.plans.fraud.rules import blacklist_merge
from shoptrail.plans.pages.dwell import report_page_dwell
from shoptrail.plans.users.profiles import UserProfiles
from shoptrail.plans.warehouse.cleaning import actions_normalize
from shoptrail.plans.warehouse.load import SHOP_TABLES, warehouse_load
from shoptrail.plans.warehouse.quality import find_failing_rows
from shoptrail.sinks.reports import CatalogReports, JdbcReportSink
from shoptrail.sinks.tables import replace_table_with_staging
from shoptrail.sources.schemas import (
    ACTIONS,
    AD_LOG,
    BLACKLIST,
    CITIES,
    PRODUCTS,
    USERS,
    SchemaMismatchError,
    enforce_schema,
)
from shoptrail.sources.tables import register_actions_table, read_actions, read_table
from shoptrail.streaming.archive import ad_log_archive
from shoptrail.streaming.counts import ad_click_counts
from tests.comparing import collect_sorted_rows
from tests.shop import make_action, append_table_file, click, create_table_df


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_reports_match_hand_computed_values(spark, tmp_path, capsys):
    rows = [
        make_action("a", "2019-03-01 10:00:00", click_category_id=1),
        make_action("a", "2019-03-01 10:00:01", click_category_id=1),
        make_action(
            "a",
            "2019-03-01 10:00:02",
            page_id=2,
            click_category_id=2,
            order_category_ids="9",
        ),
        make_action(
            "a",
            "2019-03-01 10:00:12",
            page_id=3,
            order_category_ids="1,2,2",
            pay_category_ids="9",
        ),
        make_action("b", "2019-03-02 23:59:50", click_category_id=2),
        make_action(
            "b",
            "2019-03-02 23:59:53",
            page_id=2,
            order_category_ids=" ",
            pay_category_ids="1,3,",
        ),
        make_action("b", "2019-03-03 00:00:13", page_id=4, click_category_id=3),
        make_action("c", "2019-03-02 08:00:00", page_id=5),
    ]
    database = register_actions_table(spark, append_table_file(tmp_path, ACTIONS, rows))
    date_range = ("2019-03-01", "2019-03-02")
    categories_df = report_top_categories(spark, database, *date_range).drop("task_id")
    assert collect_sorted_rows(categories_df) == [
        (1, "2", 2, 2, 0),
        (2, "1", 2, 1, 1),
        (3, "3", 0, 0, 1),
    ]
    sessions_df = report_top_category_sessions(spark, database, *date_range).drop(
        "task_id"
    )
    assert collect_sorted_rows(sessions_df) == [
        ("1", "a", 1, 2),
        ("2", "a", 1, 1),
        ("2", "b", 2, 1),
    ]
    assert collect_sorted_rows(report_page_dwell(spark, database, *date_range)) == [
        (1, 1666),
        (2, 10000),
    ]
    assert "1666" in capsys.readouterr().out

    unbounded_df = report_top_categories(spark, database, None, " \t").drop("task_id")
    assert collect_sorted_rows(unbounded_df)[-1] == (3, "3", 1, 0, 1)
    runs_df = spark.table(f"{database}.category_top10").groupBy("task_id").count()
    assert [count for _, count in collect_sorted_rows(runs_df)] == [3, 3]


def test_dwell_report_prints_every_page(spark, tmp_path, capsys):
    rows = [
        make_action(str(page), f"2019-03-01 10:00:0{second}", page_id=page)
        for page in range(1_200)
        for second in (0, 7)
    ]
    report_page_dwell(
        spark, register_actions_table(spark, append_table_file(tmp_path, ACTIONS, rows))
    )
    assert capsys.readouterr().out.count(" 7000\n") == 1_200


def test_report_history_is_preserved_when_catalog_table_is_dropped(spark, odd_shop):
    for _ in range(2):
        spark.sql("DROP TABLE IF EXISTS new_reports.category_top10")
        top_categories(spark, odd_shop, reports=CatalogReports("new_reports"))
    assert (
        spark.table("new_reports.category_top10").select("task_id").distinct().count()
        == 2
    )


def test_condition_must_be_single_valid_json_object(spark):
    expected_reasons = {
        '{"startDate":"2024-03-01"}]': "not_json",
        "{}] junk": "not_json",
        "{},{}": "not_json",
        "{'startDate':'2024'}": "not_json",
        '"{}"': "not_an_object",
        '{"endDate":{"a":1,"a":2}}': "bound_not_text",
        ' {"note":1,"note":2,"startDate":"2024"} ': None,
    }
    conditions_df = spark.range(1).select(
        F.explode(F.lit(list(expected_reasons))).alias("params_json")
    )
    assert (
        dict(
            collect_sorted_rows(
                parse_conditions(conditions_df).select("params_json", "reason")
            )
        )
        == expected_reasons
    )


def test_reports_append_over_jdbc(spark, odd_shop):
    # Derby runs embedded in the test JVM, so no server or port is needed.
    url = "jdbc:derby:memory:reports;create=true"
    sink = JdbcReportSink(url, mysql_layout=True)
    runs = [
        collect_sorted_rows(top_categories(spark, odd_shop, reports=sink).drop("rank"))
        for _ in range(2)
    ]
    stored_df = spark.read.jdbc(url, "category_top10")
    assert stored_df.columns == [
        "taskId",
        "category_id",
        "click_count",
        "order_count",
        "pay_count",
    ]
    assert (
        collect_sorted_rows(stored_df) == sorted(runs[0] + runs[1])
        and runs[0][0][0] != runs[1][0][0]
    )


def test_warehouse_load_is_idempotent(spark, odd_shop):
    for _ in range(2):
        warehouse_load(spark, odd_shop, "loaded_twice")
    for table in SHOP_TABLES:
        assert collect_sorted_rows(
            spark.table(f"loaded_twice.{table}")
        ) == collect_sorted_rows(read_table(spark, odd_shop, table))


def test_schema_validation_reports_all_mismatches(spark, odd_shop):
    invalid_df = (
        read_actions(spark, odd_shop)
        .drop("city_id")
        .withColumn("page_id", F.lit("home"))
    )
    with pytest.raises(
        SchemaMismatchError,
        match="page_id should be bigint but is string; city_id .* missing",
    ):
        enforce_schema(invalid_df, ACTIONS)


def test_normalized_and_quarantined_counts_reconcile_after_rerun(
    spark, odd_shop, tmp_path
):
    valid_df = [actions_normalize(spark, odd_shop, str(tmp_path)) for _ in range(2)][-1]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    actions_df = read_actions(spark, odd_shop)
    assert valid_df.count() + quarantine_df.count() == actions_df.count()
    assert quarantine_df.drop("reason").exceptAll(actions_df).isEmpty()
    assert collect_sorted_rows(quarantine_df.select("reason").distinct()) == [
        ("bad_date",),
        ("bad_time",),
        ("no_session",),
    ]
    assert (tmp_path / "actions" / "date=2024-03-11").is_dir()


def test_failing_rows_list_violated_rules(spark, odd_shop):
    valid_row = make_action("s", "2024-03-01 10:00:00")
    invalid_row = make_action(
        " ", "2024-03-01 10:00:00", city_id=None, pay_product_ids="1,"
    )
    dimension_dfs = [
        read_table(spark, odd_shop, table) for table in (USERS, PRODUCTS, CITIES)
    ]
    failures_df = find_failing_rows(
        create_table_df(spark, ACTIONS, [valid_row, invalid_row, invalid_row]),
        *dimension_dfs,
    )
    violated_rules = ["no_session", "bad_list", "unknown_city", "repeated_row"]
    assert collect_sorted_rows(failures_df.select("copies", "rules")) == [
        (2, violated_rules)
    ]


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table_with_staging(spark.range(3), path)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_table_with_staging(
            spark.range(10).selectExpr("10 div (id - 9) AS id"), path
        )
    assert spark.read.parquet(path).count() == 3
    assert replace_table_with_staging(spark.range(2), path).count() == 2
    assert replace_table_with_staging(spark.range(0), path).count() == 0


def test_invalid_conditions_are_quarantined(spark, odd_shop, tmp_path):
    top_categories_by_condition(spark, odd_shop, rejects=str(tmp_path / "rejects"))
    reasons = [
        reason
        for *_, reason in collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "rejects"))
        )
    ]
    assert reasons == [
        "bound_not_text",
        "not_json",
        "not_json",
        "not_an_object",
        "not_json",
        "missing",
    ]


def test_category_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def merge_batch(batch_name: str, *days: int):
        rows = [
            make_action("s", f"2024-03-0{day} 10:00:00", click_category_id=7)
            for day in days
        ]
        return merge_category_delivery(
            create_table_df(spark, ACTIONS, rows), batch_name, str(tmp_path)
        )

    merge_batch("first", 1, 2)
    files_before = list_parquet_files(tmp_path / "daily" / "day=2024-03-01")
    merge_batch("late/rows", 2, 3)
    assert [
        (day.day, clicks)
        for day, _, clicks, *_ in collect_sorted_rows(merge_batch("late/rows", 2, 3))
    ] == [(1, 1), (2, 2), (3, 1)]
    assert (
        list_parquet_files(tmp_path / "daily" / "day=2024-03-01")
        == files_before
        != set()
    )


def test_late_batch_is_applied_once_and_preserves_newer_profile_values(spark, tmp_path):
    newer_rows = [
        make_action("a", "2024-03-02 10:00:00", city_id=5),
        make_action("a", "2024-03-03 10:00:00", city_id=None),
    ]
    late_rows = [
        make_action("a", "2024-03-01 10:00:00", city_id=9, order_category_ids="1")
    ]
    for batch_name, rows in (
        ("newer", newer_rows),
        ("late", late_rows),
        ("late", late_rows),
        ("newer", newer_rows),
    ):
        UserProfiles(spark, str(tmp_path)).apply(
            create_table_df(spark, ACTIONS, rows), batch_name
        )
    expected_profile = (
        1,
        dt.datetime(2024, 3, 1, 10),
        dt.datetime(2024, 3, 3, 10),
        3,
        1,
        1,
        5,
    )
    assert collect_sorted_rows(UserProfiles(spark, str(tmp_path)).read()) == [
        expected_profile
    ]


def test_blacklist_merge_is_idempotent(spark, odd_shop, tmp_path):
    merged_df = blacklist_merge(spark, odd_shop, str(tmp_path / "set"))
    files_before = list_parquet_files(tmp_path)
    blacklist_merge(spark, odd_shop, str(tmp_path / "set"))
    assert list_parquet_files(tmp_path) == files_before
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "set")).select("user_id")
    ) == collect_sorted_rows(merged_df.select("user_id"))


def test_billing_overwrites_only_affected_date_partitions(spark, tmp_path):
    def run_billing(batch_name: str, *timestamps: str):
        append_table_file(tmp_path / batch_name, BLACKLIST, [])
        source = append_table_file(
            tmp_path / batch_name,
            AD_LOG,
            [click(timestamp, "u") for timestamp in timestamps],
        )
        return ad_billable_clicks(spark, source, str(tmp_path / "billing"))

    run_billing("first", "2024-03-01 10:00", "2024-03-02 10:00")
    result = run_billing(
        "second", "2024-03-02 10:00", "2024-03-02 10:00", "2024-03-02 11:00"
    )
    assert collect_sorted_rows(result) == [
        (dt.date(2024, 3, 1), "1", 1, 0, 0, 1),
        (dt.date(2024, 3, 2), "1", 3, 1, 0, 2),
    ]


def test_repair_corrects_streaming_totals_and_persists_after_next_batch(
    spark, tmp_path
):
    redelivered = click("2024-03-02 10:00", "u") | {"log_offset": 500}
    records = [click("2024-03-01 10:00", "u"), redelivered, redelivered]
    store_dir = tmp_path / "store"
    ad_click_counts(
        spark, append_table_file(tmp_path / "feed", AD_LOG, records), str(store_dir)
    )
    log_dir = append_table_file(
        tmp_path / "log",
        AD_LOG,
        [*records, click("2024-03-02 10:00", "u", ad="missed")],
    )
    files_before = list_parquet_files(store_dir / "totals")

    corrections = collect_sorted_rows(
        repair_click_totals(spark, log_dir, str(store_dir))
    )
    assert [row[3:] for row in corrections] == [("1", 2, 1), ("missed", 0, 1)]
    assert (
        repair_click_totals(spark, log_dir, str(store_dir)).isEmpty()
        and list_parquet_files(store_dir / "totals") == files_before
    )
    totals_df = ad_click_counts(
        spark,
        append_table_file(tmp_path / "feed", AD_LOG, [click("2024-03-02 11:00", "u")]),
        str(store_dir),
    )
    assert [(row[0].day, row[3], row[5]) for row in collect_sorted_rows(totals_df)] == [
        (1, "1", 1),
        (2, "1", 2),
        (2, "missed", 1),
    ]


def test_click_export_is_idempotent_and_round_trips_through_stream(
    spark, odd_shop, tmp_path
):
    for _ in range(2):
        exported_df = click_log_export(
            spark, odd_shop, str(tmp_path / "lines"), str(tmp_path / "rejects")
        )
    written_df = exported_df.filter("status = 'written'")
    replayed_df = ad_log_archive(spark, f"text:{tmp_path / 'lines'}")
    lines_df = replayed_df.selectExpr(
        "concat_ws(' ', unix_millis(event_time), area, city, user_id, ad_id)"
    )
    assert (
        collect_sorted_rows(lines_df)
        == collect_sorted_rows(written_df.select("value"))
        != []
    )
    assert (
        written_df.count() + spark.read.parquet(str(tmp_path / "rejects")).count()
        == exported_df.count()
    )
