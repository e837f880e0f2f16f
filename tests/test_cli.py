"""Tests for the command-line interface."""

import pytest

from shoptrail import cli, sql
from shoptrail.jobs import JOBS
from tests.comparing import assert_matches_sql, query, collect_sorted_rows


def run(spark, *args: object) -> None:
    cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_load_then_report(spark, odd_shop):
    run(
        spark,
        "warehouse_load",
        "--data-dir",
        odd_shop,
        "--database",
        "from_cli",
        "--show",
        0,
    )
    date_range_args = ["--start-date", "2024-02-06", "--end-date", "2024-03-16"]
    run(spark, "report_top_categories", "--database", "from_cli", *date_range_args)
    assert_matches_sql(
        spark.table("from_cli.category_top10"),
        odd_shop,
        sql.load_statement("top_categories"),
    )


def test_streaming_job_accepts_source_store_and_threshold_options(
    spark, odd_shop, tmp_path
):
    options = ["--source", odd_shop, "--store", tmp_path / "store", "--threshold", 4]
    run(spark, "ad_blacklist_detect", *options, "--save-result", tmp_path / "result")
    expected = query(
        odd_shop,
        "SELECT DISTINCT user_id FROM daily_user_counts WHERE click_count >= 4",
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == sorted(
        expected
    )
