"""Tests that jobs sorting or grouping full action rows use more tasks for more rows, with limits lowered to force it."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail import settings
from shoptrail.plans.warehouse.cleaning import actions_deduplicate, actions_normalize
from shoptrail.plans.warehouse.quality import action_quality_report
from shoptrail.sources.schemas import ACTIONS
from tests.comparing import collect_sorted_rows
from tests.shop import make_action, to_arrow_table, write_edge_case_dataset


@pytest.fixture
def shop(tmp_path, monkeypatch) -> str:
    """Write 4,000 same-day actions with a null city ID, each duplicated in a different row group."""
    monkeypatch.setattr(settings, "SPLIT_BYTES", 4_000)
    monkeypatch.setattr(settings, "ROWS_PER_PARTITION", 400)
    source_dir = write_edge_case_dataset(tmp_path)
    rows = [
        make_action(f"session-{index}", "2024-03-01 10:00:00", city_id=None)
        for index in range(4_000)
    ] * 2
    pq.write_table(
        to_arrow_table(ACTIONS, rows),
        tmp_path / f"{ACTIONS}.parquet",
        row_group_size=200,
    )
    return source_dir


def get_max_rows_per_task(output_dir: Path) -> int:
    return max(
        pq.read_metadata(path).num_rows for path in output_dir.rglob("*.parquet")
    )


def test_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), settings.bounded_tasks(
        spark.range(10 * settings.ROWS_PER_PARTITION)
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "10"
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_quality_report_limits_rows_per_task(spark, shop, tmp_path):
    report_df = action_quality_report(spark, shop, str(tmp_path / "failures"))
    assert {("repeated_row", 4_000, 8_000), ("unknown_city", 8_000, 8_000)} <= set(
        collect_sorted_rows(report_df)
    )
    assert get_max_rows_per_task(tmp_path / "failures") <= 600


def test_deduplication_limits_rows_per_task(spark, shop, tmp_path):
    deduplicated_df = actions_deduplicate(spark, shop, str(tmp_path / "cleaned"))
    assert collect_sorted_rows(deduplicated_df.groupBy("copies").count()) == [
        (2, 4_000)
    ]
    assert get_max_rows_per_task(tmp_path / "cleaned") <= 600


def test_normalization_limits_rows_per_task(spark, shop, tmp_path):
    assert actions_normalize(spark, shop, str(tmp_path / "typed")).count() == 8_000
    assert get_max_rows_per_task(tmp_path / "typed") <= 600
