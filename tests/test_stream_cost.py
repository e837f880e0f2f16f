"""Tests that the rows a micro-batch scans do not grow with the stored history. All records are synthetic."""

import pytest

from shoptrail.sinks import store as store_module
from shoptrail.sinks.store import AppendTable
from shoptrail.sources.schemas import ACTIONS, AD_LOG, BLACKLIST
from shoptrail.streaming.blacklists import ad_blacklist_enforced
from shoptrail.streaming.bursts import stream_click_bursts
from shoptrail.streaming.clean_rankings import stream_clean_top_ads
from shoptrail.streaming.dwell import stream_page_dwell
from shoptrail.streaming.expiring_bans import stream_expiring_bans
from shoptrail.streaming.job import Schedule
from shoptrail.streaming.screening import approx_fraud_screen
from shoptrail.streaming.unpaid import stream_unpaid_orders
from tests.shop import make_action, append_table_file, click

HISTORY_SIZE = 20_000
ROWS_PER_PAGE = 100


def format_timestamp(seconds: int) -> str:
    return (
        f"2024-03-01 {seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"
    )


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    """Write one day of history, then a small same-day batch with late rows, a 1970 timestamp and a new user to ban."""
    source_dir = tmp_path_factory.mktemp("history")
    now = format_timestamp(HISTORY_SIZE)
    order, payment = (
        {f"{kind}_category_ids": "1", f"{kind}_product_ids": "7"}
        for kind in ("order", "pay")
    )
    append_table_file(source_dir, BLACKLIST, [])
    append_table_file(
        source_dir,
        AD_LOG,
        [click(format_timestamp(user), str(user)) for user in range(HISTORY_SIZE)],
    )
    append_table_file(
        source_dir,
        ACTIONS,
        [
            make_action(str(user), format_timestamp(user), user_id=user, **order)
            for user in range(HISTORY_SIZE)
        ],
    )
    new_events = [
        (HISTORY_SIZE - 1, now),
        (500, format_timestamp(510)),
        (7, "1970-01-20 10:00:00"),
        *[(9_000, now)] * 10,
    ]
    append_table_file(
        source_dir,
        AD_LOG,
        [click(event_time, str(user), arrival=now) for user, event_time in new_events],
    )
    return append_table_file(
        source_dir,
        ACTIONS,
        [
            make_action(str(user), event_time, user_id=user, **payment)
            for user, event_time in new_events
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        ad_blacklist_enforced,
        approx_fraud_screen,
        stream_clean_top_ads,
        stream_click_bursts,
        stream_expiring_bans,
        stream_page_dwell,
        stream_unpaid_orders,
    ],
)
def test_small_batch_scans_few_pages_of_large_history(spark, source, monkeypatch, job):
    monkeypatch.setattr(store_module, "ROWS_PER_PAGE", ROWS_PER_PAGE)
    scanned_row_counts = []
    original_load = AppendTable._load

    def load_with_metrics(table, *args):
        df = original_load(table, *args)
        if table.store.open_version == 1 and df.inputFiles():
            df.collect()
            scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
            scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return df

    monkeypatch.setattr(AppendTable, "_load", load_with_metrics)
    job(spark, source, schedule=Schedule(batch_limit=1))
    assert 0 < sum(scanned_row_counts) < 12 * ROWS_PER_PAGE < HISTORY_SIZE / 10
