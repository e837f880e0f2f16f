"""Tests for the error bounds of approximate aggregations and the guarantees of sampling jobs."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest

from shoptrail.plans.ads.audience import approx_ad_overlap, estimate_overlaps
from shoptrail.plans.categories.visitors import approx_rolling_visitors
from shoptrail.plans.fraud.rules import COUNTER_KEYS, daily_user_counts
from shoptrail.plans.pages.dwell import approx_dwell_quantiles
from shoptrail.plans.search.keywords import (
    approx_frequent_keywords,
    sketch_frequent_keywords,
)
from shoptrail.plans.sessions.summary import sample_sessions, session_sample
from shoptrail.sources.ad_log import read_clicks
from shoptrail.sources.schemas import ACTIONS, AD_LOG
from shoptrail.sources.tables import read_actions
from shoptrail.streaming.counts import approx_ad_reach
from shoptrail.streaming.job import Schedule
from shoptrail.streaming.screening import FraudScreen, approx_fraud_screen
from tests.comparing import assert_rows_equal, query, collect_sorted_rows
from tests.replay import run_in_pieces
from tests.shop import make_action, append_table_file, click, create_table_df


def is_within_tolerance(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_ad_reach_across_micro_batches_and_restarts(spark, odd_shop, tmp_path):
    result = collect_sorted_rows(
        run_in_pieces(lambda *args: approx_ad_reach(spark, *args), odd_shop, tmp_path)
    )
    expected = query(
        odd_shop,
        "SELECT date, area, ad_id, count(*), count(DISTINCT user_id) FROM ad_clicks GROUP BY ALL",
    )
    for (*key, estimate), (*expected_key, user_count) in zip(
        result, sorted(expected), strict=True
    ):
        assert (
            key == expected_key
            and estimate >= 1
            and is_within_tolerance(estimate, user_count)
        )


def test_ad_reach_merges_audiences_exceeding_sketch_capacity(spark, tmp_path):
    for users in (range(40_000), range(20_000, 60_000)):
        source = append_table_file(
            tmp_path, AD_LOG, [click("2024-03-11 10:00", str(user)) for user in users]
        )
    [row] = approx_ad_reach(spark, source, schedule=Schedule(batch_limit=1)).collect()
    assert row.click_count == 80_000 and is_within_tolerance(row.user_estimate, 60_000)


def test_rolling_visitors(spark, odd_shop):
    visitors = defaultdict(set)
    clicks_sql = "SELECT click_category_id, ts::DATE, user_id FROM typed_actions WHERE kind = 'click' AND ts IS NOT NULL"
    for category, day, user in query(odd_shop, clicks_sql):
        visitors[category, day].add(user)
    result = collect_sorted_rows(approx_rolling_visitors(spark, odd_shop))
    assert [row[:2] for row in result] == sorted(visitors)
    for category, day, *estimates in result:
        for window_days, estimate in zip((1, 7, 28), estimates, strict=True):
            window_keys = [
                key
                for key in visitors
                if key[0] == category and 0 <= (day - key[1]).days < window_days
            ]
            assert is_within_tolerance(
                estimate, len(set().union(*(visitors[key] for key in window_keys)))
            )


def test_rolling_visitors_update_incrementally(spark, tmp_path):
    for run_name, visits in (
        ("first", [(1, 7)]),
        ("second", [(1, 7), (1, 8), (2, 8), (8, 9)]),
    ):
        rows = [
            make_action(
                "s", f"2024-03-0{day} 10:00:00", user_id=user, click_category_id=5
            )
            for day, user in visits
        ]
        result_df = approx_rolling_visitors(
            spark,
            append_table_file(tmp_path / run_name, ACTIONS, rows),
            str(tmp_path / "sketches"),
        )
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (2, 2, 2),
        (1, 2, 2),
        (1, 2, 3),
    ]
    assert spark.read.parquet(str(tmp_path / "sketches")).count() == 3


def test_dwell_quantiles_are_exact(spark, odd_shop):
    dwell_times_sql = "SELECT page_id, list(dwell_ms ORDER BY dwell_ms) FROM page_views WHERE dwell_ms IS NOT NULL GROUP BY 1"
    expected = [
        (
            page,
            len(dwell_times),
            *(
                dwell_times[math.ceil(len(dwell_times) * percentile / 100) - 1]
                for percentile in (50, 90, 99)
            ),
        )
        for page, dwell_times in query(odd_shop, dwell_times_sql)
    ]
    assert_rows_equal(
        collect_sorted_rows(approx_dwell_quantiles(spark, odd_shop)), expected
    )


def assert_suspect_estimates_valid(suspects: dict[str, int], data_dir: str) -> None:
    max_click_counts = dict(
        query(
            data_dir,
            "SELECT user_id, max(click_count) FROM daily_user_counts GROUP BY user_id",
        )
    )
    offenders = {user for user, count in max_click_counts.items() if count >= 10}
    assert offenders and offenders <= set(suspects)
    assert len(suspects) - len(offenders) <= math.ceil(
        (len(max_click_counts) - len(offenders)) / 100
    )
    assert all(
        estimate >= max(10, max_click_counts[user])
        for user, estimate in suspects.items()
    )


def test_fraud_screen_across_micro_batches_and_restarts(spark, odd_shop, tmp_path):
    def run(source, store, schedule):
        return approx_fraud_screen(spark, source, store, schedule=schedule)

    assert_suspect_estimates_valid(
        dict(collect_sorted_rows(run_in_pieces(run, odd_shop, tmp_path))), odd_shop
    )


def test_fraud_screen_uses_less_storage_than_exact_counters(
    spark, sample_shop, tmp_path
):
    data_dir = str(Path(sample_shop).with_name("sf0.1"))
    assert_suspect_estimates_valid(
        dict(
            collect_sorted_rows(
                FraudScreen(spark, str(tmp_path / "store"), 10).run(data_dir)
            )
        ),
        data_dir,
    )
    exact_counts_df = (
        daily_user_counts(read_clicks(spark, data_dir))
        .coalesce(1)
        .sortWithinPartitions(*COUNTER_KEYS)
    )
    exact_counts_df.write.parquet(str(tmp_path / "exact"))

    def get_size_bytes(pattern: str) -> int:
        return sum(
            path.stat().st_size for path in tmp_path.glob(f"{pattern}/**/*.parquet")
        )

    assert (
        0
        < get_size_bytes("store/sketches") + get_size_bytes("store/loads")
        < get_size_bytes("exact")
    )


def test_fraud_screen_limits_false_positives_when_users_click_many_ads(spark, tmp_path):
    click_patterns = [(20, 5)] * 100 + [(200, 1)] * 20 + [(1, 9)] * 880 + [(1, 10)]
    clicks = [
        click("2024-03-11 10:00", str(user), str(ad))
        for click_index in range(10)
        for user, (num_ads, clicks_per_ad) in enumerate(click_patterns)
        for ad in range(num_ads * (click_index < clicks_per_ad))
    ]
    for batch in (clicks[:3_000], clicks[3_000:]):
        source = append_table_file(tmp_path, AD_LOG, batch)
    assert_suspect_estimates_valid(
        dict(
            collect_sorted_rows(
                approx_fraud_screen(spark, source, schedule=Schedule(batch_limit=1))
            )
        ),
        source,
    )


def assert_keyword_estimates_valid(result: list[tuple], exact_counts: Counter) -> None:
    total_searches = exact_counts.total()
    assert {
        keyword
        for keyword, count in exact_counts.items()
        if count * 1000 >= total_searches
    } <= {row[0] for row in result}
    for keyword, estimate, total in result:
        assert total == total_searches
        assert (
            exact_counts[keyword] * 2000
            >= total_searches
            >= abs(estimate - exact_counts[keyword]) * 2000
        )


def test_frequent_keywords_on_edge_cases(spark, odd_shop):
    exact_counts = Counter(
        keyword for (keyword,) in query(odd_shop, "SELECT keyword FROM searches")
    )
    assert_keyword_estimates_valid(
        collect_sorted_rows(approx_frequent_keywords(spark, odd_shop)), exact_counts
    )


def test_frequent_keywords_with_long_tail_exceeding_sketch_capacity(spark):
    exact_counts = Counter(
        {"just enough": 100, "too few": 49, "popular": 9851}
        | {f"rare {n}": 1 for n in range(90_000)}
    )
    actions_df = create_table_df(
        spark,
        ACTIONS,
        [
            make_action("s", None, search_keyword=keyword)
            for keyword in exact_counts.elements()
        ],
    )
    assert_keyword_estimates_valid(
        collect_sorted_rows(sketch_frequent_keywords(actions_df.repartition(2))),
        exact_counts,
    )


def assert_overlap_estimates_valid(
    result: list[tuple], audiences: dict[str, set]
) -> None:
    total_users = len(set().union(*audiences.values()))
    eligible_ads = sorted(
        ad for ad, users in audiences.items() if len(users) * 100 >= total_users
    )
    assert [row[:2] for row in result] == list(combinations(eligible_ads, 2))
    for ad, other_ad, intersection_estimate, union_estimate in result:
        union_size = len(audiences[ad] | audiences[other_ad])
        assert 0 <= intersection_estimate <= union_estimate
        assert is_within_tolerance(union_estimate, union_size) and is_within_tolerance(
            intersection_estimate, len(audiences[ad] & audiences[other_ad]), union_size
        )


def test_ad_overlap_on_edge_cases(spark, odd_shop):
    audiences = query(
        odd_shop, "SELECT ad_id, list(user_id) FROM ad_clicks GROUP BY ad_id"
    )
    assert_overlap_estimates_valid(
        collect_sorted_rows(approx_ad_overlap(spark, odd_shop)),
        {ad: set(users) for ad, users in audiences},
    )


def test_ad_overlap_with_audiences_exceeding_sketch_capacity(spark):
    user_ranges = {
        "a": (0, 60_000),
        "b": (30_000, 100_000),
        "just wide": (0, 1000),
        "narrow": (0, 999),
    }
    clicks_df = spark.createDataFrame(
        [(ad, *bounds) for ad, bounds in user_ranges.items()],
        "ad_id string, low int, high int",
    )
    clicks_df = clicks_df.selectExpr(
        "ad_id", "explode(sequence(low, high - 1)) AS user_id"
    )
    assert_overlap_estimates_valid(
        collect_sorted_rows(estimate_overlaps(clicks_df)),
        {ad: set(range(*bounds)) for ad, bounds in user_ranges.items()},
    )


def test_session_sample_selects_ten_percent_per_hour(spark, odd_shop, tmp_path):
    sessions = query(
        odd_shop,
        "SELECT session_id, date_trunc('hour', start_time), action_count FROM session_summary",
    )
    sampled_rows = collect_sorted_rows(
        session_sample(spark, odd_shop, str(tmp_path / "sample"))
    )
    assert len(set(sampled_rows)) == len(sampled_rows) and set(sampled_rows) <= set(
        sessions
    )
    expected_counts = {
        hour: math.ceil(count / 10)
        for hour, count in Counter(row[1] for row in sessions).items()
    }
    assert Counter(row[1] for row in sampled_rows) == expected_counts
    written_counts_df = (
        spark.read.parquet(str(tmp_path / "sample")).groupBy("session_id").count()
    )
    assert collect_sorted_rows(written_counts_df) == [
        (session, count) for session, _, count in sampled_rows
    ]


def test_session_sample_is_deterministic_per_seed_and_unbiased_by_session_length(
    spark, sample_shop
):
    actions_df = read_actions(spark, sample_shop)
    sampled_rows = collect_sorted_rows(sample_sessions(actions_df, one_in=2))
    assert sampled_rows == collect_sorted_rows(
        sample_sessions(actions_df.repartition(5), one_in=2)
    )
    assert sampled_rows != collect_sorted_rows(
        sample_sessions(actions_df, one_in=2, seed=1)
    )
    [(long_session_fraction,)] = query(
        sample_shop, "SELECT avg((action_count > 5)::INTEGER) FROM session_summary"
    )
    assert sum(count > 5 for *_, count in sampled_rows) / len(
        sampled_rows
    ) == pytest.approx(long_session_fraction, abs=0.05)
