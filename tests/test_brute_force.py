"""Tests that compare jobs that are hard to express in SQL against Python reference implementations."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from shoptrail.plans.ads.attribution import ad_removal_effects
from shoptrail.plans.pages.value import page_order_probability
from shoptrail.plans.products.browsing import product_importance
from shoptrail.streaming.expiring_bans import stream_expiring_bans
from tests.comparing import assert_rows_equal, query, collect_sorted_rows
from tests.replay import run_in_pieces

WON, LOST, START = object(), object(), object()


def compute_conversion_probabilities(paths: list[list], blocked: object = None) -> dict:
    transition_counts = Counter(
        transition for path in paths for transition in pairwise(path)
    )
    outgoing_counts = Counter(state for path in paths for state in path[:-1])
    probabilities = {}
    for _ in range(30):
        prev_probabilities = probabilities | {WON: 1, blocked: 0}
        probabilities = defaultdict(float)
        for (source, target), count in transition_counts.items():
            probabilities[source] += (
                count / outgoing_counts[source] * prev_probabilities.get(target, 0)
            )
    return probabilities


def test_product_importance(spark, odd_shop):
    transitions = query(
        odd_shop, "SELECT product_id, next_product_id FROM product_steps"
    )
    edges = [
        (source, target)
        for source, target in transitions
        if target not in (None, source)
    ]
    out_degrees = Counter(source for source, _ in edges)
    products = {source for source, _ in transitions}
    scores = dict.fromkeys(products, 1 / len(products))
    for _ in range(20):
        dangling_mass = sum(
            score for product, score in scores.items() if not out_degrees[product]
        )
        prev_scores, scores = scores, dict.fromkeys(
            products, (0.15 + 0.85 * dangling_mass) / len(products)
        )
        for source, target in edges:
            scores[target] += 0.85 * prev_scores[source] / out_degrees[source]
    assert_rows_equal(
        collect_sorted_rows(product_importance(spark, odd_shop)), list(scores.items())
    )


def test_page_order_probability(spark, odd_shop):
    paths = []
    rows = query(odd_shop, "SELECT session_id, ts, page_id, kind FROM session_actions")
    for _, group in groupby(sorted(rows), key=lambda row: row[0]):
        session_rows = list(group)
        first_order_ts = min(
            (ts for _, ts, _, action_type in session_rows if action_type == "order"),
            default=None,
        )
        pages = [
            page
            for _, ts, page, _ in session_rows
            if first_order_ts is None or ts < first_order_ts
        ]
        paths.append([*pages, WON if first_order_ts else LOST])
    probabilities = compute_conversion_probabilities(paths)
    outgoing_counts = Counter(page for path in paths for page in path[:-1])
    expected = [
        (page, count, probabilities[page]) for page, count in outgoing_counts.items()
    ]
    assert_rows_equal(
        collect_sorted_rows(page_order_probability(spark, odd_shop)), expected
    )


def test_ad_removal_effects(spark, odd_shop):
    orders = query(
        odd_shop,
        "SELECT user_id::VARCHAR, ts FROM typed_actions WHERE kind = 'order' AND ts IS NOT NULL",
    )
    clicks = query(odd_shop, "SELECT user_id, event_time, ad_id FROM ad_clicks")
    journeys = []
    for user, group in groupby(sorted(clicks), key=lambda row: row[0]):
        touchpoints = [(ts, ad) for _, ts, ad in group]
        conversion_ts = min(
            (ts for buyer, ts in orders if buyer == user and ts >= touchpoints[0][0]),
            default=None,
        )
        ads = [
            ad for ts, ad in touchpoints if conversion_ts is None or ts <= conversion_ts
        ]
        journeys.append([START, *ads, WON if conversion_ts else LOST])
    baseline_probability = compute_conversion_probabilities(journeys)[START]
    all_ads = {ad for journey in journeys for ad in journey[1:-1]}
    expected = [
        (
            ad,
            baseline_probability,
            compute_conversion_probabilities(journeys, blocked=ad)[START],
        )
        for ad in all_ads
    ]
    assert baseline_probability > 0
    assert_rows_equal(
        collect_sorted_rows(ad_removal_effects(spark, odd_shop)), expected
    )


def compute_bans_sequentially(data_dir: str, threshold: int) -> list[tuple]:
    clicks = query(
        data_dir,
        "SELECT arrival_time, log_partition, log_offset, user_id, ad_id, date FROM ad_clicks",
    )
    bans = []
    latest_bans = {}
    click_counts = defaultdict(Counter)
    for arrival_time, _, _, user, ad, date in sorted(clicks):
        if user in latest_bans and arrival_time < latest_bans[user][1] + dt.timedelta(
            hours=24
        ):
            latest_bans[user][3] += 1
            continue
        click_counts[user][ad, date] += 1
        if click_counts[user][ad, date] == threshold:
            latest_bans[user] = [user, arrival_time, ad, 0]
            bans.append(latest_bans[user])
            click_counts[user].clear()
    return [tuple(ban) for ban in bans]


@pytest.mark.parametrize("threshold", [2, 10])
def test_expiring_bans_in_one_batch(spark, odd_shop, threshold):
    expected = compute_bans_sequentially(odd_shop, threshold)
    assert len(expected) > len({user for user, *_ in expected})
    assert_rows_equal(
        collect_sorted_rows(stream_expiring_bans(spark, odd_shop, threshold=threshold)),
        expected,
    )


def test_expiring_bans_across_micro_batches_and_restarts(spark, odd_shop, tmp_path):
    def run(source, store, schedule):
        return stream_expiring_bans(
            spark, source, store, threshold=4, schedule=schedule
        )

    assert_rows_equal(
        collect_sorted_rows(run_in_pieces(run, odd_shop, tmp_path)),
        compute_bans_sequentially(odd_shop, 4),
    )
