"""Tests that the models beat their baselines on held-out data and have no data leakage."""

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoptrail.models.churn import predict_churn, user_churn_risk
from shoptrail.models.forecast import ad_click_forecast, forecast_clicks
from shoptrail.models.fraud import (
    click_fraud_scores,
    build_user_click_features,
    predict_fraud_scores,
    score_new_clickers,
)
from shoptrail.models.propensity import predict_orders, session_order_propensity
from shoptrail.models.recommendations import (
    PRIOR_CLICKS,
    product_recommendations,
    recommend,
)
from shoptrail.models.similar_products import similar_products
from shoptrail.models.tastes import (
    estimate_new_ages,
    predict_ages,
    segment_users,
    user_age_estimates,
    user_segments,
)
from shoptrail.operators import joins
from shoptrail.plans.products.browsing import find_communities, product_communities
from shoptrail.sources.ad_log import decode_clicks, read_clicks
from shoptrail.sources.schemas import ACTIONS, AD_LOG, BLACKLIST, USERS
from shoptrail.sources.tables import read_actions, read_table
from tests.comparing import assert_rows_equal, query, collect_sorted_rows
from tests.shop import make_action, click, create_table_df

PRODUCT_CLICKS_SQL = "FROM typed_actions WHERE kind = 'click' AND click_product_id <> -1 AND ts IS NOT NULL"


def area_under_roc(labeled_scores: list[tuple[bool, float]]) -> float:
    positive = np.array([score for label, score in labeled_scores if label])[:, None]
    negative = np.array([score for label, score in labeled_scores if not label])
    return ((positive > negative) + (positive == negative) / 2).mean()


def assert_min_auc(spark, result: list[tuple], output_dir, min_auc: float) -> None:
    auc = area_under_roc([row[-2:] for row in result])
    assert auc >= min_auc and all(0 <= row[-1] <= 1 for row in result)
    assert spark.read.parquet(
        str(output_dir / "quality")
    ).first().area_under_roc == pytest.approx(auc, abs=0.005)


def test_order_propensity(spark, sample_shop, tmp_path):
    result = collect_sorted_rows(
        session_order_propensity(spark, sample_shop, str(tmp_path))
    )
    labels_sql = """
        SELECT session_id, coalesce(max(ts) FILTER (kind = 'order') >= min(ts) + INTERVAL 60 SECOND, false)
        FROM session_actions GROUP BY session_id HAVING min(ts) >= '2024-03-11'
    """
    assert_rows_equal([row[:2] for row in result], query(sample_shop, labels_sql))
    assert_min_auc(spark, result, tmp_path, 0.58)


def test_order_propensity_ignores_actions_after_prediction_time(
    spark, odd_shop, tmp_path
):
    actions_df = read_actions(spark, odd_shop)
    cutoff = "2024-03-14 00:01:00"
    full_scores = {
        row[0]: row[2]
        for row in collect_sorted_rows(
            predict_orders(actions_df, str(tmp_path / "whole"))
        )
    }
    truncated_df = actions_df.where(F.col("action_time") < cutoff)
    truncated_scores = {
        row[0]: row[2]
        for row in collect_sorted_rows(
            predict_orders(truncated_df, str(tmp_path / "early"))
        )
    }
    sessions_sql = "SELECT session_id FROM session_summary WHERE start_time BETWEEN '2024-03-11' AND '2024-03-14 00:00:00'"
    sessions = [session for (session,) in query(odd_shop, sessions_sql)]
    assert sessions and [
        truncated_scores[session] for session in sessions
    ] == pytest.approx([full_scores[s] for s in sessions])


def test_churn_risk(spark, sample_shop, tmp_path):
    result = collect_sorted_rows(user_churn_risk(spark, sample_shop, str(tmp_path)))
    labels_sql = """
        SELECT user_id, NOT bool_or(ts::DATE BETWEEN '2024-03-04' AND '2024-03-17')
        FROM typed_actions GROUP BY user_id HAVING min(ts) < '2024-03-04'
    """
    assert_rows_equal([row[:2] for row in result], query(sample_shop, labels_sql))
    assert_min_auc(spark, result, tmp_path, 0.7)


def test_churn_risk_ignores_actions_in_prediction_window(spark, odd_shop, tmp_path):
    actions_df = read_actions(spark, odd_shop)
    full_result = collect_sorted_rows(
        predict_churn(actions_df, str(tmp_path / "whole"))
    )
    truncated_result = collect_sorted_rows(
        predict_churn(
            actions_df.where("action_time < '2024-03-04'"), str(tmp_path / "early")
        )
    )
    assert full_result and [row[2] for row in truncated_result] == pytest.approx(
        [row[2] for row in full_result]
    )


def test_fraud_scores(spark, sample_shop, odd_shop, tmp_path):
    result = collect_sorted_rows(click_fraud_scores(spark, sample_shop, str(tmp_path)))
    users_sql = "SELECT user_id, count(*), user_id IN (SELECT user_id FROM blacklist) FROM ad_clicks GROUP BY user_id"
    assert_rows_equal([row[:3] for row in result], query(sample_shop, users_sql))
    assert_min_auc(spark, result, tmp_path, 0.75)
    new_user_scores = collect_sorted_rows(
        score_new_clickers(spark, odd_shop, str(tmp_path))
    )
    assert len(new_user_scores) == len(query(odd_shop, users_sql)) and all(
        0 <= score <= 1 for *_, score in new_user_scores
    )


def test_fraud_score_ignores_the_users_own_label(spark, odd_shop, tmp_path):
    clicks_df = read_clicks(spark, odd_shop)
    blacklist_df = read_table(spark, odd_shop, BLACKLIST)
    listed_row = (
        predict_fraud_scores(clicks_df, blacklist_df, str(tmp_path / "listed"))
        .where("user_id = '3'")
        .first()
    )
    relabeled_df = predict_fraud_scores(
        clicks_df, blacklist_df.where("user_id <> '3'"), str(tmp_path / "pardoned")
    )
    assert listed_row.listed and relabeled_df.where(
        "user_id = '3'"
    ).first().score == pytest.approx(listed_row.score)


def test_age_estimates(spark, sample_shop, odd_shop, tmp_path):
    result = collect_sorted_rows(user_age_estimates(spark, sample_shop, str(tmp_path)))
    users_sql = """
        SELECT DISTINCT user_id, CASE WHEN age BETWEEN 1 AND 120 THEN age END
        FROM typed_actions LEFT JOIN user_info USING (user_id) WHERE kind = 'click'
    """
    assert_rows_equal([row[:2] for row in result], query(sample_shop, users_sql))
    actual, predicted = np.array([row[1:] for row in result if row[1] is not None]).T
    assert (
        np.abs(predicted - actual).mean()
        <= 0.9 * np.abs(np.median(actual) - actual).mean()
    )
    new_user_ages = collect_sorted_rows(
        estimate_new_ages(spark, odd_shop, str(tmp_path))
    )
    assert len(new_user_ages) == len(query(odd_shop, users_sql)) and all(
        1 <= row[-1] <= 120 for row in result + new_user_ages
    )


def test_age_estimate_ignores_the_users_own_age(spark, odd_shop, tmp_path):
    actions_df = read_actions(spark, odd_shop)
    users_df = read_table(spark, odd_shop, USERS)

    def predict_with_label(age: int) -> float:
        relabeled_df = users_df.withColumn(
            "age", F.when(F.col("user_id") == 5, age).otherwise(F.col("age"))
        )
        return (
            predict_ages(actions_df, relabeled_df, str(tmp_path / str(age)))
            .where("user_id = 5")
            .first()
            .estimated_age
        )

    assert predict_with_label(10) == pytest.approx(predict_with_label(110))


def get_category_profiles(data_dir: str) -> tuple[pd.Series, np.ndarray]:
    clicks = pd.DataFrame(
        query(
            data_dir,
            "SELECT user_id, click_category_id FROM typed_actions WHERE kind = 'click'",
        )
    )
    counts = pd.crosstab(clicks[0], clicks[1])
    return counts.sum(axis=1), counts.div(counts.sum(axis=1), axis=0).to_numpy()


@pytest.mark.parametrize("shop", ["sample_shop", "odd_shop"])
def test_user_segments(spark, request, tmp_path, shop):
    data_dir = request.getfixturevalue(shop)
    result = collect_sorted_rows(
        user_segments(spark, data_dir, str(tmp_path / "segments"))
    )
    totals, profiles = get_category_profiles(data_dir)
    assert [row[:2] for row in result] == list(totals.items())

    segments = np.array([row[2] for row in result])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), segments]
    assert [row[3] for row in result] == pytest.approx(assigned_distances, abs=1e-7)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.9 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    sizes_df = (
        spark.read.parquet(str(tmp_path / "segments"))
        .select("segment", "segment_size")
        .distinct()
    )
    assert dict(collect_sorted_rows(sizes_df)) == Counter(segments)


def test_high_cardinality_categories_get_distinct_feature_indices(spark, tmp_path):
    clicks = [
        (user, user % 2 * 300 + (user + step) % 300)
        for user in range(40)
        for step in range(280)
    ]
    actions_df = create_table_df(
        spark,
        ACTIONS,
        [
            make_action("s", None, user_id=user, click_category_id=category)
            for user, category in clicks
        ],
    )
    segments = collect_sorted_rows(
        segment_users(actions_df, str(tmp_path / "segments"), segments=2)
    )
    assert (
        len({(user % 2, segment) for user, _, segment, _ in segments})
        == len({row[2] for row in segments})
        == 2
    )

    users_df = create_table_df(
        spark,
        USERS,
        [{"user_id": user, "age": 20 + user % 2 * 40} for user in range(40)],
    )
    assert all(
        abs(actual - predicted) < 10
        for _, actual, predicted in collect_sorted_rows(
            predict_ages(actions_df, users_df, str(tmp_path))
        )
    )
    feature_indices = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "slots")).select("slot")
    )
    assert feature_indices == [(index,) for index in range(600 + 2)]


def test_click_features_count_distinct_locations_and_days_exactly(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(2 * i % 90) for i in range(200)]
    log_df = create_table_df(
        spark, AD_LOG, [click(str(day), "u", area=str(i)) for i, day in enumerate(days)]
    )
    assert np.exp(
        build_user_click_features(decode_clicks(log_df)).first().features[-2:]
    ) == pytest.approx([200, 45])


def get_clicked_products_by_user(data_dir: str) -> dict[int, set[int]]:
    rows = query(
        data_dir,
        f"SELECT user_id, list(click_product_id) {PRODUCT_CLICKS_SQL} AND ts < '2024-03-11' GROUP BY 1",
    )
    return {user: set(products) for user, products in rows}


def get_main_categories(
    data_dir: str, count_expr: str, condition: str
) -> dict[int, int]:
    counts_sql = f"SELECT click_product_id p, click_category_id c, {count_expr} n {PRODUCT_CLICKS_SQL} AND {condition} GROUP BY ALL"
    return dict(
        query(
            data_dir,
            f"SELECT p, first(c ORDER BY n DESC, c) FROM ({counts_sql}) GROUP BY p",
        )
    )


def test_recommendations_match_or_beat_popularity_baseline(
    spark, sample_shop, tmp_path
):
    result = collect_sorted_rows(
        product_recommendations(spark, sample_shop, str(tmp_path))
    )
    clicked_by_user = get_clicked_products_by_user(sample_shop)
    holdout_clicks = set(
        query(
            sample_shop,
            f"SELECT user_id, click_product_id {PRODUCT_CLICKS_SQL} AND ts >= '2024-03-11'",
        )
    )
    popularity = Counter(
        product for products in clicked_by_user.values() for product in products
    )
    ranked_products = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline_recs = {
        user: [product for product in ranked_products if product not in clicked][:10]
        for user, clicked in clicked_by_user.items()
    }
    baseline_hits = sum(
        any((user, product) in holdout_clicks for product in products)
        for user, products in baseline_recs.items()
    )
    model_hits = len({row[0] for row in result if row[:2] in holdout_clicks})
    assert model_hits >= baseline_hits > 0
    assert dict(collect_sorted_rows(spark.read.parquet(str(tmp_path / "quality")))) == {
        "model": model_hits,
        "popularity": baseline_hits,
    }


def test_recommendations_match_brute_force_scoring(spark, odd_shop):
    clicked_by_user = get_clicked_products_by_user(odd_shop)
    categories = get_main_categories(
        odd_shop, "count(DISTINCT user_id)", "ts < '2024-03-11'"
    )
    popularity = Counter(
        product for products in clicked_by_user.values() for product in products
    )
    category_clicks = Counter(categories[product] for product in popularity.elements())
    expected = []
    for user, clicked in clicked_by_user.items():
        user_category_clicks = Counter(categories[product] for product in clicked)
        scores = {
            product: (
                user_category_clicks[categories[product]]
                / category_clicks[categories[product]]
                + PRIOR_CLICKS / popularity.total()
            )
            / (len(clicked) + PRIOR_CLICKS)
            * user_count
            for product, user_count in popularity.items()
            if product not in clicked
        }
        top_products = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[
            :10
        ]
        expected += [
            (user, product, rank, score)
            for rank, (product, score) in enumerate(top_products, start=1)
        ]
    assert_rows_equal(
        collect_sorted_rows(product_recommendations(spark, odd_shop)), expected
    )


def test_large_catalogue_join_shuffles_only_low_ranked_candidates(spark, monkeypatch):
    shuffled_row_counts = []
    original_salted_join = joins.salted_join

    def spy_salted_join(facts_df, *args):
        shuffled_row_counts.append(facts_df.count())
        return original_salted_join(facts_df, *args)

    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    monkeypatch.setattr(joins, "broadcast_limit", lambda _: 20_000)
    clicked_by_user = {user: {user} for user in range(300)} | {
        300: set(range(95)),
        301: set(range(1_200)) - {3, 100, 1_100},
    }
    category_rankings = [
        (category, position, position, 2_000 - position)
        for category in (-1, 7)
        for position in range(2_000)
    ]
    affinities = [
        (user, category, len(clicked), weight)
        for user, clicked in clicked_by_user.items()
        for category, weight in ((-1, 1.0), (7, 2.0))
    ]
    recommendations_df = recommend(
        spark.createDataFrame(
            category_rankings,
            "shelf long, place long, product_id long, popularity long",
        ),
        spark.createDataFrame(
            affinities, "user_id long, shelf long, seen long, weight double"
        ),
        spark.createDataFrame(
            [
                (user, item)
                for user in clicked_by_user
                for item in clicked_by_user[user]
            ],
            "user_id long, product_id long",
        ),
        10,
    )
    top_products = {
        user: sorted(set(range(2_000)) - clicked)[:10]
        for user, clicked in clicked_by_user.items()
    }
    expected = [
        (user, item, rank, 2.0 * (2_000 - item))
        for user in top_products
        for rank, item in enumerate(top_products[user], 1)
    ]
    assert collect_sorted_rows(recommendations_df) == expected
    assert sum(shuffled_row_counts) < 2 * 1_200


def test_similar_products(spark, sample_shop, tmp_path):
    result = collect_sorted_rows(
        similar_products(spark, sample_shop, str(tmp_path / "vectors"))
    )
    vectors = dict(collect_sorted_rows(spark.read.parquet(str(tmp_path / "vectors"))))
    frequent_products_sql = "SELECT product_id FROM product_steps GROUP BY 1 HAVING count(DISTINCT session_id) >= 5"
    expected_products = query(sample_shop, frequent_products_sql)
    assert Counter(row[0] for row in result) == {
        product: 5 for (product,) in expected_products
    }
    assert [row[3] for row in result] == pytest.approx(
        [np.dot(vectors[row[0]], vectors[row[1]]) for row in result]
    )

    categories = get_main_categories(sample_shop, "count(*)", "session_id IS NOT NULL")
    category_sizes = Counter(categories[product] for product in vectors).values()
    random_baseline = sum(size * (size - 1) for size in category_sizes) / (
        len(vectors) * (len(vectors) - 1)
    )
    assert (
        np.mean([categories[row[0]] == categories[row[1]] for row in result])
        >= 5 * random_baseline
    )


def test_similar_products_are_nearest_neighbours_of_stored_vectors(
    spark, odd_shop, tmp_path
):
    result = collect_sorted_rows(
        similar_products(spark, odd_shop, str(tmp_path / "vectors"))
    )
    vectors = dict(collect_sorted_rows(spark.read.parquet(str(tmp_path / "vectors"))))
    expected = []
    for product, vector in vectors.items():
        nearest = sorted(
            (-np.dot(vector, vectors[other]), other)
            for other in vectors
            if other != product
        )[:5]
        expected += [
            (product, other, rank, -distance)
            for rank, (distance, other) in enumerate(nearest, start=1)
        ]
    assert len(vectors) > 5 and np.linalg.norm(
        list(vectors.values()), axis=1
    ) == pytest.approx(1)
    assert_rows_equal(result, expected)


def test_communities_group_by_click_transitions_not_categories(spark):
    def make_session_clicks(session: str, products: list[int]) -> list[dict]:
        return [
            make_action(
                session,
                f"2024-03-01 10:00:0{step}",
                click_product_id=product,
                click_category_id=1 + (product > 4),
            )
            for step, product in enumerate(products)
        ]

    click_paths = [[1, 2, 3, 1]] * 3 + [[4, 5, 6, 7, 4, 6]] * 3 + [[3, 4], [9, 9]]
    rows = [
        row
        for i, path in enumerate(click_paths)
        for row in make_session_clicks(str(i), path)
    ]
    result = collect_sorted_rows(
        find_communities(
            create_table_df(spark, ACTIONS, rows + make_session_clicks(None, [1, 9]))
        )
    )
    communities = [(1, 2, 3), (4, 5, 6, 7), (9,)]
    assert [row[:3] for row in result] == [
        (product, members[0], len(members))
        for members in communities
        for product in members
    ]
    assert result[3][3:] == (1, 2, 0.75)


def test_communities_have_higher_modularity_than_categories(spark, sample_shop):
    result = collect_sorted_rows(product_communities(spark, sample_shop))
    edges = query(
        sample_shop,
        "SELECT * EXCLUDE (session_id) FROM product_steps WHERE product_id <> next_product_id",
    )

    def compute_modularity(labels: dict[int, int]) -> float:
        degree_sums = Counter(labels[product] for edge in edges for product in edge)
        internal_edge_fraction = np.mean(
            [labels[source] == labels[target] for source, target in edges]
        )
        return internal_edge_fraction - sum(
            (count / degree_sums.total()) ** 2 for count in degree_sums.values()
        )

    assert (
        compute_modularity({row[0]: row[1] for row in result})
        > compute_modularity({row[0]: row[3] for row in result})
        > 0.3
    )


def test_click_forecast_beats_mean_baseline(spark, sample_shop, tmp_path):
    result = collect_sorted_rows(ad_click_forecast(spark, sample_shop, str(tmp_path)))
    history_sql = "FROM ad_clicks WHERE arrival_time < '2024-03-17' AND date BETWEEN '2024-03-11' AND '2024-03-16'"
    baseline = dict(
        query(sample_shop, f"SELECT area, count(*) / 144 {history_sql} GROUP BY area")
    )
    actual = Counter(
        query(sample_shop, "SELECT area, date_trunc('hour', event_time) FROM ad_clicks")
    )
    area_hours = [
        (area, dt.datetime(2024, 3, 17, hour))
        for area in sorted(baseline)
        for hour in range(24)
    ]
    assert [(area, hour, count) for area, hour, _, count in result] == [
        (*key, actual[key]) for key in area_hours
    ]
    model_error = sum(abs(forecast - count) for *_, forecast, count in result)
    baseline_error = sum(abs(baseline[area] - count) for area, *_, count in result)
    assert model_error <= 0.85 * baseline_error
    assert spark.read.parquet(str(tmp_path / "quality")).first()[1:] == pytest.approx(
        (model_error, baseline_error)
    )


def test_click_forecast_ignores_clicks_arriving_on_forecast_day(spark, odd_shop):
    clicks_df = read_clicks(spark, odd_shop)
    truncated_df = clicks_df.where("arrival_time < TIMESTAMP '2024-03-17 00:00:00Z'")
    full_result, truncated_result = (
        collect_sorted_rows(forecast_clicks(df).drop("actual_count"))
        for df in (clicks_df, truncated_df)
    )
    assert full_result and full_result == truncated_result
