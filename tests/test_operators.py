"""Tests of the generic operators against brute-force results, with size thresholds low enough to be exceeded."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shoptrail.operators import neighbours, propagation, sequences
from shoptrail.operators.graphs import connected_components, shortest_hops
from shoptrail.operators.joins import fits_broadcast_threshold, salted_join, tiled_join
from shoptrail.operators.markov import MarkovChain
from shoptrail.operators.neighbours import build_candidate_blocks, nearest_neighbours
from shoptrail.operators.sequences import (
    trailing_totals,
    as_of_join,
    with_next,
    with_run_number,
    with_running_total,
)
from shoptrail.operators.similarity import (
    jaccard_pairs,
    overlap_components,
    overlapping_pairs,
)
from shoptrail.plans.ads.log_health import ad_log_offset_audit
from shoptrail.sql import load_statement
from shoptrail.workspace import materialize
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_sorted_rows


@pytest.fixture
def chance() -> random.Random:
    return random.Random(3)


@pytest.fixture
def table(spark):
    return lambda rows, schema: materialize(
        spark.createDataFrame(pd.DataFrame(list(rows), dtype=object), schema)
    )


@pytest.fixture
def events(chance) -> list[tuple[str, int, int]]:
    times = {
        "dense": chance.sample(range(-60, 60), 90),
        "sparse": chance.sample(range(-300, 300), 12),
        "single": [0],
    }
    return sorted(
        (key, time, chance.randint(1, 5)) for key in times for time in times[key]
    )


EVENTS_SCHEMA = "key string, time bigint, amount bigint"


def find_connected_components(edges) -> list[tuple]:
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(component))
        for node, component in components.items()
        if len(component) > 1
    )


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_with_next_crosses_time_bucket_boundaries(table, events, width):
    next_times = [
        right[1] if right[0] == left[0] else None
        for left, right in zip(events, [*events[1:], (None,)])
    ]
    result = with_next(
        table(events, EVENTS_SCHEMA), ["key"], ["time"], width
    ).selectExpr("key", "time", "next.time AS next")
    assert collect_sorted_rows(result) == [
        (key, time, next_time) for (key, time, _), next_time in zip(events, next_times)
    ]


def test_as_of_join_forward_fills_across_empty_time_buckets(table, events):
    probes = [
        (key, time)
        for key in ("dense", "sparse", "unmarked")
        for time in range(-310, 310, 5)
    ]
    result = as_of_join(
        table(probes, "key string, time bigint"),
        table(events, EVENTS_SCHEMA),
        ["key"],
        "time",
        7,
    )
    expected = [
        (
            probe_key,
            probe_time,
            max(
                (
                    time
                    for key, time, _ in events
                    if key == probe_key and time <= probe_time
                ),
                default=None,
            ),
        )
        for probe_key, probe_time in probes
    ]
    assert (
        collect_sorted_rows(
            result.select("key", "time", F.col("latest.time").alias("latest"))
        )
        == expected
    )


def test_running_and_trailing_totals(table, events):
    def sum_amounts(key: str, start: int, end: int) -> int:
        return sum(
            amount
            for event_key, time, amount in events
            if event_key == key and start < time <= end
        )

    events_df = table(events, EVENTS_SCHEMA)
    expected_running = [
        (key, time, amount, sum_amounts(key, -999, time), sum_amounts(key, -999, 999))
        for key, time, amount in events
    ]
    assert (
        collect_sorted_rows(
            with_running_total(events_df, ["key"], ["time"], "amount", 7)
        )
        == expected_running
    )
    expected_trailing = [
        (key, time, sum_amounts(key, time - 20, time)) for key, time, _ in events
    ]
    assert (
        collect_sorted_rows(
            trailing_totals(events_df, ["key"], "time", "amount", 20, 7)
        )
        == expected_trailing
    )


def test_new_run_starts_only_when_max_gap_is_exceeded(table):
    intervals = [
        ("k", 0, 100),
        ("k", 30, 31),
        ("k", 110, 110),
        ("k", 121, 121),
        ("k", 129, 129),
        ("other", 125, 125),
    ]
    result = with_run_number(
        table(intervals, "key string, first bigint, last bigint"),
        ["key"],
        "first",
        "last",
        10,
    )
    assert [row[-1] for row in collect_sorted_rows(result)] == [1, 1, 1, 2, 2, 1]


@pytest.mark.parametrize("offsets_per_block", [1, 16])
def test_offset_ranges_cross_block_boundaries(spark, odd_shop, offsets_per_block):
    result = ad_log_offset_audit(spark, odd_shop, offsets_per_block)
    assert_matches_sql(result, odd_shop, load_statement("ad_log_offset_audit"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(table, no_broadcast, how):
    keys = (
        ["hot"] * 200 + ["hot and unknown"] * 100 + [None] * 100 + ["cold", "unknown"]
    )
    facts_df = table(
        [(key, i % 50) for i, key in enumerate(keys)], "key string, fact int"
    )
    dimension_df = table(
        [("hot", "a"), ("hot", "b"), ("cold", "c"), (None, "d")],
        "key string, detail string",
    )
    assert collect_sorted_rows(
        salted_join(facts_df, dimension_df, ["key"], how, 10)
    ) == collect_sorted_rows(facts_df.join(dimension_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, table, no_broadcast):
    facts_df = spark.range(3000).withColumn("key", F.when(F.col("id") > 0, "hot"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = salted_join(
            facts_df, table([("hot",)], "key string"), ["key"], "inner", 100
        )
        assert (
            max(
                Counter(
                    collect_sorted_rows(joined_df.select(F.spark_partition_id()))
                ).values()
            )
            < 2000
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_broadcast_check_counts_bytes_and_not_rows(spark):
    assert fits_broadcast_threshold(
        spark.range(1000).select(F.repeat(F.lit("x"), 10).alias("text"))
    )
    assert not fits_broadcast_threshold(
        spark.range(1000).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    )


def test_tiled_join_matches_regular_join(table):
    left_df = table([(min(i % 10, 3), i // 2) for i in range(60)], "key int, left int")
    right_df = table([(i % 7 % 5, i) for i in range(30)], "key int, right int")
    assert collect_sorted_rows(
        tiled_join(left_df, right_df, ["key"], 5)
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


def test_connected_components_of_chains_stars_and_loops(table, chance):
    chain = chance.sample(range(100, 400), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 520)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    assert collect_sorted_rows(
        connected_components(table(edges, "source bigint, target bigint"))
    ) == find_connected_components(edges)


def test_shortest_hops_breaks_ties_by_smallest_parent(table):
    edges_df = table(
        [(1, 3), (1, 2), (3, 4), (2, 4), (4, 1), (4, 5), (6, 1)],
        "source bigint, target bigint",
    )
    expected = [(1, 0, None), (2, 1, 1), (3, 1, 1), (4, 2, 2), (5, 3, 4)]
    assert (
        collect_sorted_rows(shortest_hops(edges_df, table([(1,)], "node bigint")))
        == expected
    )


def test_page_rank_with_salted_hub_and_dangling_nodes(table, monkeypatch):
    monkeypatch.setattr(propagation, "ROWS_PER_SALT", 2)
    edges = [*((0, leaf, leaf) for leaf in range(1, 8)), (1, 0, 1), (2, 1, 3)]
    adjacency = np.zeros((9, 9))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = (
        0.85 * adjacency / adjacency.sum(axis=1, keepdims=True) + 0.15 / 9
    )
    nodes_df = table([(node,) for node in range(9)], "node bigint")
    result = propagation.page_rank(
        nodes_df, table(edges, "source bigint, target bigint, weight bigint"), 6, 0.85
    )
    assert_rows_equal(
        collect_sorted_rows(result),
        list(enumerate(np.linalg.matrix_power(transition_matrix, 6).mean(axis=0))),
    )


def test_markov_probabilities_match_hand_computed_values(table):
    counts = [
        ("start", "a", 3, 0),
        ("start", "", 1, 0),
        ("a", "", 1, 0),
        ("a", None, 3, 1),
        ("", None, 2, 2),
    ]
    transitions_df = table(
        counts, "source string, target string, count bigint, successes bigint"
    )
    chain = MarkovChain(transitions_df)
    expected_two_step = [("", 1.0), ("a", 0.5), ("start", 0.75 * 0.25 + 0.25)]
    assert_rows_equal(collect_sorted_rows(chain.success_chances(2)), expected_two_step)
    expected_blocked = [(None, 0.75 * 0.5 + 0.25), ("", 0.75 * 0.25), ("a", 0.25)]
    assert_rows_equal(
        collect_sorted_rows(chain.chances_when_blocked("start", 3)), expected_blocked
    )


def test_markov_probabilities_on_large_chain_match_matrix_powers(table, chance):
    num_states = 2_100
    counts = [
        (state, target, chance.randint(1, 5), 0)
        for state in range(num_states)
        for target in chance.sample(range(num_states), 3)
    ]
    counts += [(state, None, 2, state % 3) for state in range(num_states)]
    transition_counts = np.zeros((num_states, num_states))
    success_counts = np.arange(num_states) % 3.0
    for state, target, count, _ in counts[:-num_states]:
        transition_counts[state, target] = count
    outgoing_counts, probabilities = transition_counts.sum(
        axis=1, keepdims=True
    ) + 2, np.zeros((num_states, num_states))
    for _ in range(4):
        probabilities = (
            success_counts[:, None] + transition_counts @ probabilities
        ) / outgoing_counts
        probabilities[range(1, num_states), range(1, num_states)] = 0
    chain = MarkovChain(
        table(counts, "source int, target int, count bigint, successes bigint")
    )
    expected = [(state or None, probabilities[0, state]) for state in range(num_states)]
    assert_rows_equal(collect_sorted_rows(chain.chances_when_blocked(0, 4)), expected)


def generate_random_sets(
    chance: random.Random, owners: int, items: int, largest: int
) -> dict[int, set[int]]:
    def sample_item() -> int:
        return min(chance.randrange(items), chance.randrange(items))

    return {
        owner: {sample_item() for _ in range(chance.randint(1, largest))}
        for owner in range(owners)
    }


def to_membership_rows(sets: dict[int, set[int]]) -> list[tuple[int, int]]:
    return [(owner, item) for owner, items in sets.items() for item in items]


@pytest.mark.parametrize("small_crowd", [0, 8, 1000])
def test_overlapping_pairs_prefix_filter_has_no_false_negatives(
    table, chance, small_crowd
):
    sets = generate_random_sets(chance, owners=50, items=30, largest=9)
    item_frequencies = Counter(item for _, item in to_membership_rows(sets))
    weights = {item: chance.choice([1, 1, 1, 2, 3]) for item in item_frequencies}
    memberships = [
        (owner, item, weights[item], item_frequencies[item])
        for owner, item in to_membership_rows(sets)
    ]
    overlaps = [
        (a, b, sum(weights[item] for item in sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
    ]
    result = overlapping_pairs(
        table(memberships, "owner int, item int, weight int, crowd int"), 3, small_crowd
    )
    assert collect_sorted_rows(result) == [pair for pair in overlaps if pair[2] >= 3]


@pytest.mark.parametrize("small_crowd", [1, 9])
def test_overlap_components_with_frequent_items(table, chance, small_crowd):
    sets = generate_random_sets(chance, owners=90, items=60, largest=8)
    sets |= {
        100 + member: {0, 70, 71, 72, chance.randrange(60)} - {70 + member % 5}
        for member in range(20)
    }
    expected = find_connected_components(
        pair
        for pair in combinations(sets, 2)
        if len(sets[pair[0]] & sets[pair[1]]) >= 3
    )
    assert len({component for _, component in expected}) > 1
    assert (
        collect_sorted_rows(
            overlap_components(
                table(to_membership_rows(sets), "owner int, item int"), 3, small_crowd
            )
        )
        == expected
    )


def test_overlap_components_avoid_pair_explosion_on_hot_items(spark):
    memberships_df = spark.range(100_000).selectExpr(
        "id AS owner", "explode(array(-1, -2, -3, -4, id div 2)) AS item"
    )
    assert collect_sorted_rows(
        overlap_components(memberships_df, 3).groupBy("component").count()
    ) == [(0, 100_000)]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1])
def test_jaccard_pairs_are_complete(table, chance, threshold):
    sets = generate_random_sets(chance, owners=120, items=14, largest=12)
    sets |= {
        200: sets[0],
        201: sets[0],
        202: set(range(900)),
        203: set(range(300, 1200)),
        204: set(range(900)),
    }
    eligible_owners = [owner for owner in sets if len(sets[owner]) >= 3]
    pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(eligible_owners, 2)
    ]
    result = jaccard_pairs(
        table(to_membership_rows(sets) * 2, "owner bigint, item bigint"),
        threshold,
        min_size=3,
    )
    assert_rows_equal(
        collect_sorted_rows(result), [pair for pair in pairs if pair[2] >= threshold]
    )


def generate_unit_vectors(count: int) -> np.ndarray:
    points = np.random.default_rng(0).normal(size=(count, 4))
    points[2 * count // 3 :] = points[-1]
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("count", "k", "rows_per_block"),
    [(1, 4, 10), (3, 4, 10), (300, 4, 20), (40, 25, 4)],
)
def test_nearest_neighbours_have_expected_count_and_high_recall(
    table, count, k, rows_per_block
):
    points = generate_unit_vectors(count)
    similarities = defaultdict(list)
    hits = []
    vectors_df = table(enumerate(points.tolist()), "id bigint, vector array<double>")
    for vector_id, neighbour, similarity, _ in collect_sorted_rows(
        nearest_neighbours(vectors_df, k, rows_per_block)
    ):
        assert vector_id != neighbour and similarity == pytest.approx(
            points[vector_id] @ points[neighbour]
        )
        similarities[vector_id].append(similarity)
    for vector_id in range(count):
        exact_top_k = sorted(np.delete(points @ points[vector_id], vector_id))[-k:]
        assert len(similarities[vector_id]) == len(exact_top_k)
        hits += [
            similarity >= exact_top_k[0] - 1e-9
            for similarity in similarities[vector_id]
        ]
    assert sum(hits) >= 0.9 * len(hits)


@pytest.mark.parametrize("rows_per_block", [8, 128])
def test_nearest_neighbours_are_exact_within_oversized_bucket(
    table, no_broadcast, rows_per_block
):
    points = 1 + 0.01 * np.random.default_rng(1).normal(size=(900, 16))
    points[860:] = points[0]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cosines = points @ points.T
    np.fill_diagonal(cosines, -np.inf)
    expected_cosines = -np.sort(-cosines, axis=1)
    vectors_df = table(enumerate(points.tolist()), "id bigint, vector array<double>")
    result = collect_sorted_rows(nearest_neighbours(vectors_df, 5, rows_per_block))
    assert (
        len(result)
        == len({row[:2] for row in result})
        == len({(row[0], row[3]) for row in result})
        == 5 * len(points)
    )
    for vector_id, neighbour, _, rank in result:
        assert cosines[vector_id, neighbour] == pytest.approx(
            expected_cosines[vector_id, rank - 1], abs=1e-12
        )


def test_comparison_count_scales_linearly_with_vector_count(table):
    def count_comparisons_per_vector(count: int) -> float:
        vectors_df = table(
            enumerate(generate_unit_vectors(count).tolist()),
            "id bigint, vector array<double>",
        )
        return (
            build_candidate_blocks(vectors_df, count, 32)
            .agg(F.sum(F.size("block") ** 2))
            .first()[0]
            / count
        )

    assert count_comparisons_per_vector(6_000) < 1.3 * count_comparisons_per_vector(600)


@pytest.mark.parametrize("blocks_per_strip", [4, neighbours.BLOCKS_PER_STRIP])
def test_nearest_neighbours_are_independent_of_blocks_per_strip(
    table, monkeypatch, blocks_per_strip
):
    monkeypatch.setattr(neighbours, "BLOCKS_PER_STRIP", blocks_per_strip)
    points = 1 + 0.01 * np.random.default_rng(2).normal(size=(2_500, 16))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    nearest = np.argsort(-points @ points.T, axis=1)[:, 1:4].tolist()
    result = nearest_neighbours(
        table(enumerate(points.tolist()), "id bigint, vector array<double>"), 3
    )
    expected = [
        (vector_id, rank, neighbour)
        for vector_id, neighbour_ids in enumerate(nearest)
        for rank, neighbour in enumerate(neighbour_ids, 1)
    ]
    assert collect_sorted_rows(result.select("id", "rank", "neighbour")) == expected


def test_graph_messages_span_few_partitions_per_node(table, monkeypatch, no_broadcast):
    monkeypatch.setattr(propagation, "MAX_EDGES_PER_TASK", 100)
    nodes_df = table([(node,) for node in range(40)], "node bigint")
    edges = [
        (source, target, 1)
        for source in range(40)
        for target in range(40)
        if source != target
    ]
    with propagation.Graph(
        nodes_df, table(edges, "source bigint, target bigint, weight bigint"), 1
    ) as graph:
        messages = collect_sorted_rows(
            graph.send(graph.nodes).select("node", "target", F.spark_partition_id())
        )
    assert [row[:2] for row in messages] == [
        (source, target) for source in range(40) for target in range(40)
    ]
    assert len({row[2] for row in messages}) == 16
    assert (
        len({(row[0], row[2]) for row in messages})
        == len({row[1:] for row in messages})
        == 4 * 40
    )


def test_distinct_with_next_deduplicates_rows(table, events):
    result = sequences.distinct_with_next(
        table(events * 2, EVENTS_SCHEMA), ["key"], ["time", "amount"], 10
    )
    expected = with_next(table(events, EVENTS_SCHEMA), ["key"], ["time", "amount"], 10)
    assert collect_sorted_rows(result) == collect_sorted_rows(expected)
