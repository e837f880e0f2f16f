"""Tests that sharded BM25 search with pruning matches brute-force scoring."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from shoptrail.llm import search as search_module
from shoptrail.llm.block_max_wand import PostingLists, ShardSearch
from shoptrail.llm.search import build_index, search
from tests.comparing import assert_rows_equal, collect_sorted_rows
from tests.llm.texts import create_documents_df, generate_text


def brute_force_search(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    docs = [(doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    idf = {
        term: math.log(1 + (len(docs) - count + 0.5) / (count + 0.5))
        for term, count in doc_freqs.items()
    }
    mean_length = sum(counts.total() for _, counts in docs) / len(docs)

    def compute_bm25(query: Counter, counts: Counter) -> float:
        norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        term_scores = (
            query[term] * idf[term] * 2.2 * counts[term] / (counts[term] + norm)
            for term in query & counts
        )
        return round(sum(term_scores), 6)

    results = []
    for query_id, text in set(queries):
        ranked = sorted(
            (-compute_bm25(count_terms(text), counts), doc_id)
            for doc_id, counts in docs
        )
        results += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1)
            if neg_score
        ]
    return results


def test_search_matches_brute_force_across_shards_waves_and_query_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(search_module, "WAVE_GROWTH", 2)
    monkeypatch.setattr(search_module, "QUERIES_PER_GROUP", 20)
    rows = [(i, generate_text(i, 5 + i % 90)) for i in range(240)]
    rows += [(900 - i, generate_text(3, 8)) for i in range(12)]
    rows += [
        (300, None),
        (301, ""),
        (302, "?!"),
        (None, generate_text(0, 5)),
        (303, "Éclair_2 ÉCLAIR"),
    ]
    rows += [(304, generate_text(9, 8_000)), rows[20]]
    queries = [
        *rows[:240:20],
        rows[0],
        *rows[-8:],
        (7, "éclair"),
        (8, "unheard"),
        (9, "the"),
        (10, "the"),
    ]
    index = build_index(create_documents_df(spark, rows, 4), docs_per_block=16)
    assert index.shards > 2
    result_df = search(
        index, create_documents_df(spark, queries, id_column="query_id"), 5
    )
    assert_rows_equal(
        collect_sorted_rows(result_df), brute_force_search(rows, queries, 5)
    )


def test_prunes_blocks_and_documents_with_upper_bound_below_threshold():
    def visit_block(
        searcher: ShardSearch,
        first_doc_id: int,
        common_weight: float,
        rare_weight: float,
    ) -> None:
        weights = np.array([common_weight] * 8 + [rare_weight])
        block = PostingLists(
            np.array([1, 2]), np.array([0, 8, 9]), np.array([*range(8), 3]), weights
        )
        searcher.visit(
            first_doc_id + np.arange(8), block, np.array([common_weight, rare_weight])
        )

    searcher = ShardSearch(
        PostingLists(np.array([1, 2]), np.arange(3), np.zeros(2, int), np.ones(2)),
        np.array([1.0]),
        1,
    )
    visit_block(searcher, 0, common_weight=0.4, rare_weight=0.5)
    assert searcher.evaluated == 0
    visit_block(searcher, 10, common_weight=0.6, rare_weight=0.9)
    visit_block(searcher, 20, common_weight=0.6, rare_weight=0.8)
    assert (
        searcher.evaluated,
        searcher.doc_id.tolist(),
        searcher.thresholds.tolist(),
    ) == (1, [13], [1.5])


def test_rescores_only_top_candidates_in_double_precision():
    weights = np.linspace(0.1, 0.5, 200)
    weights[[7, 150]] = 0.7, 0.7 + 1e-9
    block = PostingLists(np.array([1]), np.array([0, 200]), np.arange(200), weights)
    searcher = ShardSearch(
        PostingLists(np.array([1]), np.arange(2), np.zeros(1, int), np.array([1e4])),
        np.zeros(1),
        1,
    )
    searcher.visit(np.arange(200), block, np.array([0.75]))
    assert (searcher.evaluated, searcher.doc_id.tolist(), searcher.score.tolist()) == (
        2,
        [150],
        [7000.00001],
    )


def test_groups_queries_by_top_term(spark, monkeypatch):
    monkeypatch.setattr(search_module, "QUERIES_PER_GROUP", 10)
    rows = [(i, f"{'the' if i < 20 else 'der'} word{i}") for i in range(30)]
    texts_df = create_documents_df(spark, rows, id_column="text_key").select(
        "text_key", "text"
    )
    groups_df = search_module._build_query_groups(
        build_index(create_documents_df(spark, rows)), texts_df
    )
    members = [
        keys for _, keys in collect_sorted_rows(groups_df.select("group", "keys"))
    ]
    assert list(map(len, members)) == [10, 10, 10] and members[2] == list(range(20, 30))


def test_deduplicates_query_texts_before_searching(spark, monkeypatch, no_broadcast):
    posting_counts = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    original_invert = search_module._invert
    monkeypatch.setattr(
        search_module,
        "_invert",
        lambda postings: posting_counts.add([len(postings)])
        or original_invert(postings),
    )
    rows = [(1, "red fox"), (2, "red hen"), (3, "owl")]
    queries = [(query_id, "red fox") for query_id in range(300)]
    result_df = search(
        build_index(create_documents_df(spark, rows)),
        create_documents_df(spark, queries, id_column="query_id"),
        2,
    )
    assert_rows_equal(
        collect_sorted_rows(result_df), brute_force_search(rows, queries, 2)
    )
    assert posting_counts.value == [2]


def test_queries_are_neither_collected_nor_broadcast(spark, monkeypatch, no_broadcast):
    monkeypatch.setattr(search_module, "WAVE_GROWTH", 2)
    monkeypatch.setattr(search_module, "QUERIES_PER_GROUP", 2)
    rows = [(i, generate_text(i, 20)) for i in range(60)]
    index = build_index(create_documents_df(spark, rows, 4))
    queries_df = create_documents_df(spark, rows, id_column="query_id")
    with monkeypatch.context() as patcher:
        for target, name in (
            (type(queries_df), "toArrow"),
            (type(queries_df), "collect"),
            (spark.sparkContext, "broadcast"),
        ):
            patcher.setattr(
                target, name, lambda *_: pytest.fail("the queries left the executors")
            )
        result_df = search(index, queries_df, 3)
    assert_rows_equal(collect_sorted_rows(result_df), brute_force_search(rows, rows, 3))


def test_empty_query_table_returns_no_results(spark):
    assert (
        search(
            build_index(create_documents_df(spark, [(1, "a")])),
            create_documents_df(spark, [], id_column="query_id"),
        ).collect()
        == []
    )


def test_empty_index_returns_no_results(spark):
    assert (
        search(
            build_index(create_documents_df(spark, [])),
            create_documents_df(spark, [(1, "a")], id_column="query_id"),
        ).collect()
        == []
    )
