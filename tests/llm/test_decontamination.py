"""Tests that greedy tiling matches a reference implementation and that the joins miss no contaminated pair."""

import random
import re

from shoptrail.llm.decontamination import drop_leaks, find_leaks
from shoptrail.llm.tiling import greedy_tiles
from tests.comparing import collect_sorted_rows, sort_rows
from tests.llm.texts import create_documents_df, generate_text


def reference_greedy_tiling(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []

    def match_length(item_start: int, text_start: int) -> int:
        pairs = [*zip(item[item_start:], text[text_start:]), (0, None)]
        return next(
            i
            for i, (item_token, text_token) in enumerate(pairs)
            if item_token is None or item_token != text_token
        )

    while True:
        matches = [
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(text))
        ]
        neg_length, item_start, text_start = min(matches, default=(0, 0, 0))
        if -neg_length < min_match:
            return tiles
        item[item_start : item_start - neg_length] = text[
            text_start : text_start - neg_length
        ] = [None] * -neg_length
        tiles.append((item_start, text_start, -neg_length))


def test_greedy_tiles_match_reference_implementation():
    rng = random.Random(0)
    for _ in range(150):
        item = rng.choices(range(rng.randint(1, 4)), k=rng.randrange(40))
        passages = [
            [*item[rng.randrange(30) :][: rng.randrange(25)], rng.choice([None, 0])]
            for _ in range(4)
        ]
        text = sum(passages, [])
        min_match = rng.randint(1, 5)
        assert greedy_tiles(item, text, min_match) == reference_greedy_tiling(
            item, text, min_match
        )


def test_find_leaks_matches_brute_force(spark):
    rng = random.Random(1)
    boilerplate = "Which of the following statements is true"
    items = [
        (i, f"{boilerplate}? {generate_text(i, 9 * (1 + i % 5))}") for i in range(10)
    ]
    items += [
        (20, None),
        (21, "too short"),
        (None, generate_text(50, 20)),
        (22, "go " * 12),
        items[0],
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (4, "go " * 5_000),
        (None, generate_text(50, 20).upper()),
    ]
    for i in range(10, 70):
        sentences = items[i % 10][1].split(". ")
        leaked_sentences = rng.sample(sentences, rng.randint(0, len(sentences)))
        rows.append(
            (
                i,
                f" {generate_text(100 + i, 12)} ".join(
                    [boilerplate, *leaked_sentences]
                ),
            )
        )
    rows += [
        (
            70,
            generate_text(0, 9).join(
                [generate_text(70, 20_000), generate_text(71, 30)]
            ),
        ),
        rows[-1],
    ]

    def hash_words(text: str | None) -> list[int]:
        return [hash(word) for word in re.findall(r"\w+", (text or "").lower())]

    expected = []
    for doc_id, doc_tokens in (
        (doc_id, hash_words(text)) for doc_id, text in set(rows)
    ):
        for item_id, item_tokens in (
            (item_id, hash_words(item)) for item_id, item in set(items)
        ):
            tiles = sorted(greedy_tiles(item_tokens, doc_tokens, 4))
            if (
                tiles
                and (coverage := sum(tile.length for tile in tiles) / len(item_tokens))
                >= 0.5
            ):
                expected.append((doc_id, item_id, coverage, tiles))
    actual = find_leaks(
        create_documents_df(spark, rows),
        create_documents_df(spark, items, id_column="item_id"),
    ).collect()
    assert sort_rows(actual) == sort_rows(expected)
    assert 10 < len(actual) < 60 and any(len(row.tiles) > 2 for row in actual)


def test_drop_leaks_removes_only_contaminated_rows(spark):
    clean_rows = [
        (1, None),
        (2, generate_text(2, 80)),
        (2, generate_text(2, 80)),
        (None, generate_text(3, 9)),
    ]
    benchmark_df = create_documents_df(
        spark, [(0, generate_text(0, 30))], id_column="item_id"
    )
    result_df = drop_leaks(
        create_documents_df(
            spark,
            [*clean_rows, (2, generate_text(0, 30)), (None, generate_text(0, 30))],
        ),
        benchmark_df,
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        create_documents_df(spark, clean_rows)
    )


def test_empty_benchmark_returns_no_leaks(spark):
    assert (
        find_leaks(
            create_documents_df(spark, [(1, generate_text(0, 9))]),
            create_documents_df(spark, [], id_column="item_id"),
        ).collect()
        == []
    )
