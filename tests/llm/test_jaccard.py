"""Tests that the Jaccard similarity join matches a brute-force comparison of all pairs."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import jaccard
from shoptrail.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from shoptrail.llm.parity_sketch import PigeonholeScheme, ShingleSets
from tests.comparing import collect_sorted_rows, sort_rows
from tests.llm.texts import WORDS, create_documents_df, generate_text


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard(rows: list[tuple], width: int, threshold: float) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= round(
            100 * threshold
        ) * len(sets[left] | sets[right]):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            for i in (merged := clusters[left] | clusters[right]):
                clusters[i] = merged
    cluster_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return sort_rows(
        [
            (doc_id, len(shingle_set), *rest)
            for (doc_id, _), shingle_set, *rest in zip(rows, sets, cluster_ids, degrees)
        ]
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Generate near duplicates, similarity chains across size bands, texts with a shared passage, and edge cases."""
    rng, texts = random.Random(0), []
    for length, num_copies in ((12, 6), (36, 12), (66, 12), (130, 90), (1_030, 4)):
        for _ in range(num_copies):
            words = generate_text(length, length).split()
            for _ in range(rng.randrange(2 + length // 40)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(3)] = rng.choices(
                    WORDS, k=rng.randrange(2)
                )
            texts.append(" ".join(words))
    texts += [
        " ".join(WORDS[:length])
        for length in (*range(1, 24), 31, 34, 38, 58, 64, 70, 80)
    ]
    texts += [
        f"{generate_text(1, 60)} {generate_text(100 + length, length)}"
        for length in range(0, 60, 3)
    ]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "A b",
        "a\x0bB",
        "É",
        "é",
        "a b",
        "go go go go go go go",
        "go go go go go go",
    ]
    rows = list(zip(rng.sample(range(-20, 1_000), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], generate_text(5, 40)),
        (None, texts[2]),
        (None, "no id at all"),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "tile"), [(3, 0.9, 300_000), (5, 0.8, 8_000)]
)
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, width, threshold, tile
):
    monkeypatch.setattr(jaccard, "SHINGLES_PER_TILE", tile)
    monkeypatch.setattr(jaccard, "SHINGLES_PER_SHARD", tile)
    rows = make_near_duplicate_rows()
    assert collect_sorted_rows(
        cluster_by_jaccard(create_documents_df(spark, rows, 3), width, threshold)
    ) == brute_force_jaccard(rows, width, threshold)


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(4, 5), Fraction(9, 10)])
def test_sketch_distance_is_lower_bound_and_similar_sets_share_blocking_key(threshold):
    rng = random.Random(1)
    scheme = PigeonholeScheme(threshold)
    for size in [*range(3, 140), 500, 1_100]:
        words = rng.sample(WORDS, size)
        num_differences = int(size * (1 - threshold))
        offset = rng.randint(0, num_differences)
        sets = ShingleSets.of(
            pa.array(
                [
                    " ".join(words[offset:]),
                    " ".join(words[: size - num_differences + offset]),
                ]
            ),
            1,
        )
        assert (
            np.bitwise_count(np.bitwise_xor(*sets.folded_sketches())).sum()
            <= num_differences
        )
        row_indices, keys = map(
            np.concatenate,
            zip(
                *(
                    scheme.block_keys(sets, band_offset, 1 << 40)
                    for band_offset in (0, 1)
                )
            ),
        )
        assert not num_differences or set(keys[row_indices == 0]) & set(
            keys[row_indices == 1]
        )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    expected = [
        (2, text + " more"),
        (5, None),
        (5, None),
        (6, ""),
        (None, generate_text(1, 50)),
        (9, generate_text(2, 50)),
    ]
    duplicates = [
        (2, text + " more"),
        (9, text),
        (None, text),
        (None, generate_text(1, 50)),
    ]
    result_df = drop_near_duplicates(create_documents_df(spark, duplicates + expected))
    assert result_df.schema.names == create_documents_df(spark, []).columns
    assert collect_sorted_rows(result_df.select("doc_id", "text")) == sort_rows(
        expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(create_documents_df(spark, [])).collect() == []
