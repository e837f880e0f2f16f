"""Tests that dominance reduction preserves the optimal bin count and that sequence packing is lossless."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from shoptrail.llm.bin_packing import (
    BinPattern,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from shoptrail.llm.packing import (
    assemble_sequences,
    plan_with_checksums,
    split_into_pieces,
    pack_pieces,
)
from shoptrail.llm.tokens import load_tokenizer
from tests.llm.texts import (
    create_documents_df,
    generate_text,
    table,
    get_tokenizer_path,
)


def optimal_bin_count(items: list[int], capacity: int) -> int:
    best = [(1, 0)] + [(len(items) + 1, 0)] * ((1 << len(items)) - 1)
    for mask, (num_bins, load) in enumerate(best):
        for i, item in enumerate(items):
            if not mask >> i & 1:
                candidate = (
                    (num_bins, load + item)
                    if load + item <= capacity
                    else (num_bins + 1, item)
                )
                best[mask | 1 << i] = min(best[mask | 1 << i], candidate)
    return best[-1][0] if items else 0


def expand_bin_patterns(patterns: list[BinPattern]) -> list[list[int]]:
    return [
        list(Counter(dict(content)).elements())
        for content, num_bins in patterns
        for _ in range(num_bins)
    ]


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, items_per_bin = random.Random(0), Counter()
    for _ in range(400):
        items = rng.choices(range(rng.randint(1, 8), 20), k=rng.randint(1, 8))
        fixed_patterns, remainder = reduce_by_dominance(Counter(items), 26)
        bins, remaining_items = expand_bin_patterns(fixed_patterns), list(
            Counter(remainder).elements()
        )
        assert sorted(sum(bins, remaining_items)) == sorted(items) and all(
            sum(content) <= 26 for content in bins
        )
        assert len(bins) + optimal_bin_count(remaining_items, 26) == optimal_bin_count(
            items, 26
        )
        items_per_bin.update(map(len, bins))
    assert set(items_per_bin) == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(1)
    for _ in range(100):
        items, loads = rng.choices(range(1, rng.randint(2, 30)), k=80), []
        for item in sorted(items, reverse=True):
            loads = sorted([*filter(None, loads), 0], reverse=True)
            loads[next(i for i, load in enumerate(loads) if load + item <= 30)] += item
        assert sorted(
            map(sum, expand_bin_patterns(best_fit_decreasing(Counter(items), 30)))
        ) == sorted(filter(None, loads))


def test_trillion_piece_plan_has_few_patterns_and_little_padding():
    histogram = {
        length: 10**9 + 7919 * (1024 - length) ** 2 for length in range(1, 1025)
    }
    plan = plan_bins(histogram, 1024)
    assert len(plan) < 4 * 1024
    assert sum(num_bins for _, num_bins in plan) * 1024 < 1.001 * sum(
        length * count for length, count in histogram.items()
    )


def test_packed_sequences_preserve_every_document(spark):
    rows = [(doc_id, generate_text(doc_id, 3 * doc_id)) for doc_id in range(40)]
    rows += [
        (100, None),
        (None, "no id"),
        (101, " a" * 63),
        (102, " a" * 64),
        (103, generate_text(1, 3_000)),
        rows[7],
    ]
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    packed_df = pack_pieces(
        split_into_pieces(
            create_documents_df(spark, rows), load_tokenizer(tokenizer_path), 64
        ),
        64,
    )

    actual = Counter()
    sequences = assemble_sequences(packed_df).collect()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            offset += piece.length
            actual[
                piece.doc_id, piece.piece, tuple(token_ids[piece.offset : offset])
            ] += 1
        assert offset == len(token_ids) == sequence.length <= 64

    expected = Counter()
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "").ids, 2]
        for piece, stop in enumerate(range(len(token_ids), 0, -64)[::-1]):
            expected[doc_id, piece, tuple(token_ids[max(stop - 64, 0) : stop])] += 1
    assert actual == expected
    assert len(sequences) <= sum(sequence.length for sequence in sequences) / 64 + 4


def test_plan_includes_checksums_and_handles_empty_input(spark):
    tokenizer = load_tokenizer(get_tokenizer_path("byte_bpe_50k.json"))
    [piece] = plan_with_checksums(
        create_documents_df(spark, [(5, "")]), tokenizer
    ).collect()
    assert tuple(piece) == (5, 0, 0, 1, zlib.crc32(b"\x02\0\0\0"), 0, 0)
    assert (
        plan_with_checksums(create_documents_df(spark, []), tokenizer).collect() == []
    )


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(table(spark, [(9,)], length=pa.int64()), 8)
