"""Tests that token counts and IDs match the reference tokenizers' output on unsplit text."""

import random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from shoptrail.llm import tokens
from shoptrail.llm.batches import slice_by_size
from shoptrail.llm.tokens import (
    Boundary,
    count_tokens,
    load_tokenizer,
    split_at_safe_boundaries,
)
from tests.comparing import collect_sorted_rows, sort_rows
from tests.llm.texts import create_documents_df, generate_text, get_tokenizer_path

TEXT_FRAGMENTS = [
    *"    \n\n\t\r.,,'aZé7🙂你ς\x00\x1c \u0085 　́",
    "word",
    "'s",
    "<|endoftext|>",
    "<s>",
    "слово",
]


def get_reference_token_ids(name: str, texts: list[str]) -> list[list[int]]:
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode(texts)
    model = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return [model.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_splitting_and_caching_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 5_000)
    rng = random.Random(1)
    tokenizer = load_tokenizer(get_tokenizer_path(name))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(3_000)
    ]
    expected = get_reference_token_ids(name, texts)
    assert tokenizer.boundary is not Boundary.NOWHERE
    for start in range(0, len(texts), 500):
        batch = pa.array(texts)[start : start + 500]
        assert tokenizer.encode(batch).to_pylist() == expected[start : start + 500]
        assert tokenizer.count(batch).to_pylist() == list(
            map(len, expected[start : start + 500])
        )


def test_splits_long_text_into_short_segments():
    segments, _ = split_at_safe_boundaries(
        pa.array([generate_text(0, 20_000)]), Boundary.BEFORE_SEPARATOR
    )
    assert (
        "".join(segments.to_pylist()) == generate_text(0, 20_000)
        and max(map(len, segments.to_pylist())) < 10
    )


def test_multi_word_token_disables_splitting(tmp_path):
    model = tokenizers.Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    model.add_tokens(["ice cream"])
    model.save(str(tmp_path / "phrases.json"))
    tokenizer = load_tokenizer(str(tmp_path / "phrases.json"))
    assert tokenizer.boundary is Boundary.NOWHERE and tokenizer.count(
        pa.array(["ice cream"])
    ).to_pylist() == [1]


def test_batches_are_balanced_by_bytes():
    batches = slice_by_size([4, 4, 4, 30, 0, 5, 5], 10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 7),
    ]


def test_count_tokens_handles_edge_cases_without_shuffle(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é <|endoftext|>"),
        (3, "a b"),
        (3, "a b"),
        (4, " a" * 1024),
        (5, " a" * 1025),
    ]
    rows += [(6, generate_text(0, 30_000)), (7, "x" * 50_000)]
    counts = map(
        len,
        get_reference_token_ids("byte_bpe_50k.json", [text or "" for _, text in rows]),
    )
    expected = [
        (row[0], len((row[1] or "").encode()), count, count > 1024)
        for row, count in zip(rows, counts)
    ]
    result_df = count_tokens(
        create_documents_df(spark, rows),
        load_tokenizer(get_tokenizer_path("byte_bpe_50k.json")),
    )
    assert collect_sorted_rows(result_df) == sort_rows(expected)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_count_tokens_returns_no_rows_for_empty_input(spark):
    assert (
        count_tokens(
            create_documents_df(spark, []),
            load_tokenizer(get_tokenizer_path("byte_bpe_50k.json")),
        ).collect()
        == []
    )
