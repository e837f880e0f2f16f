"""Tests for matching obfuscated terms and fitting a toxicity lexicon. The insults are synthetic test data."""

import random

import pyarrow as pa
import pytest

from shoptrail.llm.lexicon import STARTER_LEXICON, fold, normalize_words
from shoptrail.llm.toxicity import fit_lexicon, score_toxicity, toxicity_scores
from shoptrail.sources.tables import table_path
from tests.comparing import collect_sorted_rows
from tests.llm.texts import create_documents_df, generate_text, table


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOTS!! stupid,stupid", ["idiot*", "stupid", "stupid"]),
        (
            "1d10t, m0r0n, $tup!d, 1oser, worthle$$",
            ["idiot*", "moron*", "stupid", "loser", "worthless"],
        ),
        ("ѕtuріd ｓｃｕｍ mo​ron", ["stupid", "scum", "moron*"]),
        ("shut \n up, scum$$$", ["shut up", "scum"]),
        ("an oxymoron, a closer look, 5 7 455", []),
        ("the trash can holds trash; garbage collection is idiot-proof", ["trash"]),
    ],
)
def test_matches_obfuscated_terms_and_skips_allowlisted_phrases(text, terms):
    assert STARTER_LEXICON.hits(fold(pa.array([text]))[0].as_py()) == terms


def test_batch_normalization_matches_per_text_normalization():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aLlÉéßÿ1!$ .,_\nо", k=rng.randrange(12)))
        for _ in range(3_000)
    ]
    assert fold(pa.array(texts)).to_pylist() == [
        " ".join(normalize_words(text)) for text in texts
    ]


def test_scoring_normalizes_by_length_and_handles_edge_cases(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "you moron"),
        (3, "you moron"),
        (None, "fine"),
        (4, generate_text(0, 30_000) + " moron"),
    ]
    scores = collect_sorted_rows(score_toxicity(create_documents_df(spark, rows)))
    expected = [(None, 0, 0), (1, 0, 0), (2, 0, 0), (3, 1, 1), (3, 1, 1), (4, 0, 1)]
    assert [
        (doc_id, predicted, n_hits) for doc_id, _, predicted, n_hits, _ in scores
    ] == expected
    assert 0 == scores[1][1] < scores[5][1] < scores[3][1] < 1


def test_learns_new_toxic_terms_from_training_labels_only(spark, tmp_path):
    rng = random.Random(0)
    rows = [(1_000, None)]
    labels = [(1_000, 0), (None, 1), (1, None)]
    for doc_id in range(400):
        insults = (
            rng.choices(["zorkhead", "zorkface", "quux"], k=3)
            if doc_id % 5 == 0
            else ["clown"]
        )
        rows.append((doc_id, " ".join([generate_text(doc_id, 40), *insults])))
        labels.append((doc_id, int(doc_id % 5 == 0)))
    create_documents_df(spark, rows).write.parquet(table_path(tmp_path, "documents"))
    # Flip the held-out labels to check for leakage: they must not affect the scores.
    labels_df = table(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    labels_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    labels_df.write.parquet(table_path(tmp_path, "labels"))

    scores = toxicity_scores(spark, str(tmp_path)).filter("doc_id < 400").collect()
    assert 70 < sum(row.held_out for row in scores) < 130
    assert all(
        row.score > 0.9 if row.doc_id % 5 == 0 else row.score < 0.05 for row in scores
    )


def test_empty_input_returns_starter_lexicon_and_no_scores(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        fit_lexicon(empty_df, table(spark, [], doc_id=pa.int64(), toxic=pa.int32()))
        == STARTER_LEXICON
    )
    assert score_toxicity(empty_df).collect() == []
