"""Tests for the positive-unlabelled (PU) quality classifier. Low-quality examples are deliberately corrupted prose."""

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm import quality
from shoptrail.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    quality_scores,
    risk_gradient,
    score_quality,
)
from shoptrail.llm.text_signals import SIGNALS, compute_text_signals
from shoptrail.sources.tables import table_path
from tests.comparing import collect_sorted_rows
from tests.llm.texts import create_documents_df, generate_text

CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:3] * 40),
)


def test_text_signals_match_expected_values():
    signals = compute_text_signals(pa.array(["", "GO GO GO the end.", "end. a"]))
    signals_by_name = dict(zip(SIGNALS, signals[1]))
    assert not signals[0].any() and signals[2][SIGNALS.index("repeated_words")] == 0
    names = (
        "shouted_words",
        "sentence_ends",
        "repeated_words",
        "top_word",
        "repeated_pairs",
        "repeated_phrases",
    )
    assert [signals_by_name[name] for name in names] == pytest.approx(
        [0.6, 0.2, 0.4, 0.4, 0.2, 0]
    )


@pytest.mark.parametrize(("shift", "overfitted"), [(0.0, False), (3.0, True)])
def test_non_negative_risk_gradient_matches_finite_differences(shift, overfitted):
    rng = np.random.default_rng(0)
    positives = rng.normal(shift, size=(50, 3))
    unlabelled = rng.normal(size=(80, 3))
    weights = np.ones(3)

    def objective(weights: np.ndarray) -> float:
        negative_risk = (
            np.logaddexp(0, unlabelled @ weights).mean()
            - 0.6 * np.logaddexp(0, positives @ weights).mean()
        )
        assert (negative_risk < 0) == overfitted
        return (
            -negative_risk
            if overfitted
            else 0.6 * np.logaddexp(0, -positives @ weights).mean() + negative_risk
        )

    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    assert risk_gradient(weights, positives, unlabelled, 0.6) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_rejects_low_quality_text_without_negative_labels(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_SHARD", 700)
    texts = [
        (doc_id, generate_text(doc_id, 20 + doc_id % 150)) for doc_id in range(1_200)
    ]
    rows = [
        (doc_id, CORRUPTIONS[doc_id % 10](text) if doc_id % 10 < 3 else text)
        for doc_id, text in texts
    ]
    edge_cases = [
        (2_000, None),
        (2_001, " "),
        (None, generate_text(1, 90)),
        rows[5],
        (2_005, generate_text(2, 30_000)),
    ]
    corpus_df = create_documents_df(spark, rows + edge_cases)
    model = fit_quality_model(
        corpus_df, corpus_df.filter("doc_id % 10 >= 3 AND doc_id < 600")
    )
    assert model.prior == pytest.approx(0.7, abs=0.05)

    scores = score_quality(corpus_df, model).collect()
    assert len(scores) == len(rows + edge_cases) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert all(
        row.predicted == (row.doc_id is None or row.doc_id % 10 >= 3)
        for row in scores
        if row.doc_id != 2_005
    )


def test_drops_only_blank_documents_without_positive_examples(spark):
    corpus_df = create_documents_df(spark, [(1, "some words"), (2, None)])
    assert collect_sorted_rows(
        filter_by_quality(corpus_df, fit_quality_model(corpus_df, corpus_df.limit(0)))
    ) == collect_sorted_rows(corpus_df.filter("doc_id = 1"))


def test_held_out_recall_on_sample_corpus(spark, sample_shop):
    labels_df = spark.read.parquet(table_path(sample_shop, "labels"))
    held_out = (
        quality_scores(spark, sample_shop)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= min_recall
        )
