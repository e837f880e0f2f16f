"""A text quality classifier trained with positive-unlabelled (PU) learning, without negative examples.

The unlabelled corpus is a mixture of high-quality (positive) and low-quality (negative) text. Given the positive class
``prior``, the negative risk is the loss on the corpus minus ``prior`` times the loss on the trusted documents. Training
minimises this unbiased risk with a non-negativity correction, following Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017). The prior comes from the best-bin estimator of Garg et al., "Mixture Proportion
Estimation and PU Learning" (2021).

Training uses every unlabelled document. The corpus is hash-partitioned into shards, each task runs gradient descent on
its shard, and the weights are averaged between epochs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.batches import Columns, list_array, map_groups, apply_text_udf
from shoptrail.llm.corpus import in_fold, read_corpus_table, row_key
from shoptrail.llm.text_signals import SIGNALS, compute_text_signals
from shoptrail.workspace import discard, materialize_with_metrics

RAMPS = 8
ROWS_PER_SHARD = 20_000
EPOCHS = 2
STEPS_PER_EPOCH = 150
LEARNING_RATE = 0.1
# Weight decay, divided by the number of trusted documents so that smaller samples get stronger regularisation.
SMOOTHING = 0.1
CUT_POINTS = 20


@dataclass(frozen=True)
class QualityModel:
    """An additive piecewise linear model over the text signals, with the positive class prior used in training."""

    weights: np.ndarray
    prior: float

    def probabilities(self, signals: np.ndarray) -> np.ndarray:
        """Return the probability that each text is high quality. Texts without words score 0."""
        logits = (_ramp_features(signals) * self.weights).sum(axis=1)
        return np.where(signals.any(axis=1), _sigmoid(logits), 0.0)

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the quality probability of the full text. Null, empty or blank texts score 0."""
        return apply_text_udf(
            lambda texts: pa.array(self.probabilities(compute_text_signals(texts))),
            "double",
            text,
        )


def fit_quality_model(
    documents: DataFrame, trusted: DataFrame, max_trusted: int = 20_000
) -> QualityModel:
    """Train on all ``documents`` as unlabelled examples, and on those whose ``doc_id`` is in ``trusted`` as positives.

    At most ``max_trusted`` trusted documents are sampled by hash. Texts without words are excluded and rows are
    deduplicated. With fewer than three trusted documents, training is skipped and all texts with words
    score 0.5.
    """
    signals = apply_text_udf(_compute_signal_lists, "array<float>", "text")
    unlabelled, metrics = materialize_with_metrics(
        documents.filter(F.col("text").rlike(r"\S"))
        .select(row_key().alias("row_key"), "doc_id", signals.alias("signals"))
        .distinct(),
        texts=F.count("*"),
    )
    sample = (
        unlabelled.join(trusted.select("doc_id").distinct(), "doc_id")
        .orderBy("row_key")
        .limit(max_trusted)
    )
    positives = _to_signal_matrix(sample.toArrow())
    model = QualityModel(np.zeros(len(SIGNALS) * RAMPS + 1), 0.5)
    if len(positives) >= 3:
        shards = unlabelled.withColumn(
            "shard", F.pmod("row_key", -(-metrics["texts"] // ROWS_PER_SHARD))
        )
        # With a prior of 0.5 the model ranks texts by similarity to the positives. Estimate the true prior from that.
        holdout_mask = np.arange(len(positives)) % 3 == 0
        ranker = _train_epoch(shards, positives[~holdout_mask], model)
        model = QualityModel(
            ranker.weights, _estimate_prior(shards, positives[holdout_mask], ranker)
        )
        for _ in range(EPOCHS):
            model = _train_epoch(shards, positives, model)
    discard(unlabelled)
    return model


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each row, including rows with a null or duplicate id."""
    scores = documents.select("doc_id", model.score().alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score at least ``threshold``. Preserves all columns and does not shuffle."""
    return documents.filter(model.score() >= threshold)


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the high-quality documents, excluding the 20% holdout fold."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~_is_held_out()
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score the quality of every document with a model trained without negative labels."""
    documents = read_corpus_table(spark, data_dir)
    scores = score_quality(
        documents,
        fit_quality_model(documents, read_trusted_documents(spark, data_dir)),
        threshold,
    )
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Compute the gradient of the non-negative PU risk under logistic loss.

    If the estimated negative-class risk is below zero, the model is overfitting the positives, so the returned
    gradient makes the next step increase that estimate instead.
    """
    positive_logits = positives @ weights
    unlabelled_logits = unlabelled @ weights
    negative_risk = (
        np.logaddexp(0, unlabelled_logits).mean()
        - prior * np.logaddexp(0, positive_logits).mean()
    )
    unlabelled_gradient = _sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled)
    if negative_risk < 0:
        return (
            prior * _sigmoid(positive_logits) @ positives / len(positives)
            - unlabelled_gradient
        )
    # For a positive example, the losses under the positive and negative labels differ by exactly its logit.
    return unlabelled_gradient - prior * np.ones_like(
        positive_logits
    ) @ positives / len(positives)


def _train_epoch(
    shards: DataFrame, positives: np.ndarray, model: QualityModel
) -> QualityModel:
    """Run Adam on every shard from the same initial weights, and average the results weighted by shard size."""

    def train_shard(shard: pa.Table) -> Columns:
        trusted = _ramp_features(positives)
        unlabelled = _ramp_features(_to_signal_matrix(shard))
        weights = model.weights.astype(np.float32)
        # Centred features converge much faster. Adjust the bias to compensate, and undo the adjustment after training.
        feature_means = trusted[:, 1:].mean(axis=0)
        trusted[:, 1:] -= feature_means
        unlabelled[:, 1:] -= feature_means
        weights[0] += weights[1:] @ feature_means
        first_moment = np.zeros_like(weights)
        second_moment = np.zeros_like(weights)
        for step in range(1, STEPS_PER_EPOCH + 1):
            gradient = risk_gradient(weights, trusted, unlabelled, model.prior)
            gradient[1:] += (SMOOTHING / len(trusted) + 1e-4) * weights[1:]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            lr = LEARNING_RATE * (1 - step / STEPS_PER_EPOCH)
            weights -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
            )
        weights[0] -= weights[1:] @ feature_means
        return (
            np.arange(len(weights)),
            weights.astype(float),
            np.full(len(weights), len(shard)),
        )

    shard_weights = map_groups(
        shards, ["shard"], train_shard, "place long, weight double, rows long"
    )
    mean_weights = shard_weights.groupBy("place").agg(
        F.sum(F.col("weight") * F.col("rows")) / F.sum("rows")
    )
    return QualityModel(
        np.round([weight for _, weight in sorted(mean_weights.collect())], 6),
        model.prior,
    )


def _estimate_prior(
    shards: DataFrame, positives: np.ndarray, ranker: QualityModel
) -> float:
    """Estimate the prior as the ratio of unlabelled to positive pass rates at a threshold that no negative reaches."""
    scores = ranker.probabilities(positives)
    thresholds = np.quantile(scores, np.arange(CUT_POINTS) / CUT_POINTS, method="lower")

    def count_above_thresholds(shard: pa.Table) -> Columns:
        num_above = (
            ranker.probabilities(_to_signal_matrix(shard))[:, None] >= thresholds
        ).sum(axis=0)
        return np.arange(CUT_POINTS), num_above, np.full(CUT_POINTS, len(shard))

    counts = map_groups(
        shards, ["shard"], count_above_thresholds, "cut long, above long, rows long"
    )
    pass_rates = counts.groupBy("cut").agg(F.sum("above") / F.sum("rows")).collect()
    unlabelled_rates = np.array([rate for _, rate in sorted(pass_rates)])
    positive_rates = (scores[:, None] >= thresholds).sum(axis=0) / (len(scores) + 1)
    sampling_error = np.sqrt(2 / len(scores))
    best_bin = np.argmin((unlabelled_rates + sampling_error) / positive_rates)
    return float(
        np.clip(unlabelled_rates[best_bin] / positive_rates[best_bin], 0.01, 0.99)
    )


def _is_held_out() -> Column:
    return in_fold(0, 5)


def _compute_signal_lists(texts: pa.Array) -> pa.Array:
    return list_array(
        np.arange(len(texts) + 1) * len(SIGNALS), compute_text_signals(texts).ravel()
    )


def _to_signal_matrix(table: pa.Table) -> np.ndarray:
    """Return the signals as a matrix, sorted by ``row_key`` so the result does not depend on input order."""
    return (
        pc.list_flatten(table.sort_by("row_key")["signals"])
        .to_numpy()
        .reshape(-1, len(SIGNALS))
    )


def _ramp_features(signals: np.ndarray) -> np.ndarray:
    """Build a bias column plus ``RAMPS`` features per signal that rise from 0 to 1 in sequence, steepest first."""
    ramps = np.clip(
        np.sqrt(signals)[:, :, None] * RAMPS - np.arange(RAMPS, dtype=np.float32), 0, 1
    )
    return np.hstack(
        [np.ones((len(signals), 1), np.float32), ramps.reshape(len(signals), -1)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
