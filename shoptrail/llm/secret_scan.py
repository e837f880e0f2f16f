"""Secret detection and redaction. Broad regex rules find candidates, and a random forest removes false positives."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.batches import Columns, map_texts
from shoptrail.llm.corpus import read_corpus_table, sanitize_text
from shoptrail.llm.forest import RandomForest, fit_forest
from shoptrail.llm.secret_examples import generate_starter_findings
from shoptrail.llm.secret_features import (
    Candidate,
    Finding,
    LanguageModel,
    find_candidates,
    features,
    fit_language_model,
)

REDACTED = "[REDACTED]"
CANDIDATES_PER_BATCH = 4_096


@dataclass(frozen=True)
class SecretFilter:
    """A random forest classifier and the language model used to compute its features."""

    language: LanguageModel
    forest: RandomForest

    def secrets(
        self, texts: pa.Array, paths: pa.Array, threshold: float
    ) -> Iterator[tuple[Candidate, float]]:
        """Yield ``(candidate, score)`` for each candidate that scores at least ``threshold``."""
        for batch in batched(find_candidates(texts, paths), CANDIDATES_PER_BATCH):
            scores = self.forest.probabilities(
                np.array(
                    [features(candidate.finding, self.language) for candidate in batch]
                )
            )
            yield from (
                (candidate, score)
                for candidate, score in zip(batch, scores)
                if score >= threshold
            )


def fit_secret_filter(
    findings: DataFrame,
    language_model: LanguageModel,
    max_findings: int = 20_000,
    num_trees: int = 40,
) -> SecretFilter:
    """Train on findings with ``value``, ``before``, ``after``, ``path`` and the label ``is_secret``.

    At most ``max_findings`` distinct findings are sampled by hash. Null strings are treated as empty, and unlabelled
    findings are ignored. Both classes must be present.
    """
    text_columns = [sanitize_text(name).alias(name) for name in Finding._fields]
    labelled = (
        findings.select(*text_columns, F.col("is_secret").cast("boolean"))
        .dropna()
        .distinct()
    )
    sample = (
        labelled.orderBy(F.xxhash64(*labelled.columns)).limit(max_findings).collect()
    )
    labels = np.array([row.is_secret for row in sample], int)
    if len(set(labels)) < 2:
        raise ValueError(
            "the labelled findings must hold both secrets and false alarms"
        )
    feature_matrix = np.array(
        [features(Finding(*row[:-1]), language_model) for row in sample]
    )
    return SecretFilter(
        language_model,
        fit_forest(findings.sparkSession, feature_matrix, labels, num_trees),
    )


def fit_corpus_secret_filter(
    documents: DataFrame, reviewed: DataFrame | None = None
) -> SecretFilter:
    """Fit a language model on ``documents``, then train the filter on synthetic and any ``reviewed`` findings."""
    language_model = fit_language_model(documents)
    findings = generate_starter_findings(documents.sparkSession, language_model)
    if reviewed is not None:
        findings = findings.union(
            reviewed.select(*Finding._fields, F.col("is_secret").cast("boolean"))
        )
    return fit_secret_filter(findings, language_model)


def find_secrets(
    documents: DataFrame,
    model: SecretFilter,
    path: Column | str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan the full text of each document for secrets, without a shuffle. ``path`` is the source path column.

    Returns ``doc_id``, ``start`` and ``end`` in code points, ``kind`` and ``score``, plus the ``value``, ``before``,
    ``after`` and ``path`` needed for manual review and for training with ``fit_secret_filter``. A threshold of 0
    returns all candidates. Null texts and paths are treated as empty, and rows with a null or duplicate id are
    scanned like any other.
    """

    def scan_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        rows = [
            (
                batch["doc_id"][secret.row].as_py(),
                secret.start,
                secret.end,
                secret.kind,
                score,
                *secret.finding,
            )
            for secret, score in model.secrets(batch["text"], batch["path"], threshold)
        ]
        if rows:
            yield [list(column) for column in zip(*rows)]

    texts = documents.select(
        F.col("doc_id").cast("long"),
        sanitize_text().alias("text"),
        _path_or_empty(path).alias("path"),
    )
    finding_ddl = ", ".join(f"{name} string" for name in Finding._fields)
    return map_texts(
        texts,
        scan_batch,
        f"doc_id long, start long, end long, kind string, score double, {finding_ddl}",
    )


def redact_secrets(
    documents: DataFrame,
    model: SecretFilter,
    path: Column | str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace every secret in ``text`` with ``REDACTED``. Preserves all rows, columns and null texts."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array, paths: pa.Array) -> pa.Array:
        has_secret = np.zeros(len(texts), bool)
        redacted = []
        secrets = (secret for secret, _ in model.secrets(texts, paths, threshold))
        for row, row_secrets in groupby(secrets, lambda secret: secret.row):
            text, offsets = texts[row].as_py(), [
                0,
                *(pos for secret in row_secrets for pos in (secret.start, secret.end)),
                None,
            ]
            redacted.append(
                REDACTED.join(text[start:end] for start, end in batched(offsets, 2))
            )
            has_secret[row] = True
        return pc.replace_with_mask(texts, has_secret, pa.array(redacted, texts.type))

    return documents.withColumn(
        "text", redact(F.make_valid_utf8("text"), _path_or_empty(path))
    )


def secret_findings(
    spark: SparkSession,
    data_dir: str,
    reviewed: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Report the location of each secret in the corpus, with a SHA-256 digest instead of its value.

    ``reviewed`` is the path to a Parquet table of labelled findings to add to the training data.
    """
    documents = read_corpus_table(spark, data_dir)
    model = fit_corpus_secret_filter(
        documents, spark.read.parquet(reviewed) if reviewed else None
    )
    findings = find_secrets(documents, model, "source", threshold)
    return findings.select(
        "doc_id",
        "start",
        "end",
        "kind",
        "score",
        F.sha2("value", 256).alias("value_sha256"),
    )


def _path_or_empty(path: Column | str | None) -> Column:
    return F.lit("") if path is None else sanitize_text(path)
