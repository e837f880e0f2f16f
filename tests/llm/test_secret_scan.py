"""Tests for secret detection, false-positive filtering and redaction. All credentials are synthetic."""

import random
import string

import numpy as np
import pytest

from shoptrail.llm.forest import fit_forest
from shoptrail.llm.secret_scan import (
    REDACTED,
    fit_corpus_secret_filter,
    find_secrets,
    fit_secret_filter,
    redact_secrets,
)
from tests.comparing import collect_sorted_rows
from tests.llm.texts import create_documents_df, generate_text

_RNG = random.Random(7)


def random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(_RNG.choices(alphabet, k=length))


HEX = "0123456789abcdef"
SECRETS = [
    ('token = "{}"', random_string(40, HEX)),
    ('ann@example.com token = "{}" id', random_string(40, HEX)),
    (
        "é🙂 {} and so on",
        "AKIA" + random_string(16, string.ascii_uppercase + string.digits),
    ),
    ("export GITHUB_TOKEN={}", "ghp_" + random_string(36)),
    ("password: {}", "Tr0ub4dor" + random_string(4)),
    ("redis://app:{}@cache.invalid", random_string(14)),
    ("Authorization: Bearer {}", random_string(48)),
    (
        "{}",
        f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(64)}\n{random_string(64)}\n-----END RSA PRIVATE KEY-----",
    ),
]
NON_SECRETS = [
    f"commit {random_string(40, HEX)}",
    f'sha256 = "{random_string(64, HEX)}"',
    "request 123e4567-e89b-12d3-a456-426614174000",
    'api_key = "put_your_key_here"',
    f'token = "{REDACTED}"',
    "AbstractSessionManagerFactoryBuilder in src/main/resources/application",
    "badefigokumanepirosutave",
]
ROWS = [
    (doc_id, f"{generate_text(doc_id, 200)}\n{line}\n{generate_text(50 + doc_id, 30)}")
    for doc_id, line in enumerate(
        [*(template.format(secret) for template, secret in SECRETS), *NON_SECRETS]
    )
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_corpus_secret_filter(create_documents_df(spark, [*ROWS, (99, None)]))


def test_detects_secrets_and_filters_false_positives(spark, model):
    candidates = find_secrets(
        create_documents_df(spark, ROWS), model, threshold=0
    ).collect()
    assert {row.doc_id for row in candidates} == set(range(len(ROWS)))
    findings = sorted(
        (row.doc_id, ROWS[row.doc_id][1][row.start : row.end])
        for row in candidates
        if row.score >= 0.5
    )
    assert findings == [(doc_id, secret) for doc_id, (_, secret) in enumerate(SECRETS)]


def test_redaction_replaces_only_secrets(spark, model):
    template, secret = SECRETS[0]
    repeated_template = f"{template}\n{generate_text(0, 20_000)} {template}"
    rows = [
        (1, None),
        (2, ""),
        (None, template),
        (3, repeated_template),
        (3, repeated_template),
        (4, NON_SECRETS[0]),
    ]

    def render_documents(replacement: str):
        return create_documents_df(
            spark,
            [
                (doc_id, text and text.replace("{}", replacement))
                for doc_id, text in rows
            ],
        )

    assert collect_sorted_rows(
        redact_secrets(render_documents(secret), model, "path")
    ) == collect_sorted_rows(render_documents(REDACTED))
    assert find_secrets(create_documents_df(spark, []), model).collect() == []


def test_filter_learns_path_features_from_labelled_findings(spark, model):
    documents_df = create_documents_df(
        spark,
        [(doc_id, f'token = "{random_string(40, HEX)}"') for doc_id in range(120)],
    )
    documents_df = documents_df.selectExpr(
        "doc_id", "text", "if(doc_id % 2 = 0, NULL, 'tests/fixtures.py') AS file"
    )
    labelled_df = find_secrets(
        documents_df.filter("doc_id < 100"), model, "file", 0
    ).selectExpr("*", "path = '' AS is_secret")
    retrained_model = fit_secret_filter(labelled_df, model.language)
    findings_df = find_secrets(
        documents_df.filter("doc_id >= 100"), retrained_model, "file"
    )
    assert collect_sorted_rows(findings_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(100, 120, 2)
    ]
    with pytest.raises(ValueError, match="both"):
        fit_secret_filter(labelled_df.limit(0), model.language)


def test_forest_generalizes_feature_interaction_to_held_out_rows(spark):
    features = np.random.default_rng(0).normal(size=(900, 4))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    forest = fit_forest(spark, features[:600], labels[:600], 20)
    assert np.mean((forest.probabilities(features[600:]) > 0.5) == labels[600:]) > 0.9
