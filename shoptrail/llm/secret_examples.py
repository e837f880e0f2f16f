"""Synthetic labelled findings to bootstrap the secret classifier until a team has its own reviewed findings.

Every value is randomly generated or a common placeholder. None is a real credential.
"""

import random
import string
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.secret_features import (
    CONTEXT_CHARS,
    TOKEN_PREFIXES,
    Finding,
    LanguageModel,
)

_HEX = "0123456789abcdef"
_BASE36 = string.ascii_uppercase + string.digits
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"

_SECRET_NAMES = (
    "token api_key apiKey secret client_secret password DB_PASSWORD auth_token SECRET_KEY access_key"
).split()
_BENIGN_NAMES = (
    "commit sha256 md5 checksum etag integrity request_id uuid version name path className public_key"
).split()
_ASSIGNMENTS = (
    '{} = "',
    "{}='",
    '"{}": "',
    "{}: ",
    "{}=",
    "export {}=",
    "the {} is ",
    "{} ",
)
_PLACEHOLDERS = (
    "your_api_key_here YOUR-SECRET-TOKEN changeme <password> ${API_TOKEN} {{secret}} xxxxxxxxxxxxxxxxxxxxxxxx ******** "
    "0123456789abcdef0123456789abcdef 00000000000000000000000000000000 abcdefghijklmnopqrstuvwxyz process.env.TOKEN "
    "os.environ.get settings.SECRET_KEY password undefined [REDACTED]"
).split()
_PATHS = (
    "",
    "",
    "",
    "web",
    "crawl/page.html",
    "src/app.py",
    "lib/client.js",
    ".env",
    "config/prod.yml",
    "deploy.sh",
)
_BENIGN_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "README.md",
    "examples/demo.js",
    "yarn.lock",
    "go.sum",
)
_CODE_WORDS = (
    "abstract account application builder client config content default error factory handler index manager message "
    "number request response server service session string user value window"
).split()


def generate_starter_findings(
    spark: SparkSession, language_model: LanguageModel, count: int = 4_000
) -> DataFrame:
    """Generate synthetic secrets and hard negatives for ``fit_secret_filter``, using corpus words as context."""
    rng = random.Random(0)
    vocabularies = [sorted(language_model.dictionary) or _CODE_WORDS, _CODE_WORDS]
    rows = [
        _generate_example(rng, rng.choice(vocabularies), is_secret=i % 2 == 0)
        for i in range(count)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _generate_example(
    rng: random.Random, words: Sequence[str], is_secret: bool
) -> dict:
    value, name_pools = (
        _generate_secret(rng, words)
        if is_secret
        else _generate_hard_negative(rng, words)
    )
    name = rng.choice(rng.choice(name_pools))
    prefix = (
        name if "://" in name else rng.choice(_ASSIGNMENTS).format(name) if name else ""
    )
    # Mix keywords of the opposite class into the context, so the model learns to rely on the value's own name.
    distractors = (
        [*_BENIGN_NAMES, "example"]
        if is_secret
        else _SECRET_NAMES if name in _BENIGN_NAMES else words
    )
    context = [
        rng.choice(distractors if rng.random() < 0.15 else words) for _ in range(9)
    ]
    before = " ".join(context[: rng.randrange(6)]) + rng.choice("  \n") + prefix
    after = (
        (prefix[-1] if prefix.endswith(("'", '"')) else "")
        + rng.choice("  \n")
        + " ".join(context[5:])
    )
    path = rng.choice(
        _BENIGN_PATHS if rng.random() < (0.05 if is_secret else 0.25) else _PATHS
    )
    return Finding(
        value, before[-CONTEXT_CHARS:], after[:CONTEXT_CHARS], path
    )._asdict() | {"is_secret": is_secret}


def _generate_secret(
    rng: random.Random, words: Sequence[str]
) -> tuple[str, list[Sequence[str]]]:
    """Return a secret value and the pools of names that can precede it. An empty name means it appears in free text."""
    secret_pools = [_SECRET_NAMES]
    any_context_pools = [_SECRET_NAMES, [""], [""], words]
    password = (
        rng.choice(words).title()
        + _random_string(rng, string.digits, 2, 4)
        + _random_string(rng, "!#$%*", 1, 2)
    )
    return rng.choice(
        [
            (
                rng.choice(TOKEN_PREFIXES[:2])
                + _random_string(rng, rng.choice([_BASE36, _BASE36[:27]]), 16),
                any_context_pools,
            ),
            (
                rng.choice(TOKEN_PREFIXES[2:])
                + _random_string(rng, _BASE62, 20, 24, 36, 48, 82, 160),
                any_context_pools,
            ),
            (_random_pem_block(rng, "PRIVATE"), [[""]]),
            (_random_digest(rng), secret_pools),
            (_random_digest(rng), secret_pools),
            (
                _random_string(rng, rng.choice([_BASE62, _BASE64]), 24, 32, 40, 64),
                [*secret_pools, ["Authorization: Bearer", ""]],
            ),
            (
                rng.choice(
                    [password, _random_string(rng, _BASE62 + "!#$%", 10, 12, 16)]
                ),
                [*secret_pools, ["postgres://admin:"]],
            ),
        ]
    )


def _generate_hard_negative(
    rng: random.Random, words: Sequence[str]
) -> tuple[str, list[Sequence[str]]]:
    """Return a benign value that resembles a secret, and the pools of names that can precede it."""
    benign_pools = [_BENIGN_NAMES, [""]]
    any_context_pools = [_SECRET_NAMES, _BENIGN_NAMES, [""], [""], words]
    case_fn = rng.choice([str.lower, str.lower, str.upper, str.title])
    identifier = rng.choice(["", "", "_", "-", "/", "."]).join(
        map(case_fn, rng.choices(words, k=rng.randint(1, 5)))
    )
    sample_token = rng.choice(TOKEN_PREFIXES)
    sample_token += rng.choice(
        ["X" * 16, "x" * 36, _random_string(rng, _BASE36, 9) + "EXAMPLE"]
    )
    return rng.choice(
        [
            (_random_digest(rng), benign_pools),
            (str(uuid.UUID(int=rng.getrandbits(128))), benign_pools),
            (_random_string(rng, string.digits, 8, 13, 20, 24), benign_pools),
            (
                rng.choice(
                    [
                        _random_string(rng, _BASE64, 28, 44, 88),
                        _random_pem_block(rng, "PUBLIC"),
                    ]
                ),
                [_BENIGN_NAMES],
            ),
            (identifier, any_context_pools),
            (case_fn("".join(rng.choices(words, k=3))), [[""]]),
            (
                rng.choice([sample_token, *rng.choices(_PLACEHOLDERS, k=2)]),
                [_SECRET_NAMES, ["", "mysql://user:"]],
            ),
        ]
    )


def _random_string(rng: random.Random, alphabet: str, *lengths: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.choice(lengths)))


def _random_digest(rng: random.Random) -> str:
    return _random_string(rng, rng.choice([_HEX, _HEX, _HEX.upper()]), 32, 40, 64)


def _random_pem_block(rng: random.Random, key_type: str) -> str:
    return f"-----BEGIN {key_type} KEY-----\n{_random_string(rng, _BASE64, 64, 128, 256)}\n-----END {key_type} KEY-----"
