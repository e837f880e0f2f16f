"""Candidate detection and feature extraction for separating real secrets from false positives."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import Columns, byte_sizes, map_texts
from shoptrail.llm.corpus import sanitize_text
from shoptrail.llm.words import extract_alphanumeric_words
from shoptrail.workspace import discard, materialize

CONTEXT_CHARS = 48
WORD_LENGTHS = range(16, 3, -1)

# These patterns favour recall. Each captures the value in a named group, and matches identically in Python and Arrow.
_CANDIDATE = re.compile(
    "|".join(
        [
            r"(?P<private_key>-----BEGIN [A-Z ]{0,20}KEY-----[A-Za-z0-9+/=\s\\]+-----END [A-Z ]{0,20}KEY-----)",
            r"://[^\s/:@]{1,40}:(?P<url_password>[^\s/@]{4,80})@",
            r"""[:=][ \t]{0,3}["'](?P<quoted_value>[!#-&(-~]{8,})["']""",
            r"(?i:passw(?:or)?d|pwd|secret|token|key)[ \t]{0,3}[:=][ \t]{0,3}"
            r"(?P<assigned_value>[!#-%*+\--:<-Z^-z~]{8,})",
            r"(?P<long_token>[\w+/-]{20,}(?:\.[\w-]{20,})*={0,2})",
        ]
    ),
    re.ASCII,
)
# Prefixes of well-known service tokens, JWTs and private keys.
TOKEN_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "ghs_",
    "github_pat_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "rk_live_",
    "sk-",
    "hf_",
    "npm_",
    "eyJ",
)
_PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE")
# Keywords in the context, value or path that make a secret more or less likely.
_SECRET_WORD = re.compile(
    r"(api|access|secret)?(key|token)s?|secrets?|pass(word|wd|phrase)?|pwd|auth\w*|bearer|credentials?"
)
_BENIGN_WORD = re.compile(
    r"sha|md|hash|checksum|digest|commit|revision|etag|integrity|[gu]?u?id|version|name|path|file|url|class|type|title"
    r"|public|example|sample|dummy|fake|format"
)
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|your|change_?me|placeholder|redacted|x{5}|\*{4}|^[<{\[]|^\$[{(]|_here"
)
_BENIGN_PATH = re.compile(
    r"test|spec|fixture|mock|example|sample|docs?\b|readme|lock\b|\.sum$"
)
_SETTINGS_PATH = re.compile(
    r"\.env|config|settings|secret|credential|deploy|prod|\.(ya?ml|ini|properties|tfvars|pem)$"
)


class Finding(NamedTuple):
    """A candidate value with its surrounding context and document path."""

    value: str
    before: str
    after: str
    path: str


class Candidate(NamedTuple):
    """A finding with its row index, its span in code points, and the rule that matched it."""

    row: int
    start: int
    end: int
    kind: str
    finding: Finding


@dataclass(frozen=True)
class LanguageModel:
    """A model of ordinary text: its most frequent words and the surprisal of each byte bigram in a word."""

    dictionary: frozenset[str]
    surprise: np.ndarray

    def coverage(self, value: str) -> float:
        """Return the fraction of ``value`` covered by dictionary words, using greedy longest match."""
        covered = pos = 0
        while pos < len(value):
            word = next(
                (
                    part
                    for size in WORD_LENGTHS
                    if (part := value[pos : pos + size]) in self.dictionary
                ),
                "",
            )
            covered += len(word)
            pos += len(word) or 1
        return covered / max(len(value), 1)

    def mean_surprise(self, value: str) -> float:
        """Return the mean surprisal, in bits, of the byte bigrams in ``value``."""
        codes = np.frombuffer(value.encode(), np.uint8)
        return float(self.surprise[codes[:-1], codes[1:]].sum()) / max(
            len(codes) - 1, 1
        )


def fit_language_model(
    documents: DataFrame, dictionary_size: int = 50_000
) -> LanguageModel:
    """Fit a language model from the word and byte bigram counts of all documents."""
    word_counts = map_texts(
        documents.select(sanitize_text().alias("text")),
        _count_words,
        "text string, uses long",
    )
    word_counts = materialize(
        word_counts.groupBy("text").agg(F.sum("uses").alias("uses"))
    )
    alphabetic_words = word_counts.filter(
        F.col("text").rlike(f"^[a-z]{{{min(WORD_LENGTHS)},{max(WORD_LENGTHS)}}}$")
    )
    dictionary = (
        alphabetic_words.orderBy(F.desc("uses"), "text")
        .limit(dictionary_size)
        .toArrow()["text"]
        .to_pylist()
    )

    bigrams = (
        map_texts(word_counts, _count_transitions, "pair long, uses double")
        .groupBy("pair")
        .sum("uses")
        .toArrow()
    )
    discard(word_counts)
    counts = np.full((256, 256), 0.01)
    counts.ravel()[bigrams[0].to_numpy()] += bigrams[1].to_numpy()
    return LanguageModel(
        frozenset(dictionary),
        np.log2(counts.sum(axis=1, keepdims=True) / counts).astype(np.float32),
    )


def find_candidates(texts: pa.Array, paths: pa.Array) -> Iterator[Candidate]:
    """Yield the non-overlapping candidate secrets in ``texts``, in order."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _CANDIDATE.pattern)
    ).to_pylist():
        text = texts[row].as_py()
        path = paths[row].as_py()
        for match in _CANDIDATE.finditer(text):
            start, end = match.span(match.lastgroup)
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[end : end + CONTEXT_CHARS]
            yield Candidate(
                row,
                start,
                end,
                match.lastgroup,
                Finding(text[start:end], before, after, path),
            )


def features(finding: Finding, language_model: LanguageModel) -> list[float]:
    """Build a feature vector from a finding's length, character transitions, dictionary coverage, path and context."""
    value = finding.value
    value_lower = finding.value.lower()
    path = finding.path.lower()
    length = max(len(value), 1)
    char_classes = [
        1 if char.isdigit() else 2 if char.isupper() else 3 if char.islower() else 0
        for char in value
    ]
    before = _tokenize_context(finding.before.rpartition("\n")[2])[::-1]
    after = _tokenize_context(finding.after.partition("\n")[0])
    return [
        len(value),
        sum(count * math.log2(length / count) for count in Counter(value).values())
        / length,
        *(char_classes.count(char_class) / length for char_class in range(4)),
        bool(re.fullmatch(r"[0-9a-f]+", value_lower)),
        sum(left != right for left, right in pairwise(char_classes)) / length,
        sum(ord(right) - ord(left) in (0, 1) for left, right in pairwise(value))
        / length,
        language_model.mean_surprise(value_lower),
        language_model.coverage(value_lower),
        value.startswith(TOKEN_PREFIXES) or bool(_PRIVATE_KEY.match(value)),
        bool(_PLACEHOLDER.search(value_lower)),
        bool(_BENIGN_PATH.search(path)),
        bool(_SETTINGS_PATH.search(path)),
        bool(re.search(r"""[:=][ \t"']*$""", finding.before)),
        _keyword_proximity(_SECRET_WORD, before),
        _keyword_proximity(_SECRET_WORD, before)
        - _keyword_proximity(_BENIGN_WORD, before),
        _keyword_proximity(_BENIGN_WORD, before),
        _keyword_proximity(_BENIGN_WORD, after),
    ]


def _tokenize_context(context: str) -> list[str]:
    return [
        word.lower() for word in re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", context)
    ]


def _keyword_proximity(pattern: re.Pattern, context_words: list[str]) -> float:
    return next(
        (
            1 / distance
            for distance, word in enumerate(context_words[:4], 1)
            if pattern.fullmatch(word)
        ),
        0,
    )


def _count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = extract_alphanumeric_words(batch["text"])
    yield words.vocabulary, np.bincount(words.codes, minlength=len(words.vocabulary))


def _count_transitions(batch: pa.RecordBatch) -> Iterator[Columns]:
    sizes = byte_sizes(batch["text"]) + 1
    codes = np.frombuffer(
        " ".join([*batch["text"].to_pylist(), ""]).encode(), np.uint8
    ).astype(np.int32)
    counts = np.bincount(
        codes[:-1] * 256 + codes[1:], np.repeat(batch["uses"].to_numpy(), sizes)[:-1]
    )
    yield np.flatnonzero(counts), counts[counts > 0]
