"""Helpers for building small test corpora. All texts, labels and credentials in this directory are synthetic."""

import os
import random
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.workspace import materialize

_SYLLABLES = "ba de fi go ku ma ne pi ro su ta ve".split()
WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ["", *_SYLLABLES]
]
# Column names that the operators use internally, included to expose name collisions.
CONFLICTING_COLUMNS = (
    "row_key",
    "row",
    "score",
    "key",
    "count",
    "words",
    "length",
    "slot",
    "bits",
    "first",
    "path",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words mixed with stop words."""
    rng = random.Random(seed)
    words = [
        rng.choice(["the", "of", "and", "to"] if rng.random() < 0.25 else WORDS)
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def table(
    spark: SparkSession,
    rows: Sequence[tuple],
    num_partitions: int = 2,
    **column_types: pa.DataType
) -> DataFrame:
    """Create a materialized DataFrame from rows and Arrow column types."""
    arrow_table = pa.table(
        [[row[i] for row in rows] for i in range(len(column_types))],
        schema=pa.schema(column_types),
    )
    return materialize(spark.createDataFrame(arrow_table).coalesce(num_partitions))


def create_documents_df(
    spark: SparkSession,
    rows: Sequence[tuple],
    num_partitions: int = 2,
    id_column: str = "doc_id",
) -> DataFrame:
    """Create a DataFrame of IDs and texts, with extra columns that collide with internal column names."""
    documents_df = table(
        spark, rows, num_partitions, **{id_column: pa.int64(), "text": pa.string()}
    )
    return documents_df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path to a public tokenizer file, or skip the test if TOKENIZER_DIR is not set."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)
