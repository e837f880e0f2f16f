"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve their input columns. The first stage drops null and blank texts; the other stages pass them through.

Each stage tunes Spark's buffer sizes for large rows, unless the session already sets them. The settings are left in
place because the caller evaluates the stage's result lazily. ``run`` restores the previous settings when it finishes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.batches import TEXT_BUFFER_CONFIG
from shoptrail.llm.corpus import read_corpus_table
from shoptrail.llm.decontamination import drop_leaks
from shoptrail.llm.jaccard import drop_near_duplicates
from shoptrail.llm.packing import split_into_pieces, pack_pieces
from shoptrail.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    read_trusted_documents,
)
from shoptrail.llm.secret_scan import fit_corpus_secret_filter, redact_secrets
from shoptrail.llm.tokens import load_tokenizer
from shoptrail.settings import default_settings, apply_default_settings
from shoptrail.sinks.tables import replace_table
from shoptrail.workspace import new_scratch_path, temporary_intermediates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without trusted documents, drop only blank ones."""
    apply_default_settings(spark, TEXT_BUFFER_CONFIG)
    return filter_by_quality(
        docs, fit_quality_model(docs, read_trusted_documents(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by 5-word shingles at Jaccard threshold 0.8 and keep one row per cluster, the lowest id."""
    apply_default_settings(spark, TEXT_BUFFER_CONFIG)
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    apply_default_settings(spark, TEXT_BUFFER_CONFIG)
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No documents are dropped."""
    apply_default_settings(spark, TEXT_BUFFER_CONFIG)
    redacted_df = redact_secrets(
        docs,
        fit_corpus_secret_filter(docs),
        "source" if "source" in docs.columns else None,
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return one row per piece, with its token ``ids``.

    A sequence consists of the pieces of a ``sequence_id``, ordered by ``offset``. ``assemble_sequences`` merges them.
    """
    apply_default_settings(spark, TEXT_BUFFER_CONFIG)
    return pack_pieces(
        split_into_pieces(docs, load_tokenizer()).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        with default_settings(spark, TEXT_BUFFER_CONFIG), temporary_intermediates(
            spark
        ):
            docs = replace_table(
                stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return docs
