"""Tests for each stage of the corpus pipeline. The credential and low-quality documents are synthetic."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

import corpus_pipeline
from shoptrail.llm.batches import BATCH_BYTES, TEXT_BUFFER_CONFIG
from shoptrail.llm.secret_scan import REDACTED
from shoptrail.sources.tables import table_path
from shoptrail.workspace import materialize
from tests.llm.texts import (
    create_documents_df,
    generate_text,
    table,
    get_tokenizer_path,
)


@pytest.fixture(autouse=True)
def tokenizer_is_at_hand():
    get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(autouse=True)
def buffer_sizes_are_taken_back(spark):
    yield
    for key in TEXT_BUFFER_CONFIG:
        spark.conf.unset(key)


def write_corpus(spark, data_dir, rows, trusted_ids):
    corpus_df = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    corpus_df.write.parquet(table_path(data_dir, "documents"))
    create_documents_df(
        spark, [(0, generate_text(999, 30))], id_column="item_id"
    ).write.parquet(table_path(data_dir, "benchmark"))
    labels_df = table(
        spark,
        [(doc_id, 1) for doc_id in trusted_ids],
        doc_id=pa.int64(),
        quality=pa.int32(),
    )
    labels_df.write.parquet(table_path(data_dir, "labels"))
    return spark.read.parquet(table_path(data_dir, "documents"))


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    credential = hashlib.sha1(b"made up").hexdigest()
    clean_docs = {
        doc_id: generate_text(doc_id, 60 + doc_id) for doc_id in range(200)
    } | {None: generate_text(500, 100)}
    clean_docs[300] = f'{generate_text(300, 200)} token = "{credential}"'
    removed_by_stage = [
        {
            400: None,
            401: "",
            **{
                doc_id: generate_text(doc_id, 90).upper().replace(" ", "!! ")
                for doc_id in range(410, 450)
            },
        },
        {500: clean_docs[100], 501: clean_docs[100] + " The end."},
        {600: f"{generate_text(600, 90)} {generate_text(999, 30)}"},
        {},
    ]
    remaining_docs = clean_docs | {
        doc_id: text
        for stage_docs in removed_by_stage
        for doc_id, text in stage_docs.items()
    }
    docs_df = write_corpus(
        spark, tmp_path, list(remaining_docs.items()), range(0, 200, 2)
    )
    for (_, stage), removed_docs in zip(corpus_pipeline.STAGES, removed_by_stage):
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, str(tmp_path))
        )
        remaining_docs = {
            doc_id: text
            for doc_id, text in remaining_docs.items()
            if doc_id not in removed_docs
        }
        rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes and {row.doc_id for row in rows} == set(
            remaining_docs
        )
    assert all(
        row.text == clean_docs[row.doc_id].replace(credential, REDACTED) for row in rows
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](
            spark, docs_df, str(tmp_path)
        ).collect()
    } == set(clean_docs)


def test_packing_preserves_all_tokens(spark, tmp_path):
    texts = {
        1: generate_text(1, 3_000),
        2: generate_text(2, 40),
        3: generate_text(3, 70),
    }
    pieces = corpus_pipeline.pack_sequences(
        spark, create_documents_df(spark, list(texts.items())), str(tmp_path)
    ).collect()
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    for doc_id, text in texts.items():
        token_bytes = b"".join(
            row.ids
            for row in sorted(pieces, key=lambda row: row.piece)
            if row.doc_id == doc_id
        )
        assert np.frombuffer(token_bytes, "<u4").tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ]
    assert all(
        row.ids_crc32 == zlib.crc32(row.ids) and row.offset + row.length <= 1024
        for row in pieces
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert all(spark.conf.get(key, None) is None for key in TEXT_BUFFER_CONFIG)


def test_stage_limits_arrow_batch_size_and_preserves_session_overrides(spark, tmp_path):
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "77")
    corpus_pipeline.filter_quality(
        spark, write_corpus(spark, tmp_path, [], []), str(tmp_path)
    )
    texts_df = spark.range(0, 2_000, 1, 1).selectExpr(
        "concat(id, repeat(' word', 2000)) AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    assert max(row.size for row in batch_sizes_df.collect()) <= 2 * BATCH_BYTES
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "77"
