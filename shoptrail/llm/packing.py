"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

Spark counts the pieces of each length, ``bin_packing`` builds a global plan from that histogram, and Spark assigns
the pieces to the planned slots. Packing efficiency is therefore independent of the number of executors.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import Columns, map_texts, sizes_to_offsets, concat_ranges
from shoptrail.llm.bin_packing import BinPattern, plan_bins
from shoptrail.llm.corpus import select_keyed_texts, read_corpus_table
from shoptrail.llm.tokens import Tokenizer, load_tokenizer
from shoptrail.operators.joins import get_shuffle_partitions
from shoptrail.workspace import materialize

ID_BYTES = 4


def split_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into pieces of ``capacity`` tokens (the first may be shorter).

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (packed little-endian uint32). Null or empty text
    yields a single piece containing only ``end_id``. Rows with a null or duplicate id are processed like any other,
    and other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        encoded = tokenizer.encode(batch["text"])
        ids = np.insert(
            encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        ).astype("<u4", copy=False)
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64) + 1
        piece_counts = -(-token_counts // capacity)
        row_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        stops = (
            token_counts[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * capacity
        )
        lengths = np.minimum(stops, capacity)
        buffers = [
            None,
            pa.py_buffer((sizes_to_offsets(lengths) * ID_BYTES).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        packed_ids = pa.Array.from_buffers(pa.binary(), len(row_idx), buffers)
        yield batch["doc_id"].take(
            row_idx
        ), piece_idx, stops - lengths, lengths, packed_ids

    return map_texts(
        select_keyed_texts(documents),
        split_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` based on its ``length``, which must be 1 to ``capacity``.

    Existing ``sequence_id`` and ``offset`` columns are replaced, and all others are preserved. Sequences are numbered
    from 0 and filled without gaps. Duplicate rows each get their own slot. Rows of equal length are interchangeable,
    so input partitioning affects which of them share a sequence, but not the number of sequences.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    # Most pieces are full length, so salt the ranking window (``lane``) to avoid skew. Hashing the partition id
    # spreads out duplicate rows.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), "row"), 4 * get_shuffle_partitions(spark)
    )
    salted_pieces = materialize(
        pieces.select(F.struct("*").alias("row"), "length").withColumn("lane", salt)
    )
    bucket_counts = materialize(salted_pieces.groupBy("length", "lane").count())

    # Out-of-range lengths are grouped under 0 and rejected later, so this histogram has at most capacity + 1 rows.
    length_key = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    histogram = dict(bucket_counts.groupBy(length_key).agg(F.sum("count")).collect())
    slots = _build_slot_table(spark, plan_bins(histogram, capacity))

    bucket_start = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("row")) - 1
    )
    slot_idx = F.col("lane_start") + F.col("in_lane") - F.col("first_rank")
    return (
        salted_pieces.withColumn("in_lane", rank_in_bucket)
        .join(bucket_counts.withColumn("lane_start", bucket_start), ["length", "lane"])
        .join(F.broadcast(slots), "length")
        .where((slot_idx >= 0) & (slot_idx < F.col("bins") * F.col("copies")))
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", slot_idx, F.col("copies"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + slot_idx % F.col("copies") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``ids``, ``length`` and ordered ``pieces``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            "length",
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Assign every document to training sequences, and return each piece with a checksum of its token ids."""
    return plan_with_checksums(
        read_corpus_table(spark, data_dir),
        load_tokenizer(tokenizer_file),
        capacity,
        end_id,
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Pack every document into training sequences, and return the sequences with their token ids."""
    pieces = split_into_pieces(
        read_corpus_table(spark, data_dir),
        load_tokenizer(tokenizer_file),
        capacity,
        end_id,
    )
    return assemble_sequences(pack_pieces(pieces, capacity))


def plan_with_checksums(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Return the packed pieces with ``ids`` replaced by ``ids_crc32``, to avoid shuffling the token ids."""
    pieces = split_into_pieces(documents, tokenizer, capacity, end_id)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def _build_slot_table(spark: SparkSession, patterns: list[BinPattern]) -> DataFrame:
    """Map each length's rank ranges to sequence slots. The row count is bounded by capacity, not corpus size."""
    slots, next_rank, first_sequence = [], {}, 0
    for contents, num_bins in patterns:
        offset = 0
        for length, copies in contents:
            slots.append(
                (
                    length,
                    next_rank.get(length, 0),
                    num_bins,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] = next_rank.get(length, 0) + num_bins * copies
            offset += length * copies
        first_sequence += num_bins
    columns = [
        "length",
        "first_rank",
        "bins",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.Table.from_pandas(pd.DataFrame(slots, columns=columns, dtype="int64"))
    )
