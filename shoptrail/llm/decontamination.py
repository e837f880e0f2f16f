"""Detect benchmark items in training documents, even when their sentences were reordered or lightly edited.

A *seed* is an n-gram of ``min_match`` words. A single corpus scan reduces each document to the words covered by a
benchmark seed, so neither the corpus nor its seeds are shuffled. These excerpts are joined to the items on their
seeds, and each pair is aligned by greedy string tiling. Neither side is broadcast, so the benchmark can be any size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    Columns,
    list_array,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)
from shoptrail.llm.corpus import select_keyed_texts, read_corpus_table
from shoptrail.llm.sieve import Sieve, probe_bitmap, exclude_by_row_key
from shoptrail.llm.tiling import greedy_tiles
from shoptrail.llm.words import extract_alphanumeric_words, window_hashes
from shoptrail.operators.joins import lookup, repartition_by_keys, tiled_join
from shoptrail.workspace import materialize

_TILES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("item_word", "doc_word", "length"), pa.int64()))
)


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Find document-item pairs where tiles of ``min_match`` or more words cover at least ``min_coverage`` of the item.

    Returns ``doc_id``, ``item_id``, ``coverage`` and ``tiles``, with zero-based word offsets. Words are
    case-insensitive alphanumeric runs. A null text, or one with fewer than ``min_match`` words, never matches.
    Duplicate rows are reported once, null ids are preserved, and other columns are ignored.
    """
    return _find_keyed_leaks(documents, items, min_match, min_coverage).drop("row_key")


def drop_leaks(
    documents: DataFrame,
    items: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a benchmark item, preserving all columns."""
    contaminated_keys = (
        _find_keyed_leaks(documents, items, min_match, min_coverage)
        .select("row_key")
        .distinct()
    )
    return exclude_by_row_key(documents, materialize(contaminated_keys))


def benchmark_leaks(
    spark: SparkSession, data_dir: str, min_match: int = 4, min_coverage: float = 0.5
) -> DataFrame:
    """Find the documents that contain a benchmark item, with its passages in any order."""
    documents = read_corpus_table(spark, data_dir)
    items = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(documents, items, min_match, min_coverage)


def _find_keyed_leaks(
    documents: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    item_schema = (
        "item_key long, item_id long, item_words array<long>, seeds array<long>"
    )
    items = map_texts(
        select_keyed_texts(items, "item_id"),
        partial(_extract_item_seeds, width=min_match),
        item_schema,
    )
    items = materialize(items.dropDuplicates(["item_key"]))
    bitmap = Sieve.of(
        items.select(F.explode("seeds").alias("seed")), "seed"
    ).to_bitmap()

    excerpt_schema = "row_key long, doc_id long, places array<long>, words array<long>, seeds array<long>"
    excerpts = map_texts(
        select_keyed_texts(documents),
        partial(_extract_excerpts, width=min_match, bitmap=bitmap),
        excerpt_schema,
    )
    excerpts = materialize(excerpts.dropDuplicates(["row_key"]))
    doc_seeds = excerpts.select(
        "row_key", F.explode(F.array_distinct("seeds")).alias("seed")
    )

    rare_seeds = materialize(
        _select_rare_seeds(items, doc_seeds, min_match, min_coverage)
    )
    pairs = materialize(
        tiled_join(doc_seeds, rare_seeds, ["seed"])
        .select("row_key", "item_key")
        .distinct()
    )
    pairs = (
        lookup(pairs, items, ["item_key"])
        .drop("seeds")
        .join(excerpts.drop("seeds"), "row_key")
    )

    @F.arrow_udf("array<struct<item_word: long, doc_word: long, length: long>>")
    def compute_tiles(
        item_words: pa.Array, doc_words: pa.Array, positions: pa.Array
    ) -> pa.Array:
        rows = zip(item_words, doc_words, positions)
        return pa.array(
            [
                _tile_excerpt(*(value.as_py() for value in row), min_match)
                for row in rows
            ],
            _TILES_TYPE,
        )

    # Mark the UDF as nondeterministic so the optimizer does not evaluate it a second time for the filter.
    tiles = compute_tiles.asNondeterministic()("item_words", "words", "places")
    n_covered_words = F.aggregate(
        "tiles.length", F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    return (
        repartition_by_keys(pairs, "row_key", "item_key")
        .withColumn("tiles", tiles)
        .select(
            "row_key",
            "doc_id",
            "item_id",
            (n_covered_words / F.size("item_words")).alias("coverage"),
            "tiles",
        )
        .filter(F.col("coverage") >= min_coverage)
    )


def _select_rare_seeds(
    items: DataFrame, doc_seeds: DataFrame, width: int, min_coverage: float
) -> DataFrame:
    """Return each item's seeds, pruning those most frequent in the corpus that together stay below ``min_coverage``.

    Any leak must contain one of the remaining seeds, so pruning is lossless. It prevents a common phrase from
    joining every document that contains it to every item that does.
    """
    exploded_words = F.posexplode(F.arrays_zip("seeds", "item_words"))
    words = items.select("item_key", F.size("item_words").alias("size"), exploded_words)
    words = words.select("item_key", "size", "pos", F.col("col.seeds").alias("seed"))
    seed_counts = materialize(doc_seeds.groupBy("seed").count())
    item_window = Window.partitionBy("item_key")
    meets_coverage = (
        F.row_number().over(item_window.orderBy(F.desc("commonness"))) / F.col("size")
        >= min_coverage
    )
    return (
        lookup(words, seed_counts, ["seed"], "left")
        .withColumn(
            "commonness",
            F.max("count").over(item_window.orderBy("pos").rowsBetween(1 - width, 0)),
        )
        .withColumn("enough", meets_coverage)
        .withColumn(
            "cutoff",
            F.max(F.when(F.col("enough"), F.col("commonness"))).over(item_window),
        )
        .filter(F.col("count") <= F.col("cutoff"))
        .select("item_key", "seed")
        .distinct()
    )


def _extract_item_seeds(batch: pa.RecordBatch, width: int) -> Iterator[Columns]:
    words = extract_alphanumeric_words(batch["text"])
    hashes = words.vocabulary_hashes[words.codes]
    seed_counts = np.maximum(words.lengths - width + 1, 0)
    seeds = window_hashes(hashes, width)[concat_ranges(words.offsets[:-1], seed_counts)]
    list_columns = list_array(words.offsets, hashes.view(np.int64)), list_array(
        sizes_to_offsets(seed_counts), seeds.view(np.int64)
    )
    yield batch["row_key"], batch["item_id"], *list_columns


def _extract_excerpts(
    batch: pa.RecordBatch, width: int, bitmap: np.ndarray
) -> Iterator[Columns]:
    words = extract_alphanumeric_words(batch["text"])
    hashes = words.vocabulary_hashes[words.codes]
    seeds = window_hashes(hashes, width)
    starts = probe_bitmap(bitmap, seeds)
    starts = starts[words.owners[starts] == words.owners[starts + width - 1]]
    word_indices = np.unique(starts[:, None] + np.arange(width))
    seed_offsets = run_offsets(words.owners[starts])
    word_offsets = run_offsets(words.owners[word_indices])
    row_indices = words.owners[starts[seed_offsets[:-1]]]
    yield (
        batch["row_key"].take(row_indices),
        batch["doc_id"].take(row_indices),
        list_array(
            word_offsets, word_indices - words.offsets[words.owners[word_indices]]
        ),
        list_array(word_offsets, hashes[word_indices].view(np.int64)),
        list_array(seed_offsets, seeds[starts].view(np.int64)),
    )


def _tile_excerpt(
    item_words: list[int], doc_words: list[int], positions: list[int], min_match: int
) -> list[tuple[int, int, int]]:
    """Run greedy string tiling on an excerpt, inserting a non-matching sentinel wherever words were omitted."""
    tokens, doc_positions = [], []
    for word, position in zip(doc_words, positions):
        if doc_positions and position > doc_positions[-1] + 1:
            tokens.append(None)
            doc_positions.append(position - 1)
        tokens.append(word)
        doc_positions.append(position)
    return sorted(
        (item_start, doc_positions[excerpt_start], length)
        for item_start, excerpt_start, length in greedy_tiles(
            item_words, tokens, min_match
        )
    )
