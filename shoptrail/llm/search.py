"""Exact BM25 top-k search over a sharded inverted index.

Each input partition is indexed in place as one shard, so the texts are never shuffled. Document frequencies and the
mean document length are corpus-wide, so scores are comparable across shards and the merged results are exact.

Distinct query texts are inverted in groups of bounded size. A shuffle distributes the index blocks into one partition
(a "lane") per core and replicates every query group to every lane. With many lanes, the search runs in waves: a few
shards first, then eight times as many in each later wave. The k-th best score so far is the next wave's initial
threshold, so that wave prunes from its first block and returns few rows.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoptrail.llm.batches import (
    Columns,
    list_array,
    map_groups,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    release_memory,
    run_offsets,
)
from shoptrail.llm.block_max_wand import PostingLists, ShardSearch
from shoptrail.llm.corpus import select_keyed_texts, read_corpus_table
from shoptrail.llm.words import extract_alphanumeric_words
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sequences import with_running_total
from shoptrail.settings import default_settings
from shoptrail.workspace import discard, materialize, materialize_with_metrics

INDEX_BATCH_BYTES = 12 << 20
QUERIES_PER_GROUP = 2_048
POSTINGS_PER_GROUP = 800_000
GROUPS_PER_PASS = 8
WAVE_GROWTH = 8

_STEPS_PER_IDF = 100
_SLICES_PER_STEP = 256

# Each block is a row of about 1 MB. With the defaults, a task would write, read and send Python a whole shard at once.
_INDEX_PARQUET_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_INDEX_ARROW_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(INDEX_BATCH_BYTES * 7 // 8)
}

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, norms array<double>, terms array<long>, sizes array<int>, maxima array<float>, "
    "docs array<short>, counts array<int>"
)
_GROUPS_SCHEMA = "group long, keys array<long>, terms array<long>, sizes array<int>, holders array<int>, weights array<double>"
_HITS_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "text_key": pa.int64(),
        "doc_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class SearchIndex:
    """A materialized index: the ``idf`` of each term, and one row per block with its posting lists and block maxima."""

    terms: DataFrame
    blocks: DataFrame
    shards: int


def build_index(
    documents: DataFrame, k1: float = 1.2, b: float = 0.75, docs_per_block: int = 512
) -> SearchIndex:
    """Build an inverted index over the full texts. Terms are case-insensitive alphanumeric tokens.

    Every row with an id is a document, so duplicate rows are counted and returned separately. Null text is treated as
    empty. Rows with a null id cannot be reported and are dropped. Smaller blocks prune better but add overhead.
    """
    spark = documents.sparkSession
    texts = (
        select_keyed_texts(documents).where(F.col("doc_id").isNotNull()).drop("row_key")
    )
    term_stats = map_texts(
        texts,
        _compute_term_statistics,
        "term long, holders long, uses long",
        INDEX_BATCH_BYTES,
    )
    term_stats = term_stats.groupBy("term").agg(
        F.sum("holders").alias("holders"), F.sum("uses").alias("uses")
    )
    with default_settings(spark, _INDEX_ARROW_CONFIG):
        term_stats, totals = materialize_with_metrics(term_stats, words=F.sum("uses"))
    num_docs = texts.count()
    mean_length = (totals["words"] or 1) / max(num_docs, 1)
    index_batch = partial(
        _build_index_blocks, k1=k1, b=b, mean_length=mean_length, size=docs_per_block
    )
    blocks = map_texts(
        texts, index_batch, _BLOCKS_SCHEMA, INDEX_BATCH_BYTES
    ).withColumn("shard", F.spark_partition_id())
    with default_settings(spark, _INDEX_ARROW_CONFIG | _INDEX_PARQUET_OPTIONS):
        blocks, metrics = materialize_with_metrics(blocks, last_shard=F.max("shard"))
    idf = F.log1p((num_docs - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    return SearchIndex(
        term_stats.select("term", (idf * (k1 + 1)).alias("idf")),
        blocks,
        (metrics["last_shard"] or 0) + 1,
    )


def search(index: SearchIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` of the top k hits for each ``query_id`` and ``text``.

    Terms are weighted by their frequency in the query. Scores have six decimal places, and the smaller id breaks ties.
    Documents that share no term with a query are omitted, so a null or empty query returns no rows. Query rows are
    deduplicated, and each distinct text is searched once, even if several ids share it. Null ids are preserved.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    texts = select_keyed_texts(queries, "query_id").withColumn(
        "text_key", F.xxhash64("text")
    )
    groups = _build_query_groups(index, texts.select("text_key", "text").distinct())
    with default_settings(spark, _INDEX_ARROW_CONFIG):
        hits = _search_in_waves(index, groups, k).select(
            "text_key", "rank", "doc_id", "score"
        )
    discard(groups)
    return lookup(
        materialize(texts.select("text_key", "query_id").distinct()), hits, ["text_key"]
    ).drop("text_key")


def similar_documents(
    spark: SparkSession, data_dir: str, every: int = 20, k: int = 10
) -> DataFrame:
    """Search the corpus with BM25, querying with the full text of each document whose id is divisible by ``every``."""
    documents = read_corpus_table(spark, data_dir)
    queries = documents.where(F.col("doc_id") % every == 0).select(
        F.col("doc_id").alias("query_id"), "text"
    )
    return search(build_index(documents), queries, k)


def _build_query_groups(index: SearchIndex, texts: DataFrame) -> DataFrame:
    """Materialize one row of posting lists per ``group`` of queries that are scored against a block together."""
    terms = materialize(
        map_texts(texts, _extract_query_terms, "text_key long, term long, uses long")
    )
    idf_terms = materialize(lookup(terms, index.terms, ["term"]))
    assignments = materialize(_group_similar_queries(idf_terms))
    weight = (F.col("uses") * F.col("idf")).alias("weight")
    postings = lookup(
        idf_terms.select("text_key", "term", weight), assignments, ["text_key"]
    )
    with default_settings(texts.sparkSession, _INDEX_PARQUET_OPTIONS):
        groups = materialize(map_groups(postings, ["group"], _invert, _GROUPS_SCHEMA))
    discard(terms, idf_terms, assignments)
    return groups


def _group_similar_queries(postings: DataFrame) -> DataFrame:
    """Assign each ``text_key`` to a ``group``, ordering queries by the IDF of their most frequent term.

    That term usually identifies the language, so a group shares long posting lists and skips most blocks in other languages.
    """
    load = F.greatest(
        F.count("*"), F.lit(math.ceil(POSTINGS_PER_GROUP / QUERIES_PER_GROUP))
    )
    top_term_idf = F.min_by("idf", F.struct(-F.col("uses"), "idf"))
    sort_key = F.floor(top_term_idf * _STEPS_PER_IDF) * _SLICES_PER_STEP + F.pmod(
        "text_key", _SLICES_PER_STEP
    )
    queries = postings.groupBy("text_key").agg(
        sort_key.alias("position"), load.alias("load")
    )
    group = F.floor((F.col("running") - F.col("load")) / POSTINGS_PER_GROUP)
    return with_running_total(queries, [], ["position", "text_key"], "load", 1).select(
        "text_key", group.alias("group")
    )


def _invert(postings: pa.Table) -> Columns:
    postings = postings.sort_by([("term", "ascending"), ("text_key", "ascending")])
    keys, query_indices = np.unique(
        postings["text_key"].to_numpy(), return_inverse=True
    )
    terms = postings["term"].to_numpy()
    weights = postings["weight"].to_numpy()
    offsets = run_offsets(terms)
    columns = (
        keys,
        terms[offsets[:-1]],
        np.diff(offsets).astype(np.int32),
        query_indices.astype(np.int32),
        weights,
    )
    return [
        [postings["group"][0].as_py()],
        *(list_array(np.array([0, len(column)]), column) for column in columns),
    ]


def _search_in_waves(index: SearchIndex, groups: DataFrame, k: int) -> DataFrame:
    """Materialize the top k hits per ``text_key``. Blocks are shuffled once, and groups once per lane and wave."""
    num_lanes = min(index.shards, groups.sparkSession.sparkContext.defaultParallelism)
    block_lane = F.pmod(F.xxhash64("doc_ids"), num_lanes).cast("int")
    all_lanes = F.explode(F.sequence(F.lit(0), F.lit(num_lanes - 1)))
    wave_groups = groups
    previous_hits = None
    already_searched = F.lit(False)
    for level in reversed(range(max(1, round(math.log(num_lanes, WAVE_GROWTH))))):
        shard_filter = F.col("shard") % WAVE_GROWTH**level == 0
        hits = (
            index.blocks.where(shard_filter & ~already_searched)
            .withColumn("lane", block_lane)
            .unionByName(
                wave_groups.withColumn("lane", all_lanes), allowMissingColumns=True
            )
            .repartitionById(num_lanes, "lane")
            .mapInArrow(
                partial(_search_lane, k=k, groups_per_pass=GROUPS_PER_PASS),
                from_arrow_schema(_HITS_SCHEMA),
            )
        )
        hits = hits if previous_hits is None else hits.union(previous_hits.drop("rank"))
        top_hits = materialize(
            top_n_per_group(hits, ["text_key"], [F.desc("score"), "doc_id"], k)
        )
        if previous_hits is not None:
            discard(previous_hits)
        if level:
            thresholds = top_hits.where(F.col("rank") == k).groupBy("group")
            thresholds = thresholds.agg(
                F.collect_list(F.struct("text_key", "score")).alias("last")
            )
            thresholds = thresholds.select("group", "last.text_key", "last.score").toDF(
                "group", "floor_keys", "floors"
            )
            wave_groups = groups.join(thresholds.hint("merge"), "group", "left")
        previous_hits = top_hits
        already_searched = shard_filter
    return top_hits


def _search_lane(
    batches: Iterator[pa.RecordBatch], k: int, groups_per_pass: int
) -> Iterator[pa.RecordBatch]:
    """Search one lane, spilling its blocks and query groups to a temporary file since neither may fit in memory."""
    if (first_batch := next(batches, None)) is None:
        return
    with TemporaryFile() as file:
        is_block = []
        with pa.ipc.new_file(
            file, first_batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")
        ) as writer:
            for batch in chain([first_batch], batches):
                writer.write_table(pa.Table.from_batches([batch]), max_chunksize=1)
                is_block += batch["group"].is_null().to_pylist()
        release_memory()
        read_batch = pa.ipc.open_file(file).get_batch
        block_indices = np.flatnonzero(is_block)
        for group_indices in batched(
            np.flatnonzero(np.logical_not(is_block)), groups_per_pass
        ):
            yield from _search_pass(
                map(read_batch, block_indices), list(map(read_batch, group_indices)), k
            )
    release_memory()


def _search_pass(
    blocks: Iterable[pa.RecordBatch], groups: list[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Score the given query groups in one scan of the blocks. Each block and each group is a single-row batch."""
    searchers = [_start_search(group, k) for group in groups]
    for row in blocks:
        doc_ids, norms, maxima = _to_numpy_arrays(row, "doc_ids", "norms", "maxima")
        terms, sizes, docs, counts = _to_numpy_arrays(
            row, "terms", "sizes", "docs", "counts"
        )
        docs = docs.astype(np.int64)
        block = PostingLists(
            terms, sizes_to_offsets(sizes), docs, counts / (counts + norms[docs])
        )
        for searcher in searchers:
            searcher.visit(doc_ids, block, maxima)
    for group, searcher in zip(groups, searchers):
        keys = group["keys"][0].values.take(searcher.query)
        yield pa.record_batch(
            [
                pa.repeat(group["group"][0], len(keys)),
                keys,
                searcher.doc_id,
                searcher.score,
            ],
            schema=_HITS_SCHEMA,
        )


def _start_search(group: pa.RecordBatch, k: int) -> ShardSearch:
    keys, terms, sizes, query_indices, weights = _to_numpy_arrays(
        group, "keys", "terms", "sizes", "holders", "weights"
    )
    thresholds = np.zeros(len(keys))
    if "floors" in group.column_names:
        threshold_keys, scores = _to_numpy_arrays(group, "floor_keys", "floors")
        thresholds[np.searchsorted(keys, threshold_keys)] = scores
    return ShardSearch(
        PostingLists(terms, sizes_to_offsets(sizes), query_indices, weights),
        thresholds,
        k,
    )


def _to_numpy_arrays(row: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [row[name].flatten().to_numpy() for name in names]


def _compute_term_statistics(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = extract_alphanumeric_words(batch["text"])
    doc_freqs = np.bincount(words.counts()[1])
    used_codes = np.flatnonzero(doc_freqs)
    yield words.vocabulary_hashes[used_codes].view(np.int64), doc_freqs[
        used_codes
    ], np.bincount(words.codes)[used_codes]


def _extract_query_terms(batch: pa.RecordBatch) -> Iterator[Columns]:
    words = extract_alphanumeric_words(batch["text"])
    rows, codes, counts = words.counts()
    yield batch["text_key"].take(rows), words.vocabulary_hashes[codes].view(
        np.int64
    ), counts


def _build_index_blocks(
    batch: pa.RecordBatch, k1: float, b: float, mean_length: float, size: int
) -> Iterator[Columns]:
    """Build index blocks, sorting documents by top term and length because similar documents give tighter maxima."""
    words = extract_alphanumeric_words(batch["text"])
    rows, codes, counts = words.counts()
    terms = words.vocabulary_hashes[codes].view(np.int64)
    norms = k1 * (1 - b + b * words.lengths / mean_length)
    offsets = run_offsets(rows)
    nonempty_rows = rows[offsets[:-1]]
    # The in-batch document frequency of a text's most frequent term usually identifies its language.
    top_term_doc_freq = (
        np.maximum.reduceat(counts << 32 | np.bincount(codes)[codes], offsets[:-1])
        & 0xFFFFFFFF
    )
    order = np.lexsort((-words.lengths[nonempty_rows], -top_term_doc_freq))
    for block_docs in (
        np.array_split(order, math.ceil(len(order) / size)) if len(order) else ()
    ):
        sizes = np.diff(offsets)[block_docs]
        postings = concat_ranges(offsets[block_docs], sizes)
        term_order = np.argsort(terms[postings])
        postings = postings[term_order]
        docs = np.repeat(np.arange(len(block_docs)), sizes)[term_order]
        term_offsets = run_offsets(terms[postings])
        block_norms = norms[nonempty_rows[block_docs]]
        maxima = np.maximum.reduceat(
            counts[postings] / (counts[postings] + block_norms[docs]), term_offsets[:-1]
        )
        columns = (
            batch["doc_id"].to_numpy()[nonempty_rows[block_docs]],
            block_norms,
            terms[postings[term_offsets[:-1]]],
            np.diff(term_offsets).astype(np.int32),
            (np.ceil(maxima * 256) / 256).astype(np.float32),
            docs.astype(np.int16),
            counts[postings].astype(np.int32),
        )
        yield [list_array(np.array([0, len(column)]), column) for column in columns]
