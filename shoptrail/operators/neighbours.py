"""Approximate nearest neighbours of unit vectors, using LSH candidates ranked by exact cosine similarity."""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import explode_range, lookup, repartition_by_keys
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.workspace import discard, materialize, get_materialization_info

NUM_HASH_TABLES = 12
ROWS_PER_BLOCK = 128
# A multi-strip bucket is reshuffled once per strip, so strips are as large as a task can safely hold.
BLOCKS_PER_STRIP = 1_024
CANDIDATES_PER_BATCH = 2_048


def nearest_neighbours(
    vectors: DataFrame, k: int, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per ``id`` by cosine ``similarity``, or all others if fewer exist.

    ``vectors`` must be materialized and have unit length. Each vector is compared with all others in its bucket in
    each of ``NUM_HASH_TABLES`` hash tables. Bucket size is not capped, and a bucket's cost is quadratic in its distinct
    vectors. Vectors with fewer than ``k`` neighbours are retried with progressively larger buckets.
    """
    # Ties are broken by the smaller id, so duplicates after the first k + 1 are never selected as neighbours.
    # They reuse the results of the last retained duplicate.
    retained = materialize(
        top_n_per_group(vectors.select("id", "vector"), ["vector"], ["id"], k + 1)
    )
    top_k = _search_neighbours(
        retained.drop("rank"),
        get_materialization_info(retained).rows,
        k,
        rows_per_block,
    )
    representatives = materialize(
        retained.filter(F.col("rank") == k + 1).select(
            "vector", F.col("id").alias("twin")
        )
    )
    if not get_materialization_info(representatives).rows:
        return top_k
    duplicates = (
        lookup(vectors, representatives, ["vector"])
        .filter(F.col("id") > F.col("twin"))
        .select("id", "twin")
    )
    return top_k.unionByName(
        lookup(
            duplicates, top_k.withColumnRenamed("id", "twin"), ["twin"], part_of=top_k
        ).drop("twin")
    )


def _search_neighbours(
    vectors: DataFrame, size: int, k: int, rows_per_block: int
) -> DataFrame:
    top_k = None
    flagged = vectors.select("id", "vector", F.lit(True).alias("seeks"))
    for attempt in count():
        matches = _top_k_per_tile(
            _build_tiles(
                build_candidate_blocks(
                    flagged, size, rows_per_block << attempt, attempt
                )
            ),
            k,
        )
        matches = matches if top_k is None else matches.union(top_k.drop("rank"))
        deduplicated = (
            repartition_by_keys(matches, "id")
            .groupBy("id", "neighbour")
            .agg(F.max("similarity").alias("similarity"))
        )
        previous = top_k
        top_k = materialize(
            top_n_per_group(
                deduplicated, ["id"], [F.desc("similarity"), "neighbour"], k
            )
        )
        if previous is not None:
            discard(previous)
        if (
            get_materialization_info(top_k).rows >= size * min(k, size - 1)
            or rows_per_block << attempt >= size
        ):
            return top_k
        completed = top_k.filter(F.col("rank") == k).select("id", "rank")
        flagged = vectors.join(completed, "id", "left").select(
            "id", "vector", F.col("rank").isNull().alias("seeks")
        )


def build_candidate_blocks(
    vectors: DataFrame, size: int, rows_per_block: int, seed: int = 0
) -> DataFrame:
    """Group vectors into blocks by random-hyperplane LSH, splitting oversized buckets into multiple blocks."""
    num_bits = math.ceil(math.log2(max(size / rows_per_block, 1)))
    num_tables = NUM_HASH_TABLES if num_bits else 1

    @F.arrow_udf("array<long>")
    def hash_to_buckets(batch: pa.Array) -> pa.Array:
        points = batch.flatten().to_numpy().reshape(len(batch), -1)
        hyperplanes = np.random.default_rng(seed).normal(
            size=(points.shape[1], num_tables * num_bits)
        )
        hash_bits = (points @ hyperplanes > 0).reshape(
            len(batch) * num_tables, num_bits
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_tables
        return pa.ListArray.from_arrays(offsets, hash_bits @ 2 ** np.arange(num_bits))

    hashed = materialize(
        vectors.select(
            F.struct("*").alias("member"), hash_to_buckets("vector").alias("buckets")
        )
    )
    bucketed = hashed.select("member", F.posexplode("buckets").alias("table", "bucket"))
    block_counts = bucketed.groupBy("table", "bucket").agg(
        F.ceil(F.count("*") / rows_per_block).alias("blocks")
    )
    block_assignments = (
        lookup(
            bucketed,
            materialize(block_counts.filter(F.col("blocks") > 1)),
            ["table", "bucket"],
            "left",
        )
        .fillna({"blocks": 1})
        .withColumn("number", F.pmod(F.xxhash64("table", "member.id"), "blocks"))
        .withColumn("strips", F.ceil(F.col("blocks") / BLOCKS_PER_STRIP))
        .select(
            "table",
            "bucket",
            "strips",
            F.pmod("number", "strips").alias("strip"),
            "number",
            "member",
        )
    )
    return (
        repartition_by_keys(block_assignments, "table", "bucket", "strip")
        .groupBy("table", "bucket", "strips", "strip", "number")
        .agg(F.collect_list("member").alias("block"))
    )


def _build_tiles(blocks: DataFrame) -> DataFrame:
    """Group a bucket's blocks into strips, and pair each strip's query ``blocks`` with every strip's ``members``.

    The blocks of a strip are already in the same partition, so single-strip buckets need no further shuffle.
    """
    strips = blocks.groupBy("table", "bucket", "strips", "strip").agg(
        F.collect_list("block").alias("blocks")
    )
    tile_keys = ["table", "bucket", "strip", "other"]
    members = F.flatten("blocks")
    has_queries = F.array_contains(members["seeks"], True)
    is_single_strip = F.col("strips") == 1
    replicated = strips.filter(~is_single_strip).select(
        "table", "bucket", "strip", explode_range("strips").alias("other"), "blocks"
    )
    candidates = replicated.select("table", "bucket", "other", "strip", members).toDF(
        *tile_keys, "members"
    )
    paired = (
        repartition_by_keys(replicated.filter(has_queries), *tile_keys)
        .join(candidates.hint("merge"), tile_keys)
        .select("blocks", "members")
    )
    return paired.union(
        strips.filter(is_single_strip & has_queries).select("blocks", members)
    )


def _top_k_per_tile(tiles: DataFrame, k: int) -> DataFrame:
    """Find the top ``k`` other ``members`` for each query vector (flagged by ``seeks``) in a tile's ``blocks``."""

    def unpack_members(
        members: pa.ListScalar,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids, vectors, is_query = members.values.sort(by="id").flatten()
        return (
            ids.to_numpy(),
            vectors.flatten().to_numpy().reshape(len(ids), -1),
            is_query.to_numpy(zero_copy_only=False),
        )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks, members in (
            tile for batch in batches for tile in zip(*batch.columns)
        ):
            candidate_ids, candidate_vectors, _ = unpack_members(members)
            for ids, vectors, is_query in map(unpack_members, blocks.values):
                indices, scores = _top_k_by_cosine(
                    ids[is_query],
                    vectors[is_query],
                    candidate_ids,
                    candidate_vectors,
                    k,
                )
                is_valid = scores != -np.inf
                columns = (
                    ids[is_query][is_valid.nonzero()[0]],
                    candidate_ids[indices[is_valid]],
                    scores[is_valid],
                )
                yield pa.record_batch(
                    list(columns), names=["id", "neighbour", "similarity"]
                )

    return tiles.mapInArrow(
        search_tiles, "id bigint, neighbour bigint, similarity double"
    )


def _top_k_by_cosine(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    candidate_ids: np.ndarray,
    candidate_vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of the ``k`` nearest candidates for each query vector.

    Ties are broken by the lower index. Similarities are padded with -inf when there are fewer than ``k`` matches.
    """
    top_indices = np.zeros((len(query_ids), k), np.int64)
    top_scores = np.full((len(query_ids), k), -np.inf)
    for start in range(0, len(candidate_ids), CANDIDATES_PER_BATCH):
        batch_slice = slice(start, start + CANDIDATES_PER_BATCH)
        cosines = query_vectors @ candidate_vectors[batch_slice].T
        rows_to_update = np.flatnonzero(
            ~(cosines.max(axis=1) <= top_scores.min(axis=1, initial=np.inf))
        )
        cosines = cosines[rows_to_update].clip(-1, 1)
        rows = np.arange(len(rows_to_update))
        cosines[query_ids[rows_to_update, None] == candidate_ids[batch_slice]] = -np.inf
        indices = [top_indices[rows_to_update]]
        scores = [top_scores[rows_to_update]]
        for _ in range(k):
            nearest = cosines.argmax(axis=1)
            indices.append(nearest + start)
            scores.append(cosines[rows, nearest])
            cosines[rows, nearest] = -np.inf
        indices = np.column_stack(indices)
        scores = np.column_stack(scores)
        selection = rows[:, None], np.argsort(-scores, axis=1, kind="stable")[:, :k]
        top_indices[rows_to_update], top_scores[rows_to_update] = (
            indices[selection],
            scores[selection],
        )
    return top_indices, top_scores
