"""Exact Jaccard similarity self-join on word shingles, using pigeonhole filtering on parity sketches.

1. Deduplicate texts with the same shingle set. An *entry* is one such set in one size band. Its id is the set's even
   fingerprint in its primary band, and that plus one in the next (``guest``) band.
2. Find the sketch blocks shared between entries. Nearly all entries have more unique blocks than a similar set
   could differ in, and are pruned here.
3. The remaining entries *probe* with as many of their rarest blocks as the pigeonhole principle requires, so blocks
   from common lines and passages are used only by texts that contain little else.
4. Merge buckets with mostly the same entries into *cells*, so a text is shuffled a few times rather than once per
   block. Oversized cells are split into tiles of bounded size.
5. Within each pair of tiles, filter entries that share a bucket by Hamming distance and verify them on their
   shingles. Tasks emit only link counts and a spanning forest, never the pairs.

Shingles and sets are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.batches import (
    Columns,
    list_array,
    map_groups,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    unnest,
)
from shoptrail.llm.corpus import select_keyed_texts, read_corpus_table
from shoptrail.llm.parity_sketch import PigeonholeScheme, ShingleSets
from shoptrail.llm.sieve import Sieve, select_one_per_row_key, exclude_by_row_key
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import explode_range, lookup
from shoptrail.workspace import discard, materialize, materialize_with_metrics

SHINGLES_PER_SHARD = 2_000_000
SHINGLES_PER_TILE = 300_000
# Per-entry overhead added to the shingle count when sizing tiles, which bounds the number of short texts per tile.
ENTRY_WEIGHT = 200


def cluster_by_jaccard(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster rows by linking those whose ``width``-word shingle sets have Jaccard similarity of at least ``threshold``.

    For each row, returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component) and
    ``n_links`` (the number of other rows linked to it). Text is split on ASCII whitespace, with A to Z lowercased.
    A text with fewer than ``width`` words is one shingle, and a null or blank text is never linked.
    Rows are linked by text alone, so duplicate rows count as copies and a duplicate id creates no link. A component's
    id is null only if all its ids are null. ``documents`` is scanned three times, so pass a materialized table.
    """
    members = _assign_clusters(documents, width, threshold)
    return members.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id from each ``cluster_by_jaccard`` cluster, preserving all columns."""
    linked_rows = _assign_clusters(documents, width, threshold).filter(
        F.col("n_links") > 0
    )
    key_counts = materialize(
        linked_rows.groupBy(
            "row_key", (F.col("row_key") == F.col("first.row_key")).alias("kept")
        ).count()
    )
    duplicate_keys = key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    return exclude_by_row_key(documents, duplicate_keys).union(
        select_one_per_row_key(documents, duplicate_keys.filter("kept"))
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, width: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Cluster the documents that are exact or near duplicates of each other."""
    return cluster_by_jaccard(read_corpus_table(spark, data_dir), width, threshold)


def _assign_clusters(documents: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each row with ``n_links`` and ``first``, the id and key of its cluster's representative row."""
    if width < 1 or not 0.6 <= threshold <= 1:
        raise ValueError("width must be positive, and threshold from 0.6 to 1")
    tasks = _Tasks(
        width, PigeonholeScheme(Fraction(threshold).limit_denominator(10_000))
    )
    texts = select_keyed_texts(documents)
    members, metrics = materialize_with_metrics(
        map_texts(
            texts,
            tasks.describe,
            "row_key long, doc_id long, set_id long, n_shingles long, spare array<long>",
        ),
        shingles=F.sum("n_shingles"),
    )
    row_identity = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row_key")
    shingle_sets = materialize(
        members.filter(F.col("n_shingles") > 0)
        .groupBy("set_id", "n_shingles", "spare")
        .agg(F.count("*").alias("copies"), F.min(row_identity).alias("first"))
    )
    exploded_bands = F.posexplode("spare").alias("guest", "spare")
    entries = shingle_sets.select(
        "set_id", "n_shingles", "copies", "first.row_key", exploded_bands
    )
    entries = entries.withColumn("entry", F.col("set_id") + F.col("guest"))

    shared_blocks = _find_shared_blocks(
        texts, tasks, (metrics["shingles"] or 0) // SHINGLES_PER_SHARD + 1
    )
    probes = _build_probes(shared_blocks, entries)
    links = materialize(_verify_candidate_pairs(texts, probes, tasks))
    clusters = lookup(members, _build_clusters(shingle_sets, links), ["set_id"], "left")
    discard(shingle_sets, probes, links)
    return clusters.withColumn("first", F.coalesce("first", row_identity)).fillna(
        {"n_links": 0}
    )


def _find_shared_blocks(texts: DataFrame, tasks: "_Tasks", shards: int) -> DataFrame:
    """Return each ``entry`` and block ``key`` shared with another entry. Keys are shuffled in arrays, 4 bytes per key."""
    schema = "shard long, settled boolean, keys array<int>, entries array<long>"
    packed_blocks = map_texts(texts, partial(tasks.pack_blocks, shards=shards), schema)
    salt = F.when(F.col("settled"), F.spark_partition_id()).otherwise(-1)
    return map_groups(
        packed_blocks.withColumn("lane", salt),
        ["shard", "lane"],
        _find_shared_keys,
        "entry long, key long",
    )


def _build_probes(shared_blocks: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the entries that may have a match, each with its probe ``keys`` and the ``cells`` they belong to."""
    candidates = (
        shared_blocks.groupBy("entry")
        .agg(F.collect_set("key").alias("keys"))
        .join(entries, "entry")
    )
    # Blocks unique to an entry are the rarest, so only the remainder of its required blocks comes from shared ones.
    candidates = candidates.select(
        "entry", "keys", (F.size("keys") - F.col("spare")).alias("needed")
    )
    candidates = materialize(candidates.filter(F.col("needed") > 0))
    candidate_keys = candidates.select(
        "entry", "needed", F.explode("keys").alias("key")
    )
    buckets = materialize(
        candidate_keys.groupBy("key").agg(
            F.count("*").alias("holders"), F.min("entry").alias("head")
        )
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("entry").orderBy("holders", "key")
    )
    probe_keys = materialize(
        lookup(candidate_keys, buckets, ["key"])
        .withColumn("rarity", rarity_rank)
        .filter((F.col("rarity") <= F.col("needed")) & (F.col("holders") > 1))
        .groupBy("entry", "head")
        .agg(F.collect_list("key").alias("keys"))
    )
    # A bucket's cell id is the smallest entry in any bucket probed by its own smallest entry.
    cell_ids = materialize(
        probe_keys.groupBy("entry").agg(F.min("head")).toDF("head", "leader")
    )
    probes = (
        lookup(probe_keys, cell_ids, ["head"], "left")
        .withColumn(
            "cells", F.array_repeat(F.coalesce("leader", "head"), F.size("keys"))
        )
        .groupBy("entry")
        .agg(F.collect_list(F.struct("keys", "cells")).alias("parts"))
        .select(
            "entry",
            F.flatten("parts.keys").alias("keys"),
            F.flatten("parts.cells").alias("cells"),
        )
    )
    band = F.length(F.bin("n_shingles")) + F.col("guest")
    entry_metadata = entries.select(
        "entry", "row_key", "copies", "n_shingles", band.alias("band")
    )
    probes = materialize(probes.join(entry_metadata, "entry"))
    discard(candidates, buckets, probe_keys, cell_ids)
    return probes


def _verify_candidate_pairs(
    texts: DataFrame, probes: DataFrame, tasks: "_Tasks"
) -> DataFrame:
    """Verify candidates per tile pair, returning each linked ``set_id`` with its local ``root`` and link count."""
    cell_entries = probes.withColumn("cell", F.explode(F.array_distinct("cells")))
    n_tiles = F.least(
        F.ceil(F.sum(F.col("n_shingles") + ENTRY_WEIGHT) / SHINGLES_PER_TILE),
        F.count("*"),
    )
    cells = cell_entries.groupBy("cell", "band").agg(
        n_tiles.alias("tiles"), F.count("*").alias("visitors")
    )
    cells = materialize(cells.filter(F.col("visitors") > 1).drop("visitors"))
    candidate_texts = (
        Sieve.of(probes, "row_key")
        .passed(texts.drop("doc_id"), "row_key")
        .dropDuplicates(["row_key"])
    )
    tiled_entries = (
        lookup(cell_entries, cells, ["cell", "band"])
        .join(candidate_texts, "row_key")
        .withColumn("tile", F.pmod(F.xxhash64("entry"), "tiles"))
        .withColumn("other", explode_range("tiles"))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
    )
    return map_groups(
        tiled_entries,
        ["cell", "band", "low", "high"],
        tasks.link_tiles,
        "set_id long, root long, n_links long",
    )


def _build_clusters(shingle_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and the cluster representative ``first`` for each ``set_id`` with duplicates or links."""
    components = connected_components(
        links.select("set_id", "root").toDF("source", "target")
    )
    labelled_sets = materialize(
        shingle_sets.join(components.toDF("set_id", "component"), "set_id", "left")
        .join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("near")),
            "set_id",
            "left",
        )
        .select(
            "set_id",
            "first",
            F.coalesce("component", "set_id").alias("component"),
            (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    representatives = materialize(
        labelled_sets.groupBy("component").agg(F.min("first").alias("first"))
    )
    return materialize(
        lookup(labelled_sets.drop("first"), representatives, ["component"]).drop(
            "component"
        )
    )


@dataclass(frozen=True)
class _Tasks:
    """Executor-side steps of the similarity join."""

    width: int
    holes: PigeonholeScheme

    def describe(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield each text's shingle set id and size, and its surplus block count in the primary and guest bands."""
        shingle_sets = ShingleSets.of(batch["text"], self.width)
        spare_counts = [
            np.bincount(
                self.holes.block_keys(shingle_sets, band_offset, 1 << 32)[0],
                minlength=len(batch),
            )
            - self.holes.blocks_needed(shingle_sets.sizes, band_offset)
            for band_offset in (0, 1)
        ]
        spare_column = list_array(
            2 * np.arange(len(batch) + 1), np.column_stack(spare_counts).ravel()
        )
        yield batch["row_key"], batch[
            "doc_id"
        ], shingle_sets.ids(), shingle_sets.sizes, spare_column

    def pack_blocks(self, batch: pa.RecordBatch, shards: int) -> Iterator[Columns]:
        """Emit each key to its shard once. Entries that share a key within the batch are also emitted as ``settled``.

        Those rows are salted by partition, so a hot block found in a third of the corpus does not skew its shard.
        """
        shingle_sets = ShingleSets.of(batch["text"], self.width)
        set_ids, unique_indices = np.unique(shingle_sets.ids(), return_index=True)
        shingle_sets = shingle_sets.take(unique_indices)
        (primary_rows, primary_keys), (guest_rows, guest_keys) = (
            self.holes.block_keys(shingle_sets, band_offset, shards << 32)
            for band_offset in (0, 1)
        )
        entries = np.concatenate([set_ids[primary_rows], set_ids[guest_rows] + 1])
        keys = np.concatenate([primary_keys, guest_keys])
        is_first, is_shared = _mark_shared_keys(keys, entries)
        for shared_in_batch, mask in ((False, is_first), (True, is_shared)):
            shard_ids = (keys[mask] >> 32).astype(np.min_scalar_type(shards))
            order = np.flatnonzero(mask)[np.argsort(shard_ids, kind="stable")]
            shard_offsets = run_offsets(keys[order] >> 32)
            list_columns = list_array(
                shard_offsets, keys[order].astype(np.int32)
            ), list_array(shard_offsets, entries[order])
            yield keys[order[shard_offsets[:-1]]] >> 32, np.full(
                len(shard_offsets) - 1, shared_in_batch
            ), *list_columns

    def link_tiles(self, rows: pa.Table) -> Columns:
        """Find the links between two tiles of a cell, or within a single tile."""
        entries = rows["entry"].to_numpy()
        copies = rows["copies"].to_numpy()
        shingle_sets = ShingleSets.of(rows["text"].combine_chunks(), self.width)
        sketches = shingle_sets.folded_sketches()
        shingles = pa.array(shingle_sets.hashes).dictionary_encode().indices.to_numpy()
        roots = np.arange(len(rows))
        n_links = np.zeros(len(rows), np.int64)
        last_seen_row = np.full(len(shingles), -1, np.int32)
        for row, candidates in _generate_candidate_pairs(rows):
            max_distances = self.holes.max_differences(
                shingle_sets.sizes[row] + shingle_sets.sizes[candidates]
            )
            is_close = (
                np.bitwise_count(sketches[candidates] ^ sketches[row]).sum(
                    axis=1, dtype=np.int64
                )
                <= max_distances
            )
            candidates, max_distances, sizes = (
                candidates[is_close],
                max_distances[is_close],
                shingle_sets.sizes[candidates[is_close]],
            )
            last_seen_row[
                shingles[shingle_sets.offsets[row] : shingle_sets.offsets[row + 1]]
            ] = row
            in_intersection = (
                last_seen_row[
                    shingles[concat_ranges(shingle_sets.offsets[candidates], sizes)]
                ]
                == row
            )
            intersection_sizes = np.add.reduceat(
                in_intersection, sizes_to_offsets(sizes)[:-1], dtype=np.int64
            )
            matches = candidates[
                shingle_sets.sizes[row] + sizes - 2 * intersection_sizes
                <= max_distances
            ]
            if len(matches):
                n_links[row] += copies[matches].sum()
                n_links[matches] += copies[row]
                roots[np.isin(roots, roots[matches])] = roots[row]
        has_links = n_links > 0
        min_entries = entries.copy()
        np.minimum.at(min_entries, roots, entries)
        return (
            entries[has_links] & -2,
            min_entries[roots[has_links]] & -2,
            n_links[has_links],
        )


def _mark_shared_keys(
    keys: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the smallest entry of each key, and all occurrences of keys shared by different entries."""
    order = np.argsort(keys)
    key_offsets = run_offsets(keys[order])
    is_first = np.zeros(len(keys), bool)
    is_shared = np.zeros(len(keys), bool)
    sorted_entries = entries[order]
    sizes = np.diff(key_offsets)
    min_entries = np.minimum.reduceat(sorted_entries, key_offsets[:-1])
    is_first[order] = sorted_entries == np.repeat(min_entries, sizes)
    is_shared[order] = np.repeat(
        min_entries != np.maximum.reduceat(sorted_entries, key_offsets[:-1]), sizes
    )
    return is_first, is_shared


def _find_shared_keys(rows: pa.Table) -> Columns:
    (_, keys), (_, entries) = unnest(rows["keys"]), unnest(rows["entries"])
    _, is_shared = _mark_shared_keys(keys, entries)
    return entries[is_shared], keys[is_shared].view(np.uint32).astype(np.int64) + (
        rows["shard"][0].as_py() << 32
    )


def _generate_candidate_pairs(rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each lower-tile row with the higher-tile rows it shares a bucket with in this cell but no earlier one."""
    cell, low_tile, high_tile = (
        rows[name][0].as_py() for name in ("cell", "low", "high")
    )
    tile_ids = rows["tile"].to_numpy()
    is_primary = rows["entry"].to_numpy() % 2 == 0
    (row_indices, keys), (_, cells) = unnest(rows["keys"]), unnest(rows["cells"])
    offsets = run_offsets(row_indices)
    order = np.argsort(keys)
    starts, stops = (
        np.searchsorted(keys[order], keys, side) for side in ("left", "right")
    )
    bucket_members = row_indices[order]
    sizes = stops - starts
    for row in np.flatnonzero(tile_ids == low_tile):
        key_indices = np.arange(offsets[row], offsets[row + 1])
        is_candidate = np.zeros(len(rows), bool)
        for is_current_cell, buckets in (
            (True, key_indices[cells[key_indices] == cell]),
            (False, key_indices[cells[key_indices] < cell]),
        ):
            is_candidate[
                bucket_members[concat_ranges(starts[buckets], sizes[buckets])]
            ] = is_current_cell
        is_candidate[: row + 1 if low_tile == high_tile else 0] = False
        candidates = np.flatnonzero(
            is_candidate & (tile_ids == high_tile) & (is_primary | is_primary[row])
        )
        if len(candidates):
            yield row, candidates
