"""Exact set similarity joins.

Sets are represented as (``owner``, ``item``) rows and are never collected into arrays. A naive self-join on ``item``
would be quadratic in the highest item frequency. These joins use prefix filtering (Chaudhuri et al., 2006) to match
owners on their rarer items only, which guarantees no false negatives, and split the remaining join into tiles.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.aggregates import most_frequent
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import lookup, tiled_join
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sequences import with_running_total
from shoptrail.workspace import materialize, materialize_with_metrics

# Items with more owners than this are treated as hot keys.
SMALL_ITEM_FREQUENCY = 32

_BITMAP_WORDS = 4
_FREQUENCY_BUCKETS = 64


def overlapping_pairs(
    members: DataFrame, min_overlap: int, hot_threshold: int = SMALL_ITEM_FREQUENCY
) -> DataFrame:
    """Return owner pairs ``low`` < ``high`` whose ``overlap`` (total shared item weight) is at least ``min_overlap``.

    ``members`` must be materialized and contain ``owner``, ``item``, and the item's ``weight`` and ``crowd`` (its
    frequency).
    """
    return _compute_overlaps(
        members.withColumn("settled", F.lit(False)), min_overlap, hot_threshold
    )


def overlap_components(
    members: DataFrame, min_overlap: int, hot_threshold: int = SMALL_ITEM_FREQUENCY
) -> DataFrame:
    """Find the connected components of the graph linking owners that share at least ``min_overlap`` items.

    Only a small subset of the edges is needed. If there are hot items, two linear passes first connect most of each
    hot item's owners, and owners already in an item's dominant component are not paired with each other on that item.
    """
    members, max_frequency = _prune_members(members, min_overlap)
    if max_frequency <= hot_threshold:
        edges = overlapping_pairs(members, min_overlap, hot_threshold)
        return connected_components(
            edges.select(F.col("low").alias("source"), F.col("high").alias("target"))
        )

    initial_components = connected_components(
        _heuristic_edges(members.filter(F.col("crowd") > hot_threshold), min_overlap)
    )
    labelled = materialize(
        lookup(
            members,
            initial_components.withColumnRenamed("node", "owner"),
            ["owner"],
            "left",
        )
    )
    dominant_components = materialize(
        labelled.filter(F.col("component").isNotNull())
        .groupBy("item", "component")
        .count()
        .groupBy("item")
        .agg(most_frequent("component", "count").alias("dominant"))
    )
    in_dominant_component = F.coalesce(
        F.col("component") == F.col("dominant"), F.lit(False)
    )
    flagged = materialize(
        lookup(labelled, dominant_components, ["item"], "left").withColumn(
            "settled", in_dominant_component
        )
    )
    edges = (
        _compute_overlaps(flagged, min_overlap, hot_threshold)
        .select("low", "high")
        .union(initial_components)
    )
    return connected_components(edges.toDF("source", "target"))


def jaccard_pairs(
    members: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Return owner pairs ``low`` < ``high`` whose sets have a Jaccard ``similarity`` of at least ``min_similarity``.

    Sets smaller than ``min_size`` are excluded. Identical sets are deduplicated before comparison, with the smallest
    owner as their representative.
    """
    threshold = Fraction(str(min_similarity))
    if not 0 < threshold <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    members = materialize(members.distinct())
    signatures = materialize(
        _build_set_signatures(members).filter(F.col("size") >= min_size)
    )
    by_signature = signatures.groupBy(*signatures.drop("owner").columns)
    distinct_sets = materialize(
        by_signature.agg(F.min("owner").alias("owner"), F.count("*").alias("copies"))
    )

    candidates = _jaccard_candidates(
        members, distinct_sets.drop("fingerprint", "copies"), threshold
    )
    union_size = F.col("size") + F.col("other_size") - F.col("count")
    similar_pairs = (
        lookup(
            members.toDF("other_owner", "item"),
            materialize(candidates),
            ["other_owner"],
        )
        .join(members, ["owner", "item"], "left_semi")
        .groupBy(*candidates.columns)
        .count()
        .filter(
            F.col("count") * threshold.denominator >= union_size * threshold.numerator
        )
        .withColumn("similarity", F.col("count") / union_size)
    )

    representatives = distinct_sets.select("owner", "fingerprint")
    identical_pairs = distinct_sets.filter(F.col("copies") > 1).select(
        "fingerprint", "fingerprint", F.lit(1.0)
    )
    set_pairs = materialize(
        similar_pairs.join(representatives, "owner")
        .join(_with_other_prefix(representatives), "other_owner")
        .select("fingerprint", "other_fingerprint", "similarity")
        .union(identical_pairs)
    )
    owners = signatures.select("owner", "fingerprint")
    left_expanded = materialize(lookup(owners, set_pairs, ["fingerprint"]))
    return (
        tiled_join(left_expanded, _with_other_prefix(owners), ["other_fingerprint"])
        .filter(
            (F.col("fingerprint") != F.col("other_fingerprint"))
            | (F.col("owner") < F.col("other_owner"))
        )
        .select(*_ordered_pair("owner", "other_owner"), "similarity")
    )


def _compute_overlaps(
    members: DataFrame, min_overlap: int, hot_threshold: int
) -> DataFrame:
    """Compute pairwise overlaps without pairing two ``settled`` (already connected) members of an item.

    Each owner's hottest items are deferred while their cumulative weight is below ``min_overlap``. A qualifying
    pair still matches on its least frequent shared item, and is then checked against the deferred items.
    """
    hot_members = members.filter(F.col("crowd") > hot_threshold)
    if min_overlap < 2 or hot_members.isEmpty():
        return _sum_pair_weights(members).filter(F.col("overlap") >= min_overlap)

    deferred = materialize(
        top_n_per_group(
            hot_members, ["owner"], [F.desc("crowd"), "item"], min_overlap - 1
        )
        .withColumn(
            "so_far", F.sum("weight").over(Window.partitionBy("owner").orderBy("rank"))
        )
        .filter(F.col("so_far") < min_overlap)
        .select("owner", "item")
    )
    candidates = materialize(
        _sum_pair_weights(
            materialize(members.join(deferred, ["owner", "item"], "left_anti"))
        )
    )
    pair_owners = candidates.select(
        "low", "high", F.explode(F.array("low", "high")).alias("owner")
    )
    deferred_matches = (
        lookup(pair_owners, deferred, ["owner"])
        .withColumn(
            "owner",
            F.when(F.col("owner") == F.col("low"), F.col("high")).otherwise(
                F.col("low")
            ),
        )
        .join(hot_members, ["owner", "item"])
        .select("low", "high", "item", "weight")
        .distinct()
    )
    overlaps = (
        candidates.union(deferred_matches.drop("item"))
        .groupBy("low", "high")
        .agg(F.sum("overlap").alias("overlap"))
    )
    return overlaps.filter(F.col("overlap") >= min_overlap)


def _sum_pair_weights(members: DataFrame) -> DataFrame:
    left = members.filter(~F.col("settled")).select("item", "owner", "weight")
    right = members.select("item", F.col("owner").alias("other"), "settled")
    return (
        tiled_join(left, right, ["item"])
        .filter(F.col("settled") | (F.col("owner") < F.col("other")))
        .groupBy(*_ordered_pair("owner", "other"))
        .agg(F.sum("weight").alias("overlap"))
    )


def _prune_members(members: DataFrame, min_overlap: int) -> tuple[DataFrame, int]:
    """Drop single-owner items, then owners with fewer than ``min_overlap`` remaining items.

    Return the pruned members and their maximum item frequency.
    """
    members = materialize(members.distinct())
    shared_items = materialize(
        members.groupBy("item")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    shared_members = materialize(lookup(members, shared_items, ["item"]))
    degrees = shared_members.groupBy("owner").agg(F.count("*").alias("degree"))
    eligible_owners = materialize(degrees.filter(F.col("degree") >= min_overlap))
    pruned, metrics = materialize_with_metrics(
        lookup(shared_members, eligible_owners, ["owner"]).withColumn(
            "weight", F.lit(1)
        ),
        crowd=F.max("crowd"),
    )
    return pruned, metrics["crowd"] or 0


def _heuristic_edges(members: DataFrame, min_overlap: int) -> DataFrame:
    """Build a subset of the overlap graph's edges using two heuristics.

    Each owner is linked to any hub (an item's highest-degree owner) common to at least ``min_overlap`` of its items.
    Owners with the same ``min_overlap`` most frequent items are also connected.
    """
    hubs = materialize(
        members.groupBy("item").agg(most_frequent("owner", "degree").alias("target"))
    )
    hub_overlaps = lookup(members, hubs, ["item"]).groupBy("owner", "target").count()
    hub_edges = hub_overlaps.filter(F.col("count") >= min_overlap).select(
        "owner", "target"
    )

    signatures = materialize(
        top_n_per_group(members, ["owner"], [F.desc("crowd"), "item"], min_overlap)
        .groupBy("owner")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") == min_overlap)
        .select("owner", F.to_json("items").alias("signature"))
    )
    representatives = materialize(
        signatures.groupBy("signature").agg(F.min("owner").alias("target"))
    )
    signature_edges = lookup(signatures, representatives, ["signature"])
    return hub_edges.union(signature_edges.select("owner", "target")).toDF(
        "source", "target"
    )


def _build_set_signatures(members: DataFrame) -> DataFrame:
    """Compute each owner's set ``size``, 128-bit ``fingerprint``, and XOR bitmap in which each item flips one bit."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in range(2)]
    bit_index = F.pmod(F.xxhash64("item"), F.lit(64 * _BITMAP_WORDS)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmap_words = [
        F.bit_xor(F.when(F.shiftright(bit_index, 6) == word, mask).otherwise(0)).alias(
            f"bits_{word}"
        )
        for word in range(_BITMAP_WORDS)
    ]
    fingerprint = F.concat_ws(" ", *hashes).alias("fingerprint")
    return members.groupBy("owner").agg(
        F.count("*").alias("size"), fingerprint, *bitmap_words
    )


def _jaccard_candidates(
    members: DataFrame, signatures: DataFrame, threshold: Fraction
) -> DataFrame:
    """Generate candidate pairs with no false negatives. The ``other`` set is never the larger of the two.

    Prefix and positional filters (Xiao et al., 2008): with items sorted by ascending frequency, enough items must
    remain in both sets at their first shared item to meet the threshold. Bitmap filter: the Hamming distance between
    two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    frequency_key = F.count("*") * _FREQUENCY_BUCKETS + F.pmod(
        F.xxhash64("item"), F.lit(_FREQUENCY_BUCKETS)
    )
    item_order = materialize(members.groupBy("item").agg(frequency_key.alias("rarity")))
    with_sort_key = materialize(
        lookup(members, item_order, ["item"]).withColumn("one", F.lit(1))
    )
    ranked = with_running_total(
        with_sort_key, ["owner"], ["rarity", "item"], "one", _FREQUENCY_BUCKETS // 8
    )
    remaining = F.col("remaining")
    size = F.col("size")
    prefixes = ranked.withColumn(
        "remaining", F.col("total") - F.col("running") + 1
    ).filter(remaining * denominator >= F.col("total") * numerator)
    prefixes = materialize(
        lookup(prefixes.select("owner", "item", "remaining"), signatures, ["owner"])
    )
    short_prefixes = prefixes.filter(
        remaining * (numerator + denominator) >= size * 2 * numerator
    )

    size_sum = size + F.col("other_size")
    hamming_distance = sum(
        F.bit_count(F.col(f"bits_{word}").bitwiseXOR(F.col(f"other_bits_{word}")))
        for word in range(_BITMAP_WORDS)
    )
    return (
        tiled_join(
            prefixes,
            _with_other_prefix(short_prefixes).withColumnRenamed("other_item", "item"),
            ["item"],
        )
        .filter(
            (F.col("other_size") < size)
            | ((F.col("other_size") == size) & (F.col("other_owner") < F.col("owner")))
        )
        .filter(
            F.least(remaining, "other_remaining") * (numerator + denominator)
            >= size_sum * numerator
        )
        .filter(
            hamming_distance.cast("long") * (denominator + numerator)
            <= size_sum * (denominator - numerator)
        )
        .select("owner", "size", "other_owner", "other_size")
        .distinct()
    )


def _with_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _ordered_pair(left_col: str, right_col: str) -> list[Column]:
    return [
        F.least(left_col, right_col).alias("low"),
        F.greatest(left_col, right_col).alias("high"),
    ]
