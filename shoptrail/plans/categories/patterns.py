"""Frequent itemset and sequential pattern mining over categories.

MLlib's algorithms are unsuitable here: FP-growth cannot limit itemset size, so a few large orders yield exponentially
many itemsets, and PrefixSpan needs each session as a single array, which the guest session is too large for.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.actions import is_click, is_order
from shoptrail.functions.aggregates import sum_columns
from shoptrail.functions.text import split_ids
from shoptrail.operators.joins import lookup, repartition_by_keys
from shoptrail.sources.actions import filter_session_actions
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize, materialize_with_metrics

MIN_OCCURRENCES = 3


def order_baskets(actions: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Return the distinct non-empty ID sets in the orders' ``column`` and the total number of orders they represent.

    Each ``basket`` is a sorted array, and ``basket_count`` is the number of orders with that basket.
    """
    baskets = (
        actions.filter(is_order())
        .groupBy(F.sort_array(F.array_distinct(split_ids(column))).alias("basket"))
        .agg(F.count("*").alias("basket_count"))
        .filter(F.size("basket") > 0)
    )
    baskets, metrics = materialize_with_metrics(baskets, orders=F.sum("basket_count"))
    return baskets, metrics["orders"] or 0


def mine_category_sets(
    actions: DataFrame, min_share: float = 0.002, max_size: int = 4
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` categories that occur in at least ``min_share`` of the orders.

    Itemsets grow by one category per iteration. Each row holds an itemset and the basket suffix (``rest``) that can
    extend it. Infrequent itemsets are pruned, and rows with the same itemset and suffix are merged before each iteration.
    """
    baskets, order_count = order_baskets(actions, "order_category_ids")
    min_count = _min_support_count(min_share, order_count)
    projected = baskets.select(
        F.lit(None).cast("string").alias("categories"),
        F.col("basket").alias("rest"),
        "basket_count",
    )
    results = []
    for size in range(1, max_size + 1):
        candidates = projected.select(
            "*", F.posexplode("rest").alias("index", "added")
        ).select(
            F.concat_ws(",", "categories", "added").alias("categories"),
            F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
            "basket_count",
        )
        frequent = (
            candidates.groupBy("categories")
            .agg(*sum_columns("basket_count"))
            .filter(F.col("basket_count") >= min_count)
        )
        if size < max_size:
            frequent = materialize(frequent)
            extendable = lookup(
                candidates.filter(F.size("rest") > 0),
                frequent.select("categories"),
                ["categories"],
            )
            projected = materialize(
                extendable.groupBy("categories", "rest").agg(
                    *sum_columns("basket_count")
                )
            )
        results.append(
            frequent.select("categories", F.lit(size).alias("set_size"), "basket_count")
        )
    return reduce(DataFrame.unionByName, results).filter(F.col("set_size") > 1)


def mine_category_sequences(actions: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find sequences of 2 to 4 categories that occur in at least ``min_share`` of the sessions with clicks.

    Each session is reduced to two timestamps per ordered pair a-b: ``reached``, the first b after an a, and ``left``,
    the last a before a b. A session contains a-b-c if ``reached(a-b) <= left(b-c)``, and that extends to a-b-c-d if
    ``reached(a-b) < left(c-d)``. This bounds the work per session by the number of categories, not the session length.
    """
    clicks = materialize(
        filter_session_actions(actions.filter(is_click()))
        .select("session_id", F.col("click_category_id").alias("category"), "second")
        .distinct()
    )
    min_count = _min_support_count(
        min_share, clicks.select("session_id").distinct().count()
    )

    def find_frequent(occurrences: DataFrame, *step_cols: str) -> DataFrame:
        counts = occurrences.groupBy(*step_cols).agg(
            F.count("*").alias("session_count")
        )
        return materialize(counts.filter(F.col("session_count") >= min_count))

    steps = materialize(_session_steps(clicks))
    pairs = find_frequent(steps, "a", "b")
    steps = repartition_by_keys(
        lookup(steps, pairs.select("a", "b"), ["a", "b"]), "session_id"
    )

    def extend_sequences(
        occurrences: DataFrame, last_col: str, next_col: str
    ) -> DataFrame:
        next_steps = steps.select(
            "session_id", F.col("a").alias(last_col), F.col("b").alias(next_col), "left"
        )
        return occurrences.drop("left").join(next_steps, ["session_id", last_col])

    session_triples = extend_sequences(steps, "b", "c").filter(
        F.col("reached") <= F.col("left")
    )
    triples = find_frequent(session_triples, "a", "b", "c")
    session_triples = lookup(
        session_triples, triples.select("a", "b", "c"), ["a", "b", "c"]
    )
    quadruples = find_frequent(
        extend_sequences(session_triples, "c", "d").filter(
            F.col("reached") < F.col("left")
        ),
        *"abcd"
    )

    results = [
        counts.select(
            F.concat_ws(",", *step_cols), F.lit(len(step_cols)), "session_count"
        )
        for counts, step_cols in ((pairs, "ab"), (triples, "abc"), (quadruples, "abcd"))
    ]
    return reduce(DataFrame.union, results).toDF(
        "categories", "step_count", "session_count"
    )


def frequent_category_sets(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Mine itemsets of two to four categories that are frequently ordered together."""
    return mine_category_sets(read_actions(spark, data_dir), min_share)


def frequent_category_sequences(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Mine frequent category click sequences within sessions, allowing gaps between steps."""
    return mine_category_sequences(read_actions(spark, data_dir), min_share)


def _min_support_count(min_share: float, total_count: int) -> int:
    return max(MIN_OCCURRENCES, math.ceil(Fraction(str(min_share)) * total_count))


def _session_steps(clicks: DataFrame) -> DataFrame:
    category_spans = materialize(
        clicks.groupBy("session_id", F.col("category").alias("other")).agg(
            F.min("second").alias("other_first"), F.max("second").alias("other_last")
        )
    )
    click_time = F.col("second")
    null_time = F.lit(None).cast("long")
    step_end = F.struct(
        "other",
        "category",
        F.when(click_time > F.col("other_first"), click_time),
        null_time,
    )
    step_start = F.struct(
        "category",
        "other",
        null_time,
        F.when(click_time < F.col("other_last"), click_time),
    )
    step_schema = "struct<a: bigint, b: bigint, reached: bigint, left: bigint>"
    return (
        lookup(clicks, category_spans, ["session_id"])
        .select(
            "session_id",
            F.inline(F.array(step_end.cast(step_schema), step_start.cast(step_schema))),
        )
        .filter(F.coalesce("reached", "left").isNotNull())
        .groupBy("session_id", "a", "b")
        .agg(F.min("reached").alias("reached"), F.max("left").alias("left"))
    )
