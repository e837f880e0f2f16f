"""Product recommendations from a category mixture model.

A user picks a category by preference, then a product by its popularity in that category. Preferences are the user's
distinct clicked products per category, smoothed with ``PRIOR_CLICKS`` pseudo-counts from the global distribution.
Unlike matrix factorization, this gives exact top-N results without scoring every user-product pair: the best unseen
products are near the top of either a clicked category's popularity ranking or the global ranking.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail import files
from shoptrail.functions.actions import NO_ID, is_product_click
from shoptrail.functions.times import epoch_second
from shoptrail.models.learning import model_path, report_metrics
from shoptrail.operators.joins import explode_range, lookup, repartition_by_keys
from shoptrail.operators.ranking import top_n_per_group
from shoptrail.operators.sequences import with_running_total
from shoptrail.plans.periods import LATEST_WEEK
from shoptrail.plans.products.browsing import primary_categories
from shoptrail.sinks.tables import replace_table
from shoptrail.sources.actions import filter_valid_times
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize, materialize_with_metrics, new_scratch_path

PRIOR_CLICKS = 10

# The ``shelf`` column holds a category id, or this sentinel, which no category uses, for the global ranking.
_ALL_CATEGORIES = NO_ID
_HEAD_RANKS = 100
_RANKS_PER_CHUNK = 1000
_ID_RANGES = 64


def fit_preferences(clicks: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Fit the model on materialized ``clicks``, then save and return its rankings and preferences tables.

    ``shelves`` holds each product's rank (``place``) and distinct user count (``popularity``), both in its category
    and globally. ``tastes`` holds the number of products each user clicked in a ranking (``seen``), and the
    ``weight`` that converts popularity in that ranking to a click probability. Each product is assigned to the
    category in which the most distinct users clicked it.
    """
    interactions = materialize(clicks.select("user_id", "product_id").distinct())
    products, metrics = materialize_with_metrics(
        interactions.groupBy("product_id")
        .agg(F.count("*").alias("popularity"))
        .join(primary_categories(clicks), "product_id"),
        lowest=F.min("product_id"),
        highest=F.max("product_id"),
        clicks=F.sum("popularity"),
    )
    ranking_keys = F.explode(F.array("category_id", F.lit(_ALL_CATEGORIES)))
    # Many long-tail products tie on popularity. Bucketing by id range splits the ties while preserving sort order.
    id_bucket = F.width_bucket(
        "product_id",
        F.lit(metrics["lowest"]),
        F.lit(metrics["highest"]),
        _ID_RANGES - 2,
    )
    ranking_entries = products.withColumn("shelf", ranking_keys).withColumns(
        {
            "position": F.coalesce(id_bucket, F.lit(0))
            - F.col("popularity") * _ID_RANGES,
            "one": F.lit(1),
        }
    )
    rankings = replace_table(
        with_running_total(
            ranking_entries, ["shelf"], ["position", "product_id"], "one", 1
        ).select(
            "shelf", (F.col("running") - 1).alias("place"), "product_id", "popularity"
        ),
        files.join(path, "shelves"),
    )

    counts = (
        lookup(
            interactions, products.select("product_id", "category_id"), ["product_id"]
        )
        .withColumn("shelf", ranking_keys)
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("seen"))
        .withColumn("all_seen", F.max("seen").over(Window.partitionBy("user_id")))
    )
    affinity = F.when(
        F.col("shelf") != _ALL_CATEGORIES, F.col("seen") / F.col("shelf_clicks")
    ).otherwise(0)
    weight = (affinity + PRIOR_CLICKS / (metrics["clicks"] or 1)) / (
        F.col("all_seen") + PRIOR_CLICKS
    )
    ranking_totals = rankings.groupBy("shelf").agg(
        F.sum("popularity").alias("shelf_clicks")
    )
    preferences = lookup(counts, ranking_totals, ["shelf"]).select(
        "user_id", "shelf", "seen", weight.alias("weight")
    )
    return rankings, replace_table(preferences, files.join(path, "tastes"))


def recommend(
    rankings: DataFrame, preferences: DataFrame, clicks: DataFrame, per_user: int
) -> DataFrame:
    """Return each user's top ``per_user`` unclicked products by ``score``.

    If a user has clicked n products in a ranking, its best unseen ones are within the top n + ``per_user`` ranks.
    For most users these fall in the head of each ranking, which is small enough to broadcast, so their candidates
    are not shuffled. The few users who need deeper ranks also get their best tail candidates.
    """
    preferences = preferences.select(
        "user_id", "shelf", "weight", (F.col("seen") + per_user).alias("depth")
    )
    clicks = clicks.select("user_id", "product_id")
    head = _top_candidates_per_user(
        _find_head_candidates(rankings, preferences, clicks), per_user
    )
    tail = materialize(
        _top_candidates_per_user(
            _find_tail_candidates(rankings, preferences, clicks), per_user
        )
    )
    return _top_candidates_per_user(
        repartition_by_keys(head.union(tail).drop("rank"), "user_id"), per_user
    )


def _find_head_candidates(
    rankings: DataFrame, preferences: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Score candidates in each ranking's top ``_HEAD_RANKS``, which bounds per-user candidate and click sets."""
    top_products = materialize(rankings.filter(F.col("place") < _HEAD_RANKS))
    clicked = lookup(
        clicks,
        top_products.select("product_id"),
        ["product_id"],
        "left_semi",
        top_products,
    )
    clicked = clicked.groupBy("user_id").agg(
        F.collect_set("product_id").alias("clicked")
    )
    ranks = (
        repartition_by_keys(preferences, "user_id")
        .join(clicked.hint("merge"), "user_id", "left")
        .withColumn("depth", F.least("depth", F.lit(_HEAD_RANKS)))
        .select(
            "user_id",
            "shelf",
            "weight",
            "clicked",
            explode_range("depth").alias("place"),
        )
    )
    is_unseen = ~F.array_contains("clicked", F.col("product_id")).eqNullSafe(True)
    return _score_candidates(
        lookup(ranks, top_products, ["shelf", "place"]).filter(is_unseen)
    )


def _find_tail_candidates(
    rankings: DataFrame, preferences: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Score candidates beyond ``_HEAD_RANKS``. One user can span entire rankings, so chunk the ranks to avoid skew."""
    tail_prefs = materialize(preferences.filter(F.col("depth") > _HEAD_RANKS))
    first_rank = _HEAD_RANKS + F.col("chunk") * _RANKS_PER_CHUNK
    last_rank = F.least(first_rank + _RANKS_PER_CHUNK, "depth") - 1
    chunks = tail_prefs.withColumn(
        "chunks", F.ceil((F.col("depth") - _HEAD_RANKS) / _RANKS_PER_CHUNK)
    )
    ranks = repartition_by_keys(
        chunks.withColumn("chunk", explode_range("chunks")), "user_id", "chunk"
    ).select(
        "user_id",
        "shelf",
        "weight",
        F.explode(F.sequence(first_rank, last_rank)).alias("place"),
    )
    clicked = lookup(
        clicks, tail_prefs.select("user_id"), ["user_id"], "left_semi", tail_prefs
    )
    return _score_candidates(lookup(ranks, rankings, ["shelf", "place"])).join(
        clicked, ["user_id", "product_id"], "left_anti"
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.select(
        "user_id", "product_id", (F.col("weight") * F.col("popularity")).alias("score")
    )


def _top_candidates_per_user(candidates: DataFrame, per_user: int) -> DataFrame:
    """Deduplicate each user's candidates, keeping each product's highest score, and return the top ``per_user``."""
    deduplicated = candidates.groupBy("user_id", "product_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_n_per_group(
        deduplicated, ["user_id"], [F.desc("score"), "product_id"], per_user
    )
    return ranked.select("user_id", "product_id", "rank", "score")


def recommend_products(
    actions: DataFrame, output: str, cutoff: str = LATEST_WEEK, per_user: int = 10
) -> DataFrame:
    """Train on clicks before ``cutoff``, write recommendations, and report how many users later click one of theirs."""
    all_clicks = materialize(
        filter_valid_times(actions.filter(is_product_click()))
        .select(
            "user_id",
            F.col("click_product_id").alias("product_id"),
            "click_category_id",
            (F.col("second") < epoch_second(cutoff)).alias("is_past"),
        )
        .distinct()
    )
    train_clicks = all_clicks.filter("is_past")
    test_clicks = all_clicks.filter(~F.col("is_past"))
    rankings, preferences = fit_preferences(train_clicks, model_path(output))
    recs = replace_table(
        recommend(rankings, preferences, train_clicks, per_user),
        files.join(output, "recommendations"),
    )

    def count_hits(name: str, recommended: DataFrame) -> DataFrame:
        hits = recommended.join(test_clicks, ["user_id", "product_id"], "left_semi")
        return hits.agg(
            F.lit(name).alias("lists"), F.count_distinct("user_id").alias("hits")
        )

    baseline = recommend(
        rankings,
        preferences.filter(F.col("shelf") == _ALL_CATEGORIES),
        train_clicks,
        per_user,
    )
    comparison = count_hits("model", recs).union(count_hits("popularity", baseline))
    report_metrics(comparison, output, f"Users with a hit from {cutoff} on")
    return recs


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = LATEST_WEEK,
    per_user: int = 10,
) -> DataFrame:
    """Recommend unseen products from user preferences. Write the model, recommendations and metrics to ``output``."""
    output = output or new_scratch_path(spark, "recommendations")
    return recommend_products(read_actions(spark, data_dir), output, cutoff, per_user)
