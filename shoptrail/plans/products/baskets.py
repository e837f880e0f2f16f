"""Market basket analysis of products that are ordered together."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup
from shoptrail.operators.similarity import overlapping_pairs
from shoptrail.plans.categories.patterns import order_baskets
from shoptrail.sources.tables import read_actions
from shoptrail.workspace import materialize


def association_rules(actions: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift in both directions for product pairs in at least ``min_baskets`` orders."""
    baskets, order_count = order_baskets(actions, "order_product_ids")
    basket_products = baskets.select(
        "basket",
        F.unhex(F.md5(F.array_join("basket", ","))).alias("item"),
        F.col("basket_count").alias("weight"),
        F.size("basket").alias("crowd"),
    ).select(F.explode("basket").alias("owner"), "item", "weight", "crowd")
    support = materialize(
        basket_products.groupBy("owner")
        .agg(F.sum("weight").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )
    frequent_basket_products = materialize(
        lookup(basket_products, support, ["owner"], "left_semi")
    )

    def build_rule(antecedent_col: str, consequent_col: str) -> Column:
        return F.struct(
            F.col(antecedent_col).alias("product_id"),
            F.col(consequent_col).alias("other_id"),
        )

    pairs = materialize(
        overlapping_pairs(frequent_basket_products, min_baskets)
    ).select(
        F.inline(F.array(build_rule("low", "high"), build_rule("high", "low"))),
        F.col("overlap").alias("pair_count"),
    )
    pairs = lookup(pairs, support.toDF("product_id", "product_baskets"), ["product_id"])
    pairs = lookup(pairs, support.toDF("other_id", "other_baskets"), ["other_id"])
    confidence = F.col("pair_count") / F.col("product_baskets")
    lift = confidence / (F.col("other_baskets") / order_count)
    return pairs.select(
        "product_id",
        "other_id",
        "pair_count",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find the pairs of products that are ordered together, for cross-selling."""
    return association_rules(read_actions(spark, data_dir), min_baskets)
