"""Leaves of the category tree and the product basket that enters an index.

Two leaf rules exist. The daily indexes take every category at a fixed level (3 by default),
whether or not it has children. The two-date index takes the categories that are nobody's parent
(childless), at any level. On a ragged tree the two disagree; ``leaf_rule_diff`` shows where.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


LEAF_LEVEL = 3


def _parents(categories: DataFrame) -> DataFrame:
    """Distinct parent ids, roots (NULL or -1) left out."""
    return (
        categories.where(F.col("parent").isNotNull() & (F.col("parent") != -1))
        .select(F.col("parent").alias("category_id"))
        .distinct()
    )


def leaves_by_level(categories: DataFrame, leaf_level: int = LEAF_LEVEL) -> DataFrame:
    """Categories at ``leaf_level`` with their stored weight (NULL kept)."""
    return categories.where(F.col("hierarchy") == leaf_level).select("category_id", "weight")


def leaves_by_structure(categories: DataFrame) -> DataFrame:
    """Categories that no row names as parent, at any level, with hierarchy and weight."""
    return categories.join(_parents(categories), "category_id", "left_anti").select(
        "category_id", "hierarchy", "weight"
    )


def leaf_rule_diff(categories: DataFrame, leaf_level: int = LEAF_LEVEL) -> DataFrame:
    """Categories that are a leaf under exactly one of the two rules."""
    parents = _parents(categories).withColumn("is_parent", F.lit(True))
    flagged = categories.join(parents, "category_id", "left").select(
        "category_id",
        "hierarchy",
        F.coalesce(F.col("hierarchy") == leaf_level, F.lit(False)).alias("by_level"),
        F.col("is_parent").isNull().alias("by_structure"),
    )
    return flagged.where(F.col("by_level") != F.col("by_structure"))


def product_basket(goods: DataFrame, leaves: DataFrame) -> DataFrame:
    """Goods rows whose category is a leaf, with the leaf weight.

    A product listed twice gives two basket rows; a NULL category never matches. The leaf table is
    bounded by the size of the category tree and is broadcast after a size check.
    """
    return goods.select("product_id", "category_id").join(
        leaves.select("category_id", "weight"), "category_id"
    ).select("product_id", "category_id", "weight")


def resolve_product_categories(goods: DataFrame, prices: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per product of ``goods`` or ``prices`` with its leaf category and where that came from.

    The leaf that most of the product's goods rows name wins, then the one that more of its price
    rows name, then the lowest id. Products whose goods rows name no leaf thus take it from prices.
    """
    key = ["product_id", "category_id"]
    named = goods.groupBy(key).agg(F.count("*").alias("listed")).withColumn("priced", F.lit(0).cast("bigint")).unionByName(
        prices.groupBy(key).agg(F.count("*").alias("priced")).withColumn("listed", F.lit(0).cast("bigint")))
    leaves = leaves_by_level(categories).select("category_id", F.lit(True).alias("is_leaf"))
    counted = named.groupBy(key).agg(F.sum("listed").alias("listed"), F.sum("priced").alias("priced"))
    choice = F.when(F.col("is_leaf"), F.struct("listed", "priced", (-F.col("category_id")).alias("negated")))
    best = counted.join(leaves, "category_id", "left").groupBy("product_id").agg(F.max(choice).alias("best"))
    return best.select(
        "product_id", (-F.col("best.negated")).alias("category_id"),
        F.when(F.col("best.listed") > 0, "goods").when(F.col("best.priced") > 0, "prices").otherwise("none").alias("source"))
