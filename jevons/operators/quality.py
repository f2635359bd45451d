"""Data-quality checks and monitoring counts over the input tables.

Checks that touch the price table pre-aggregate it on the key they test (product, category,
product-day or day) before any join, so a product holding a large share of all rows reaches the
shuffle as one partial count per map task and the joins only see one row per key.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jevons.functions.columns import unix_day
from jevons.operators.basket import leaves_by_level, leaves_by_structure
from jevons.operators.prices import date_spine, observed_dates
from jevons.sources.tables import as_date

log = logging.getLogger("jevons.quality")

# Largest accepted distance of a weight total from 1 (leaf check, and per-level check).
LEAF_WEIGHT_TOLERANCE = 0.00101
LEVEL_WEIGHT_TOLERANCE = 0.001
# Longest listing title the price table declares, in characters.
NAME_MAX_CHARS = 50


def _rule(name: str, df: DataFrame, value: str = "n") -> DataFrame:
    return df.select(F.lit(name).alias("rule"), F.coalesce(F.col(value), F.lit(0)).cast("bigint").alias("violations"))


def validate_inputs(categories: DataFrame, goods: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per declared-constraint rule with the number of offending rows."""
    cat_ids = categories.select("category_id").distinct()
    rules = [
        _rule(
            "category_key_repeated",
            categories.groupBy("category_id").count().where(F.col("count") > 1).agg(F.sum("count").alias("n")),
        ),
        _rule(
            "category_field_null",
            categories.agg(F.count_if(F.col("name").isNull() | F.col("hierarchy").isNull()).alias("n")),
        ),
        _rule(
            "category_parent_missing",
            categories.where(F.col("parent").isNotNull() & (F.col("parent") != -1))
            .join(cat_ids.withColumnRenamed("category_id", "parent"), "parent", "left_anti")
            .agg(F.count(F.lit(1)).alias("n")),
        ),
        _rule("category_weight_negative", categories.agg(F.count_if(F.col("weight") < 0).alias("n"))),
        _rule(
            "goods_key_repeated",
            goods.groupBy("product_id").count().where(F.col("count") > 1).agg(F.sum("count").alias("n")),
        )
    ]
    # Two passes over the price table: per product-day (keys and products) and per category
    # (categories and the row-level rules), each pre-aggregated before any join.
    per_key = prices.groupBy("date", "product_id").agg(F.count(F.lit(1)).alias("rows"))
    per_product = per_key.groupBy("product_id").agg(F.sum("rows").alias("rows"))
    per_category = prices.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull() | F.col("product_id").isNull() | F.col("category_id").isNull()).alias("f"),
        F.count_if(F.col("price") < 0).alias("neg"),
        F.count_if(F.length("name") > NAME_MAX_CHARS).alias("long"),
    )
    simple = per_category.agg(F.sum("f").alias("f"), F.sum("neg").alias("neg"), F.sum("long").alias("long"))
    leaves = leaves_by_structure(categories).select("category_id")
    rules += [
        _rule("price_key_repeated", per_key.where(F.col("rows") > 1).agg(F.sum("rows").alias("n"))),
        _rule("price_field_null", simple, "f"),
        _rule(
            "price_product_missing",
            per_product.join(goods.select("product_id").distinct(), "product_id", "left_anti").agg(
                F.sum("rows").alias("n")
            ),
        ),
        _rule(
            "price_category_not_leaf",
            per_category.where(F.col("category_id").isNotNull())
            .join(leaves, "category_id", "left_anti")
            .agg(F.sum("rows").alias("n")),
        ),
        _rule("price_negative", simple, "neg"),
        _rule("name_too_long", simple, "long"),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


def level_weight_check(categories: DataFrame) -> DataFrame:
    """Per level: categories, NULL weights, exact weight total and whether it is within 0.001 of 1."""
    per = categories.groupBy("hierarchy").agg(
        F.count(F.lit(1)).alias("categories"),
        F.count_if(F.col("weight").isNull()).alias("null_weights"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("decimal(18,4)").alias("total_weight"),
    )
    return per.select(
        "hierarchy",
        F.col("categories").cast("bigint").alias("categories"),
        F.col("null_weights").cast("bigint").alias("null_weights"),
        "total_weight",
        (F.abs(F.col("total_weight") - F.lit(1)) <= F.lit(LEVEL_WEIGHT_TOLERANCE)).alias("ok"),
    )


def leaf_weight_check(categories: DataFrame, leaf_level: int = 3) -> DataFrame:
    """One row: number of leaves, their weight total, and whether it is close enough to 1."""
    leaves = leaves_by_level(categories, leaf_level)
    agg = leaves.agg(
        F.count(F.lit(1)).alias("leaves"), F.coalesce(F.sum("weight"), F.lit(0)).cast("decimal(18,4)").alias("total_weight")
    )
    return agg.select(
        F.col("leaves").cast("bigint").alias("leaves"),
        "total_weight",
        (F.abs(F.col("total_weight").cast("double") - F.lit(1.0)) <= F.lit(LEAF_WEIGHT_TOLERANCE)).alias("ok"),
    )


def warn_if_unbalanced(check: DataFrame) -> bool:
    """Log a warning when the one-row leaf weight check is not ok; return the ok flag."""
    row = check.first()
    ok = bool(row["ok"]) if row is not None else False
    if not ok:
        log.warning("leaf weights sum to %s over %s leaves, not 1; the index still runs",
                    None if row is None else row["total_weight"], None if row is None else row["leaves"])
    return ok


def duplicate_price_keys(prices: DataFrame) -> DataFrame:
    """Product-days with two or more rows: row count, distinct prices, range, and the chosen price."""
    per = prices.groupBy("product_id", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("price").alias("n_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min_by("price", F.when(F.col("price").isNotNull(), F.col("seq"))).alias("chosen_price"),
    )
    return per.where(F.col("n_rows") >= 2).select(
        "product_id",
        "date",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_prices").cast("bigint").alias("n_prices"),
        "min_price",
        "max_price",
        "chosen_price",
    )


def category_mismatch(prices: DataFrame, goods: DataFrame) -> DataFrame:
    """Price rows whose recorded category is none of the product's categories in goods."""
    recorded = (
        prices.where(F.col("category_id").isNotNull())
        .groupBy("product_id", F.col("category_id").alias("recorded_category_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )
    per_product = goods.groupBy("product_id").agg(
        F.array_sort(F.collect_set("category_id")).alias("goods_categories")
    )
    joined = recorded.join(per_product, "product_id")
    return joined.where(~F.array_contains("goods_categories", F.col("recorded_category_id"))).select(
        "product_id",
        "recorded_category_id",
        "goods_categories",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        "first_date",
        "last_date",
    )


def orphan_price_products(prices: DataFrame, goods: DataFrame) -> DataFrame:
    """Products priced in the fact table but absent from goods, with row count and date span."""
    per = prices.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return per.join(goods.select("product_id").distinct(), "product_id", "left_anti").select(
        "product_id", F.col("n_rows").cast("bigint").alias("n_rows"), "first_date", "last_date"
    )


def gap_days(prices: DataFrame, start, end) -> DataFrame:
    """Days in [start, end] without any priced row; ``next_day_masked`` when the next day is in range."""
    spine = date_spine(prices.sparkSession, start, end)
    gaps = spine.join(observed_dates(prices, start, end), "date", "left_anti")
    return gaps.select("date", (F.col("date") < as_date(end)).alias("next_day_masked"))


def observed_day_counts(prices: DataFrame) -> DataFrame:
    """Per date present: all rows, rows with a price, distinct products with a price."""
    per = prices.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("price").alias("priced_rows"),
        F.count_distinct(F.when(F.col("price").isNotNull(), F.col("product_id"))).alias("products"),
    )
    return per.select(*[F.col(c).cast("bigint").alias(c) if c != "date" else F.col(c) for c in per.columns])


def approx_daily_products(prices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date with a priced row: approximate distinct priced products (HyperLogLog++).

    Ids are hashed with xxhash64 before they reach the sketch: dense runs of numeric ids otherwise
    collide in its registers noticeably more often than the nominal error suggests.
    """
    return (
        prices.where(F.col("price").isNotNull())
        .groupBy("date")
        .agg(F.approx_count_distinct(F.xxhash64("product_id"), rsd).cast("bigint").alias("products"))
    )


def late_arrivals(prices: DataFrame) -> DataFrame:
    """Per date present: rows, rows loaded at or after midnight UTC two days later, and the largest delay."""
    day = F.unix_date("date")
    per = prices.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.unix_seconds("loaded_at") >= (day + 2).cast("bigint") * 86400).alias("late_rows"),
        F.max(unix_day("loaded_at") - day).alias("max_delay_days"),
    )
    return per.select(
        "date",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        F.col("max_delay_days").cast("int").alias("max_delay_days"),
    )
