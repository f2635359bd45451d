"""The monthly index release, and the review of scraped prices before they enter the price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jevons import DEFAULT_END, DEFAULT_START
from jevons.operators.basket import leaves_by_level, product_basket
from jevons.operators.index import fixed_base_leaf_days, link_leaf_days
from jevons.operators.prices import daily_prices, observations
from jevons.operators.tree import category_paths
from jevons.sources.tables import as_date


def _top_categories(categories: DataFrame) -> DataFrame:
    """(category_id, top_id): the first level-1 category on the way up from each category, if any."""
    levels = categories.where("hierarchy = 1").select(F.col("category_id").alias("top_id"))
    steps = category_paths(categories).select("category_id", F.posexplode("path").alias("step", "top_id"))
    return steps.join(levels, "top_id").groupBy("category_id").agg(F.max_by("top_id", "step").alias("top_id"))


def monthly_cpi_release(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Monthly means of the fixed-base index, in total (category_id NULL) and per level-1 category.

    ``mom`` and ``yoy`` divide by the value one and twelve months earlier. ``contribution`` is the
    category's share, in percentage points, of the total's change since the previous month. All are
    NULL where the value they divide by is missing or 0.
    """
    leaves = leaves_by_level(categories)
    leaf_days = fixed_base_leaf_days(daily_prices(prices, start, end), product_basket(goods, leaves), start, end)
    weights = leaves.where("weight IS NOT NULL").join(_top_categories(categories), "category_id", "left").select(
        "category_id", "top_id", F.col("weight").cast("double").alias("w"))
    # A row per top category and day: small from here on, whatever the number of prices.
    by_top = leaf_days.join(weights, "category_id").groupBy("top_id", "date").agg(F.sum(F.col("price_index") * F.col("w")).alias("s"))
    total = by_top.groupBy("date").agg(F.sum("s").alias("s")).select(F.lit(None).cast("bigint").alias("top_id"), "date", "s")
    monthly = by_top.where("top_id IS NOT NULL").union(total).groupBy(
        "top_id", F.trunc("date", "month").alias("of_month")).agg(F.avg("s").alias("cpi"))

    months = F.explode(F.sequence(F.trunc(as_date(start), "month"), F.trunc(as_date(end), "month"), F.expr("INTERVAL 1 MONTH")))
    ids = categories.where("hierarchy = 1").select("category_id").union(
        prices.sparkSession.range(1).select(F.lit(None).cast("bigint")))
    grid = ids.select("category_id", months.alias("month"))
    series = grid.join(monthly, F.col("category_id").eqNullSafe(F.col("top_id")) & (F.col("month") == F.col("of_month")), "left")
    earlier = Window.partitionBy("category_id").orderBy("month")
    changes = series.select("category_id", "month", "cpi", F.lag("cpi").over(earlier).alias("previous"),
                            F.lag("cpi", 12).over(earlier).alias("year_ago"))
    base = changes.where("category_id IS NULL").select("month", F.col("previous").alias("base"))
    return changes.join(base, "month").select(
        "category_id", "month", "cpi", F.try_divide("cpi", "previous").alias("mom"), F.try_divide("cpi", "year_ago").alias("yoy"),
        F.round(F.try_divide(100 * (F.col("cpi") - F.col("previous")), F.col("base")), 6).alias("contribution"))


def price_relative_outliers(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END, factor: float = 3) -> DataFrame:
    """Price jumps by more than ``factor`` within a day, with the leaf's mean with and without the product.

    Negative prices count as missing. A carried price never jumps, so only observed days are
    compared; the means still cover all valid pairs of the leaf.
    """
    basket = product_basket(goods, leaves_by_level(categories))
    listed = basket.groupBy("product_id", "category_id").agg(F.count("*").alias("times"))
    daily = daily_prices(prices.where("price >= 0"), start, end)
    price, before = F.col("price").cast("double"), F.col("prev_price").cast("double")
    moves = observations(daily).where("prev_price > 0").select(
        "product_id", "date", "prev_price", "price", (price == 0).cast("int").alias("zero"),
        F.when(price > 0, F.ln(price / before)).otherwise(0.0).alias("log"),
    ).join(listed, "product_id")
    leaf = moves.groupBy("category_id", "date").agg(
        F.sum(F.col("log") * F.col("times")).alias("logs"), F.sum(F.col("zero") * F.col("times")).alias("zeros"))
    pairs = link_leaf_days(daily, basket, start, end).select("category_id", "date", "n_pairs")

    def mean(logs, zeros, n):
        return F.when(n > 0, F.when(zeros > 0, 0.0).otherwise(F.exp(F.try_divide(logs, n))))

    limit = F.lit(factor)
    jumps = moves.where((F.col("price") > limit * F.col("prev_price")) | (limit * F.col("price") < F.col("prev_price")))
    times, logs, zeros, n = (F.col(c) for c in ("times", "logs", "zeros", "n_pairs"))
    return jumps.join(leaf, ["category_id", "date"]).join(pairs, ["category_id", "date"]).select(
        "category_id", "product_id", "date", "prev_price", "price", mean(logs, zeros, n).alias("price_index"),
        mean(logs - F.col("log") * times, zeros - F.col("zero") * times, n - times).alias("index_without"))
