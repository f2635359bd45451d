"""The published price indexes as lazy DataFrame plans.

Every function takes the three input tables (prices, goods, categories) as DataFrames plus its
parameters, and returns a DataFrame; nothing is collected to the driver. Shared parameters:

* ``start``, ``end``: the closed date range of the index; only prices dated inside it are read.
* leaves: categories at level 3 (daily indexes) or childless categories (two-date index).
* basket: goods rows in a leaf; a product listed twice counts twice.
* daily price: the lowest (seq, price) row with a price, per product and day.
* filled price p(i,t): the latest daily price on a day in [start, t].
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jevons import DEFAULT_END, DEFAULT_START
from jevons.operators.basket import leaves_by_level, leaves_by_structure, product_basket
from jevons.operators.index import (
    fixed_base_leaf_days,
    link_leaf_days,
    mask_empty_days,
    rounded_index,
    running_product,
    weighted_total,
)
from jevons.operators.multilateral import month_number, time_product_index
from jevons.operators.prices import daily_prices, date_spine, observations, two_date_prices
from jevons.sources.tables import as_date, prices_between


def _basket(goods: DataFrame, categories: DataFrame):
    leaves = leaves_by_level(categories)
    return leaves, product_basket(goods, leaves)


def category_fixed_base_index(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per leaf and day: fixed-base geometric mean of p(i,t)/p(i,start) and the number of pairs."""
    _, basket = _basket(goods, categories)
    return fixed_base_leaf_days(daily_prices(prices, start, end), basket, start, end)


def category_link_index(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per leaf and day after start: geometric mean of p(i,t)/p(i,t-1) and the number of pairs."""
    _, basket = _basket(goods, categories)
    return link_leaf_days(daily_prices(prices, start, end), basket, start, end)


def fixed_base_index(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily index against ``start``: round4(sum over leaves of weight x GM(p(i,t)/p(i,start))).

    NULL on days without any valid pair; a leaf without valid pairs is not re-weighted away.
    """
    leaves, basket = _basket(goods, categories)
    leaf_days = fixed_base_leaf_days(daily_prices(prices, start, end), basket, start, end)
    return rounded_index(weighted_total(leaf_days, leaves, prices.sparkSession, start, end))


def daily_link_index(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END, gaps: str = "skip") -> DataFrame:
    """Day-over-day index: round4(sum over leaves of weight x GM(p(i,t)/p(i,t-1))).

    ``gaps='skip'`` leaves start, every day without observations and the day after it NULL;
    ``gaps='carry'`` carries prices across empty days and leaves only start and days without
    valid pairs NULL.
    """
    if gaps not in ("skip", "carry"):
        raise ValueError(f"gaps must be 'skip' or 'carry', not {gaps!r}")
    return _link_index(daily_prices(prices, start, end), goods, categories, start, end, gaps)


def _link_index(daily: DataFrame, goods, categories, start, end, gaps: str = "skip") -> DataFrame:
    """The day-over-day index from one price per product and day."""
    spark = daily.sparkSession
    leaves, basket = _basket(goods, categories)
    leaf_days = link_leaf_days(daily, basket, start, end)
    if gaps == "carry":
        return rounded_index(weighted_total(leaf_days, leaves, spark, start, end))
    totals = weighted_total(leaf_days, leaves, spark, start, end, observed=_observed_days(daily))
    return mask_empty_days(totals, start)


def _observed_days(daily: DataFrame) -> DataFrame:
    """Days with at least one daily price, from the product-day table (already reduced per day)."""
    # Naming all columns keeps this branch equal to the index's, so Spark reduces the prices only once.
    return daily.where("product_id IS NOT NULL AND price IS NOT NULL").select("date").distinct()


def chained_index(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END, gaps: str = "skip") -> DataFrame:
    """Running product of the rounded day-over-day values, undefined days dropped; not rounded."""
    return running_product(daily_link_index(prices, goods, categories, start, end, gaps))


def category_chain_index(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per leaf: running product of its daily links, starting at 1.0 on its first priced day.

    Empty days are not masked; a day without valid pairs keeps the previous value.
    """
    _, basket = _basket(goods, categories)
    daily = daily_prices(prices, start, end)
    links = link_leaf_days(daily, basket, start, end).select("category_id", "date", "price_index")
    # A leaf starts on the first observation of any of its basket products.
    firsts = (
        observations(daily)
        .where(F.col("prev_price").isNull())
        .join(basket.select("product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(F.min("date").alias("first_day"))
    )
    days = firsts.select("category_id", F.explode(F.sequence("first_day", as_date(end))).alias("date"))
    grid = days.join(links, ["category_id", "date"], "left")
    w = Window.partitionBy("category_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    link = F.when(F.col("date") == F.col("first_day"), F.lit(1.0)).otherwise(F.coalesce("price_index", F.lit(1.0)))
    return grid.join(firsts, "category_id").select(
        "category_id", "date", F.product(link).over(w).alias("price_index")
    )


def normalized_chain_index(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Weight-normalised average of the chained leaf indexes present each day; not rounded."""
    chains = category_chain_index(prices, goods, categories, start, end)
    w = (
        leaves_by_level(categories).where(F.col("weight").isNotNull()).select(
            "category_id", F.col("weight").cast("double").alias("w")
        )
    )
    per_day = chains.join(w, "category_id").groupBy("date").agg(
        F.sum(F.col("price_index") * F.col("w")).alias("num"), F.sum("w").alias("den")
    )
    return date_spine(prices.sparkSession, start, end).join(per_day, "date", "left").select(
        "date", F.when(F.col("den") != 0, F.col("num") / F.col("den")).alias("cpi")
    )


def two_date_category_index(prices, goods, categories, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Per childless leaf: GM of (highest price on end_date / highest on start_date) and pair count."""
    leaves = leaves_by_structure(categories)
    basket = product_basket(goods, leaves)
    pairs = two_date_prices(prices, start_date, end_date).where(
        (F.col("base_price") > 0) & F.col("report_price").isNotNull()
    )
    joined = pairs.join(basket, "product_id")
    ratio = F.col("report_price").cast("double") / F.col("base_price").cast("double")
    per_leaf = joined.groupBy("category_id").agg(
        F.max((F.col("report_price") == 0).cast("int")).alias("any_zero"),
        F.avg(F.ln(ratio)).alias("mean_log"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
    return per_leaf.join(leaves.select("category_id", "weight"), "category_id").select(
        "category_id",
        F.when(F.col("any_zero") == 1, F.lit(0.0)).otherwise(F.exp("mean_log")).alias("price_index"),
        F.col("n_pairs").cast("bigint").alias("n_pairs"),
        "weight",
    )


def two_date_index(prices, goods, categories, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """One row: sum over childless leaves with a valid pair of weight x GM; NULL without pairs."""
    per_leaf = two_date_category_index(prices, goods, categories, start_date, end_date)
    return per_leaf.agg(
        F.when(F.count(F.lit(1)) > 0, F.coalesce(F.sum(F.col("price_index") * F.col("weight").cast("double")), F.lit(0.0)))
        .alias("cpi")
    )


def multilateral_leaf_index(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per leaf and month: index that compares every product over exactly the months in which it is sold.

    A product's monthly price is the geometric mean of its daily prices above 0 in [start, end]; nothing
    is carried forward. See ``operators.multilateral`` for the fit.
    """
    _, basket = _basket(goods, categories)
    listed = basket.groupBy("product_id", "category_id").agg(F.count("*").alias("times"))
    # One shuffle by product serves the months, the products and the join.
    daily = daily_prices(prices, start, end).where("price > 0").repartition("product_id")
    monthly = daily.groupBy("product_id", month_number("date").alias("month")).agg(F.avg(F.ln(F.col("price").cast("double"))).alias("log"))
    products = monthly.groupBy("product_id").agg(F.collect_list(F.struct("month", "log")).alias("seen"))
    number = lambda day: as_date_value(day).year * 12 + as_date_value(day).month - 1
    return time_product_index(products.join(listed, "product_id"), number(start), number(end))


def as_date_value(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def price_index(prices, goods, categories, method: str = "chain", start=DEFAULT_START, end=DEFAULT_END,
                base_date=None) -> DataFrame:
    """Single entry point: ``method='fixed'`` (base ``base_date``, default ``start``) or ``'chain'``."""
    if base_date is not None and as_date_value(base_date) > as_date_value(start):
        raise ValueError("base_date must not be after start")
    if method == "fixed":
        base = start if base_date is None else base_date
        series = fixed_base_index(prices, goods, categories, base, end)
        return series.where(F.col("date") >= as_date(start))
    if method == "chain":
        return chained_index(prices, goods, categories, start, end)
    raise ValueError(f"method must be 'fixed' or 'chain', not {method!r}")


def index_method_gap(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Fixed-base and chained values side by side per day, with their difference."""
    fixed = fixed_base_index(prices, goods, categories, start, end).withColumnRenamed("cpi", "fixed_cpi")
    chained = chained_index(prices, goods, categories, start, end).withColumnRenamed("cpi", "chained_cpi")
    out = fixed.join(chained, "date", "left")
    return out.select("date", "fixed_cpi", "chained_cpi", (F.col("chained_cpi") - F.col("fixed_cpi")).alias("gap"))


def weight_coverage(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day: leaf count, leaves with a valid fixed-base pair and their total weight."""
    leaves, basket = _basket(goods, categories)
    leaf_days = fixed_base_leaf_days(daily_prices(prices, start, end), basket, start, end)
    w = leaves.select("category_id", "weight")
    per_day = leaf_days.join(w, "category_id").groupBy("date").agg(
        F.count(F.lit(1)).alias("leaves_covered"), F.sum("weight").alias("covered_weight")
    )
    leaves_total = leaves.count()
    return date_spine(prices.sparkSession, start, end).join(per_day, "date", "left").select(
        "date",
        F.lit(leaves_total).cast("bigint").alias("leaves_total"),
        F.coalesce("leaves_covered", F.lit(0)).cast("bigint").alias("leaves_covered"),
        F.coalesce("covered_weight", F.lit(0)).cast("decimal(18,4)").alias("covered_weight"),
    )


def top_level_index(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Fixed-base sub-index per level-1 category from its leaves' means and weights.

    ``sum(weight x GM over leaves with a valid pair) / sum(non-NULL weights of all its leaves)``.
    """
    from jevons.operators.tree import category_paths

    leaves, basket = _basket(goods, categories)
    paths = category_paths(categories).where(~F.col("broken")).select("category_id", "root_id")
    roots = categories.where(F.col("hierarchy") == 1).select(F.col("category_id").alias("root_id"))
    leaf_root = leaves.join(paths, "category_id").join(roots, "root_id").select(
        "category_id", "root_id", F.col("weight").cast("double").alias("w")
    )
    den = leaf_root.groupBy("root_id").agg(F.sum("w").alias("den"))
    leaf_days = fixed_base_leaf_days(daily_prices(prices, start, end), basket, start, end)
    num = leaf_days.join(leaf_root, "category_id").groupBy("root_id", "date").agg(
        F.sum(F.col("price_index") * F.col("w")).alias("num"), F.count(F.lit(1)).alias("n")
    )
    grid = roots.select("root_id", F.explode(F.sequence(as_date(start), as_date(end))).alias("date"))
    out = grid.join(den, "root_id", "left").join(num, ["root_id", "date"], "left")
    return out.select(
        F.col("root_id").alias("category_id"),
        "date",
        F.when((F.col("n") > 0) & (F.col("den") != 0), F.coalesce("num", F.lit(0.0)) / F.col("den")).alias(
            "price_index"
        ),
    )


def stale_price_share(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day: basket rows with a filled price, those observed that day, and the carried share."""
    _, basket = _basket(goods, categories)
    obs = observations(daily_prices(prices, start, end)).join(basket.select("product_id"), "product_id")
    # A basket row is filled from its first observation on and observed on each observation day;
    # a running sum of first observations over the calendar gives the filled count without a panel.
    per_day = obs.groupBy("date").agg(
        F.count(F.lit(1)).alias("obs"), F.count(F.when(F.col("prev_price").isNull(), 1)).alias("entries")
    )
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = date_spine(prices.sparkSession, start, end).join(per_day, "date", "left").select(
        "date",
        F.sum(F.coalesce("entries", F.lit(0))).over(w).cast("bigint").alias("filled"),
        F.coalesce("obs", F.lit(0)).cast("bigint").alias("observed"),
    )
    return out.select(
        "date", "filled", "observed",
        F.when(F.col("filled") > 0, 1 - F.col("observed") / F.col("filled")).alias("carried_share"),
    )


def price_change_frequency(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per leaf and day: basket rows re-observed that day, and how many changed price."""
    _, basket = _basket(goods, categories)
    obs = observations(daily_prices(prices, start, end)).where(F.col("prev_price").isNotNull())
    flagged = obs.select("product_id", "date", (F.col("price") != F.col("prev_price")).cast("int").alias("chg"))
    per = flagged.join(basket.select("product_id", "category_id"), "product_id").groupBy("category_id", "date").agg(
        F.count(F.lit(1)).alias("compared"), F.sum("chg").alias("changed")
    )
    return per.select(
        "category_id", "date", F.col("compared").cast("bigint").alias("compared"),
        F.col("changed").cast("bigint").alias("changed"),
        (F.col("changed") / F.col("compared")).alias("change_share"),
    )


def basket_coverage_by_leaf(prices, goods, categories, start=DEFAULT_START) -> DataFrame:
    """Per leaf: basket rows and those with a positive daily price on ``start``."""
    leaves, basket = _basket(goods, categories)
    base = daily_prices(prices, start, start).where(F.col("price") > 0).select("product_id", F.lit(1).alias("ok"))
    members = basket.join(base, "product_id", "left").groupBy("category_id").agg(
        F.count(F.lit(1)).alias("members"), F.count("ok").alias("with_base")
    )
    return leaves.join(members, "category_id", "left").select(
        "category_id", "weight",
        F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("with_base", F.lit(0)).cast("bigint").alias("with_base"),
    )


def approx_leaf_median_price(prices, goods, categories, accuracy: int = 10000) -> DataFrame:
    """Per leaf and month: number of basket daily prices and an approximate median of them."""
    from jevons.operators.prices import first_daily_price

    _, basket = _basket(goods, categories)
    daily = first_daily_price(prices.select("seq", "date", "product_id", "price"))
    rows = daily.join(basket.select("product_id", "category_id"), "product_id").select(
        "category_id", F.trunc("date", "month").alias("month"), "price"
    )
    return rows.groupBy("category_id", "month").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.percentile_approx("price", 0.5, accuracy).cast("decimal(12,2)").alias("median_price"),
    )


def late_row_restatement(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Days whose day-over-day value changes once late-loaded rows are included (NULL is a value).

    Timely rows are those loaded before midnight UTC two days after their date. Both daily prices come
    from one pass over the price table.
    """
    timely = F.unix_seconds("loaded_at") < (F.unix_date("date") + 2).cast("bigint") * 86400
    daily = prices_between(prices, start, end).where("price IS NOT NULL").groupBy("product_id", "date").agg(
        F.min_by("price", "seq").alias("final"),
        F.min_by(F.when(timely, F.col("price")), F.when(timely, F.col("seq"))).alias("timely"))

    def index(kind: str) -> DataFrame:
        # Both filters name both prices, so that Spark shares the aggregation between the two indexes.
        one = daily.where(F.col(kind).isNotNull() & F.coalesce("timely", "final").isNotNull() & F.col("final").isNotNull())
        return _link_index(one.select("product_id", "date", F.col(kind).alias("price")), goods, categories, start, end
                           ).withColumnRenamed("cpi", f"cpi_{kind}")

    timely, final = index("timely"), index("final")
    both = timely.join(final, "date")
    return both.where(~F.col("cpi_timely").eqNullSafe(F.col("cpi_final"))).select(
        "date", "cpi_timely", "cpi_final", (F.col("cpi_final") - F.col("cpi_timely")).alias("changed_by")
    )


def sub_index_by_level(prices, goods, categories, level: int = 2, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Fixed-base sub-index for every category at ``level``, from the leaves below it.

    A leaf belongs to its nearest ancestor (itself included) stored at ``level``, found on its
    parent path. Per category and day: ``sum(weight x GM over its leaves with a valid pair) /
    sum(non-NULL weights of all its leaves)``; NULL when no leaf has a valid pair or the weights
    sum to 0. This is the branch-normalised view of the total index.
    """
    from jevons.operators.tree import category_paths

    leaves, basket = _basket(goods, categories)
    levels = categories.select(F.col("category_id").alias("node"), F.col("hierarchy").alias("node_level"))
    paths = category_paths(categories).where(~F.col("broken")).select(
        "category_id", F.posexplode("path").alias("pos", "node")
    )
    nearest = Window.partitionBy("category_id").orderBy(F.col("pos").desc())
    owner = (
        paths.join(levels, "node")
        .where(F.col("node_level") == level)
        .withColumn("_rank", F.row_number().over(nearest))
        .where(F.col("_rank") == 1)
        .select("category_id", F.col("node").alias("owner_id"))
    )
    leaf_owner = (
        leaves.join(owner, "category_id").select("category_id", "owner_id", F.col("weight").cast("double").alias("w"))
    )
    den = leaf_owner.groupBy("owner_id").agg(F.sum("w").alias("den"))
    leaf_days = fixed_base_leaf_days(daily_prices(prices, start, end), basket, start, end)
    num = leaf_days.join(leaf_owner, "category_id").groupBy("owner_id", "date").agg(
        F.sum(F.col("price_index") * F.col("w")).alias("num"), F.count(F.lit(1)).alias("n")
    )
    owners = categories.where(F.col("hierarchy") == level).select(F.col("category_id").alias("owner_id"))
    grid = owners.select("owner_id", F.explode(F.sequence(as_date(start), as_date(end))).alias("date"))
    out = grid.join(den, "owner_id", "left").join(num, ["owner_id", "date"], "left")
    return out.select(
        F.col("owner_id").alias("category_id"),
        "date",
        F.when((F.col("n") > 0) & (F.col("den") != 0), F.coalesce("num", F.lit(0.0)) / F.col("den")).alias(
            "price_index"
        ),
    )


# --- Dense forms, computed from the filled panel --------------------------------------------------
# They state the definitions literally (panel, base or previous-day price, valid pairs, geometric
# mean per leaf) and serve as a cross-check of the sparse plans above. Their cost grows with
# products x days.


def _panel(prices, start, end) -> DataFrame:
    from jevons.operators.prices import forward_fill_prices

    return forward_fill_prices(prices, start, end).select("product_id", "date", F.col("price").cast("double").alias("p"))


def _leaf_means(pairs: DataFrame) -> DataFrame:
    ratio = F.col("p") / F.col("base")
    return pairs.groupBy("category_id", "date").agg(
        F.when(F.max((F.col("p") == 0).cast("int")) == 1, F.lit(0.0))
        .otherwise(F.exp(F.avg(F.when(F.col("p") > 0, F.ln(ratio)))))
        .alias("price_index"),
        F.count(F.lit(1)).alias("n_pairs"),
    )


def dense_fixed_base_index(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """``fixed_base_index`` from the filled panel joined to each product's price on ``start``."""
    leaves, basket = _basket(goods, categories)
    panel = _panel(prices, start, end)
    base = panel.where(F.col("date") == as_date(start)).select("product_id", F.col("p").alias("base"))
    pairs = panel.join(base.where(F.col("base") > 0), "product_id").join(basket, "product_id")
    return rounded_index(weighted_total(_leaf_means(pairs), leaves, prices.sparkSession, start, end))


def dense_daily_link_index(prices, goods, categories, start=DEFAULT_START, end=DEFAULT_END,
                           gaps: str = "skip") -> DataFrame:
    """``daily_link_index`` from the filled panel and each product's previous-day filled price."""
    leaves, basket = _basket(goods, categories)
    panel = _panel(prices, start, end)
    w = Window.partitionBy("product_id").orderBy("date")
    pairs = (
        panel.withColumn("base", F.lag("p").over(w))
        .where(F.col("base") > 0)
        .join(basket, "product_id")
    )
    spark = prices.sparkSession
    leaf_days = _leaf_means(pairs)
    if gaps == "carry":
        return rounded_index(weighted_total(leaf_days, leaves, spark, start, end))
    observed = daily_prices(prices, start, end).select("date").distinct()
    return mask_empty_days(weighted_total(leaf_days, leaves, spark, start, end, observed=observed), start)
