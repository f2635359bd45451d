"""Leaf-category price indexes (Jevons: geometric mean of price relatives) and their weighted total.

Sparse evaluation
-----------------
A filled product x day panel has one row per product and day even though prices change on few
days. Because a carried price has relative 1 (log 0), the per-leaf geometric means only change on
days on which some member product was observed. The functions here therefore work on observation
rows only:

1. Per product observation: the change in log price since the previous observation, the change
   in a "price is zero" flag, and whether the product enters the basket of valid pairs.
2. Per leaf and observation day: the sums of those changes (a partial aggregation).
3. Per leaf, running sums over its observation days give the state (log sum, zero count, number
   of valid pairs) that holds until the next observation day; each state is expanded over the days
   it is current. That expansion is bounded by leaves x days and does not grow with the facts.

A zero current price makes the leaf's geometric mean 0, as a zero inside a product would; this is
tracked with an exact integer count rather than with logarithms. Negative prices have no logarithm
and stop the job with an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jevons.functions.columns import round4
from jevons.operators.prices import _run_end, date_spine, observations
from jevons.sources.tables import as_date


def _is_zero(c) -> F.Column:
    return (F.col(c) == 0).cast("int")


def _usable(daily: DataFrame) -> DataFrame:
    """Daily prices without negative ones, which count as not observed; ``validate_inputs`` counts them."""
    return daily.where(F.col("price") >= 0)


def _leaf_state(events: DataFrame, basket: DataFrame) -> DataFrame:
    """Join product events to their basket rows and sum them per leaf and day.

    The events come partitioned by product from the observation window, so only the basket side
    is shuffled for the join.
    """
    joined = events.join(basket.select("product_id", "category_id"), "product_id")
    return joined.groupBy("category_id", "date").agg(
        F.sum("dlog").alias("dlog"),
        F.sum("dz").alias("dz"),
        F.sum("dn").alias("dn"),
        F.sum("zhit").alias("zhit"),
    )


def fixed_base_leaf_days(daily: DataFrame, basket: DataFrame, start, end) -> DataFrame:
    """Per leaf and day in [start, end]: fixed-base GM of p(i,t)/p(i,start) and the pair count.

    ``daily`` holds one price per product-day within the range. Valid pairs are the basket rows of
    products with a positive daily price on ``start``; prices are carried forward, so the set of
    valid pairs is fixed for the whole range.
    """
    s = as_date(start)
    obs = observations(_usable(daily)).where((F.col("first_date") == s) & (F.col("first_price") > 0))
    price, prev = F.col("price").cast("double"), F.col("prev_price").cast("double")
    base = F.col("first_price").cast("double")
    rel_now = F.when(price > 0, F.ln(price / base)).otherwise(F.lit(0.0))
    rel_prev = F.when(prev > 0, F.ln(prev / base)).otherwise(F.lit(0.0))
    events = obs.select(
        "product_id",
        "date",
        F.when(F.col("date") == s, F.lit(0.0)).otherwise(rel_now - rel_prev).alias("dlog"),
        F.when(F.col("date") == s, F.lit(0)).otherwise(_is_zero("price") - _is_zero("prev_price")).alias("dz"),
        F.when(F.col("date") == s, F.lit(1)).otherwise(F.lit(0)).alias("dn"),
        F.lit(0).alias("zhit"),
    )
    state = _leaf_state(events, basket)
    w = Window.partitionBy("category_id").orderBy("date")
    run = state.select(
        "category_id",
        "date",
        F.sum("dlog").over(w).alias("s"),
        F.sum("dz").over(w).alias("z"),
        F.sum("dn").over(w).alias("n"),
        F.lead("date").over(w).alias("next_date"),
    )
    valued = run.select(
        "category_id",
        F.explode(F.sequence("date", _run_end(end))).alias("date"),
        F.when(F.col("z") > 0, F.lit(0.0)).otherwise(F.exp(F.try_divide(F.col("s"), F.col("n")))).alias("price_index"),
        F.col("n").cast("bigint").alias("n_pairs"),
    )
    return valued.where(F.col("n_pairs") > 0)


def link_leaf_days(daily: DataFrame, basket: DataFrame, start, end) -> DataFrame:
    """Per leaf and day t in (start, end]: GM of p(i,t)/p(i,t-1) and the number of valid pairs.

    A pair is valid when the filled price of t-1 is positive, so a product counts from the day
    after its first observation. Days without a member observation have GM 1 while any pair is
    valid. Empty days are not masked here.
    """
    obs = observations(_usable(daily))
    price, prev = F.col("price").cast("double"), F.col("prev_price").cast("double")
    valid_prev = F.col("prev_price").isNotNull() & (prev > 0)
    events = obs.select(
        "product_id",
        "date",
        F.when(valid_prev & (price > 0), F.ln(price / prev)).otherwise(F.lit(0.0)).alias("dlog"),
        (_is_zero("price") - F.coalesce(_is_zero("prev_price"), F.lit(0))).alias("dz"),
        F.col("prev_price").isNull().cast("int").alias("dn"),
        (valid_prev & (price == 0)).cast("int").alias("zhit"),
    )
    state = _leaf_state(events, basket)
    w = Window.partitionBy("category_id").orderBy("date")
    run = state.select(
        "category_id",
        "date",
        "dlog",
        "zhit",
        (F.sum("dn").over(w) - F.sum("dz").over(w)).alias("n_after"),
        F.lead("date").over(w).alias("next_date"),
    ).withColumn("n_before", F.coalesce(F.lag("n_after").over(w), F.lit(0)))
    days = run.select(
        "category_id",
        "date",
        "dlog",
        "zhit",
        "n_before",
        "n_after",
        F.explode(F.sequence("date", _run_end(end))).alias("day"),
    )
    on_event = F.col("day") == F.col("date")
    gm = F.when(F.col("zhit") > 0, F.lit(0.0)).otherwise(F.exp(F.try_divide(F.col("dlog"), F.col("n_before"))))
    out = days.select(
        "category_id",
        F.col("day").alias("date"),
        F.when(on_event, gm).otherwise(F.lit(1.0)).alias("price_index"),
        F.when(on_event, F.col("n_before")).otherwise(F.col("n_after")).cast("bigint").alias("n_pairs"),
    )
    return out.where((F.col("n_pairs") > 0) & (F.col("date") > as_date(start)))


def weighted_total(leaf_days: DataFrame, leaves: DataFrame, spark, start, end, observed: DataFrame | None = None
                   ) -> DataFrame:
    """Per calendar day: the sum of weight x leaf index over leaves with a valid pair.

    Not divided by the weights present, so a leaf without valid pairs lowers the total. NULL
    weights add nothing. ``n_leaves`` counts leaves with a valid pair (0 on days without any).
    With ``observed`` (distinct observed days), ``seen`` tells whether the day had any price.

    The calendar and the observed days are unioned into the same per-day aggregation instead of
    being joined, so the whole daily total is one shuffle of at most leaves x days rows.
    """
    w = leaves.select("category_id", F.col("weight").cast("double").alias("w"))
    parts = leaf_days.join(w, "category_id").select(
        "date", (F.col("price_index") * F.col("w")).alias("v"), F.lit(1).alias("k"), F.lit(0).alias("seen")
    )
    parts = parts.unionByName(
        date_spine(spark, start, end).select(
            "date", F.lit(None).cast("double").alias("v"), F.lit(0).alias("k"), F.lit(0).alias("seen")
        )
    )
    if observed is not None:
        parts = parts.unionByName(
            observed.select("date", F.lit(None).cast("double").alias("v"), F.lit(0).alias("k"), F.lit(1).alias("seen"))
        )
    per_day = parts.groupBy("date").agg(
        F.coalesce(F.sum("v"), F.lit(0.0)).alias("total"), F.sum("k").alias("n_leaves"), F.max("seen").alias("seen")
    )
    return per_day.where(F.col("date").between(as_date(start), as_date(end)))


def rounded_index(totals: DataFrame) -> DataFrame:
    """(date, cpi): the total rounded half to even at 4 decimals, NULL on days without valid pairs."""
    return totals.select("date", F.when(F.col("n_leaves") > 0, round4("total")).alias("cpi"))


def mask_empty_days(totals: DataFrame, start) -> DataFrame:
    """(date, cpi) with cpi NULL on ``start``, on days without any observation and the day after one.

    ``totals`` comes from ``weighted_total`` with ``observed``; the window runs over one row per day.
    """
    w = Window.orderBy("date")
    empty = F.col("seen") == 0
    flagged = totals.select(
        "date", "total", "n_leaves", empty.alias("empty"), F.coalesce(F.lag(empty).over(w), F.lit(False)).alias("after")
    )
    masked = F.col("empty") | F.col("after") | (F.col("date") == as_date(start))
    return flagged.select(
        "date", F.when(~masked & (F.col("n_leaves") > 0), round4("total")).cast("double").alias("cpi")
    )


def running_product(series: DataFrame, value: str = "cpi", order: str = "date", partition=None) -> DataFrame:
    """Running product of the non-NULL values in ``order``; NULL rows are dropped.

    Without ``partition`` this is a single-partition window, meant for one row per day.
    """
    w = Window.orderBy(order) if partition is None else Window.partitionBy(partition).orderBy(order)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = ([partition] if partition else []) + [order]
    return series.where(F.col(value).isNotNull()).select(*cols, F.product(value).over(w).alias(value))

