"""Daily prices, observation histories and the filled price panel.

The fact table may hold several rows per product and day: repeated loads (same ``seq``) and
conflicting prices. ``first_daily_price`` resolves them to one price per product-day with a
partial (map-side) aggregation, so even a product holding a large share of all rows reaches the
shuffle as at most one row per day per map task.

Later steps never materialise the full product x day panel unless it is the requested output:
``observations`` keeps only the days a product was priced, with its previous and next
observation, which is all the index arithmetic needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jevons.sources.tables import as_date, prices_between


def first_daily_price(prices: DataFrame) -> DataFrame:
    """One row per product and day: the price of the lowest (seq, price) row, ignoring NULL prices.

    ``n_prices`` counts that product-day's rows with a price, repeated loads included.

    Rows sharing a ``seq`` are copies of one load, so the lowest ``seq`` alone fixes the price;
    ``min_by`` keeps only fixed-width buffers and therefore runs as a hash aggregation with a
    map-side partial step, where a minimum over a struct would need a sort of every input row.
    """
    return (
        prices.where(F.col("price").isNotNull())
        .groupBy("product_id", "date")
        .agg(F.min_by("price", "seq").alias("price"), F.count(F.lit(1)).alias("n_prices"))
        .select("product_id", "date", "price", "n_prices")
    )


def daily_prices(prices: DataFrame, start, end) -> DataFrame:
    """``first_daily_price`` restricted to days in [start, end]; nothing is carried in from before."""
    return first_daily_price(prices_between(prices.select("seq", "date", "product_id", "price"), start, end))


def observations(daily: DataFrame) -> DataFrame:
    """Each product's priced days with the previous and next observation and the first one.

    Adds ``prev_price``, ``prev_date``, ``next_date``, ``first_date`` and ``first_price``. The window
    is partitioned by product, and after the daily reduction a product has at most one row per day.
    """
    w = Window.partitionBy("product_id").orderBy("date")
    return daily.select(
        "product_id",
        "date",
        "price",
        F.lag("price").over(w).alias("prev_price"),
        F.lag("date").over(w).alias("prev_date"),
        F.lead("date").over(w).alias("next_date"),
        F.first("date").over(w).alias("first_date"),
        F.first("price").over(w).alias("first_price"),
    )


def _run_end(end) -> F.Column:
    """Last day a price observed on ``date`` stays current: the day before the next one, or ``end``."""
    return F.coalesce(F.date_sub(F.col("next_date"), 1), as_date(end))


def forward_fill_prices(prices: DataFrame, start, end) -> DataFrame:
    """Daily panel: each product's last daily price carried to every later day up to ``end``.

    One row per product and day from its first daily price in the range; ``observed`` is true on
    days that have a daily price of their own.
    """
    obs = observations(daily_prices(prices, start, end))
    return obs.select(
        "product_id",
        F.explode(F.sequence("date", _run_end(end))).alias("day"),
        "date",
        "price",
    ).select(
        "product_id",
        F.col("day").alias("date"),
        "price",
        (F.col("day") == F.col("date")).alias("observed"),
    )


def product_daily_relatives(prices: DataFrame, start, end) -> DataFrame:
    """Price relatives between consecutive days of the filled panel.

    One row per product and day t in (start, end] with a panel price on t-1. On an observation day
    the relative compares with the previous observation; on carried days it is 1.
    """
    obs = observations(daily_prices(prices, start, end))
    days = obs.select(
        "product_id",
        "price",
        "prev_price",
        "date",
        F.explode(F.sequence("date", _run_end(end))).alias("day"),
    )
    rel = days.select(
        "product_id",
        F.col("day").alias("date"),
        F.when(F.col("day") == F.col("date"), F.col("prev_price")).otherwise(F.col("price")).alias("prev_price"),
        "price",
    ).where(F.col("prev_price").isNotNull())
    return rel.select(
        "product_id",
        "date",
        "prev_price",
        "price",
        F.when(F.col("prev_price") != 0, F.col("price").cast("double") / F.col("prev_price").cast("double")).alias(
            "relative"
        ),
    )


def two_date_prices(prices: DataFrame, start_date, end_date) -> DataFrame:
    """Per product, the highest price dated ``start_date`` and the highest dated ``end_date``.

    Both dates are read in one pass with conditional aggregation; the ``IN`` filter reaches the
    scan. Products with a row on either date appear, even if all their prices there are NULL.
    """
    d1, d2 = as_date(start_date), as_date(end_date)
    rows = prices.select("date", "product_id", "price").where(F.col("date").isin(d1, d2))
    return rows.groupBy("product_id").agg(
        F.max(F.when(F.col("date") == d1, F.col("price"))).alias("base_price"),
        F.max(F.when(F.col("date") == d2, F.col("price"))).alias("report_price"),
    )


def price_matrix(prices: DataFrame, dates=("2025-05-17", "2025-05-18", "2025-05-19")) -> DataFrame:
    """Product x date grid of daily prices for a short, fixed list of dates, without filling."""
    day_values = [F.lit(d).cast("date") for d in dates]
    daily = first_daily_price(prices.select("seq", "date", "product_id", "price").where(F.col("date").isin(*day_values)))
    names = ["d" + d.replace("-", "") for d in dates]
    keyed = daily.withColumn("col", F.concat(F.lit("d"), F.date_format("date", "yyyyMMdd")))
    return keyed.groupBy("product_id").pivot("col", names).agg(F.first("price"))


def product_lifespans(prices: DataFrame) -> DataFrame:
    """Per product: first and last priced day, number of priced days, distinct prices, last price.

    The daily prices are dealt out by product before they are summed up, so that no task holds the
    table of daily prices and that of distinct prices at once.
    """
    daily = first_daily_price(prices.select("seq", "date", "product_id", "price")).drop("n_prices").repartition("product_id")
    return daily.groupBy("product_id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("observed_days"),
        F.count_distinct("price").alias("distinct_prices"),
        F.max_by("price", "date").alias("last_price"),
    )


def daily_entrants_exits(prices: DataFrame, start, end) -> DataFrame:
    """Per calendar day: products priced for the first time, for the last time, and at all."""
    daily = daily_prices(prices, start, end)
    product = Window.partitionBy("product_id")
    spans = daily.select("date", F.min("date").over(product).alias("first"), F.max("date").over(product).alias("last"))
    counts = spans.groupBy("date").agg(
        F.count_if(F.col("date") == F.col("first")).alias("entrants"),
        F.count_if(F.col("date") == F.col("last")).alias("exits"),
        F.count(F.lit(1)).alias("observed"),
    )
    out = date_spine(prices.sparkSession, start, end).join(counts, "date", "left")
    return out.select(
        "date",
        F.coalesce("entrants", F.lit(0)).cast("bigint").alias("entrants"),
        F.coalesce("exits", F.lit(0)).cast("bigint").alias("exits"),
        F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
    )


def date_spine(spark, start, end) -> DataFrame:
    """Every calendar day in [start, end], one row each, as column ``date``."""
    return spark.range(1).select(F.explode(F.sequence(as_date(start), as_date(end))).alias("date"))


def observed_dates(prices: DataFrame, start, end) -> DataFrame:
    """Distinct days in [start, end] with at least one non-NULL price."""
    return (
        prices_between(prices.select("date", "price"), start, end)
        .where(F.col("price").isNotNull())
        .select("date")
        .distinct()
    )
