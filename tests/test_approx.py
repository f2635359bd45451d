"""Approximate queries stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from jevons.plans import jobs


def test_approx_daily_products_within_five_percent(spark, data_dir):
    root = str(data_dir / "odd")
    approx = {r["date"]: r["products"] for r in jobs.approx_daily_products(spark, root).collect()}
    exact = {
        r["date"]: r["products"]
        for r in jobs.observed_day_counts(spark, root).where(F.col("priced_rows") > 0).collect()
    }
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, approx[day], n)


def test_approx_leaf_median_rank_within_one_percent(spark, data_dir):
    root = str(data_dir / "sf0.01")
    approx = jobs.approx_leaf_median_price(spark, root)
    daily = jobs.first_daily_price(spark, root)
    basket = jobs.product_basket(spark, root)
    values = daily.join(basket, "product_id").select(
        "category_id", F.trunc("date", "month").alias("month"), "price"
    )
    ranked = values.join(approx, ["category_id", "month"]).groupBy("category_id", "month", "n_prices", "median_price").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("price") < F.col("median_price")).alias("below"),
        F.count_if(F.col("price") <= F.col("median_price")).alias("at_or_below"),
    )
    rows = ranked.collect()
    assert rows
    for r in rows:
        assert r["n"] == r["n_prices"]
        middle = (r["n"] + 1) / 2
        slack = 0.01 * r["n"] + 1
        # Some rank of the reported value (below+1 .. at_or_below) lies near the middle rank.
        assert r["below"] + 1 - slack <= middle <= r["at_or_below"] + slack, r
