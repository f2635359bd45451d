"""Hand-computed cases of the monthly release, the price review, product categories and the CSV table."""

import datetime as dt

import pytest

from jevons.operators.basket import resolve_product_categories
from jevons.operators.taxonomy import parse_taxonomy
from jevons.plans import flows, indexes, releases
from jevons.session import work_path
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def categories(spark):
    return spark.sql("""SELECT * FROM VALUES (1L, 'food', 1.0, 1, NULL), (2L, 'other', 1.0, 1, -1L), (10L, 'bread', 1.0, 2, 1L),
        (100L, 'rolls', 0.6, 3, 10L), (200L, 'soap', 0.4, 3, 2L) AS t(category_id, name, weight, hierarchy, parent)""").selectExpr(
        "category_id", "name", "CAST(weight AS DECIMAL(8,4)) AS weight", "hierarchy", "parent")


@pytest.fixture(scope="module")
def goods(spark):
    return spark.createDataFrame([(1, 100), (2, 100), (3, 200), (4, None), (5, 10)], "product_id BIGINT, category_id BIGINT")


def prices(spark, rows):
    """Rows of (day, product, category, price) loaded the next morning, or ``late`` days later."""
    made = [(i, dt.date.fromisoformat(day), p, c, price, dt.datetime.fromisoformat(day) + dt.timedelta(days=1 + sum(late)))
            for i, (day, p, c, price, *late) in enumerate(rows)]
    text = "seq BIGINT, date DATE, product_id BIGINT, category_id BIGINT, price STRING, loaded_at TIMESTAMP"
    return spark.createDataFrame(made, text).withColumn("price", F.col("price").cast("decimal(12,2)"))


def test_monthly_release_splits_the_change(spark, goods, categories):
    table = prices(spark, [("2026-01-30", 1, 100, "10"), ("2026-01-30", 3, 200, "5"), ("2026-02-01", 1, 100, "20")])
    rows = releases.monthly_cpi_release(table, goods, categories, "2026-01-30", "2026-02-02").collect()
    got = {(r["category_id"], r["month"].month): r for r in rows}
    assert len(got) == 6
    assert got[None, 1]["cpi"] == pytest.approx(1.0) and got[None, 1]["mom"] is None
    assert got[None, 2]["cpi"] == pytest.approx(1.6) and got[None, 2]["contribution"] == pytest.approx(60)
    assert got[1, 2]["mom"] == pytest.approx(2.0) and got[1, 2]["contribution"] == pytest.approx(60)
    assert got[2, 2]["contribution"] == pytest.approx(0) and got[2, 2]["yoy"] is None


def test_outliers_show_the_mean_without_them(spark, goods, categories):
    table = prices(spark, [("2026-01-01", 1, 0, "10"), ("2026-01-01", 2, 0, "10"), ("2026-01-01", 3, 0, "9"),
                           ("2026-01-02", 1, 0, "-1"), ("2026-01-02", 1, 0, "40"), ("2026-01-02", 3, 0, "27"),
                           ("2026-01-03", 3, 0, "0")])
    rows = releases.price_relative_outliers(table, goods, categories, "2026-01-01", "2026-01-05").collect()
    got = {(r["product_id"], r["date"].day): (r["price_index"], r["index_without"]) for r in rows}
    assert got == {(1, 2): (pytest.approx(2.0), pytest.approx(1.0)), (3, 3): (0.0, None)}


def test_products_take_lost_categories_from_prices(spark, goods, categories):
    table = prices(spark, [("2026-01-01", 4, 200, "1"), ("2026-01-02", 4, 100, "1"), ("2026-01-01", 5, 10, "1"),
                           ("2026-01-01", 9, 200, None), ("2026-01-01", 1, 200, "1")])
    got = {tuple(r) for r in resolve_product_categories(goods, table, categories).collect()}
    assert got == {(1, 100, "goods"), (2, 100, "goods"), (3, 200, "goods"), (4, 100, "prices"), (5, None, "none"), (9, 200, "prices")}


def test_late_rows_restate_the_index_from_one_scan(spark, goods, categories):
    table = prices(spark, [("2026-01-01", 1, 100, "10"), ("2026-01-02", 1, 100, "20", 5), ("2026-01-02", 3, 200, "5")])
    rows = indexes.late_row_restatement(table, goods, categories, "2026-01-01", "2026-01-03").collect()
    assert [(r["date"].day, r["cpi_timely"], r["cpi_final"]) for r in rows] == [(2, 0.6, 1.2)]


def test_stored_catalogue_keeps_odd_texts(spark):
    lines = 'say "x", \\y\\  kg  12000000\n  pcs  12340000\n'
    docs = spark.createDataFrame([(1, "t", lines), (2, None, lines)], "doc_id BIGINT, title STRING, text STRING")
    for _ in range(2):
        got = flows.query_taxonomy_csv(docs, work_path(spark, "catalogue"))
        want = parse_taxonomy(docs).select(got.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and want.count() > 0
