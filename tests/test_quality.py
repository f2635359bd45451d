"""Input checks on a small made-up table set with one violation of each kind."""

import datetime as dt
from decimal import Decimal

from fixtures import CATEGORY_SCHEMA, GOODS_SCHEMA, PRICE_SCHEMA
from jevons.operators import quality

D = dt.date(2025, 5, 17)
T = dt.datetime(2025, 5, 18)


def _tables(spark):
    cats = spark.createDataFrame([
        (1, "root", Decimal("1"), 1, None),
        (11, "mid", Decimal("1"), 2, 1),
        (111, "leaf", Decimal("0.6"), 3, 11),
        (112, None, Decimal("-0.1"), 3, 11),   # NULL name, negative weight
        (113, "lost", Decimal("0.5"), 3, 77),  # parent that is no category
        (113, "twice", Decimal("0.5"), 3, 11),  # repeated key
    ], CATEGORY_SCHEMA)
    goods = spark.createDataFrame([(1, 111, "a", None, None), (1, 112, "a", None, None), (2, 111, "b", None, None)],
                                  GOODS_SCHEMA)
    long_name = "x" * 51
    prices = spark.createDataFrame([
        (1, D, 1, 111, "ok", Decimal("1"), T),
        (2, D, 1, 111, "ok", Decimal("2"), T),           # same product-day as the row above
        (3, D, 2, 11, "not a leaf", Decimal("1"), T),   # category with children
        (4, D, 3, None, long_name, Decimal("-1"), T),    # unknown product, NULL category, long name, negative
    ], PRICE_SCHEMA)
    return cats, goods, prices


def test_each_rule_counts_its_rows(spark):
    got = {r["rule"]: r["violations"] for r in quality.validate_inputs(*_tables(spark)).collect()}
    assert got == {
        "category_key_repeated": 2,
        "category_field_null": 1,
        "category_parent_missing": 1,
        "category_weight_negative": 1,
        "goods_key_repeated": 2,
        "price_key_repeated": 2,
        "price_field_null": 1,
        "price_product_missing": 1,
        "price_category_not_leaf": 1,
        "price_negative": 1,
        "name_too_long": 1,
    }


def test_weight_checks(spark):
    cats, _, _ = _tables(spark)
    levels = {r["hierarchy"]: (r["categories"], r["null_weights"], r["total_weight"], r["ok"])
              for r in quality.level_weight_check(cats).collect()}
    assert levels[1] == (1, 0, Decimal("1.0000"), True)
    assert levels[3] == (4, 0, Decimal("1.5000"), False)
    leaf = quality.leaf_weight_check(cats).first()
    assert (leaf["leaves"], leaf["ok"]) == (4, False)
    assert quality.warn_if_unbalanced(quality.leaf_weight_check(cats)) is False
