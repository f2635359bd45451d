"""The multilateral index against a least-squares fit with a column per product and month."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from fixtures import CATEGORIES, CATEGORY_SCHEMA, GOODS_SCHEMA
from jevons.plans import indexes

START, END = "2026-01-10", "2026-09-20"
DAYS = [dt.date(2026, 1, 10) + dt.timedelta(days=i) for i in range(254)]


def made_up_prices(seed):
    """Products that are sold for a while only; products 40 to 44 only after a gap that nothing bridges."""
    rng, rows = random.Random(seed), []
    for product in range(45):
        first, last = sorted(rng.sample(range(130), 2)) if product < 40 else (170, 253)
        rows += [(DAYS[rng.randint(first, last)], product, rng.choice([0.0, rng.randint(100, 9999) / 100, None] if rng.random() < 0.1 else
                                                                       [rng.randint(100, 9999) / 100])) for _ in range(rng.randint(1, 9))]
    return rows


GOODS = [(p, (111, 112)[p % 3 == 0], None, None, None) for p in range(45)] + [(7, 111, None, None, None), (8, 112, None, None, None)]


def index_of(spark, rows):
    prices = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq LONG, date DATE, product_id LONG, price DOUBLE")
    got = indexes.multilateral_leaf_index(prices, spark.createDataFrame(GOODS, GOODS_SCHEMA),
                                          spark.createDataFrame(CATEGORIES, CATEGORY_SCHEMA), START, END).collect()
    return {(r["category_id"], r["month"].month): (r["price_index"], r["n_products"]) for r in got}


def fitted(rows):
    daily = {}
    for day, product, price in rows:
        if price is not None:
            daily.setdefault((product, day), price)
    logs = defaultdict(list)
    for (product, day), price in daily.items():
        if price > 0:
            logs[product, day.month].append(math.log(price))
    want = {}
    for leaf in (111, 112):
        points = [(p, m, np.mean(v)) for g, c, *_ in GOODS if c == leaf for (p, m), v in logs.items() if p == g]
        months = sorted({m for _, m, _ in points})
        near = {months[0]}
        while more := {m for p, m, _ in points if m not in near and any(q == p and n in near for q, n, _ in points)}:
            near |= more
        inside = [x for x in points if x[1] in near]
        products = sorted({p for p, *_ in inside})
        columns = np.zeros((len(inside), len(products) + 13))
        for i, (p, m, _) in enumerate(inside):
            columns[i, products.index(p)] = columns[i, len(products) + m] = 1
        effects = np.linalg.lstsq(columns, np.array([x[2] for x in inside]), rcond=None)[0][len(products):]
        for m in months:
            value = pytest.approx(math.exp(effects[m] - effects[months[0]])) if m in near else None
            want[leaf, m] = (value, sum(n == m for _, n, _ in points))
    return want


@pytest.mark.parametrize("seed", [1, 2])
def test_index_equals_the_full_fit(spark, seed):
    rows = made_up_prices(seed)
    got = index_of(spark, rows)
    assert got == fitted(rows)
    assert any(value is None for value, _ in got.values())


def test_level_of_a_product_does_not_matter_and_a_dearer_month_shows(spark):
    rows = made_up_prices(3)
    before = index_of(spark, rows)
    scaled = index_of(spark, [(d, p, x and x * 7 if p == 5 else x) for d, p, x in rows])
    doubled = index_of(spark, [(d, p, x and x * 2 if d.month == 4 else x) for d, p, x in rows])
    for key, (value, n) in before.items():
        close = lambda x: None if x is None else pytest.approx(x)
        assert scaled[key] == (close(value), n)
        assert doubled[key] == (close(value and value * (2 if key[1] == 4 else 1)), n)
