"""The sparse index plans agree with the dense panel forms on random small inputs.

The inputs are made up for the test: random prices with zeros, repeated and conflicting rows,
products entering late and leaving early, empty days, duplicate goods rows and a ragged tree.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest

from fixtures import CATEGORY_SCHEMA, GOODS_SCHEMA, PRICE_SCHEMA
from jevons.plans import indexes

START, END = "2025-05-17", "2025-06-15"


def _inputs(spark, seed):
    rnd = random.Random(seed)
    cats = [(1, "r", Decimal("1"), 1, None), (11, "a", Decimal("0.7"), 2, 1), (12, "b", Decimal("0.3"), 2, 1)]
    leaves = []
    for j in range(6):
        cid = 110 + j if j < 4 else 120 + j
        w = None if j == 5 else Decimal(rnd.choice(["0.1000", "0.2000", "0.1500", "0.0500"]))
        cats.append((cid, f"l{j}", w, 3, 11 if j < 4 else 12))
        leaves.append(cid)
    cats.append((1101, "deep", Decimal("0.5"), 4, 110))
    goods = []
    for p in range(1, 25):
        goods.append((p, rnd.choice(leaves), None, None, None))
        if p % 7 == 0:
            goods.append((p, goods[-1][1], None, None, None))
    goods.append((99, None, None, None, None))
    rows, seq = [], 0
    empty = {rnd.randrange(1, 29) for _ in range(3)}
    for p in range(1, 27):
        first, last = rnd.randrange(-3, 20), rnd.randrange(10, 35)
        price = rnd.choice([1, 2, 5, 10, 20])
        for d in range(first, last):
            day = dt.date(2025, 5, 17) + dt.timedelta(days=d)
            if d in empty or rnd.random() < 0.4:
                continue
            if rnd.random() < 0.3:
                price = max(0, price + rnd.choice([-2, -1, 1, 2, 3]))
            value = Decimal(price) if rnd.random() > 0.05 else Decimal(0)
            for _ in range(rnd.choice([1, 1, 1, 2])):
                rows.append((seq, day, p, None, None, value, dt.datetime(2025, 6, 30)))
            if rnd.random() < 0.1:
                rows.append((seq + 1, day, p, None, None, value + 1, dt.datetime(2025, 6, 30)))
            if rnd.random() < 0.05:
                rows.append((seq + 2, day, p, None, None, None, dt.datetime(2025, 6, 30)))
            seq += 3
    return (spark.createDataFrame(rows, PRICE_SCHEMA), spark.createDataFrame(goods, GOODS_SCHEMA),
            spark.createDataFrame(cats, CATEGORY_SCHEMA))


def _series(df):
    return {r["date"]: r["cpi"] for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sparse_equals_dense(spark, seed):
    data = _inputs(spark, seed)
    assert _series(indexes.fixed_base_index(*data, START, END)) == _series(indexes.dense_fixed_base_index(*data, START, END))
    for gaps in ("skip", "carry"):
        sparse = _series(indexes.daily_link_index(*data, START, END, gaps=gaps))
        dense = _series(indexes.dense_daily_link_index(*data, START, END, gaps=gaps))
        assert sparse == dense, gaps
