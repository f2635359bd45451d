"""Small hand-built inputs with known index values (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

CATEGORY_SCHEMA = "category_id BIGINT, name STRING, weight DECIMAL(8,4), hierarchy INT, parent BIGINT"
GOODS_SCHEMA = "product_id BIGINT, category_id BIGINT, name STRING, brand STRING, list_price DECIMAL(12,2)"
PRICE_SCHEMA = (
    "seq BIGINT, date DATE, product_id BIGINT, category_id BIGINT, name STRING, price DECIMAL(12,2), loaded_at TIMESTAMP"
)

# A two-leaf tree: 111 (weight 0.6) holds products 1 and 2, 112 (weight 0.4) holds 3 and 4.
# Product 5 sits in the level-2 category 11 and so never enters the daily indexes.
CATEGORIES = [
    (1, "all", Decimal("1.0000"), 1, None),
    (11, "food", Decimal("1.0000"), 2, 1),
    (111, "fruit", Decimal("0.6000"), 3, 11),
    (112, "grain", Decimal("0.4000"), 3, 11),
]
GOODS = [(1, 111, "a", None, None), (2, 111, "b", None, None), (3, 112, "c", None, None),
         (4, 112, "d", None, None), (5, 11, "e", None, None)]

# (day of May 2025, product, price) in loading order; 05-20 has no rows at all.
PRICE_ROWS = [
    (16, 4, "7"),
    (17, 1, "10"), (17, 2, "20"), (17, 3, "5"), (17, 5, "100"),
    (18, 1, "11"), (18, 1, "99"), (18, 3, "5"), (18, 4, "8"),
    (19, 1, "11"), (19, 2, "25"), (19, 4, "10"),
    (21, 1, "12"), (21, 3, "6"),
    (22, 1, "12"), (22, 2, "20"), (22, 3, "6"),
]

START, END = "2025-05-17", "2025-05-22"

EXPECTED = {
    # date: (fixed, link skip, chained skip, link carry, chained carry, normalised chain)
    17: (1.0, None, None, None, None, 1.0),
    18: (1.0293, 1.0293, 1.0293, 1.0293, 1.0293, 1.0293),
    19: (1.1036, 1.1180, 1.150757, 1.1180, 1.150757, 1.1508),
    20: (1.1036, None, None, 1.0, 1.150757, 1.1508),
    21: (1.2148, None, None, 1.0649, 1.225442, 1.2247),
    22: (1.1373, 0.9367, 1.077914, 0.9367, 1.147871, 1.1472),
}


def price_rows(rows=PRICE_ROWS):
    out = []
    for seq, (day, product, price) in enumerate(rows):
        d = dt.date(2025, 5, day)
        loaded = dt.datetime(2025, 5, day, 23, 0, 0)
        out.append((seq, d, product, None, None, Decimal(price), loaded))
    return out


def frames(spark, categories=CATEGORIES, goods=GOODS, rows=PRICE_ROWS):
    return (
        spark.createDataFrame(price_rows(rows), PRICE_SCHEMA),
        spark.createDataFrame(goods, GOODS_SCHEMA),
        spark.createDataFrame(categories, CATEGORY_SCHEMA),
    )
