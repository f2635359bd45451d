"""Relisted products against comparing all listings, and categories suggested by titles."""

import datetime as dt
import random
import unicodedata
from collections import Counter

import pytest
from jevons.operators import listings, title_categories

SCHEMA = ("listing_id LONG, shop STRING, title STRING, category_id LONG, first_seen DATE, last_seen DATE, "
          "first_price DECIMAL(12,2), last_price DECIMAL(12,2)")
normal = lambda t: "".join(unicodedata.normalize("NFKC", t).lower().split())


def made_up_listings(seed, n=700):
    rng, day = random.Random(seed), dt.date(2026, 1, 1)
    words = ["tea", "ＴＥＡ", "Green", "green ", "茶", "大号", "５００ｇ", "500G", "ﬁne", "box", "　", "é"]
    rows = []
    for i in range(n):
        first = day + dt.timedelta(days=rng.randint(0, 150))
        last = rng.choice([None, first + dt.timedelta(days=rng.randint(-8, 60))])  # some end before they begin
        title = rng.choice([None, "x", ""]) if rng.random() < 0.05 else "".join(rng.choices(words, k=rng.randint(2, 5)))
        price = lambda: rng.choice([None, "0", "1.50", "3"])
        rows.append((i, rng.choice(["big"] * 6 + ["a", "A", None]), title, None, first, last, price(), price()))
    return rows


def successors(rows, gap, least):
    pairs = {r[0]: {t[i:i + 2] for t in [normal(r[2])] for i in range(len(t) - 1)} for r in rows if r[2] is not None}
    for a in rows:
        found = []
        for b in rows:
            if a[0] != b[0] and a[5] and a[1] is not None and a[1] == b[1] and a[0] in pairs and b[0] in pairs and 1 <= (b[4] - a[5]).days <= gap:
                x, y = pairs[a[0]], pairs[b[0]]
                if x | y and len(x & y) / len(x | y) >= least:
                    found.append((-len(x & y) / len(x | y), b[4], b[0], b[6]))
        if found:
            apart, first, i, price = min(found, key=lambda f: f[:3])
            relative = float(price) / float(a[7]) if price is not None and a[7] not in (None, "0") else None
            yield a[0], i, -apart, (first - a[5]).days, relative


@pytest.mark.parametrize(("seed", "gap", "least"), [(1, 30, 0.6), (2, 7, 0.35)])
def test_successors_equal_comparing_all_listings(spark, seed, gap, least):
    rows = made_up_listings(seed)
    typed = spark.createDataFrame(rows, SCHEMA.replace("DECIMAL(12,2)", "STRING")).selectExpr(
        "* EXCEPT (first_price, last_price)", "CAST(first_price AS DECIMAL(12,2))", "CAST(last_price AS DECIMAL(12,2))")
    got = {tuple(r) for r in listings.link_relisted_products(typed, gap, least).collect()}
    assert got == set(successors(rows, gap, least)) and len(got) > 50


def test_titles_are_compared_by_shop_and_period_in_many_tasks(spark, data_dir):
    plan = listings.link_relisted_products(spark.read.parquet(str(data_dir / "sf0.001" / "shop_listings.parquet")))._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan and "hashpartitioning(shop" in plan


def titles(spark, rows):
    return spark.createDataFrame(rows, "listing_id LONG, title STRING, category_id LONG")


def test_suggestions_ignore_spelling_and_the_listing_itself(spark):
    rng = random.Random(5)
    kinds = {10: "green tea leaves", 20: "leather shoes", 30: "printer paper"}
    rows = [(i, f"{kinds[c]} {rng.randint(1, 99)}", c) for i, c in enumerate(rng.choices([10, 20, 30], k=300))]
    odd = [(900, "green tea", 30), (901, "Ｇｒｅｅｎ　ＴＥＡ", None), (902, "GREENTEA", None), (903, None, 10), (904, "", None), (905, "single", 40)]
    got = dict(map(tuple, title_categories.classify_shop_listings(titles(spark, rows + odd).repartition(3)).collect()))
    assert len(got) == len(rows) + 5 and all(got[i] == c for i, _, c in rows)
    assert got[900] == got[901] == got[902] == 10 and got[905] != 40
    changed = [(i, t, 20 if i == 900 else c) for i, t, c in rows + odd]
    assert dict(map(tuple, title_categories.classify_shop_listings(titles(spark, changed)).collect()))[900] == 10


def test_suggestions_with_one_or_no_category(spark):
    assert title_categories.classify_shop_listings(titles(spark, [(1, "a", None)])).count() == 0
    assert sorted(map(tuple, title_categories.classify_shop_listings(titles(spark, [(1, "a", 5), (2, "b", None)])).collect())) == [(1, 5), (2, 5)]


def test_most_recorded_categories_are_suggested(spark, data_dir):
    table = spark.read.parquet(str(data_dir / "sf0.1" / "shop_listings.parquet"))
    both = title_categories.classify_shop_listings(table).withColumnRenamed("category_id", "suggested").join(
        table.where("category_id IS NOT NULL"), "listing_id").select("suggested", "category_id").collect()
    right = Counter(r["suggested"] == r["category_id"] for r in both)
    assert right[True] >= 0.65 * len(both) and len(both) > 10_000
