"""Index values on a hand-computed fixture, covering duplicates, entrants, gaps and zero prices."""

import datetime as dt

import pytest

from fixtures import END, EXPECTED, PRICE_ROWS, START, frames
from jevons.plans import indexes


def _by_day(df, col="cpi"):
    return {r["date"].day: r[col] for r in df.collect()}


def _check(got, column, digits):
    for day, values in EXPECTED.items():
        want = values[column]
        if want is None:
            assert got.get(day) is None, (day, got.get(day))
        else:
            assert got[day] == pytest.approx(want, abs=0.5 * 10 ** -digits), (day, got[day], want)


def test_fixed_base(spark):
    got = _by_day(indexes.fixed_base_index(*frames(spark), START, END))
    assert sorted(got) == list(range(17, 23))
    _check(got, 0, 4)


def test_link_skip_and_carry(spark):
    _check(_by_day(indexes.daily_link_index(*frames(spark), START, END, gaps="skip")), 1, 4)
    _check(_by_day(indexes.daily_link_index(*frames(spark), START, END, gaps="carry")), 3, 4)


def test_chained(spark):
    skip = _by_day(indexes.chained_index(*frames(spark), START, END, gaps="skip"))
    assert sorted(skip) == [18, 19, 22]
    _check(skip, 2, 6)
    carry = _by_day(indexes.chained_index(*frames(spark), START, END, gaps="carry"))
    assert sorted(carry) == [18, 19, 20, 21, 22]
    _check(carry, 4, 6)


def test_normalized_chain(spark):
    _check(_by_day(indexes.normalized_chain_index(*frames(spark), START, END)), 5, 4)


@pytest.mark.parametrize("end_day,expected", [(18, 6.34), (19, 0.703562), (22, 1.137267)])
def test_two_date(spark, end_day, expected):
    row = indexes.two_date_index(*frames(spark), START, f"2025-05-{end_day}").first()
    assert row["cpi"] == pytest.approx(expected, abs=5e-7)


def test_two_date_without_pairs_is_null(spark):
    row = indexes.two_date_index(*frames(spark), "2025-05-20", "2025-05-21").first()
    assert row["cpi"] is None


def test_zero_current_price_zeroes_its_leaf(spark):
    rows = [(d, p, "0" if (d, p) == (18, 3) else v) for d, p, v in PRICE_ROWS]
    got = _by_day(indexes.fixed_base_index(*frames(spark, rows=rows), START, END))
    assert got[18] == pytest.approx(0.6293, abs=5e-5)
    # The zero is carried until product 3 is priced again on 05-21.
    assert got[19] == pytest.approx(1.1036 - 0.4, abs=5e-5)
    assert got[21] == pytest.approx(1.2148, abs=5e-5)


@pytest.mark.parametrize("product", [4, 999])  # in the basket, and unknown
@pytest.mark.parametrize("index", [indexes.fixed_base_index, indexes.daily_link_index])
def test_negative_price_counts_as_not_observed(spark, index, product):
    rows = PRICE_ROWS + [(22, product, "-1")]
    without = [r for r in rows if r[2] != "-1"] + [(22, 999, "5")]  # the day itself stays an observed one
    got = index(*frames(spark, rows=rows), "2025-05-18", END).collect()
    assert got == index(*frames(spark, rows=without), "2025-05-18", END).collect()


def test_base_date_after_start_is_refused(spark):
    with pytest.raises(ValueError):
        indexes.price_index(*frames(spark), "fixed", START, END, base_date="2025-05-20")


def test_category_chain_carries_over_days_without_links(spark):
    chains = indexes.category_chain_index(*frames(spark), START, END).collect()
    leaf = {(r["category_id"], r["date"].day): r["price_index"] for r in chains}
    assert leaf[(111, 17)] == 1.0
    assert leaf[(112, 17)] == 1.0
    assert leaf[(111, 20)] == pytest.approx(leaf[(111, 19)])


def test_row_order_and_partitioning_do_not_matter(spark):
    prices, goods, cats = frames(spark)
    base = _by_day(indexes.fixed_base_index(prices, goods, cats, START, END))
    shuffled = prices.repartition(5).orderBy("product_id")
    again = _by_day(indexes.fixed_base_index(shuffled, goods.repartition(3), cats, START, END))
    assert base == again


def test_rescaling_one_product_changes_nothing(spark):
    rows = [(d, p, str(float(v) * 3) if p == 2 else v) for d, p, v in PRICE_ROWS]
    base = _by_day(indexes.fixed_base_index(*frames(spark), START, END))
    scaled = _by_day(indexes.fixed_base_index(*frames(spark, rows=rows), START, END))
    assert base == scaled


def test_constant_prices_give_weight_sum(spark):
    rows = [(d, p, "4") for d, p, _ in PRICE_ROWS if d != 16]
    got = _by_day(indexes.fixed_base_index(*frames(spark, rows=rows), START, END))
    assert all(v == pytest.approx(1.0) for v in got.values())


def test_entry_point_methods(spark):
    fixed = _by_day(indexes.price_index(*frames(spark), "fixed", "2025-05-18", END, base_date=START))
    assert sorted(fixed) == list(range(18, 23))
    assert fixed[22] == pytest.approx(1.1373, abs=5e-5)
    with pytest.raises(ValueError):
        indexes.price_index(*frames(spark), "laspeyres", START, END)


def test_ragged_tree_leaf_rules(spark):
    from fixtures import CATEGORIES
    from decimal import Decimal
    from jevons.operators.basket import leaf_rule_diff, leaves_by_level, leaves_by_structure

    cats = spark.createDataFrame(CATEGORIES + [(12, "x", Decimal("0.5"), 2, 1)], frames(spark)[2].schema)
    assert {r[0] for r in leaves_by_level(cats).collect()} == {111, 112}
    assert {r[0] for r in leaves_by_structure(cats).collect()} == {12, 111, 112}
    assert [(r["category_id"], r["by_level"], r["by_structure"]) for r in leaf_rule_diff(cats).collect()] == [
        (12, False, True)
    ]


def test_dates_are_calendar_days(spark):
    got = indexes.fixed_base_index(*frames(spark), START, END).collect()
    assert sorted(r["date"] for r in got) == [dt.date(2025, 5, d) for d in range(17, 23)]


def test_dense_forms_equal_sparse_forms(spark, data_dir):
    from jevons.sources import tables

    root = str(data_dir / "odd")
    args = (tables.price_records(spark, root), tables.goods(spark, root), tables.categories(spark, root),
            "2025-05-17", "2025-12-31")
    for sparse, dense in [(indexes.fixed_base_index, indexes.dense_fixed_base_index),
                          (indexes.daily_link_index, indexes.dense_daily_link_index)]:
        a = {r["date"]: r["cpi"] for r in sparse(*args).collect()}
        b = {r["date"]: r["cpi"] for r in dense(*args).collect()}
        assert a == b


def test_dense_fixture_values(spark):
    _check(_by_day(indexes.dense_fixed_base_index(*frames(spark), START, END)), 0, 4)
    _check(_by_day(indexes.dense_daily_link_index(*frames(spark), START, END, gaps="carry")), 3, 4)
