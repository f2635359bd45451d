"""Merging prices by date: what a merge leaves alone, and what publishing scraped prices adds."""

import datetime as dt
import os
from decimal import Decimal

from fixtures import CATEGORIES, CATEGORY_SCHEMA, GOODS, GOODS_SCHEMA, frames
from jevons.plans import flows
from jevons.sources import price_table

LINES = "file_name STRING, line_no LONG, product_id STRING, category_id STRING, name STRING, price DECIMAL(12,2), date DATE"


def files_under(root):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_a_batch_of_one_day_touches_no_other_day(spark, tmp_path):
    root = flows.init_price_table(str(tmp_path / "prices"), frames(spark)[0])
    before = files_under(root)
    lines = spark.createDataFrame([("a.csv", 3, "3", "112", "late", Decimal("6"), dt.date(2025, 5, 20)),
                                   ("a.csv", 2, "3", "112", "first", Decimal("5"), dt.date(2025, 5, 20)),
                                   ("a.csv", 4, "x1", "112", "no number", Decimal("5"), dt.date(2025, 5, 20))], LINES)
    merged = flows.merge_into_price_table(root, lines).where("origin = 'file'").collect()
    assert [(r["date"].day, r["name"]) for r in merged] == [(20, "first")]
    after = files_under(root)
    assert before.items() <= after.items()
    assert all("date=2025-05-20" in path for path in after.keys() - before.keys())
    flows.merge_into_price_table(root, lines)
    assert files_under(root) == after


def test_scraped_prices_are_added_once_and_jumps_wait(spark, tmp_path):
    day = lambda n: dt.date(2025, 5, n)
    scraped = spark.createDataFrame(
        [(1, day(20), 1, Decimal("11")), (2, day(20), 2, Decimal("25")), (3, day(21), 2, Decimal("250")), (4, day(21), 1, Decimal("5")),
         (5, day(22), 9, Decimal("1")), (6, day(18), 2, None), (7, day(18), 3, Decimal("-1"))],
        "seq LONG, date DATE, product_id LONG, price DECIMAL(12,2)")
    goods, categories = spark.createDataFrame(GOODS, GOODS_SCHEMA), spark.createDataFrame(CATEGORIES, CATEGORY_SCHEMA)
    root, review = flows.init_price_table(str(tmp_path / "prices"), frames(spark)[0]), str(tmp_path / "review")
    publish = lambda: {r["date"].day: r for r in flows.publish_scraped_prices(
        scraped, goods, categories, root, review, "2025-05-17", "2025-05-22").collect()}
    first = publish()
    assert {d: (r["accepted"], r["held"]) for d, r in first.items()} == {17: (0, 0), 18: (0, 0), 19: (0, 0), 20: (2, 0), 21: (0, 1), 22: (1, 0)}
    assert first[20]["cpi_before"] is None and first[20]["cpi_after"] == 1.0 and first[21]["cpi_before"] is None
    rows = price_table.read(spark, root).count()
    again = publish()
    assert price_table.read(spark, root).count() == rows and price_table.read(spark, review).count() == 1
    assert all(r["accepted"] == 0 and r["cpi_before"] == r["cpi_after"] == first[d]["cpi_after"] for d, r in again.items())
