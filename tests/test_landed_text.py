"""Landed price files with quotes, line breaks and many columns, and late rows across time zones."""

import datetime as dt
import time
from decimal import Decimal

import duckdb
import pytest

from jevons.operators import cleaning
from jevons.operators.prices import daily_prices
from jevons.sources import database, files
from jevons.streaming import cleaning as stream_cleaning
from jevons.streaming import index as stream_index
from test_index_semantics import frames

EXTRA = [f"extra{i}" for i in range(40)]
NAMES = ['27" monitor, black', "two\nlines", "plain"]


@pytest.fixture
def landing(tmp_path):
    """One file whose price column comes after 40 others; the names are made up for the test."""
    folder = tmp_path / "landing"
    folder.mkdir()
    rows = [",".join([*EXTRA, "product_id", "category_id", "name", "price", "change_date", "shop"])]
    for i, name in enumerate(NAMES):
        quoted = name.replace('"', '""')
        rows.append(",".join([*"x" * 40, str(i), "5", f'"{quoted}"', ["0.004", "19.90", "12345678901.5"][i], "2025-06-01", "s"]))
    (folder / "daily_20250601_000.csv").write_text("\n".join(rows) + "\n")
    return str(folder)


def test_quotes_line_breaks_and_wide_files_keep_every_line(spark, landing, tmp_path):
    lines = files.read_price_folder(spark, landing)
    expected = {(NAMES[0], Decimal("0.00")), (NAMES[1], Decimal("19.90"))}
    assert {r["name"] for r in lines.collect()} == set(NAMES)
    assert {(r["name"], r["price"]) for r in cleaning.clean_price_lines(lines).collect()} == expected
    assert [r["reason"] for r in cleaning.reject_price_lines(lines).collect()] == ["price_too_large"]
    streamed = stream_cleaning.run_clean_stream(spark, landing, str(tmp_path / "out"), str(tmp_path / "state"))
    assert {(r["name"], r["price"]) for r in streamed.collect()} == expected


def test_written_csv_doubles_quotes(spark, tmp_path):
    path = str(tmp_path / "names.csv")
    files.write_csv(spark.createDataFrame([(n,) for n in NAMES], "name STRING"), path)
    text = "".join(p.read_text() for p in (tmp_path / "names.csv").glob("part-*"))
    assert '"27"" monitor, black"' in text
    assert {r["name"] for r in files.read_csv(spark, path, "name STRING").collect()} == set(NAMES)
    files.register_csv_table(spark, "landed_names", path, "name STRING")
    assert spark.sql("SELECT count(*) FROM landed_names").first()[0] == len(NAMES)


def test_late_row_is_picked_up_when_the_process_is_in_another_zone(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Shanghai")
    time.tzset()
    try:
        prices, goods, categories = frames(spark)
        at = "CASE WHEN date = DATE'2025-05-18' AND product_id = 1 THEN TIMESTAMP'2025-05-20 01:00:00' ELSE TIMESTAMP'2025-05-17 06:00:00' END"
        prices = prices.selectExpr("seq", "date", "product_id", "category_id", "price", f"{at} AS loaded_at")
        store = str(tmp_path / "store")
        for day, cut in (("2025-05-19", dt.datetime(2025, 5, 20)), ("2025-05-22", dt.datetime(2025, 5, 23))):
            got = stream_index.extend_chained_index(prices, goods, categories, store, "2025-05-17", dt.date.fromisoformat(day), cut)
        from jevons.plans import indexes

        whole = indexes.chained_index(prices, goods, categories, "2025-05-17", "2025-05-22").collect()
        assert {r["date"]: round(r["cpi"], 9) for r in got.collect()} == {r["date"]: round(r["cpi"], 9) for r in whole}
    finally:
        monkeypatch.undo()
        time.tzset()


def test_database_slices_give_date_bounds_as_text():
    assert database.price_slices(dt.date(2025, 5, 17), "2025-06-01", 4) == {
        "partitionColumn": "date", "lowerBound": "2025-05-17", "upperBound": "2025-06-01", "numPartitions": "4"}


def test_database_reduces_prices_as_the_library_does(spark, data_dir):
    prices = data_dir / "sf0.001" / "price_records.parquet"
    start, end = dt.date(2025, 6, 1), "2025-09-30"
    query = database.daily_price_query(f"read_parquet('{prices}')", start, end)
    expected = daily_prices(spark.read.parquet(str(prices)), start, end).collect()
    assert expected and sorted(duckdb.sql(query).fetchall()) == sorted(tuple(r) for r in expected)
    with pytest.raises(ValueError):
        database.daily_price_query("prices", "2025-06-01' OR '1'='1", end)
