"""Saved index series: per-run CSV export, reload, chaining and summaries."""

import datetime as dt

import pytest

from jevons.operators import archive
from jevons.plans import flows
from jevons.sources import files

SCHEMA = "run_id BIGINT, method STRING, day DATE, cpi DOUBLE"
D = lambda d: dt.date(2025, 5, d)
# Made-up saved runs.
ROWS = [(1, "link", D(17), None), (1, "link", D(18), 1.0001), (1, "link", D(19), 1.0001), (1, "link", D(20), 1.0),
        (1, "link", D(21), 1.0001), (2, "fixed", D(17), 1.0), (2, "fixed", D(18), None), (2, "fixed", D(19), 0.9)]


def test_chain_saved_links_reproduces_cumulative(spark):
    got = [r["cpi"] for r in archive.chain_saved_links(spark.createDataFrame(ROWS, SCHEMA)).orderBy("day").collect()]
    assert got == pytest.approx([1.0001, 1.00020001, 1.00020001, 1.0003000300009999], abs=1e-15)


def test_export_per_run_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    back = flows.export_index_series(df, str(tmp_path / "series"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(((r[0], r[2], r[3]) for r in ROWS), key=str)
    text = open(next((tmp_path / "series" / "run_id=2").glob("*.csv"))).read().splitlines()
    assert text == ["date,cpi", "2025-05-17,1.0", "2025-05-18,", "2025-05-19,0.9"]


def test_single_series_file(spark, tmp_path):
    df = spark.createDataFrame([(D(18), 1.5), (D(17), None)], "date DATE, cpi DOUBLE")
    files.write_index_series(df, str(tmp_path / "s"))
    assert [tuple(r) for r in files.read_index_series(spark, str(tmp_path / "s")).collect()] == [(D(18), 1.5)]


def test_summary_extremes_take_earliest_day(spark):
    rows = ROWS + [(2, "fixed", D(20), 0.9), (2, "fixed", D(21), 1.0)]
    s = archive.index_series_summary(spark.createDataFrame(rows, SCHEMA)).where("run_id = 2").first()
    assert (s["days"], s["null_days"], s["first_value"], s["last_value"]) == (5, 1, 1.0, 1.0)
    assert (s["min_cpi"], s["min_day"], s["max_cpi"], s["max_day"]) == (0.9, D(19), 1.0, D(17))


def test_rebase(spark):
    got = archive.rebase_saved_series(spark.createDataFrame(ROWS, SCHEMA), "2025-05-19").orderBy("day").collect()
    values = [r["cpi"] for r in got]
    assert values[0] == pytest.approx(1 / 0.9) and values[1] is None and values[2] == pytest.approx(1.0)
