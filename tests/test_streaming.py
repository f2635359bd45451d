"""Streaming and scheduled jobs: restart from checkpoints without losing or repeating rows."""

import datetime as dt
import os
from decimal import Decimal

from fixtures import END, START, frames
from jevons.operators import cleaning
from jevons.plans import indexes
from jevons.sources import files
from jevons.streaming import cleaning as stream_cleaning
from jevons.streaming import index as stream_index

HEADER = "product_id,category_id,name,price,change_date\n"


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(HEADER + "".join(lines))


def _made_up_lines(day):
    # Made-up landed lines: two good ones, one bad price, one repeated line.
    return [f"{day}01,111,x,1.{day:02d},2025-05-{day}\n", f"{day}02,112,y,2.00,2025/5/{day}\n",
            f"{day}03,112,z,abc,2025-05-{day}\n", f"{day}01,111,x,1.{day:02d},2025-05-{day}\n"]


def test_clean_stream_restarts_without_duplicates(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    for day in (17, 18):
        _write(landing, f"daily_202505{day}_000.csv", _made_up_lines(day))
    first = stream_cleaning.run_clean_stream(spark, landing, out, ckpt, max_files_per_trigger=1).count()
    assert first == 6
    # Simulate a stop after the last batch wrote its output but before it was committed.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)
    for day in (19, 20):
        _write(landing, f"daily_202505{day}_000.csv", _made_up_lines(day))
    _write(landing, "daily_20250521_000.csv.tmp", _made_up_lines(21))
    result = stream_cleaning.run_clean_stream(spark, landing, out, ckpt, max_files_per_trigger=1)
    batch = cleaning.clean_price_lines(files.read_price_folder(spark, landing))
    assert result.count() == 12
    assert result.exceptAll(batch).count() == 0 and batch.exceptAll(result).count() == 0


def test_link_stream_matches_batch_index(spark, tmp_path):
    prices, goods, cats = frames(spark)
    landing = str(tmp_path / "landing")
    for day in range(16, 23):
        prices.where(prices.date == dt.date(2025, 5, day)).write.mode("append").parquet(landing)
    got = stream_index.run_link_stream(spark, landing, goods, cats, str(tmp_path / "state"), str(tmp_path / "out"),
                                       str(tmp_path / "ckpt"), START, END, max_files_per_trigger=1)
    want = indexes.daily_link_index(prices, goods, cats, START, END)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_chain_extension_with_late_rows(spark, tmp_path):
    prices, goods, cats = frames(spark)
    # One row for 05-18 arrives late, after the run for 05-19.
    late = spark.createDataFrame(
        [(99, dt.date(2025, 5, 18), 2, None, None, Decimal("21"), dt.datetime(2025, 5, 20, 12))], prices.schema
    )
    all_rows = prices.unionByName(late)
    store = str(tmp_path / "chain")
    for day in (18, 19, 21, 22):
        cut = dt.datetime(2025, 5, day + 1) if day < 22 else dt.datetime(2030, 1, 1)
        got = stream_index.extend_chained_index(all_rows, goods, cats, store, START, dt.date(2025, 5, day), cut)
    want = indexes.chained_index(all_rows, goods, cats, START, END)
    g = {r["date"]: r["cpi"] for r in got.collect()}
    w = {r["date"]: r["cpi"] for r in want.collect()}
    assert g.keys() == w.keys()
    assert all(abs(g[k] - w[k]) < 1e-12 for k in w)


def test_link_stream_fence_path_and_late_fallback(spark, tmp_path):
    prices, goods, cats = frames(spark)
    late = spark.createDataFrame(
        [(99, dt.date(2025, 5, 18), 2, None, None, Decimal("21"), dt.datetime(2025, 5, 23))], prices.schema
    )
    landing = str(tmp_path / "landing")
    for day in range(16, 23):
        prices.where(prices.date == dt.date(2025, 5, day)).write.mode("append").parquet(landing)
    late.write.mode("append").parquet(landing)
    got = stream_index.run_link_stream(spark, landing, goods, cats, str(tmp_path / "state"), str(tmp_path / "out"),
                                       str(tmp_path / "ckpt"), START, END, max_files_per_trigger=1, lateness_days=1)
    want = indexes.daily_link_index(prices.unionByName(late), goods, cats, START, END)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # The fence moved forward while the days landed in order.
    assert os.listdir(str(tmp_path / "state" / "snapshot"))


def test_chain_extension_uses_the_fence(spark, tmp_path):
    prices, goods, cats = frames(spark)
    late = spark.createDataFrame(
        [(99, dt.date(2025, 5, 18), 2, None, None, Decimal("21"), dt.datetime(2025, 5, 21, 12))], prices.schema
    )
    all_rows = prices.unionByName(late)
    store = str(tmp_path / "chain")
    for day in range(18, 23):
        cut = dt.datetime(2025, 5, day + 1) if day < 22 else dt.datetime(2030, 1, 1)
        got = stream_index.extend_chained_index(all_rows, goods, cats, store, START, dt.date(2025, 5, day), cut,
                                                lateness_days=1)
    want = {r["date"]: r["cpi"] for r in indexes.chained_index(all_rows, goods, cats, START, END).collect()}
    g = {r["date"]: r["cpi"] for r in got.collect()}
    assert g.keys() == want.keys()
    assert all(abs(g[k] - want[k]) < 1e-12 for k in want)
