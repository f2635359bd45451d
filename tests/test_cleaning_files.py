"""Cleaning landed price files: encodings, reordered columns, bad values, line numbers, outputs."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from jevons.functions.columns import is_positive_number, parse_date, parse_price
from jevons.operators import cleaning
from jevons.plans import flows
from jevons.sources import files

HEADER = ["product_id", "category_id", "name", "price", "change_date"]
# Made-up landed lines: (product, category, name, price, change_date, kept?).
ROWS = [
    ("007", "111", "苹果", "10.50", "2025-05-17", True),
    ("007", "111", "苹果", "10.60", "2025-05-17", True),
    ("008", "111", None, "3.00", "2025/5/18", True),
    ("009", "112", "大米", "4.00", "2025-05-18 09:30:00", True),
    ("010", "112", "大米", "0", "2025-05-18", False),
    ("011", "112", "大米", "-1", "2025-05-18", False),
    ("012", "112", "大米", "NaN", "2025-05-18", False),
    ("013", "112", "大米", "5.00", "2025-02-30", False),
    ("", "112", "大米", "5.00", "2025-05-18", False),
    ("014", "", "大米", "5.00", "2025-05-18", False),
]


def _csv(values):
    return ",".join("" if v is None else (f'"{v}"' if v == "" else v) for v in values)


def _land(folder, encoding="gbk"):
    os.makedirs(folder, exist_ok=True)
    first, second = ROWS[:5], ROWS[5:]
    with open(os.path.join(folder, "daily_20250517_000.csv"), "w", encoding=encoding, newline="") as fh:
        fh.write(",".join(HEADER) + "\n")
        fh.writelines(_csv(r[:5]) + "\n" for r in first)
    order = [4, 3, 2, 1, 0]  # the second file lists its columns in reverse
    with open(os.path.join(folder, "daily_20250518_000.csv"), "w", encoding=encoding, newline="") as fh:
        fh.write(",".join(HEADER[i] for i in order) + "\n")
        fh.writelines(_csv([r[i] for i in order]) + "\n" for r in second)
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("product_id,category_id,name,price,change_date\n1,1,x,1.00,2025-05-17\n")


def test_gbk_files_clean_like_the_rules_say(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _land(landing)
    lines = files.read_price_folder(spark, landing, encoding="GBK")
    assert lines.count() == len(ROWS)
    kept = cleaning.clean_price_lines(lines).orderBy("file_name", "line_no").collect()
    want = [r for r in ROWS if r[5]]
    assert [(k["product_id"], k["name"], k["price"]) for k in kept] == [(w[0], w[2], Decimal(w[3])) for w in want]
    assert [k["date"] for k in kept] == [dt.date(2025, 5, 17)] * 2 + [dt.date(2025, 5, 18)] * 2
    assert [k["line_no"] for k in kept] == [2, 3, 4, 5]
    reasons = {(r["file_name"][6:14], r["line_no"]): r["reason"] for r in cleaning.reject_price_lines(lines).collect()}
    assert reasons == {
        ("20250517", 6): "bad_price",
        ("20250518", 2): "bad_price",
        ("20250518", 3): "bad_price",
        ("20250518", 4): "bad_date",
        ("20250518", 5): "missing_product",
        ("20250518", 6): "missing_category",
    }


def test_empty_names_stay_apart_from_missing_ones(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "daily_20250517_000.csv").write_text(
        ",".join(HEADER) + '\n1,111,"",1.00,2025-05-17\n2,111,,1.00,2025-05-17\n3,111,"a ""b""",1.00,2025-05-17\n', encoding="utf-8")
    back, _ = flows.clean_landed_files(spark, str(landing), str(tmp_path / "clean"))
    assert {r["product_id"]: r["name"] for r in back.collect()} == {"1": "", "2": None, "3": 'a "b"'}


def test_clean_job_writes_bom_csv_and_counts(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "clean")
    _land(landing, encoding="utf-8")
    back, kept = flows.clean_landed_files(spark, landing, out, quarantine_path=str(tmp_path / "q"))
    assert kept == 4
    assert back.count() == 4
    part = sorted(p for p in os.listdir(out) if p.endswith(".csv"))[0]
    with open(os.path.join(out, part), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    assert spark.read.parquet(str(tmp_path / "q")).count() == 6


@pytest.mark.parametrize("text, price, positive", [
    ("\u3000 5.5\u00a0\n", "5.50", True), ("+.5", "0.50", True), ("0.004", "0.00", True), ("-5", "-5.00", False), ("0.00", "0.00", False),
    ("12345678901.5", None, True), ("1e5", None, False), ("\u0665", None, False), ("1 2", None, False), (".", None, False), (None, None, False)])
def test_prices_as_written(spark, text, price, positive):
    got = spark.createDataFrame([(text,)], "t STRING").select(parse_price("t"), is_positive_number("t")).first()
    assert tuple(got) == (price and Decimal(price), positive)


@pytest.mark.parametrize("text, date", [
    ("2025-5-7", "2025-05-07"), ("2025/05/7", "2025-05-07"), ("2025-5-7 1:2:3", "2025-05-07"), ("2025-5-7 24:0:0", None), ("2025-2-29", None),
    ("2025-05-17\n", None), (" 2025-05-17", None), ("2025-05-17T01:02:03", None), ("2025-05", None)])
def test_dates_as_written(spark, text, date):
    got = spark.createDataFrame([(text,)], "t STRING").select(parse_date("t")).first()[0]
    assert got == (date and dt.date.fromisoformat(date))


def test_every_csv_line_is_kept_or_rejected_once(spark, data_dir):
    lines = spark.read.parquet(str(data_dir / "odd" / "raw_price_lines.parquet"))
    kept = cleaning.clean_price_lines(lines).select("file_name", "line_no")
    rejected = cleaning.reject_price_lines(lines).select("file_name", "line_no")
    csv = cleaning.csv_lines(lines).select("file_name", "line_no")
    assert kept.unionByName(rejected).exceptAll(csv).count() == 0
    assert csv.exceptAll(kept.unionByName(rejected)).count() == 0


def test_category_file_is_not_written_over_its_source(spark, tmp_path):
    cats = spark.createDataFrame([(1, None, None, 1, None)], "category_id BIGINT, name STRING, weight DECIMAL(8,4), hierarchy INT, parent BIGINT")
    path = str(tmp_path / "categories.csv")
    with pytest.raises(ValueError):
        flows.write_clean_categories(cats, path, source_path=path)
    filled = flows.write_clean_categories(cats, path, source_path=str(tmp_path / "in.csv")).first()
    assert (filled["name"], filled["weight"], filled["parent"]) == ("-1", Decimal("-1.0000"), -1)
    back = files.read_csv(spark, path, "category_id BIGINT, name STRING, weight DECIMAL(8,4), hierarchy INT, parent BIGINT")
    assert back.first()["name"] == "-1"


def test_merge_keeps_table_rows_and_survives_a_failed_write(spark, tmp_path):
    prices = spark.createDataFrame(
        [(1, dt.date(2025, 5, 17), 7, 111, "a", Decimal("1.00"), dt.datetime(2025, 5, 18))],
        "seq BIGINT, date DATE, product_id BIGINT, category_id BIGINT, name STRING, price DECIMAL(12,2), loaded_at TIMESTAMP",
    )
    lines = spark.createDataFrame(
        [("f.csv", 2, " 007 ", "111", "a", Decimal("9.00"), dt.date(2025, 5, 17)),
         ("f.csv", 3, "008", "111", "b", Decimal("2.00"), dt.date(2025, 5, 17))],
        "file_name STRING, line_no BIGINT, product_id STRING, category_id STRING, name STRING, price DECIMAL(12,2), date DATE",
    )
    root = str(tmp_path / "prices")
    flows.init_price_table(root, prices)
    merged = {r["product_id"]: (r["price"], r["origin"]) for r in flows.merge_into_price_table(root, lines).collect()}
    assert merged == {7: (Decimal("1.00"), "table"), 8: (Decimal("2.00"), "file")}
    first = flows.current_version(spark, root)
    assert first.startswith("v000001-")
    broken = lines.withColumn("price", F.when(F.col("line_no") == 3, F.raise_error(F.lit("boom"))).otherwise(F.col("price")))
    with pytest.raises(Exception):
        flows.merge_into_price_table(root, broken)
    assert flows.current_version(spark, root) == first


def test_transcode_keeps_values(spark, tmp_path):
    src = str(tmp_path / "goods.csv")
    with open(src, "w", encoding="gbk", newline="") as fh:
        fh.write("product_id,category_id,name,brand,list_price\n")
        fh.write("600000000001,2101010000,苹果　大号 ,,7.00\n")
    schema = "product_id STRING, category_id STRING, name STRING, brand STRING, list_price STRING"
    dest = files.transcode_table_file(spark, src, str(tmp_path), schema)
    assert os.path.basename(dest) == "utf8_goods.csv"
    row = files.read_csv(spark, dest, schema).first()
    assert tuple(row) == ("600000000001", "2101010000", "苹果　大号 ", None, "7.00")


def test_line_numbers_hold_for_files_spread_over_tasks(spark, tmp_path):
    landing = str(tmp_path / "big")
    os.makedirs(landing)
    # Made-up files. Quoted fields may hold line breaks, so a file is never split, but files are read in parallel.
    for day in range(17, 21):
        with open(os.path.join(landing, f"daily_202505{day}_000.csv"), "w", encoding="utf-8") as fh:
            fh.write(",".join(HEADER) + "\n")
            for i in range(2, 6002):
                fh.write(f"{i},111,item {i},{i % 97 + 1}.50,2025-05-{day}\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = files.read_price_folder(spark, landing)
        assert lines.rdd.getNumPartitions() > 1
        got = lines.select("file_name", "line_no", "product_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len({(r["file_name"], r["line_no"]) for r in got}) == len(got) == 4 * 6000
    assert all(int(r["product_id"]) == r["line_no"] for r in got)
