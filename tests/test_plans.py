"""Plan shape: no Python in the hot path, date filters reach the scan, no pivot inside an index."""

import datetime as dt
from decimal import Decimal

from fixtures import frames
from jevons.operators import cleaning
from jevons.operators.prices import product_lifespans
from jevons.plans import flows, jobs
from jevons.sources import files

CLEAN_LINES = "file_name STRING, line_no BIGINT, product_id STRING, category_id STRING, name STRING, price DECIMAL(12,2), date DATE"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_plan_is_jvm_only_and_pushes_the_date_filter(spark, data_dir):
    plan = _plan(jobs.fixed_base_index(spark, str(data_dir / "sf0.001"), "2025-06-01", "2025-07-01"))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Pivot" not in plan
    assert "GreaterThanOrEqual(date,2025-06-01)" in plan and "LessThanOrEqual(date,2025-07-01)" in plan


def test_index_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.daily_link_index(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<seq:bigint,date:date,product_id:bigint,price:decimal(12,2)>" in plan


def test_daily_price_aggregation_is_hash_based(spark, data_dir):
    plan = _plan(jobs.first_daily_price(spark, str(data_dir / "sf0.001")))
    assert "SortAggregate" not in plan


def test_landed_lines_are_read_once_and_not_shuffled(spark, tmp_path):
    (tmp_path / "daily_20250517_000.csv").write_text("product_id,category_id,name,price,change_date\n1,111,a,1.00,2025-05-17\n")
    plan = _plan(files.read_price_folder(spark, str(tmp_path)))
    assert plan.count("FileScan csv") == 1 and "Exchange" not in plan


def test_cleaning_matches_each_price_three_times(spark, data_dir):
    lines = spark.read.parquet(str(data_dir / "sf0.001" / "raw_price_lines.parquet"))
    plan = _plan(cleaning.clean_price_lines(lines))
    assert plan.count("(price#") == 3  # is it above 0, does it fit the column, and its value


def test_merged_table_is_dealt_out_before_it_is_reduced(spark, tmp_path):
    prices = frames(spark)[0]
    root = flows.init_price_table(str(tmp_path / "prices"), prices)
    lines = spark.createDataFrame([("f.csv", 2, "8", "111", "b", Decimal("2.00"), dt.date(2025, 5, 17))], CLEAN_LINES)
    plan = _plan(flows.merge_into_price_table(root, lines))
    assert "Aggregate" not in plan.rsplit("Exchange", 1)[1]


def test_lifespans_sum_up_daily_prices_in_a_stage_of_their_own(spark):
    plan = _plan(product_lifespans(frames(spark)[0]))
    after, daily = plan.split("REPARTITION_BY_COL")
    assert "partial_min_by" in daily and "partial_count" in after
