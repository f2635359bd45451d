"""Tools over saved index series (run_id, method, day, cpi).

A saved run holds one row per day, so per-run windows are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jevons.operators.index import running_product


def defined_rows(archive: DataFrame) -> DataFrame:
    """Saved rows with a value: (run_id, day, cpi)."""
    return archive.where(F.col("cpi").isNotNull()).select("run_id", "day", "cpi")


def chain_saved_links(archive: DataFrame) -> DataFrame:
    """Cumulative product of each saved day-over-day run over its defined days, unrounded."""
    links = archive.where(F.col("method") == "link").select("run_id", "day", "cpi")
    return running_product(links, value="cpi", order="day", partition="run_id")


def rebase_saved_series(archive: DataFrame, base_day="2026-01-01") -> DataFrame:
    """Saved fixed-base runs divided by their own value on ``base_day`` (runs lacking one are left out)."""
    fixed = archive.where(F.col("method") == "fixed").select("run_id", "day", "cpi")
    bases = fixed.where(
        (F.col("day") == F.lit(base_day).cast("date")) & F.col("cpi").isNotNull() & (F.col("cpi") != 0)
    ).groupBy("run_id").agg(F.first("cpi").alias("base"))
    return fixed.join(bases, "run_id").select("run_id", "day", (F.col("cpi") / F.col("base")).alias("cpi"))


def index_series_summary(archive: DataFrame) -> DataFrame:
    """Per run: span, row and undefined counts, first and last values, extremes and their days."""
    defined = F.col("cpi").isNotNull()
    by_day = F.struct(F.col("day"), F.col("cpi"))
    low = F.struct(F.col("cpi"), F.col("day"))
    high = F.struct((-F.col("cpi")).alias("neg"), F.col("day"), F.col("cpi"))
    per = archive.groupBy("run_id").agg(
        F.min("method").alias("method"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(~defined).alias("null_days"),
        F.min(F.when(defined, by_day)).alias("_first"),
        F.max(F.when(defined, by_day)).alias("_last"),
        F.min(F.when(defined, low)).alias("_low"),
        F.min(F.when(defined, high)).alias("_high"),
    )
    return per.select(
        "run_id",
        "method",
        "first_day",
        "last_day",
        F.col("days").cast("bigint").alias("days"),
        F.col("null_days").cast("bigint").alias("null_days"),
        F.col("_first.cpi").alias("first_value"),
        F.col("_last.cpi").alias("last_value"),
        F.col("_low.cpi").alias("min_cpi"),
        F.col("_low.day").alias("min_day"),
        F.col("_high.cpi").alias("max_cpi"),
        F.col("_high.day").alias("max_day"),
    )

