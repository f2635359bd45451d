"""The stored price table: batches of rows, partitioned by date, to which only missing prices are added.

A batch is a new folder that counts once its write has finished and a commit marker names it. A merge
thus leaves all earlier files alone, whichever dates it touches, and a stopped one leaves no trace.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jevons.sources import versions
from jevons.sources.tables import stored

ROWS = ("seq BIGINT, product_id BIGINT, category_id BIGINT, name STRING, price DECIMAL(12,2), loaded_at TIMESTAMP, "
        "origin STRING, date DATE")


def current_batch(spark: SparkSession, root: str) -> str | None:
    """Name of the batch added last."""
    last = versions.latest(spark, root, order="number")
    return last["key"] if last else None


def read(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the table as it is now; later batches do not show in the returned DataFrame."""
    markers = versions.commits(spark, root)
    paths = [os.path.join(root, r["key"]) for r in markers.select("key").collect()] if markers is not None else []
    return _scan(spark, paths)


def _scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    schema = StructType.fromDDL(ROWS)
    if not paths:
        return spark.createDataFrame([], schema)
    parts = [spark.read.schema(schema).parquet(path) for path in paths]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def add(root: str, rows: DataFrame, origin: str) -> DataFrame:
    """Add ``rows`` as one batch and return it as stored; without rows there is no batch. Missing columns are NULL."""
    spark = rows.sparkSession
    columns = [(F.lit(origin) if f.name == "origin" else F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
               for f in StructType.fromDDL(ROWS)]
    last = current_batch(spark, root)
    number = f"{int(last[1:7]) + 1 if last else 0:06d}"
    key = f"v{number}-{versions.new_id()}"
    path = os.path.join(root, key)
    # Rebalancing puts each date into few files and still spreads a large date over several tasks.
    rows.select(columns).hint("rebalance", "date").write.partitionBy("date").parquet(path)
    added = _scan(spark, [path])
    if not added.isEmpty():
        versions.commit(spark, root, key, number=number)
    return added


def add_missing(root: str, rows: DataFrame, origin: str) -> DataFrame:
    """Add those ``rows`` (one per date and product) that have no price in the table yet; returns what was added.

    Only the table's partitions of the dates in ``rows`` are read.
    """
    rows = stored(rows, "new_prices")
    days = [r["date"] for r in rows.select("date").distinct().collect()]  # bounded by the calendar
    known = read(rows.sparkSession, root).where(F.col("date").isin(days) & F.col("price").isNotNull()).select("date", "product_id")
    return add(root, rows.join(known.distinct(), ["date", "product_id"], "left_anti"), origin)
