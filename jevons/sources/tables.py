"""Reading the input tables of a price-index deployment.

Tables are Parquet datasets named after the table under one root folder. The helpers only build
scans; Catalyst pushes the date filters and column selections of later steps into them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jevons.session import work_path

TABLES = ("category_tree", "goods", "price_records", "raw_price_lines", "taxonomy_docs", "index_archive",
          "scraped_prices", "shop_listings")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the Parquet table ``name`` under ``root``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def categories(spark: SparkSession, root: str) -> DataFrame:
    """The weighted category tree: category_id, name, weight, hierarchy, parent."""
    return table(spark, root, "category_tree")


def goods(spark: SparkSession, root: str) -> DataFrame:
    """The product master: product_id, category_id, name, brand, list_price."""
    return table(spark, root, "goods")


def price_records(spark: SparkSession, root: str) -> DataFrame:
    """The price fact table: seq, date, product_id, category_id, name, price, loaded_at."""
    return table(spark, root, "price_records")


def raw_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the landed daily price CSV files, all text."""
    return table(spark, root, "raw_price_lines")


def taxonomy_docs(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue documents: doc_id, title, text."""
    return table(spark, root, "taxonomy_docs")


def index_archive(spark: SparkSession, root: str) -> DataFrame:
    """Saved index series: run_id, method, day, cpi."""
    return table(spark, root, "index_archive")


def scraped_prices(spark: SparkSession, root: str) -> DataFrame:
    """Prices of further shops that wait for review: seq, date, product_id, price."""
    return table(spark, root, "scraped_prices")


def shop_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings of many shops with their titles, days online and first and last price."""
    return table(spark, root, "shop_listings")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Steps that read it several times do not repeat the work before it, also if executors are lost.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prices_between(prices: DataFrame, start, end) -> DataFrame:
    """Rows dated in [start, end]; the predicate reaches the Parquet scan."""
    return prices.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def as_date(value) -> Column:
    """A literal date column from a ``yyyy-MM-dd`` string or a ``datetime.date``."""
    return F.lit(value).cast("date")
