"""Reading the three index inputs from an external analytic database over JDBC.

The price table is read in parallel: its date range is split into ``partitions`` slices by
Spark's JDBC source, and the range itself is pushed into the database's WHERE clause, so only
the requested days cross the network. Dimensions are read whole. ``read_daily_prices`` goes further and
lets the database pick each product's price of a day, so repeated loads stay there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jevons import DEFAULT_END, DEFAULT_START


def price_slices(start, end, partitions: int) -> dict[str, str]:
    """JDBC options that read a date range in parallel slices; date bounds must be given as text."""
    return {"partitionColumn": "date", "lowerBound": str(start), "upperBound": str(end), "numPartitions": str(partitions)}


def read_database_tables(spark: SparkSession, url: str, properties: dict, start=DEFAULT_START, end=DEFAULT_END,
                         partitions: int = 32, categories_table: str = "categories", products_table: str = "products",
                         prices_table: str = "prices") -> dict[str, DataFrame]:
    """Categories, products and the prices dated in [start, end], as DataFrames."""
    categories = spark.read.jdbc(url, categories_table, properties=properties).select(
        "category_id", "name", "weight", "hierarchy", "parent"
    )
    products = spark.read.jdbc(url, products_table, properties=properties)
    slices = price_slices(start, end, partitions)
    prices = spark.read.format("jdbc").options(url=url, dbtable=prices_table, **slices, **properties).load().where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return {"categories": categories, "products": products, "prices": prices}


def daily_price_query(prices_table: str, start, end) -> str:
    """SQL for the columns of ``first_daily_price`` over [start, end]: the lowest (seq, price) row with a price."""
    first, last = (dt.date.fromisoformat(str(day)) for day in (start, end))
    return f"""
        SELECT product_id, date, price, n_prices
        FROM (
            SELECT product_id, date, price,
                   COUNT(*) OVER (PARTITION BY product_id, date) AS n_prices,
                   ROW_NUMBER() OVER (PARTITION BY product_id, date ORDER BY seq, price) AS place
            FROM {prices_table}
            WHERE price IS NOT NULL AND date BETWEEN DATE '{first}' AND DATE '{last}'
        ) ranked
        WHERE place = 1"""


def read_daily_prices(spark: SparkSession, url: str, properties: dict, start=DEFAULT_START, end=DEFAULT_END,
                      partitions: int = 32, prices_table: str = "prices") -> DataFrame:
    """One price per product and day, reduced inside the database and read in parallel slices of days."""
    query = f"({daily_price_query(prices_table, start, end)}) daily"
    return spark.read.format("jdbc").options(url=url, dbtable=query, **price_slices(start, end, partitions), **properties).load()
