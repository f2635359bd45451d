"""Jobs that read and write files: the daily run, cleaning of landed files, publishing and exports.

Every writer goes through Spark's data source API, writes in parallel and only ever creates new
folders; nothing is overwritten or deleted. Outputs that replace earlier ones (the merged price
table, published copies) are written to a new folder and become current only once complete (a
commit marker, or the registration of the new folder), so a failed run leaves the previous
version in place. Counts that jobs report are taken with ``DataFrame.observe`` during the write, without a
second pass over the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jevons import DEFAULT_END, DEFAULT_START
from jevons.operators import cleaning, quality, taxonomy
from jevons.operators.basket import leaves_by_level, product_basket
from jevons.operators.index import fixed_base_leaf_days, rounded_index, running_product, weighted_total
from jevons.plans import indexes
from jevons.plans.releases import price_relative_outliers
from jevons.sources import files, price_table, versions
from jevons.sources.tables import prices_between, stored

SERIES_SCHEMA = "date DATE, cpi DOUBLE"


def _same_path(a: str, b: str) -> bool:
    strip = lambda p: os.path.normpath(p[len("file:"):] if p.startswith("file:") else p)
    return strip(a) == strip(b)


def daily_cpi_run(prices: DataFrame, goods: DataFrame, categories: DataFrame, out_dir: str,
                  start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The scheduled run: fixed-base, day-over-day and chained series, each saved as CSV.

    Categories and goods are loaded once for the run and shared by the three series. The leaf
    weight check warns (and the run continues) when leaf weights do not sum to 1. Returns the
    saved series read back as (method, date, cpi), NULL values kept.
    """
    spark = prices.sparkSession
    categories = categories.persist()
    goods = goods.persist()
    try:
        quality.warn_if_unbalanced(quality.leaf_weight_check(categories))
        fixed = indexes.fixed_base_index(prices, goods, categories, start, end)
        link = indexes.daily_link_index(prices, goods, categories, start, end, gaps="skip")
        chained = running_product(link)
        series = {"fixed": fixed, "link": link, "chained": chained}
        for method, df in series.items():
            files.write_index_series(df, os.path.join(out_dir, method))
    finally:
        goods.unpersist()
        categories.unpersist()
    saved = [
        files.read_csv(spark, os.path.join(out_dir, m), SERIES_SCHEMA).select(F.lit(m).alias("method"), "date", "cpi")
        for m in series
    ]
    out = saved[0]
    for s in saved[1:]:
        out = out.unionByName(s)
    return out


def export_index_series(archive: DataFrame, folder: str) -> DataFrame:
    """Write each saved run as its own CSV (header date,cpi, day order, NULL empty) and read them back."""
    files.write_series_per_run(archive.select("run_id", "day", "cpi"), folder)
    return files.read_series_per_run(archive.sparkSession, folder)


def export_taxonomy_csv(docs: DataFrame, path: str, encoding: str = "GBK") -> DataFrame:
    """Write the parsed catalogue as CSV with the catalogue headers; returns the exported rows."""
    rows = taxonomy.taxonomy_export_rows(taxonomy.parse_taxonomy(docs))
    files.write_taxonomy_csv(rows, path, taxonomy.EXPORT_HEADERS, encoding=encoding)
    return rows


def query_taxonomy_csv(docs: DataFrame, path: str, name: str = "catalogue_csv") -> DataFrame:
    """Store the parsed catalogue as CSV, make it the SQL table ``name`` and return what SQL reads from it.

    Each run writes a new ``path`` and points the table to it. Empty texts stay empty, not NULL.
    """
    rows = taxonomy.parse_taxonomy(docs).select("code", "name", "unit", "required", "level", "parent_code")
    files.write_taxonomy_csv(rows, path, taxonomy.EXPORT_HEADERS, encoding="UTF-8")
    files.register_csv_table(docs.sparkSession, name, path, rows.schema)
    return docs.sparkSession.table(name)


def write_clean_categories(categories: DataFrame, path: str, source_path: str | None = None) -> DataFrame:
    """Fill category NULLs with -1 and write them as UTF-8 CSV with a byte-order mark.

    Refuses to write over ``source_path``, the file the categories were read from.
    """
    if source_path is not None and _same_path(path, source_path):
        raise ValueError("the cleaned categories must not overwrite the file they were read from")
    filled = cleaning.fill_category_nulls(categories)
    files.write_csv(filled, path, bom=True)
    return filled


def clean_landed_files(spark: SparkSession, landing: str, out_path: str, encoding: str = "UTF-8",
                       quarantine_path: str | None = None):
    """Clean every ``*.csv`` file of ``landing`` into one CSV dataset (UTF-8, byte-order mark).

    Returns ``(cleaned, kept)``: the cleaned rows read back from ``out_path`` and the number of rows
    written, counted during the write. With ``quarantine_path``, rejected lines and their reason
    are written there as Parquet.
    """
    lines = files.read_price_folder(spark, landing, encoding=encoding)
    cleaned = cleaning.clean_price_lines(lines)
    seen = Observation("clean_price_files")
    files.write_csv(cleaned.observe(seen, F.count(F.lit(1)).alias("rows")), out_path, bom=True)
    kept = seen.get["rows"]
    if quarantine_path is not None:
        cleaning.reject_price_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    back = files.read_csv(
        spark,
        out_path,
        "file_name STRING, line_no BIGINT, product_id STRING, category_id STRING, name STRING, "
        "price DECIMAL(12,2), date DATE",
    )
    return back, kept


def write_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write the rejected ``.csv`` lines with their reason as a Parquet table and return them."""
    rejected = cleaning.reject_price_lines(lines)
    rejected.write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


def publish_tables(tables: dict[str, DataFrame], root: str, partition_by: dict[str, str] | None = None,
                   register: bool = True, persistent: bool = False) -> DataFrame:
    """Write each table as Parquet under ``root/<name>``, replacing earlier copies, and register it.

    ``partition_by`` maps a table name to its partition column (prices by date). Each stored copy
    is registered under its name as a view of the session, or with ``persistent=True`` as an
    external catalog table; an existing catalog table of that name is only replaced when it
    already points at the same location. Returns one row per table with the number of rows
    written, counted while writing.
    """
    partition_by = partition_by or {}
    spark = next(iter(tables.values())).sparkSession
    release = versions.new_id()
    counts = []
    for name, df in tables.items():
        seen = Observation(f"publish_{name}")
        if name in partition_by:
            # Rebalancing gives each folder few, large files and a large day several tasks. Unlike ranges,
            # it needs no first pass over the rows to find bounds.
            df = df.hint("rebalance", partition_by[name])
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if name in partition_by:
            writer = writer.partitionBy(partition_by[name])
        # Each publication is a new folder; registering it is what replaces the earlier copy.
        path = os.path.join(root, name, release)
        writer.parquet(path)
        counts.append((name, int(seen.get["rows"])))
        if register and not persistent:
            spark.read.parquet(path).createOrReplaceTempView(name)
        elif register:
            _register_table(spark, name, path, partitioned=name in partition_by)
    return spark.createDataFrame(counts, "table STRING, rows BIGINT")


def _register_table(spark: SparkSession, name: str, path: str, partitioned: bool) -> None:
    """Create an external Parquet table ``name`` over ``path``, or point the existing one there."""
    name = f"{spark.catalog.currentDatabase()}.{name}"  # never a session view of that name
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)


def merge_into_price_table(table_root: str, source: DataFrame) -> DataFrame:
    """Add cleaned file lines to the price table at ``table_root`` where it has no price for their day and product.

    Returns the merged table with one row per day and product. Files of earlier merges stay as they are, and
    a merge that fails midway leaves the table unchanged.
    """
    price_table.add_missing(table_root, cleaning.first_lines(source), "file")
    # Dealt out first: few rows share a key, so reducing them before would only sort, and spill, the whole table.
    rows = price_table.read(source.sparkSession, table_root).where("price IS NOT NULL").repartition("date", "product_id")
    first = F.min(F.struct("seq", "price", "category_id", "name", "origin")).alias("first")
    return rows.groupBy("date", "product_id").agg(first).select(
        "date", "product_id", "first.category_id", "first.name", "first.price", "first.origin")


def init_price_table(table_root: str, prices: DataFrame) -> str:
    """Create the price table with ``prices`` as its first batch."""
    price_table.add(table_root, prices, "table")
    return table_root


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Name of the batch that was added last."""
    return price_table.current_batch(spark, table_root)


def publish_scraped_prices(scraped: DataFrame, goods: DataFrame, categories: DataFrame, table_root: str, review_root: str,
                           start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Take scraped prices into the price table and show per day what that does to the day-over-day index.

    Prices that jump implausibly are held: they go to the table at ``review_root`` instead. The others are
    added where the price table has none for their day and product. Running it again adds nothing.
    """
    spark = scraped.sparkSession
    before = price_table.read(spark, table_root)
    jumps = price_relative_outliers(scraped, goods, categories, start, end).select("date", "product_id", F.lit(True).alias("held")).distinct()
    daily = prices_between(scraped, start, end).where("price >= 0").groupBy("date", "product_id").agg(
        F.min_by("price", "seq").alias("price"), F.min("seq").alias("seq"))
    daily = stored(daily.join(jumps, ["date", "product_id"], "left").withColumn("loaded_at", F.current_timestamp()), "scraped")
    held = daily.where("held")
    price_table.add_missing(review_root, held, "scraped")
    added = price_table.add_missing(table_root, daily.where("held IS NULL"), "scraped")

    count = lambda rows, name: rows.groupBy("date").agg(F.count("*").alias(name))
    index = lambda prices, name: indexes.daily_link_index(prices, goods, categories, start, end).withColumnRenamed("cpi", name)
    days = index(before, "cpi_before").join(index(price_table.read(spark, table_root), "cpi_after"), "date")
    days = days.join(count(added, "accepted"), "date", "left").join(count(held, "held"), "date", "left")
    none = F.lit(0).cast("bigint")
    return days.select("date", F.coalesce("accepted", none).alias("accepted"), F.coalesce("held", none).alias("held"), "cpi_before", "cpi_after")


def file_prices(cleaned: DataFrame) -> DataFrame:
    """Cleaned lines whose product id is an integer, as (file_name, line_no, product_id, date, price)."""
    return cleaned.select(
        "file_name", "line_no", cleaning.integer_id("product_id").alias("product_id"), "date", "price"
    ).where(F.col("product_id").isNotNull())


def first_line_daily_price(rows: DataFrame, start, end) -> DataFrame:
    """Daily price per product: the price of its first line in reading order (file_name, line_no)."""
    in_range = prices_between(rows, start, end)
    return in_range.groupBy("product_id", "date").agg(
        F.min(F.struct("file_name", "line_no", "price")).getField("price").alias("price")
    )


def fixed_base_from_lines(cleaned: DataFrame, goods: DataFrame, categories: DataFrame,
                          start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Fixed-base index from cleaned file lines, the first line of a product-day setting its price."""
    leaves = leaves_by_level(categories)
    basket = product_basket(goods, leaves)
    daily = first_line_daily_price(file_prices(cleaned), start, end)
    leaf_days = fixed_base_leaf_days(daily, basket, start, end)
    return rounded_index(weighted_total(leaf_days, leaves, cleaned.sparkSession, start, end))


def raw_files_to_daily_index(spark: SparkSession, landing: str, goods: DataFrame, categories: DataFrame,
                             out_root: str, start=DEFAULT_START, end=DEFAULT_END,
                             encoding: str = "UTF-8") -> DataFrame:
    """Landed files to fixed-base index: clean, publish partitioned by date, index, save the series.

    The cleaned prices are written under ``out_root/clean_prices`` partitioned by date and
    registered as table ``clean_prices``; the index reads that table back, so its date filter
    prunes partitions. The series is saved as CSV under ``out_root/fixed_base_index``.
    """
    lines = files.read_price_folder(spark, landing, encoding=encoding)
    cleaned = cleaning.clean_price_lines(lines)
    publish_tables({"clean_prices": cleaned}, out_root, partition_by={"clean_prices": "date"})
    published = spark.table("clean_prices")
    series = fixed_base_from_lines(published, goods, categories, start, end)
    path = os.path.join(out_root, "fixed_base_index")
    files.write_index_series(series, path)
    return files.read_csv(spark, path, SERIES_SCHEMA)

