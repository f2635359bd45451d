"""Cleaning landed price lines and the category table.

A landed line is kept when its date parses in an accepted form, its price is a positive decimal
number and its product and category ids are present. Cleaning never deduplicates: repeated lines
and repeated (date, product) keys stay. ``reject_price_lines`` is the exact complement over the
``.csv`` lines, with the first failing check as reason, so every line lands in exactly one of the
two outputs. Both are narrow per-row filters: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jevons.functions.columns import is_positive_number, parse_date, parse_price, trim_ws

CLEAN_COLUMNS = ("file_name", "line_no", "product_id", "category_id", "name", "price", "date")


def csv_lines(lines: DataFrame) -> DataFrame:
    """Lines of files whose name ends in ``.csv``; other files (``.csv.tmp``, ``.txt``) are ignored."""
    return lines.where(F.col("file_name").endswith(".csv"))


def _present(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def _checked(lines: DataFrame) -> DataFrame:
    return csv_lines(lines).withColumn("_date", parse_date("change_date")).withColumn(
        "_price", parse_price("price")
    )


def _reason() -> F.Column:
    return (
        F.when(F.col("_date").isNull(), F.lit("bad_date"))
        .when(~is_positive_number("price"), F.lit("bad_price"))
        .when(~_present("product_id"), F.lit("missing_product"))
        .when(~_present("category_id"), F.lit("missing_category"))
        .when(F.col("_price").isNull(), F.lit("price_too_large"))
    )


def clean_price_lines(lines: DataFrame) -> DataFrame:
    """Kept lines as a typed price table keyed by (file_name, line_no)."""
    checked = _checked(lines)
    return checked.where(_reason().isNull()).select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        "product_id",
        "category_id",
        "name",
        F.col("_price").alias("price"),
        F.col("_date").alias("date"),
    )


def reject_price_lines(lines: DataFrame) -> DataFrame:
    """Dropped ``.csv`` lines with the first failing check and their own text values."""
    checked = _checked(lines).withColumn("reason", _reason())
    return checked.where(F.col("reason").isNotNull()).select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        "reason",
        "product_id",
        "category_id",
        "price",
        "change_date",
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """One row: kept, rejected and ignored line counts, in one pass over the lines."""
    checked = lines.withColumn("_csv", F.col("file_name").endswith(".csv")).withColumn(
        "_date", parse_date("change_date")
    ).withColumn("_price", parse_price("price"))
    return checked.agg(
        F.count_if(F.col("_csv") & _reason().isNull()).alias("clean_lines"),
        F.count_if(F.col("_csv") & _reason().isNotNull()).alias("rejected_lines"),
        F.count_if(~F.col("_csv")).alias("ignored_lines"),
    )


def integer_id(c) -> F.Column:
    """The id as BIGINT when, after trimming blanks, it is all digits (leading zeros allowed)."""
    t = trim_ws(c)
    return F.when(t.rlike(r"^\d+$"), t.try_cast("bigint"))


def fill_category_nulls(categories: DataFrame) -> DataFrame:
    """Every NULL becomes -1 in the column's own type ('-1' for text); nothing else changes."""
    cols = []
    for field in categories.schema.fields:
        minus_one = F.lit("-1") if isinstance(field.dataType, T.StringType) else F.lit(-1).cast(field.dataType)
        cols.append(F.coalesce(F.col(field.name), minus_one).alias(field.name))
    return categories.select(*cols)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as text: integers in plain digits, decimals with their scale, strings unchanged."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        cols.append((c if isinstance(field.dataType, T.StringType) else c.cast("string")).alias(field.name))
    return df.select(*cols)


def first_lines(cleaned: DataFrame) -> DataFrame:
    """One price per day and product from cleaned lines with integer ids: that of the first line in reading order."""
    first = F.struct("file_name", "line_no", integer_id("category_id").alias("category_id"), "name", "price")
    keyed = cleaned.select("date", integer_id("product_id").alias("product_id"), first.alias("line"))
    best = keyed.where("product_id IS NOT NULL AND line.category_id IS NOT NULL").groupBy("date", "product_id").agg(F.min("line").alias("line"))
    return best.select("date", "product_id", F.col("line.line_no").alias("seq"), "line.category_id", "line.name", "line.price")


def merge_price_batches(prices: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Upsert cleaned file lines into the price table on (date, product_id); table rows win.

    Both sides are reduced to one candidate per key with a partial aggregation before they meet,
    so the union and the final per-key choice move one row per key and side.
    """
    table = prices.where(F.col("price").isNotNull()).select(
        "date",
        "product_id",
        F.struct(
            F.lit(0).alias("prio"),
            F.col("seq").alias("seq"),
            F.col("price").alias("tie_price"),
            F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.col("category_id").alias("category_id"),
            F.col("name").alias("name"),
            F.col("price").alias("price"),
        ).alias("cand"),
    )
    source = (
        cleaned.select(
            "date",
            integer_id("product_id").alias("product_id"),
            F.struct(
                F.lit(1).alias("prio"),
                F.lit(None).cast("bigint").alias("seq"),
                F.lit(None).cast("decimal(12,2)").alias("tie_price"),
                F.col("file_name").alias("file_name"),
                F.col("line_no").alias("line_no"),
                integer_id("category_id").alias("category_id"),
                F.col("name").alias("name"),
                F.col("price").alias("price"),
            ).alias("cand"),
        )
        .where(F.col("product_id").isNotNull() & F.col("cand.category_id").isNotNull())
    )
    both = table.unionByName(source)
    best = both.groupBy("date", "product_id").agg(F.min("cand").alias("w"))
    return best.select(
        "date",
        "product_id",
        F.col("w.category_id").alias("category_id"),
        F.col("w.name").alias("name"),
        F.col("w.price").alias("price"),
        F.when(F.col("w.prio") == 0, F.lit("table")).otherwise(F.lit("file")).alias("origin"),
    )
