"""Extracting category rows from catalogue document text, and checks on the result.

Each document row is split into numbered lines; a line carrying a code of 8 to 10 ASCII digits
becomes a category row with name, unit, required specification count and level (from the
trailing zeros of its 10-digit code). A row's parent is the nearest earlier kept line of a lower
level in the same document, when that line is exactly one level up. Everything is column
expressions plus one window per document, so documents are parsed in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jevons.functions.columns import trim_ws

# Marker of a continued table ("table continued") in catalogue documents; such lines are skipped.
CONTINUED_MARK = "续表"
# Column headers of the exported catalogue CSV: code, name, unit, required specs, level, parent code.
EXPORT_HEADERS = ("分类代码", "分类名称", "计量单位", "必需规格数", "层级", "父级代码")
IDEOGRAPHIC_SPACE = "　"
MAX_LEVEL = 5


def code_from_line(line) -> F.Column:
    """First run of 8 to 10 ASCII digits (the first 10 of a longer run), right-padded with 0 to 10."""
    return F.rpad(F.regexp_extract(line, r"([0-9]{8,10})", 1), 10, "0")


def level_from_code(code) -> F.Column:
    """1, 2, 3 or 4 when the code ends in 8, 6, 4 or 2 zeros (first match), else 5."""
    return (
        F.when(code.endswith("00000000"), 1)
        .when(code.endswith("000000"), 2)
        .when(code.endswith("0000"), 3)
        .when(code.endswith("00"), 4)
        .otherwise(MAX_LEVEL)
    )


def catalogue_lines(docs: DataFrame) -> DataFrame:
    """Every line of every document with its 1-based number."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line")).select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def parse_taxonomy(docs: DataFrame) -> DataFrame:
    """Category rows (doc_id, line_no, code, name, unit, required, level, parent_code)."""
    lines = catalogue_lines(docs)
    kept = lines.where(
        (trim_ws("line") != "") & ~F.col("line").contains(CONTINUED_MARK) & F.col("line").rlike("[0-9]{8}")
    )
    fields = F.split(trim_ws("line"), r"(?U)\s{2,}")
    first = F.try_element_at(fields, F.lit(1))
    unit = F.coalesce(F.try_element_at(fields, F.lit(2)), F.lit(""))
    rows = kept.select(
        "doc_id",
        "line_no",
        code_from_line(F.col("line")).alias("code"),
        trim_ws(F.regexp_replace(first, r"\([0-9]+\)", "")).alias("name"),
        trim_ws(F.regexp_replace(unit, IDEOGRAPHIC_SPACE, "")).alias("unit"),
        F.coalesce(F.regexp_extract(first, r"\(([0-9]+)\)", 1).try_cast("int"), F.lit(0)).alias("required"),
    ).withColumn("level", level_from_code(F.col("code")))
    earlier = Window.partitionBy("doc_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    # Nearest earlier line at level <= k, for each k a parent can have.
    nearest = {
        k: F.last(F.when(F.col("level") <= k, F.struct("level", "code")), ignorenulls=True).over(earlier)
        for k in range(1, MAX_LEVEL)
    }
    parent = None
    for k, cand in nearest.items():
        pick = F.when((F.col("level") == k + 1) & (cand.getField("level") == k), cand.getField("code"))
        parent = pick if parent is None else F.coalesce(parent, pick)
    return rows.withColumn("parent_code", parent).select(
        "doc_id", "line_no", "code", "name", "unit", "required", "level", "parent_code"
    )


def taxonomy_export_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows ready for CSV: no doc_id/line_no, NULL parent as empty text, in document order."""
    return parsed.orderBy("doc_id", "line_no").select(
        "code", "name", "unit", "required", "level", F.coalesce("parent_code", F.lit("")).alias("parent_code")
    )


def taxonomy_orphans(parsed: DataFrame) -> DataFrame:
    """Rows below level 1 without a parent."""
    return parsed.where((F.col("level") > 1) & F.col("parent_code").isNull()).select(
        "doc_id", "line_no", "code", "name", "level"
    )


def taxonomy_code_conflicts(parsed: DataFrame) -> DataFrame:
    """Codes named differently across rows, with the sorted names and the number of documents."""
    per = parsed.groupBy("code").agg(
        F.array_sort(F.collect_set("name")).alias("names"), F.count_distinct("doc_id").alias("docs")
    )
    return per.where(F.size("names") >= 2).select("code", "names", F.col("docs").cast("bigint").alias("docs"))


def taxonomy_level_counts(parsed: DataFrame) -> DataFrame:
    """Rows and orphans per document and level."""
    return parsed.groupBy("doc_id", "level").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if((F.col("level") > 1) & F.col("parent_code").isNull()).cast("bigint").alias("orphans"),
    )


def taxonomy_vs_category_tree(parsed: DataFrame, categories: DataFrame) -> DataFrame:
    """Codes found in only one of catalogue and category table, or with disagreeing levels."""
    docs = parsed.groupBy(F.col("code").try_cast("bigint").alias("code")).agg(
        F.array_sort(F.collect_set("level")).alias("doc_levels")
    )
    tree = categories.groupBy(F.col("category_id").alias("code")).agg(F.min("hierarchy").alias("tree_level"))
    both = docs.join(tree, "code", "full_outer")
    out = both.select(
        "code",
        F.col("doc_levels").isNotNull().alias("in_docs"),
        F.col("tree_level").isNotNull().alias("in_tree"),
        F.col("tree_level").cast("int").alias("tree_level"),
        F.coalesce("doc_levels", F.array().cast("array<int>")).alias("doc_levels"),
    )
    differs = F.exists("doc_levels", lambda lv: lv != F.col("tree_level"))
    return out.where(~F.col("in_docs") | ~F.col("in_tree") | differs)
