"""Jobs over a table folder: each takes (spark, root, parameters...) and returns a DataFrame.

``root`` is the folder holding the Parquet tables (``category_tree``, ``goods``,
``price_records``, ``raw_price_lines``, ``taxonomy_docs``, ``index_archive``). The functions
only read the tables they need and hand them to the DataFrame-level plans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jevons import DEFAULT_END, DEFAULT_START
from jevons.operators import archive, cleaning, listings, quality, taxonomy, title_categories
from jevons.operators import basket as basket_ops
from jevons.operators import prices as prices_ops
from jevons.operators import tree as tree_ops
from jevons.plans import flows, indexes, releases
from jevons.session import checkpoint_root, work_path
from jevons.sources import files
from jevons.sources import tables as t


def _inputs(spark: SparkSession, root: str):
    return t.price_records(spark, root), t.goods(spark, root), t.categories(spark, root)


def fixed_base_index(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily fixed-base index (date, cpi) for [start, end]."""
    return indexes.fixed_base_index(*_inputs(spark, root), start, end)


def daily_link_index(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Day-over-day index with empty days and the days after them left undefined."""
    return indexes.daily_link_index(*_inputs(spark, root), start, end, gaps="skip")


def daily_link_index_carry(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Day-over-day index carrying prices across empty days."""
    return indexes.daily_link_index(*_inputs(spark, root), start, end, gaps="carry")


def chained_index(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Running product of the rounded day-over-day values (empty days skipped)."""
    return indexes.chained_index(*_inputs(spark, root), start, end, gaps="skip")


def chained_index_carry(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Running product of the rounded day-over-day values that carry over empty days."""
    return indexes.chained_index(*_inputs(spark, root), start, end, gaps="carry")


def category_fixed_base_index(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per leaf and day, the fixed-base geometric mean and its pair count."""
    return indexes.category_fixed_base_index(*_inputs(spark, root), start, end)


def category_link_index(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per leaf and day, the day-over-day geometric mean and its pair count."""
    return indexes.category_link_index(*_inputs(spark, root), start, end)


def category_chain_index(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per leaf, the chained product of its daily links."""
    return indexes.category_chain_index(*_inputs(spark, root), start, end)


def normalized_chain_index(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Weight-normalised average of the chained leaf indexes."""
    return indexes.normalized_chain_index(*_inputs(spark, root), start, end)


def two_date_index(spark: SparkSession, root: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """One-row index comparing highest prices on two dates over childless categories."""
    return indexes.two_date_index(*_inputs(spark, root), start_date, end_date)


def two_date_category_index(spark: SparkSession, root: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Per childless category, the two-date geometric mean and its pair count."""
    return indexes.two_date_category_index(*_inputs(spark, root), start_date, end_date)


def price_index_entry(spark: SparkSession, root: str, method: str = "chain", start=DEFAULT_START, end=DEFAULT_END,
                      base_date=None) -> DataFrame:
    """The single entry point: method 'fixed' or 'chain' with an optional earlier base date."""
    return indexes.price_index(*_inputs(spark, root), method=method, start=start, end=end, base_date=base_date)


def index_method_gap(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Fixed-base and chained series side by side."""
    return indexes.index_method_gap(*_inputs(spark, root), start, end)


def weight_coverage(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day, the leaf weight covered by valid fixed-base pairs."""
    return indexes.weight_coverage(*_inputs(spark, root), start, end)


def top_level_index(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Fixed-base sub-index per top-level category."""
    return indexes.top_level_index(*_inputs(spark, root), start, end)


def stale_price_share(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day, the share of basket prices carried rather than observed."""
    return indexes.stale_price_share(*_inputs(spark, root), start, end)


def price_change_frequency(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per leaf and day, how many re-observed prices changed."""
    return indexes.price_change_frequency(*_inputs(spark, root), start, end)


def basket_coverage_by_leaf(spark: SparkSession, root: str, start=DEFAULT_START) -> DataFrame:
    """Per leaf, basket members and those with a usable base price."""
    return indexes.basket_coverage_by_leaf(*_inputs(spark, root), start)


def approx_leaf_median_price(spark: SparkSession, root: str) -> DataFrame:
    """Per leaf and month, an approximate median of basket daily prices."""
    return indexes.approx_leaf_median_price(*_inputs(spark, root))


# --- Prices and basket -------------------------------------------------------------------------


def first_daily_price(spark: SparkSession, root: str) -> DataFrame:
    """One price per product and day: the first-loaded non-missing price."""
    return prices_ops.first_daily_price(t.price_records(spark, root).select("seq", "date", "product_id", "price"))


def forward_fill_prices(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily panel of carried prices per product."""
    return prices_ops.forward_fill_prices(t.price_records(spark, root), start, end)


def product_daily_relatives(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Consecutive-day price relatives of the filled panel."""
    return prices_ops.product_daily_relatives(t.price_records(spark, root), start, end)


def two_date_prices(spark: SparkSession, root: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Highest price per product on each of two dates."""
    return prices_ops.two_date_prices(t.price_records(spark, root), start_date, end_date)


def price_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Product x date grid for the first three days of the calendar, without filling."""
    return prices_ops.price_matrix(t.price_records(spark, root))


def product_lifespans(spark: SparkSession, root: str) -> DataFrame:
    """Per product: first and last priced day, frequency and last price."""
    return prices_ops.product_lifespans(t.price_records(spark, root))


def daily_entrants_exits(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day: first-time, last-time and all priced products."""
    return prices_ops.daily_entrants_exits(t.price_records(spark, root), start, end)


def leaf_by_level(spark: SparkSession, root: str, leaf_level: int = 3) -> DataFrame:
    """Leaves of the daily indexes: categories at ``leaf_level``."""
    return basket_ops.leaves_by_level(t.categories(spark, root), leaf_level)


def leaf_by_structure(spark: SparkSession, root: str) -> DataFrame:
    """Leaves of the two-date index: childless categories."""
    return basket_ops.leaves_by_structure(t.categories(spark, root))


def leaf_rule_diff(spark: SparkSession, root: str) -> DataFrame:
    """Categories on which the two leaf rules disagree."""
    return basket_ops.leaf_rule_diff(t.categories(spark, root))


def product_basket(spark: SparkSession, root: str) -> DataFrame:
    """Goods rows in level-3 leaves with the leaf weight."""
    return basket_ops.product_basket(t.goods(spark, root), basket_ops.leaves_by_level(t.categories(spark, root)))


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    """Ancestry, depth and level check of every category."""
    return tree_ops.category_paths(t.categories(spark, root))


# --- Checks and monitoring ---------------------------------------------------------------------


def validate_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Violation count per declared constraint of the input tables."""
    return quality.validate_inputs(t.categories(spark, root), t.goods(spark, root), t.price_records(spark, root))


def level_weight_check(spark: SparkSession, root: str) -> DataFrame:
    """Weight total per level of the tree."""
    return quality.level_weight_check(t.categories(spark, root))


def leaf_weight_check(spark: SparkSession, root: str) -> DataFrame:
    """Leaf weight total; logs a warning when it is not close to 1 and returns the check row."""
    check = quality.leaf_weight_check(t.categories(spark, root))
    quality.warn_if_unbalanced(check)
    return check


def duplicate_price_keys(spark: SparkSession, root: str) -> DataFrame:
    """Product-days carrying more than one price row."""
    return quality.duplicate_price_keys(t.price_records(spark, root))


def category_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Price rows whose recorded category disagrees with goods."""
    return quality.category_mismatch(t.price_records(spark, root), t.goods(spark, root))


def orphan_price_products(spark: SparkSession, root: str) -> DataFrame:
    """Priced products missing from goods."""
    return quality.orphan_price_products(t.price_records(spark, root), t.goods(spark, root))


def gap_days(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Calendar days without any price observation."""
    return quality.gap_days(t.price_records(spark, root), start, end)


def observed_day_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct products per observation day."""
    return quality.observed_day_counts(t.price_records(spark, root))


def approx_daily_products(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct priced products per day."""
    return quality.approx_daily_products(t.price_records(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Late-loaded rows per observation day."""
    return quality.late_arrivals(t.price_records(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Leaf and category counts with cleaned, rejected and ignored line counts."""
    categories = t.categories(spark, root)
    cats = categories.agg(
        F.count_if(F.col("hierarchy") == 3).cast("bigint").alias("leaf_categories"),
        F.count(F.lit(1)).cast("bigint").alias("all_categories"),
    ).withColumn("_one", F.lit(1))
    lines = cleaning.line_counts(t.raw_price_lines(spark, root)).withColumn("_one", F.lit(1))
    return cats.join(lines, "_one").select(
        "leaf_categories",
        "all_categories",
        *[F.col(c).cast("bigint").alias(c) for c in ("clean_lines", "rejected_lines", "ignored_lines")],
    )


# --- Cleaning ----------------------------------------------------------------------------------


def clean_price_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed, filtered price table from the landed price lines (repeats kept)."""
    return cleaning.clean_price_lines(t.raw_price_lines(spark, root))


def merge_price_batches(spark: SparkSession, root: str) -> DataFrame:
    """Upsert of cleaned file lines into the price table on (date, product_id)."""
    cleaned = cleaning.clean_price_lines(t.raw_price_lines(spark, root))
    return cleaning.merge_price_batches(t.price_records(spark, root), cleaned)


# --- Saved series ------------------------------------------------------------------------------


def read_index_series(spark: SparkSession, root: str) -> DataFrame:
    """Saved rows with a defined value."""
    return archive.defined_rows(t.index_archive(spark, root))


def chain_saved_links(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative indexes chained from saved day-over-day runs."""
    return archive.chain_saved_links(t.index_archive(spark, root))


def rebase_saved_series(spark: SparkSession, root: str, base_day="2026-01-01") -> DataFrame:
    """Saved fixed-base runs re-expressed against ``base_day``."""
    return archive.rebase_saved_series(t.index_archive(spark, root), base_day)


def index_series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Span, undefined days, first/last values and extremes of each saved run."""
    return archive.index_series_summary(t.index_archive(spark, root))


# --- Catalogue ---------------------------------------------------------------------------------


def parse_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Category rows extracted from the catalogue documents."""
    return taxonomy.parse_taxonomy(t.taxonomy_docs(spark, root))


def taxonomy_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows below the top level without a parent."""
    return taxonomy.taxonomy_orphans(taxonomy.parse_taxonomy(t.taxonomy_docs(spark, root)))


def taxonomy_code_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes named differently across catalogue rows."""
    return taxonomy.taxonomy_code_conflicts(taxonomy.parse_taxonomy(t.taxonomy_docs(spark, root)))


def taxonomy_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Parsed rows and orphans per document and level."""
    return taxonomy.taxonomy_level_counts(taxonomy.parse_taxonomy(t.taxonomy_docs(spark, root)))


def taxonomy_vs_category_tree(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue codes against the weighted category table."""
    parsed = taxonomy.parse_taxonomy(t.taxonomy_docs(spark, root))
    return taxonomy.taxonomy_vs_category_tree(parsed, t.categories(spark, root))


def late_row_restatement(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Days on which late-loaded rows change the published day-over-day index."""
    return indexes.late_row_restatement(*_inputs(spark, root), start, end)


# --- Jobs that write files ---------------------------------------------------------------------
# Their outputs go to a fresh folder under the shared checkpoint folder unless ``out`` is given.


def _out(spark: SparkSession, name: str, out):
    return out if out is not None else work_path(spark, name)


def daily_cpi_run(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, out=None) -> DataFrame:
    """Fixed-base, day-over-day and chained series for the range, each saved as a CSV series."""
    return flows.daily_cpi_run(*_inputs(spark, root), _out(spark, "daily_cpi_run", out), start, end)


def export_index_series(spark: SparkSession, root: str, out=None) -> DataFrame:
    """Every saved run written as its own CSV series and read back."""
    return flows.export_index_series(t.index_archive(spark, root), _out(spark, "export_index_series", out))


def export_taxonomy_csv(spark: SparkSession, root: str, out=None) -> DataFrame:
    """The parsed catalogue written as GBK CSV with the catalogue headers."""
    return flows.export_taxonomy_csv(t.taxonomy_docs(spark, root), _out(spark, "export_taxonomy_csv", out))


def publish_tables(spark: SparkSession, root: str, out=None) -> DataFrame:
    """Products, categories and prices published as Parquet tables (prices by date) in the catalog.

    Each run writes new copies under the same folder and points the catalog's tables to them.
    """
    tables = {"products": t.goods(spark, root), "categories": t.categories(spark, root),
              "prices": t.price_records(spark, root)}
    root = out if out is not None else f"{checkpoint_root(spark)}/published"
    return flows.publish_tables(tables, root, partition_by={"prices": "date"}, persistent=True)


def clean_category_file(spark: SparkSession, root: str, out=None) -> DataFrame:
    """Category table with every NULL replaced by -1, also written as UTF-8 CSV with a byte-order mark."""
    path = os.path.join(_out(spark, "clean_category_file", out), "categories.csv")
    return flows.write_clean_categories(t.categories(spark, root), path, source_path=os.path.join(root, "category_tree.parquet"))


def transcode_goods_file(spark: SparkSession, root: str, out=None) -> DataFrame:
    """Product table as text, also written as UTF-8 CSV with a byte-order mark named utf8_goods.csv."""
    text = cleaning.as_text(t.goods(spark, root))
    files.write_csv(text, os.path.join(_out(spark, "transcode_goods_file", out), "utf8_goods.csv"), bom=True)
    return text


def reject_price_lines(spark: SparkSession, root: str, out=None) -> DataFrame:
    """Every dropped .csv line with its first failing check, also written to a quarantine table."""
    lines = t.raw_price_lines(spark, root)
    flows.write_quarantine(lines, os.path.join(_out(spark, "reject_price_lines", out), "quarantine"))
    return cleaning.reject_price_lines(lines)


def sub_index_by_level(spark: SparkSession, root: str, level: int = 2, start=DEFAULT_START,
                       end=DEFAULT_END) -> DataFrame:
    """Fixed-base sub-index per category of ``level`` (default 2), normalised within its branch."""
    return indexes.sub_index_by_level(*_inputs(spark, root), level, start, end)


def monthly_cpi_release(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Monthly index in total and per top-level category, with changes and contributions."""
    return releases.monthly_cpi_release(*_inputs(spark, root), start, end)


def price_relative_outliers(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, factor=3) -> DataFrame:
    """Implausible day-over-day jumps among the scraped prices, with their effect on the leaf's mean."""
    return releases.price_relative_outliers(
        t.scraped_prices(spark, root), t.goods(spark, root), t.categories(spark, root), start, end, factor)


def resolve_product_categories(spark: SparkSession, root: str) -> DataFrame:
    """One leaf category per product, taken from its price rows where the product table names none."""
    return basket_ops.resolve_product_categories(t.goods(spark, root), t.price_records(spark, root), t.categories(spark, root))


def query_taxonomy_csv(spark: SparkSession, root: str, out=None) -> DataFrame:
    """The parsed catalogue stored as CSV and read back by SQL from the table ``catalogue_csv``."""
    return flows.query_taxonomy_csv(t.taxonomy_docs(spark, root), _out(spark, "query_taxonomy_csv", out))


def multilateral_leaf_index(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Monthly index per leaf that uses every product while it is sold."""
    return indexes.multilateral_leaf_index(*_inputs(spark, root), start, end)


def link_relisted_products(spark: SparkSession, root: str, max_gap: int = 30, min_similarity: float = 0.6) -> DataFrame:
    """Listings taken down with the same shop's next listing of the product."""
    return listings.link_relisted_products(t.shop_listings(spark, root), max_gap, min_similarity)


def classify_shop_listings(spark: SparkSession, root: str) -> DataFrame:
    """The category that each shop listing's title suggests."""
    return title_categories.classify_shop_listings(t.shop_listings(spark, root))
