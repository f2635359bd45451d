"""Shop listings: titles in one spelling, and listings that went online again under a new number.

Two titles are as similar as their sets of adjacent character pairs. Only titles that the same shop
lists within the allowed time are compared, and of these only those that share a rare pair: ordered from
rare to frequent, similar sets must meet in their first few elements. Listings with equal titles are
compared once. All joins are on shop, period and a pair or title, so a large shop is spread out.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from jevons.sources.tables import stored

FREQUENT = 256  # most frequent character pairs, which come last in the order of a set


@F.pandas_udf(StringType())
def normal_title(titles: pd.Series) -> pd.Series:
    """Titles in normal form NFKC and lower case without white space; NULL stays."""
    return titles.map(lambda t: "".join(unicodedata.normalize("NFKC", t).lower().split()), na_action="ignore")


def character_runs(title: Column, length: int) -> Column:
    """Distinct runs of ``length`` adjacent characters; none if the title is shorter."""
    runs = F.transform(F.sequence(F.lit(1), F.length(title) - length + 1), lambda i: F.substring(title, i, F.lit(length)))
    return F.when(F.length(title) >= length, F.array_distinct(runs)).otherwise(F.array().cast("array<string>"))


def _rare_first(pairs: Column, frequent: list[str]) -> Column:
    """The pairs in an order that is the same for all titles; ``frequent`` ones, rarest first, come last."""
    known = F.array(*map(F.lit, frequent)).cast("array<string>")
    keyed = F.transform(pairs, lambda p: F.struct(F.array_position(known, p).alias("rank"), p.alias("pair")))
    return F.transform(F.sort_array(keyed), lambda k: k["pair"])


def _similar_titles(ours: DataFrame, theirs: DataFrame, least: float) -> DataFrame:
    """(shop, period, title, other, similarity) of titles of the same shop and period, each with its ``pairs``."""
    def by_pair(titles: DataFrame, name: str) -> DataFrame:
        size = F.size("pairs")
        first = F.slice("pairs", F.lit(1), size - F.ceil(size * least - 1e-9).cast("int") + 1)
        return titles.where(size > 0).select("shop", "period", F.col("title").alias(name), F.col("pairs").alias(f"{name}_set"),
                                             first.alias(f"{name}_first"), F.explode(first).alias("pair"))

    met = by_pair(ours, "title").join(by_pair(theirs, "other"), ["shop", "period", "pair"]).where(
        F.col("pair") == F.element_at(F.array_intersect("title_first", "other_first"), 1))  # once per pair of titles
    both = F.size(F.array_intersect("title_set", "other_set"))
    return met.select("shop", "period", "title", "other", (both / (F.size("title_set") + F.size("other_set") - both)).alias("similarity")
                      ).where(F.col("similarity") >= least)


def link_relisted_products(listings: DataFrame, max_gap: int = 30, min_similarity: float = 0.6) -> DataFrame:
    """The listing with which the same shop offers a product again after taking a listing down.

    One row per listing that has a successor: another listing of exactly the same shop, first seen 1 to
    ``max_gap`` days after the listing's last day, whose title is similar enough. The most similar one is
    taken, then the earliest, then the lowest number. ``price_relative`` compares its first price with the
    last one of the listing. Without shop, title or last day there is no successor.
    """
    if not 0 < min_similarity <= 1 or max_gap < 1:
        raise ValueError("min_similarity must be above 0 and at most 1, max_gap at least 1")
    period = lambda day: F.floor(F.unix_date(day) / max_gap)
    titled = listings.where("shop IS NOT NULL AND title IS NOT NULL").select(
        "listing_id", "shop", normal_title("title").alias("title"), "first_seen", "last_seen", "first_price", "last_price")
    counts = titled.select(F.explode(character_runs(F.col("title"), 2)).alias("pair")).groupBy("pair").count()
    frequent = [r["pair"] for r in counts.orderBy(F.desc("count"), "pair").limit(FREQUENT).collect()][::-1]
    rows = stored(titled.withColumn("pairs", _rare_first(character_runs(F.col("title"), 2), frequent)), "listings")

    # Two listings per title and day suffice: the lowest number, and the next for a listing that would succeed itself.
    first = Window.partitionBy("shop", "title", "first_seen").orderBy("listing_id")
    offers = rows.withColumn("place", F.row_number().over(first)).where("place <= 2").groupBy(
        "shop", period(F.col("first_seen")).alias("period"), F.col("title").alias("other")).agg(
        F.first("pairs").alias("pairs"), F.collect_list(F.struct("first_seen", "listing_id", "first_price")).alias("offers"))
    day = F.col("last_seen")
    ended = rows.where("last_seen IS NOT NULL").select(
        "listing_id", "shop", "title", "pairs", "last_seen", "last_price",
        F.explode(F.sequence(period(F.date_add(day, 1)), period(F.date_add(day, max_gap)))).alias("period"))
    alike = _similar_titles(ended.select("shop", "period", "title", "pairs").distinct(),
                            offers.select("shop", "period", F.col("other").alias("title"), "pairs"), min_similarity)

    in_time = F.filter("offers", lambda o: o["first_seen"].between(F.date_add("last_seen", 1), F.date_add("last_seen", max_gap))
                       & (o["listing_id"] != F.col("listing_id")))
    found = ended.join(alike, ["shop", "period", "title"]).join(offers, ["shop", "period", "other"]).withColumn(
        "next", F.array_min(in_time)).where("next IS NOT NULL")
    best = found.groupBy("listing_id").agg(F.min(F.struct(
        (-F.col("similarity")).alias("apart"), F.col("next.first_seen").alias("day"), F.col("next.listing_id").alias("id"),
        F.col("next.first_price").alias("price"), "last_seen", "last_price")).alias("b"))
    return best.select(
        "listing_id", F.col("b.id").alias("new_listing_id"), (-F.col("b.apart")).alias("similarity"),
        F.date_diff("b.day", "b.last_seen").alias("gap_days"),
        F.try_divide(F.col("b.price").cast("double"), F.col("b.last_price").cast("double")).alias("price_relative"))
