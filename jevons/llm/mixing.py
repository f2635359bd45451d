"""Mix sources so that the words taken from each meet its target weight.

Every source gets a share of all words by its weight, up to a few times its own size. Whole passes
over a source cover most of its target. What is left is a subset-sum problem: which further documents
have sizes that add up to the rest? Only how many documents there are of each exact size matters for
that, so a source is first counted by size. A proportional part of every size is taken, and a bounded
knapsack over the sizes fits the last words. Which documents of a size are taken follows from a seeded
hash of their ids, so runs agree however the rows are distributed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jevons.llm.rows import saved

WORD = r"[^\x20\x09-\x0D]+"
EXACT = 1 << 16  # words of a source's target that the knapsack fits; the rest is taken in proportion
BUCKETS = 4096  # into which the documents of one size are divided by their hash


def _source_key(source: Column) -> Column:
    """A text that is never null and sorts like the source by code point, null last."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(">"))


def repeated_weights(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the sources of ``docs`` in order, null last, weigh as given, over and over."""
    number = F.row_number().over(Window.orderBy(_source_key(F.col("source")))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(number, F.lit(len(weights))) + 1)
    return docs.select("source").distinct().select("source", weight.alias("weight"))


def _targets(sizes: DataFrame, weights: DataFrame, most: int) -> DataFrame:
    """(key, source_size, target) of every source; one row per source, so a window over all is small.

    Sources fill up in the order of ``most`` * size / weight. The level to which those not yet full rise
    is highest where the last source that gets full has been set aside.
    """
    weighted = weights.select(_source_key(F.col("source")).alias("key"), "weight")
    cap, weight = F.col("source_size") * float(most), F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    rows = sizes.join(weighted, "key", "left").select("key", "source_size", cap.alias("cap"), weight.alias("weight"))
    order, everything = (F.try_divide("cap", "weight").asc_nulls_last(), "key"), Window.partitionBy()
    full = F.sum("cap").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    sharing = F.sum("weight").over(Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing))
    level = F.try_divide(F.sum("source_size").over(everything) - F.coalesce(full, F.lit(0.0)), sharing)
    return rows.withColumn("level", level).select(
        "key", "source_size",
        F.coalesce(F.least("cap", F.max("level").over(everything) * F.col("weight")), F.lit(0.0)).alias("target"))


def fit_counts(sizes: np.ndarray, counts: np.ndarray, budget: int, exact: int = EXACT, seed: int = 1) -> np.ndarray:
    """How many documents of each size to take so that their sizes add up to ``budget``, or nearly so.

    ``sizes`` are distinct and positive. All but about ``exact`` of the budget is taken from every size in
    proportion. A table of the sums that the remaining documents can reach, up to twice what is left,
    then gives the nearest one. It holds as many entries as ``exact`` and the largest size together.
    """
    total = float(sizes.astype(float) @ counts)
    if budget <= 0 or not total:
        return np.zeros(len(sizes), np.int64)
    order = np.random.default_rng(seed).permutation(len(sizes))
    taken = np.floor(counts * (max(budget - exact, 0) / total)).astype(np.int64)
    left = budget - sum(int(s) * int(n) for s, n in zip(sizes, taken, strict=True))
    more = order[taken[order] < counts[order]]
    taken[more[np.cumsum(sizes[more]) <= left - exact]] += 1
    left = budget - sum(int(s) * int(n) for s, n in zip(sizes, taken, strict=True))

    reached, last, pieces = np.zeros(2 * left + 1, bool), np.full(2 * left + 1, -1, np.int32), []
    reached[0] = True
    for i in order:
        size, spare = int(sizes[i]), min(int(counts[i] - taken[i]), 2 * left // int(sizes[i]))
        times = 1
        while spare and not reached[left]:
            times = min(times, spare)
            new = reached[:-size * times] & ~reached[size * times:]
            last[size * times:][new] = len(pieces)
            reached[size * times:] |= new
            pieces.append((i, times))
            spare, times = spare - times, times * 2
        if reached[left]:
            break
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - left))])
    while at:
        i, times = pieces[last[at]]
        taken[i] += times
        at -= int(sizes[i]) * times
    return taken


def mix_sources(docs: DataFrame, weights: DataFrame, most: int = 3, seed: int = 1) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of ``docs``.

    ``weights`` has (source, weight); sources without a weight above 0 give nothing. ``target`` is the
    source's share of the words of all ``docs``, at most ``most`` times its own; what a source cannot give
    is shared by the others. ``copies`` says how often the mix takes the document, 0 to ``most`` times.
    Null and empty texts have size 0 and are taken as often as their source as a whole. Repeated rows
    are further documents; rows without doc_id take part by their size. Only words are counted, so
    long texts take no more memory than their row. Other columns are ignored.
    """
    hashed = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BUCKETS)).cast("int")
    rows = saved(docs.select(
        "doc_id", "source", _source_key(F.col("source")).alias("key"), hashed.alias("bucket"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    buckets = rows.groupBy("key", "size", "bucket").agg(F.count("*").alias("n"))
    counts = saved(buckets.groupBy("key", "size").agg(F.sum("n").alias("n")), "counts")
    sources = counts.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = saved(_targets(sources, weights, most).withColumn(
        "passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))), "targets")

    def choose(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """One row per distinct size: few, however many documents a source has."""
        group = group.sort_values("size", ignore_index=True)
        budget = round(group["target"][0] - group["passes"][0] * group["source_size"][0])
        some = group["size"].to_numpy() > 0
        extra = np.zeros(len(group), np.int64)
        extra[some] = fit_counts(group["size"].to_numpy()[some], group["n"].to_numpy()[some], budget, seed=seed)
        return group[["key", "size", "source_size", "target", "passes"]].assign(extra=extra)

    chosen = counts.join(targets, "key").groupBy("key").applyInPandas(
        choose, "key STRING, size LONG, source_size LONG, target DOUBLE, passes LONG, extra LONG")
    # The documents of a size are taken bucket by bucket, so a size that many share is never in one place.
    earlier = Window.partitionBy("key", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    plan = buckets.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(saved(chosen, "chosen"), ["key", "size"])
    place = F.row_number().over(Window.partitionBy("key", "size", "bucket").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id"))
    return rows.join(plan, ["key", "size", "bucket"]).withColumn("place", F.col("before") + place).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("passes") + (F.col("place") <= F.col("extra")).cast("int")).cast("int").alias("copies"))
