"""Suggest a category for a shop listing from its title.

A naive Bayes classifier over short runs of characters, as titles often lack blanks between words. Spark
counts how often each run occurs in each category. A listing is then scored as if it had not been among
those counted: its own part is taken out of its own category, so a suggestion never repeats a
recorded category just because that was recorded.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jevons.operators.listings import character_runs, normal_title
from jevons.sources.tables import stored

RUNS = (2, 3)  # lengths of the runs of characters
SLOTS = 1 << 14  # that runs are hashed to; the counts take 64 KB per category
SMOOTHING = 0.2  # added to every count
ROWS = 256  # listings scored at a time


def _slots(title: Column) -> Column:
    """Distinct slots of the runs in a title; the empty run makes sure that there is one."""
    runs = F.concat(F.array(F.lit("")), *(character_runs(title, n) for n in RUNS))
    return F.array_distinct(F.transform(runs, lambda r: F.pmod(F.xxhash64(r), F.lit(SLOTS)).cast("int")))


class TitleModel:
    """Counts of slots by category, ready to score; ``counts`` is slots x categories, ``listings`` per category."""

    def __init__(self, counts: np.ndarray, listings: np.ndarray):
        self.counts, self.listings = counts, listings
        self.logs, self.totals = np.log(counts + np.float32(SMOOTHING)), counts.sum(0, dtype=np.float64)

    def best(self, slots: np.ndarray, starts: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Best category of titles whose slots begin at ``starts``; ``own`` is the recorded one, or -1."""
        lengths = np.diff(np.append(starts, len(slots)))
        rest = SMOOTHING * SLOTS
        with np.errstate(divide="ignore"):
            scores = (np.add.reduceat(self.logs[slots], starts, axis=0) - lengths[:, None] * np.log(self.totals + rest)
                      + np.log(self.listings))
        known = np.flatnonzero(own >= 0)
        column = np.repeat(own, lengths)
        left = np.where(column >= 0, self.counts[slots, column] - 1, 0) + SMOOTHING
        without = np.add.reduceat(np.log(left), starts)[known] - lengths[known] * np.log(self.totals[own[known]] - lengths[known] + rest)
        # A category known from this listing alone is only suggested if there is no other.
        scores[known, own[known]] = without + np.log(np.maximum(self.listings[own[known]] - 1, 1e-300))
        return scores.argmax(1)


def classify_shop_listings(listings: DataFrame) -> DataFrame:
    """(listing_id, category_id) for every listing with a title: the category that its title suggests.

    Learnt from all listings with title and category. Titles that differ only in case, white space or the
    width of characters get the same suggestion. Without any category there are no rows.
    """
    rows = stored(listings.where("title IS NOT NULL").select("listing_id", "category_id", normal_title("title").alias("title")).select(
        "listing_id", "category_id", _slots(F.col("title")).alias("slots")), "titles")
    known = rows.where("category_id IS NOT NULL")
    sizes = known.groupBy("category_id").count().orderBy("category_id").collect()  # one row per category
    schema = "listing_id LONG, category_id LONG"
    if not sizes:
        return rows.sparkSession.createDataFrame([], schema)
    categories = np.array([r["category_id"] for r in sizes])
    counted = known.select("category_id", F.explode("slots").alias("slot")).groupBy("slot", "category_id").count().groupBy("slot").agg(
        F.collect_list(F.struct("category_id", "count")).alias("c"))
    counts = np.zeros((SLOTS, len(categories)), np.float32)
    for r in counted.toLocalIterator():  # SLOTS rows at most, each with one entry per category
        counts[r["slot"], np.searchsorted(categories, [c["category_id"] for c in r["c"]])] = [c["count"] for c in r["c"]]
    shared = rows.sparkSession.sparkContext.broadcast((counts, np.array([r["count"] for r in sizes], float)))

    def suggest(batches):
        model = TitleModel(*shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                slots = part.column("slots")
                recorded = part.column("category_id")
                own = np.where(recorded.is_valid().to_numpy(False), np.searchsorted(categories, recorded.fill_null(0).to_numpy()), -1)
                starts = slots.offsets.to_numpy()[:-1]
                best = model.best(slots.flatten().to_numpy(), starts - starts[0], own)
                yield pa.RecordBatch.from_arrays([part.column("listing_id"), pa.array(categories[best])], ["listing_id", "category_id"])

    return rows.mapInArrow(suggest, schema)
