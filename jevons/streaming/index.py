"""Keeping the daily indexes current while price rows keep arriving.

Two jobs share one idea: prices are appended to a growing table, and only the days that new rows
can change (their own date and every later day, since carried prices reach forward) are
published again.

* ``run_link_stream`` reads price rows as a file stream (landed in load order), appends each
  micro-batch to ``<state>/prices`` and publishes the revised days of the day-over-day index to
  ``<out>``, both as committed write-once attempts per batch. Days older than the usual lateness
  are summarised in a per-product snapshot (last price on or before a fence day), so a batch of
  recent rows recomputes only the days after the fence; rows dated at or before the fence fall
  back to a full recompute. The current series keeps, per day,
  the value of the latest batch that published it. A re-run batch writes a new attempt and
  readers take one committed attempt per batch; the streaming checkpoint makes the whole job
  restartable.
* ``extend_chained_index`` is the scheduled form for the chained index: each run resumes from the
  stored series, recomputes from the earliest day touched by rows loaded since the previous run,
  and stores a new write-once version of the series, committed when complete.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jevons.operators.basket import leaves_by_level, product_basket
from jevons.operators.index import link_leaf_days, mask_empty_days, running_product, weighted_total
from jevons.operators.prices import daily_prices
from jevons.plans import indexes
from jevons.sources import versions
from jevons.streaming.cleaning import committed_batches, write_batch

PRICE_SCHEMA = "seq BIGINT, date DATE, product_id BIGINT, price DECIMAL(12,2)"  # what the index needs of a price row


def _revise(goods: DataFrame, categories: DataFrame, state: str, out: str, start, end, lateness_days: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(batch, f"{state}/prices", batch_id)
        first, last = batch.agg(F.min("date"), F.max("date")).first()
        if first is None:
            return
        prices = committed_batches(spark, f"{state}/prices", PRICE_SCHEMA + ", batch_id BIGINT, attempt STRING").drop(
            "batch_id"
        )
        snap, snapshot, fence, fence_seen = _current_snapshot(spark, state)
        if fence is None or first <= fence:
            # No snapshot, or rows at or before the fence: recompute the whole range.
            series = indexes.daily_link_index(prices, goods, categories, start, end, gaps="skip")
            snapshot = None
        else:
            series = link_after_fence(prices, snapshot, fence, fence_seen, goods, categories, end)
        write_batch(series.where(F.col("date") >= F.lit(first)), out, batch_id)
        _advance_fence(prices, snap, snapshot, fence, start, end, last, lateness_days, state)

    return handle


def link_after_fence(prices: DataFrame, snapshot: DataFrame, fence, fence_seen: bool, goods: DataFrame,
                     categories: DataFrame, end) -> DataFrame:
    """The day-over-day index for days after ``fence`` from a per-product snapshot and newer rows.

    ``snapshot`` holds each product's last daily price on or before the fence; it stands in for
    the whole history, so only rows dated after the fence are aggregated and windowed.
    """
    spark = prices.sparkSession
    newer = daily_prices(prices, F.date_add(F.lit(fence), 1), end)
    carried = snapshot.select("product_id", F.lit(fence).cast("date").alias("date"), "price", F.lit(1).alias("n_prices"))
    daily = carried.unionByName(newer)
    leaves = leaves_by_level(categories)
    basket = product_basket(goods, leaves)
    leaf_days = link_leaf_days(daily, basket, fence, end)
    observed = newer.select("date").distinct()
    if fence_seen:
        observed = observed.unionByName(spark.range(1).select(F.lit(fence).cast("date").alias("date")))
    return mask_empty_days(weighted_total(leaf_days, leaves, spark, fence, end, observed=observed), fence)


def _advance_fence(prices, snap, snapshot, fence, start, end, last, lateness_days, state) -> None:
    """Move the fence to the day before ``last - lateness_days`` and store the per-product snapshot at it.

    Rows are loaded the day after their date. One that comes ``lateness_days`` late, just after the
    batch that ended with ``last``, is thus dated ``last - lateness_days`` and still lies after the fence.

    ``snapshot`` is the current snapshot when it is still valid, or None after rows dated at or
    before the fence arrived; then the snapshot is rebuilt from all rows (or withdrawn when the
    fence would fall before ``start``). Rows that still arrive at or before the fence later are
    handled by a full recompute, so the fence only bounds the work, never the correctness.
    """
    spark = prices.sparkSession
    root = os.path.join(state, "snapshot")
    stale = snap is not None and snapshot is None and fence is not None
    target = min(last - dt.timedelta(days=lateness_days + 1), _as_date(end))
    if stale:
        target = max(target, fence)
    elif fence is not None and target <= fence:
        return
    number = 0 if snap is None else int(snap["number"]) + 1
    if target < _as_date(start):
        if stale:
            versions.commit(spark, root, f"s{number:06d}-{versions.new_id()}", number=f"{number:06d}", fence="")
        return
    if snapshot is None:
        rows = daily_prices(prices, start, target).select("product_id", "date", "price")
    else:
        carried = snapshot.select("product_id", F.lit(fence).cast("date").alias("date"), "price")
        rows = carried.unionByName(daily_prices(prices, F.date_add(F.lit(fence), 1), target).select(
            "product_id", "date", "price"))
    fresh = rows.groupBy("product_id").agg(F.max_by("price", "date").alias("price"))
    seen = prices.where((F.col("date") == F.lit(target)) & F.col("price").isNotNull()).limit(1).count() > 0
    key = f"s{number:06d}-{versions.new_id()}"
    fresh.write.mode("errorifexists").parquet(os.path.join(root, key))
    versions.commit(spark, root, key, number=f"{number:06d}", fence=target, seen=seen)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def _current_snapshot(spark, state):
    """(marker, snapshot DataFrame, fence, seen) of the valid snapshot, or (marker, None, None, None)."""
    snap = versions.latest(spark, os.path.join(state, "snapshot"), order="number")
    if snap is None or not snap["fence"]:
        return snap, None, None, None
    frame = spark.read.parquet(os.path.join(state, "snapshot", snap["key"]))
    return snap, frame, dt.date.fromisoformat(snap["fence"]), snap["seen"] == "True"


def run_link_stream(spark: SparkSession, landing: str, goods: DataFrame, categories: DataFrame, state: str,
                    out: str, checkpoint: str, start, end, max_files_per_trigger: int | None = None,
                    lateness_days: int = 45) -> DataFrame:
    """Process every price file landed since the last run and return the current series.

    All of them form one batch, however many files there are, since each batch revises the series
    once; ``max_files_per_trigger`` cuts them into several, in arrival order.

    ``lateness_days`` is how late rows normally arrive; days further back are summarised in a
    per-product snapshot so that a batch of recent rows only recomputes the days after it.
    """
    reader = spark.readStream.schema(PRICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(landing).writeStream.foreachBatch(_revise(goods, categories, state, out, start, end, lateness_days))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_series(spark, out)


def current_series(spark: SparkSession, out: str) -> DataFrame:
    """Per day, the value published by the latest batch."""
    published = committed_batches(spark, out, "date DATE, cpi DOUBLE, batch_id BIGINT, attempt STRING")
    latest = Window.partitionBy("date").orderBy(F.col("batch_id").desc())
    return (
        published.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .select("date", "cpi")
    )


# --- Scheduled extension of the chained index ---------------------------------------------------


def stored_chain(spark: SparkSession, store: str) -> DataFrame | None:
    """The current stored chained series, or None before the first run."""
    current = versions.latest(spark, store, order="number")
    return None if current is None else spark.read.parquet(os.path.join(store, current["key"]))


def extend_chained_index(prices: DataFrame, goods: DataFrame, categories: DataFrame, store: str,
                         start, as_of_day, loaded_before, lateness_days: int = 45) -> DataFrame:
    """One scheduled run: extend the stored chained series through ``as_of_day``.

    ``prices`` are all rows loaded so far; ``loaded_before`` is the load-time cut of this run.
    Rows loaded since the previous run's cut may be dated in the past; the run recomputes from
    the earliest such date (or from the day after the stored series ends, if later rows are all
    new) and keeps the stored values before it. When that day lies after the snapshot fence
    (``as_of_day`` of an earlier run minus ``lateness_days``), only rows after the fence are read
    into the day-over-day computation; otherwise the whole range is recomputed.
    """
    spark = prices.sparkSession
    pointer = versions.latest(spark, store, order="number")
    # The cut is read in the session's time zone, whatever zone this Python process is in, and kept as an instant.
    cut = F.lit(str(loaded_before)).cast("timestamp")
    cut_micros = spark.range(1).select(F.unix_micros(cut)).first()[0]
    loaded = prices.where(F.col("loaded_at") < cut)
    if pointer is None:
        resume, version, old = _as_date(start), 0, None
    else:
        prev_cut = F.timestamp_micros(F.lit(int(pointer["loaded_before"])))
        fresh = loaded.where(F.col("loaded_at") >= prev_cut).agg(F.min("date")).first()[0]
        last_day = dt.date.fromisoformat(pointer["last_day"]) + dt.timedelta(days=1)
        resume = last_day if fresh is None else min(fresh, last_day)
        version = int(pointer["number"]) + 1
        old = spark.read.parquet(os.path.join(store, pointer["key"]))
    snap, snapshot, fence, fence_seen = _current_snapshot(spark, store)
    if fence is not None and resume > fence:
        link = link_after_fence(loaded, snapshot, fence, fence_seen, goods, categories, as_of_day)
    else:
        link = indexes.daily_link_index(loaded, goods, categories, start, as_of_day, gaps="skip")
        snapshot = None
    if old is None:
        series = running_product(link)
    else:
        kept = old.where(F.col("date") < F.lit(resume))
        # The last kept value leads the new links, so the running product multiplies in the same
        # order as a run over the whole history would.
        last = kept.orderBy(F.col("date").desc()).limit(1)
        newer = link.where((F.col("date") >= F.lit(resume)) & F.col("cpi").isNotNull())
        tail = running_product(last.unionByName(newer))
        series = kept.unionByName(tail.where(F.col("date") >= F.lit(resume)))
    key = f"v{version:06d}-{versions.new_id()}"
    series.write.mode("errorifexists").parquet(os.path.join(store, key))
    versions.commit(spark, store, key, number=f"{version:06d}", last_day=as_of_day, loaded_before=cut_micros)
    _advance_fence(loaded, snap, snapshot, fence, start, as_of_day, _as_date(as_of_day), lateness_days, store)
    return spark.read.parquet(os.path.join(store, key))
