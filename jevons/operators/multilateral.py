"""Monthly price index that uses every product exactly while it is sold (time-product dummy method).

``ln price(product, month) = a(product) + d(month)`` is fitted by least squares; the index is the change
in ``d``. A product that leaves no longer counts, and one that enters counts at once, compared with
the months in which it is sold.

The product effects drop out: what remains is one small system per category, whose matrix says how
many products two months share. Every task adds up its products' parts of these systems, so neither the
number of products nor one very large category matters for the size of what is solved.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_number(day) -> F.Column:
    """Months since year 0 of a date column."""
    return F.year(day) * 12 + F.month(day) - 1


def _add_up(batches, first: int, months: int):
    """Normal equations of each category over all products of the task, as (category_id, cell, value).

    Cells are those of the matrix, row by row, then the right side, then the number of products.
    """
    matrix = defaultdict(lambda: np.zeros((months, months)))
    sides = defaultdict(lambda: np.zeros((2, months)))
    for batch in batches:
        category, times, seen = (batch.column(name) for name in ("category_id", "times", "seen"))
        lengths = np.diff(seen.offsets.to_numpy())
        flat = seen.flatten()
        at, logs = flat.field("month").to_numpy() - first, flat.field("log").to_numpy()
        row = np.repeat(np.arange(len(lengths)), lengths)
        weight = times.to_numpy().astype(float)
        mean = np.bincount(row, logs, len(lengths)) / lengths
        sold, moved = np.zeros((2, len(lengths), months))
        sold[row, at], moved[row, at] = 1, logs - mean[row]
        category = category.to_numpy()
        for c in np.unique(category):
            mine = category == c
            x, w = sold[mine], weight[mine, None]
            matrix[c] += np.diag((w * x).sum(0)) - (x * w / lengths[mine, None]).T @ x
            sides[c] += (w * moved[mine]).sum(0), (w * x).sum(0)
    for c, m in matrix.items():
        values = np.concatenate([m.ravel(), sides[c].ravel()])
        cells = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(cells), c)), pa.array(cells.astype(np.int32)), pa.array(values[cells])],
            ["category_id", "cell", "value"])


def solve_months(values: np.ndarray, months: int) -> tuple[np.ndarray, np.ndarray]:
    """Index (NaN where nothing connects a month to the first one) and number of products of every month."""
    matrix, (side, products) = values[:months * months].reshape(months, months), values[months * months:].reshape(2, months)
    index = np.full(months, np.nan)
    base = int(np.argmax(products > 0))
    reached, new = np.zeros(months, bool), np.arange(months) == base
    while (new & ~reached).any():
        reached |= new
        new = (matrix[reached] < 0).any(0)  # off the diagonal: months that share a product
    index[base] = 1.0
    others = np.flatnonzero(reached & (np.arange(months) != base))
    if len(others):
        index[others] = np.exp(np.linalg.solve(matrix[np.ix_(others, others)], side[others]))
    return index, products


def time_product_index(monthly: DataFrame, first: int, last: int) -> DataFrame:
    """(category_id, month, price_index, n_products) from the monthly prices of products.

    ``monthly`` has one row per category and product: ``times`` it counts and ``seen``, an array of
    (month, log), the months from ``first`` to ``last`` (see ``month_number``) in which it has a price and the
    logarithm of that. The index is 1 in the first month of the category with a price, and NULL where no
    chain of months that share products leads there.
    """
    months = last - first + 1
    cells = monthly.select("category_id", "times", "seen").mapInArrow(
        lambda batches: _add_up(batches, first, months), "category_id LONG, cell INT, value DOUBLE")

    def solve(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        values = np.zeros(months * (months + 2))
        values[group["cell"]] = group["value"]
        index, products = solve_months(values, months)
        sold = products > 0.5
        return pd.DataFrame({"category_id": key[0], "number": first + np.flatnonzero(sold), "price_index": index[sold],
                             "n_products": np.rint(products[sold]).astype(np.int64)})

    solved = cells.groupBy("category_id", "cell").agg(F.sum("value").alias("value")).groupBy("category_id").applyInPandas(
        solve, "category_id LONG, number INT, price_index DOUBLE, n_products LONG")
    return solved.select("category_id", F.make_date(F.floor(F.col("number") / 12).cast("int"), F.col("number") % 12 + 1, F.lit(1)).alias("month"),
                         F.nanvl("price_index", F.lit(None)).alias("price_index"), "n_products")
