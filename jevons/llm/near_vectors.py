"""Group embedding vectors that nearly point the same way, by cells between random cuts.

Vectors are projected onto random directions, each direction is cut into equal stretches, and all
vectors of a cell are compared with each other. The chance that a cut separates two vectors depends
on their distance alone, wherever the vectors of a label lie, so vectors that all lean one way are
divided as well as others. The number of divisions that finds nearly every link therefore follows from
the label's size and spread, and a link between two vectors without other neighbours is found as surely
as one in a large group. Labels that fit into one cell are compared completely.
``link_recall`` measures on the data themselves how many links were found.

Cells are compared block by block. The links of two blocks leave them as a forest, which joins the
same vectors: so no list of neighbours can be too short for a link between groups, and the output
stays small. Vectors are then compared with their whole group in the same way to count their links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jevons.llm.components import connected_components
from jevons.llm.rows import map_rows, saved

BLOCK = 2048  # vectors of a cell or group compared at once, and about the size of a cell
RECALL = 0.995  # least chance that two vectors just within the threshold are compared


def _unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, unit, node): vectors at length 1; equal ones of a label share a node.

    Vectors that cannot be linked have neither.
    """
    def unit(rows):
        for vec_id, values, label in rows:
            unit = None
            if values and label is not None and None not in values:
                x = np.array(values, np.float64)
                top = np.abs(x).max()
                if np.isfinite(top) and top > 0:
                    x = x / top
                    unit = (x / np.sqrt(x @ x) + 0.0).tobytes()
            yield vec_id, label, unit

    found = map_rows(vectors.select("vec_id", "embedding", F.col("label").cast("long")), unit,
                     "vec_id BIGINT, label BIGINT, unit BINARY")
    return found.withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("label", "unit")))


def _matrix(units: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units)).reshape(len(units), -1)


def _by_group(df: DataFrame, keys: int, fn: Callable[[tuple, list], Iterator[tuple]], schema: str) -> DataFrame:
    """Run ``fn(key, rows)`` over runs of rows with equal first ``keys`` columns, in bounded groups."""
    def run(batches):
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        out = []
        for key, group in groupby(rows, key=lambda r: r[:keys]):
            out.extend(fn(key, group))
            if len(out) > 50_000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    names = [part.split()[0] for part in schema.split(", ")]

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    return df.mapInArrow(run, schema)


def _together(distance: float, width: float) -> float:
    """Chance that two vectors at ``distance`` fall into the same stretch of ``width`` in a random direction."""
    c = width / distance
    return math.erf(c / math.sqrt(2)) - math.sqrt(2 / math.pi) / c * (1 - math.exp(-c * c / 2))


@lru_cache(maxsize=1024)
def _divisions(size: int, spread: float, threshold: float, block: int) -> tuple[int, int, float]:
    """How often to divide a label into cells, by how many directions each time, and the width of a stretch.

    ``spread`` is the mean squared distance of its vectors from their centre. Stretches of two standard
    deviations about halve a label; they are never so short that they part most links. Cells hold about ``block`` vectors.
    """
    linked = math.sqrt(max(2 - 2 * threshold, 1e-12))
    width = 2 * max(math.sqrt(max(spread, 0.0)), linked)
    directions = math.ceil(math.log2(size / block))
    return math.ceil(math.log(1 - RECALL) / math.log(1 - _together(linked, width) ** directions)), directions, width


@lru_cache(maxsize=64)
def _directions(divisions: int, directions: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return rng.normal(size=(divisions, directions, components)), rng.random((divisions, directions))


def _large_labels(nodes: DataFrame) -> DataFrame:
    """(label, bytes, size, spread) of the labels that do not fit into one cell."""
    def totals(rows):
        found = {}
        for label, size, unit in rows:
            found[label, len(unit), size] = found.get((label, len(unit), size), 0) + np.frombuffer(unit)
        for key, total in found.items():
            yield *key, total.tolist()

    sizes = nodes.groupBy("label", "bytes").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
    sums = map_rows(nodes.join(sizes, ["label", "bytes"]).select("label", "size", "unit"), totals,
                    "label BIGINT, bytes INT, size BIGINT, total ARRAY<DOUBLE>")
    centres = sums.select("label", "bytes", "size", F.posexplode("total")).groupBy("label", "bytes", "size", "pos").agg(
        (F.sum("col") / F.col("size")).alias("mean"))
    return centres.groupBy("label", "bytes", "size").agg((1 - F.sum(F.col("mean") ** 2)).alias("spread"))


def _cells(nodes: DataFrame, threshold: float) -> DataFrame:
    """(part, node, copies, unit): every vector once per division of its label, with its cell."""
    block = BLOCK

    def place(rows):
        for node, label, copies, unit, size, spread in rows:
            if size is None:
                yield label, len(unit), 0, b"", node, copies, unit
                continue
            x = np.frombuffer(unit)
            divisions, directions, width = _divisions(size, spread, threshold, block)
            towards, offsets = _directions(divisions, directions, len(x))
            for division, cell in enumerate(np.floor(towards @ x / width + offsets).astype(np.int32)):
                yield label, len(unit), division, cell.tobytes(), node, copies, unit

    nodes = nodes.withColumn("bytes", F.octet_length("unit"))
    sized = nodes.join(saved(_large_labels(nodes), "labels"), ["label", "bytes"], "left")
    placed = map_rows(sized.select("node", "label", "copies", "unit", "size", "spread"), place,
                      "label BIGINT, bytes INT, division INT, cell BINARY, node BIGINT, copies BIGINT, unit BINARY")
    return placed.select(F.xxhash64("label", "bytes", "division", "cell").alias("part"), "node", "copies", "unit")


def _compare_parts(members: DataFrame, threshold: float, report: Callable[..., Iterator[tuple]], schema: str) -> DataFrame:
    """Compare all vectors that have the same ``part``; ``members`` has part, node, copies and unit.

    Parts are divided into blocks, and every pair of blocks is one piece of work. ``report`` gets the
    rows (node, copies, unit) of both, which of them are linked, and whether both are the same block.
    """
    large = saved(members.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1"), "large")
    placed = members.join(large, "part", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long"))).withColumn(
        "block", F.pmod("node", "blocks"))
    work = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "part", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
        "block", "node", "copies", "unit")

    def compare(key, group):
        blocks = {}
        for row in group:
            blocks.setdefault(row[3], []).append(row[4:])
        left, right = (blocks.get(block) for block in key[1:])
        if left and right:
            near = _matrix([r[2] for r in left]) @ _matrix([r[2] for r in right]).T >= threshold
            yield from report(left, right, near, key[1] == key[2])

    keys = ["part", "left", "right"]
    return _by_group(work.repartition(*keys).sortWithinPartitions(*keys), 3, compare, schema)


def _forest(left: list[tuple], right: list[tuple], near: np.ndarray, same: bool) -> Iterator[tuple[int, int]]:
    """Links that join the same vectors as all links between the two blocks do, fewer than there are vectors."""
    new_left, new_right = np.ones(len(left), bool), np.ones(len(right), bool)
    for start in np.flatnonzero(np.count_nonzero(near, axis=1) > same):
        reached = [start] if new_left[start] else []
        new_left[start] = False
        while reached:
            i = reached.pop()
            for j in np.flatnonzero(near[i] & new_right):
                more = np.flatnonzero(near[:, j] & new_left)
                new_right[j] = new_left[more] = False
                reached.extend(more)
                for k in (i, *more):
                    if left[k][0] != right[j][0]:
                        yield left[k][0], right[j][0]


def _link_counts(left: list[tuple], right: list[tuple], near: np.ndarray, same: bool) -> Iterator[tuple[int, int]]:
    """(node, linked): vectors of the other block within the threshold, copies included."""
    for ours, others, linked in ((left, right, near),) if same else ((left, right, near), (right, left, near.T)):
        for row, n in zip(ours, linked @ np.array([r[1] for r in others]), strict=True):
            yield row[0], int(n)


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of equal label are linked when their cosine reaches ``threshold``; component_id is the
    smallest vec_id reachable by links and kept marks the vector that bears it. Vectors that are null,
    empty, zero or hold null or non-finite values, and those without a label, have no links. Repeated
    rows count as further vectors.
    """
    units = saved(_unit_vectors(vectors), "units")
    nodes = saved(units.where("node IS NOT NULL").groupBy("node").agg(F.min("label").alias("label"), F.min("unit").alias("unit"),
                                            F.count("*").alias("copies")), "nodes")
    found = _compare_parts(_cells(nodes, threshold), threshold, _forest, "a BIGINT, b BIGINT")
    groups = saved(nodes.join(connected_components(found), "node", "left"), "groups")
    linked = groups.where("component IS NOT NULL").select(F.col("component").alias("part"), "node", "copies", "unit")
    counts = _compare_parts(linked, threshold, _link_counts, "node BIGINT, linked BIGINT").groupBy("node").agg(
        F.sum("linked").alias("linked"))
    groups = groups.select("node", "copies", F.coalesce("component", "node").alias("component"))
    names = units.join(groups, "node").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    known = groups.join(counts, "node", "left").join(names, "component").select(
        "node", (F.coalesce("linked", "copies") - 1).alias("n_links"), "component_id")
    return units.join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def link_recall(vectors: DataFrame, groups: DataFrame, threshold: float = 0.93, every: int = 100) -> DataFrame:
    """(links, found) in one row: how many links full comparison finds, and how many of them ``groups`` joins.

    Every vector whose vec_id is divisible by ``every`` is compared with all vectors of its label, in
    blocks. ``groups`` is the result of ``link_vectors``; vec_id must be unique. Both are 0 without links.
    """
    rows = saved(_unit_vectors(vectors).where("node IS NOT NULL").join(groups.select("vec_id", "component_id"), "vec_id"), "audited")
    asked = F.col("vec_id") % every == 0
    blocks = rows.groupBy("label", F.octet_length("unit").alias("bytes")).agg(
        F.ceil(F.count_if(asked) / BLOCK).alias("queries"), F.ceil(F.count("*") / BLOCK).alias("others")).where("queries > 0")
    placed = rows.withColumn("bytes", F.octet_length("unit")).join(blocks, ["label", "bytes"])
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    keys = ["label", "bytes", "query", "other"]
    queries = placed.where(asked).withColumn("query", F.pmod("node", "queries")).withColumn("other", numbers("others"))
    others = placed.withColumn("other", F.pmod("node", "others")).withColumn("query", numbers("queries"))

    def compare(left, right):
        if left.empty or right.empty:
            return pd.DataFrame({"links": [0], "found": [0]})
        links = _matrix(left["unit"].tolist()) @ _matrix(right["unit"].tolist()).T >= threshold
        links &= left["vec_id"].to_numpy()[:, None] != right["vec_id"].to_numpy()
        joined = left["component_id"].to_numpy()[:, None] == right["component_id"].to_numpy()
        return pd.DataFrame({"links": [links.sum()], "found": [(links & joined).sum()]})

    columns = [*keys, "vec_id", "component_id", "unit"]
    left, right = (side.select(columns).toDF(*columns) for side in (queries, others))
    counts = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(
        compare, "links BIGINT, found BIGINT")
    return counts.agg(F.coalesce(F.sum("links"), F.lit(0)).alias("links"), F.coalesce(F.sum("found"), F.lit(0)).alias("found"))
