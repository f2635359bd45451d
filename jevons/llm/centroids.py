"""Cluster vectors around centroids, with exact integer arithmetic and few distance computations.

Vectors are turned into integers once, so sums do not depend on the order of the rows and runs agree
to the last bit. The nearest centroid is found by Orchard's search: every centroid has a list of the
others, nearest first. A vector walks the list of the nearest centroid known so far and moves on to the
list of a nearer one as soon as it meets it. By the triangle inequality no centroid can be nearer that
is more than twice as far from the current one as the vector is, so the walk ends there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jevons.llm.rows import saved

BLOCK = 8192  # vectors that walk side by side
LARGEST = 1 << 26  # integers beyond this could overflow a squared distance


def integer_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, point): the components times ``scale``, rounded down, of vectors that have ``width`` finite ones."""
    usable = (F.size("embedding") == width) & F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))  # NaN is not less than anything
    point = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.select("vec_id", F.when(usable, point).alias("point")).where("point IS NOT NULL")


def nearest(points: np.ndarray, centroids: np.ndarray, skipped: list | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid of each point; ties go to the smaller number.

    ``skipped`` collects how many distances were not computed.
    """
    between = ((centroids[:, None] - centroids[None]) ** 2).sum(-1)
    lists = np.argsort(between, axis=1, kind="stable")
    own, at = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    best = ((points - centroids[0]) ** 2).sum(1)
    visited = np.zeros((len(points), len(centroids)), bool)
    visited[:, 0] = True
    walking = np.arange(len(points))
    while True:
        walking = walking[at[walking] < len(centroids)]
        other = lists[own[walking], at[walking]]
        near = between[own[walking], other] <= 4 * best[walking]
        walking, other = walking[near], other[near]
        if not len(walking):
            break
        at[walking] += 1
        new = ~visited[walking, other]
        moving, other = walking[new], other[new]
        visited[moving, other] = True
        distance = ((points[moving] - centroids[other]) ** 2).sum(1)
        nearer = (distance < best[moving]) | (distance == best[moving]) & (other < own[moving])
        moving, other = moving[nearer], other[nearer]
        own[moving], best[moving], at[moving] = other, distance[nearer], 0
    if skipped is not None:
        skipped.append(int((~visited).sum()))
    return own, best


def _assigned(batches, centroids: np.ndarray):
    """(batch, points, cluster, distance) for blocks of rows with a column ``point``."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            points = part.column("point").flatten().to_numpy().reshape(part.num_rows, -1).astype(np.int64)
            yield part, points, *nearest(points, centroids)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; those without vectors stay."""
    def add_up(batches):
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, block, cluster, _ in _assigned(batches, centroids):
            for c in np.unique(cluster):
                sums[c] += block[cluster == c].sum(0)
            counts += np.bincount(cluster, minlength=len(centroids))
        number = np.arange(centroids.size)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(sums.ravel()), pa.array(np.repeat(counts, centroids.shape[1]))],
                                         ["component", "total", "n"])

    added = points.select("point").mapInArrow(add_up, "component LONG, total LONG, n LONG").groupBy("component").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).where("n > 0")
    moved = centroids.copy()
    for row in added.collect():  # one row per component of a centroid
        moved.flat[row["component"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for every usable row of ``vectors``.

    Centroids start as the ``k`` vectors with the smallest seeded hash of their ids and move ``rounds`` times;
    then every vector gets the nearest one. Distances are squared and in units of 1 / ``scale``. Inertia is
    the distance summed over the cluster or over all. The digest is of the centroid's components, joined by
    commas. Vectors of another width, with null or non-finite components, or with components of
    ``LARGEST`` / ``scale`` or more are left out. Repeated rows count each; with fewer than ``k`` vectors each is
    a centroid, and without any the result is empty. Columns other than vec_id and embedding are ignored.
    """
    points = saved(integer_vectors(vectors, width, scale), "points")
    order = F.sha2(F.concat_ws(":", F.lit(seed).cast("string"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(order, "point").limit(k).collect()
    centroids = np.array([r["point"] for r in first], np.int64).reshape(-1, width)
    schema = "vec_id LONG, cluster INT, distance LONG"
    if not len(centroids):
        return points.sparkSession.createDataFrame([], f"{schema}, cluster_inertia LONG, inertia LONG, centroid_sha256 STRING")
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    def assign(batches):
        for part, _, cluster, distance in _assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = saved(points.mapInArrow(assign, schema), "assigned")
    sums = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = points.sparkSession.createDataFrame(
        [(c, inertia, sum(sums.values()), digests[c]) for c, inertia in sums.items()],
        "cluster INT, cluster_inertia LONG, inertia LONG, centroid_sha256 STRING")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
