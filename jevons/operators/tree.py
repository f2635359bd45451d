"""Ancestry of categories in the weighted category tree.

The tree is an adjacency list (category_id, parent). Paths are resolved level by level with a
join against the tree per level, so the number of joins is the depth of the deepest path, not the
number of categories; each round is checked for unfinished rows and the loop stops as soon as
every path has reached a root, a missing parent or a repeated category (a cycle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jevons.session import checkpoint_root


def _is_root(c) -> F.Column:
    return c.isNull() | (c == -1)


def category_paths(categories: DataFrame) -> DataFrame:
    """One row per category: root_id, depth, path (top-down), broken, level_ok.

    ``broken`` is true when the walk meets a parent that is no category_id or a category already on
    the path; ``root_id`` is then NULL. ``level_ok`` holds when the path is whole and its length
    equals the stored hierarchy.
    """
    links = (
        categories.select(F.col("category_id").alias("cur"), F.col("parent").alias("next_parent")).dropDuplicates(["cur"])
    )
    state = categories.select(
        "category_id",
        "hierarchy",
        F.array("category_id").alias("path"),
        F.col("parent").alias("cur"),
        F.when(_is_root(F.col("parent")), F.lit("root")).alias("status"),
    )
    max_rounds = categories.count() + 1
    for round_no in range(1, max_rounds + 1):
        if state.where(F.col("status").isNull()).limit(1).count() == 0:
            break
        done = state.where(F.col("status").isNotNull())
        stepped = state.where(F.col("status").isNull()).join(links.withColumn("_known", F.lit(True)), "cur", "left")
        # A parent that is no category (no match) breaks the path; one already on it is a cycle.
        stop = F.col("_known").isNull() | F.array_contains("path", F.col("cur"))
        state = done.unionByName(
            stepped.select(
                "category_id",
                "hierarchy",
                F.when(stop, F.col("path")).otherwise(F.concat(F.array("cur"), F.col("path"))).alias("path"),
                F.col("next_parent").alias("cur"),
                F.when(stop, F.lit("broken")).when(_is_root(F.col("next_parent")), F.lit("root")).alias("status"),
            )
        )
        if round_no % 8 == 0:
            checkpoint_root(state.sparkSession)
            state = state.checkpoint(eager=True)
    broken = F.col("status") == "broken"
    return state.select(
        "category_id",
        F.when(~broken, F.element_at("path", 1)).alias("root_id"),
        F.size("path").alias("depth"),
        "path",
        broken.alias("broken"),
        (~broken & (F.size("path") == F.col("hierarchy"))).alias("level_ok"),
    )
