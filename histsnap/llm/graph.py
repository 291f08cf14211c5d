"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histsnap.llm.common import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(id, component_id) for every id in the columns ``a`` and ``b``;
    component_id is the smallest id reachable.

    Alternating large-star and small-star steps: each points the neighbours of
    an id at the smallest of them, so the number of steps grows with the
    logarithm of the longest path and no id's neighbours are gathered in one
    place.  Links to itself and null ends are ignored.  Every step is written
    to the shared folder.
    """
    def step(e: DataFrame, large: bool) -> DataFrame:
        if large:
            both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).union(e.select("b", "a"))
        else:
            both = e.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        out = both.join(low, "u")
        moved = out.where(F.col("v") > F.col("u")) if large else out
        moved = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
        if not large:
            moved = moved.union(low.select("u", "m"))
        return moved.where("a <> b").distinct()

    current = work.save(edges.select("a", "b").where("a <> b").distinct())
    mark = None
    while True:
        after = work.save(step(step(current, True), False))
        work.drop(current)
        current = after
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    roots = current.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(roots)
