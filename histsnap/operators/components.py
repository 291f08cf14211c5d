"""Groups of ids that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histsnap.session import shared_dir


def connected(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); the component is the
    smallest id that can be reached.

    Each round gives an id the smallest component among its neighbours, then
    that component's own, so long chains shrink quickly.  Rounds are written to
    the checkpoint folder.  Links with a null end or to the id itself count for
    nothing.
    """
    shared_dir(links.sparkSession)  # makes sure that there is a checkpoint folder
    ends = links.select("a", "b").where("a <> b")
    both = ends.union(ends.select("b", "a")).distinct().checkpoint()
    known = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")).checkpoint()
    while True:
        near = both.join(known, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        hooked = known.join(near, F.col("id") == F.col("a")).select("id", F.col("component").alias("before"), F.least("component", "near").alias("root"))
        roots = hooked.select(F.col("id").alias("root"), F.col("root").alias("component"))
        new = hooked.join(roots, "root").select("id", "before", "component").checkpoint()
        known = new.drop("before")
        if new.where("component <> before").isEmpty():
            return known
