"""Frequent sequences of values that entities pass through in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histsnap.history import History
from histsnap.session import shared_dir


def frequent_paths(h: History, share: float, max_days: int) -> DataFrame:
    """Lists of two or more values that at least ``share`` of all keys pass
    through: (path, keys).

    A key follows a path if it has rows with these values, in this order, on
    strictly increasing dates, each at most ``max_days`` after the one before;
    other rows may lie between.  Rows with a null in any role are ignored.

    Paths grow by one value per round, and only frequent ones are continued: no
    path is followed more often than its beginning.  Of each key and path only
    the dates on which it can end are kept, not every way to get there.
    """
    shared_dir(h.df.sparkSession)  # makes sure that there is a checkpoint folder
    rows = h.df.select(F.col(h.key).alias("k"), F.col(h.time).alias("t"), F.col(h.value).alias("v")).dropna().distinct().checkpoint()
    least = rows.agg(F.count_distinct("k")).first()[0] * share
    ends = rows.select("k", F.array("v").alias("path"), F.col("t").alias("last"))
    steps = rows.withColumnRenamed("k", "same")
    found = None
    while True:
        near = (F.col("k") == F.col("same")) & (F.col("t") > F.col("last")) & (F.col("t") <= F.date_add("last", max_days))
        longer = ends.join(steps, near).select("k", F.array_append("path", F.col("v")).alias("path"), F.col("t").alias("last")).distinct().checkpoint()
        frequent = longer.select("k", "path").distinct().groupBy("path").agg(F.count("*").alias("keys")).where(F.col("keys") >= least).checkpoint()
        found = frequent if found is None else found.union(frequent)
        if frequent.isEmpty():
            return found
        ends = longer.join(frequent.select("path"), "path").select("k", "path", "last")
