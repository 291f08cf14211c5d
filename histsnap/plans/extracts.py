"""Histories from a system that delivers only wide extracts of its state."""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histsnap.session import new_run_folder
from histsnap.sources.sinks import hadoop_fs


def split_extracts(extracts: DataFrame, key: str, date: str, values: Sequence[str], folder: str) -> dict[str, DataFrame]:
    """Write one history (key, date, value) per attribute to
    ``<folder>/<attribute>.parquet`` and read them back.

    A key's set of distinct values is recorded at its first extract and at each
    extract where it differs from the one before, so the distinct snapshot of
    the histories at an extract's date is that extract again, if attributes
    change independently.  The extracts are moved once for all attributes, and only
    rows at or right before a change are grouped.
    ``folder`` must not hold these tables yet.
    """
    spark, changes = extracts.sparkSession, new_run_folder(extracts.sparkSession, "extract-changes")
    sets = [F.struct(F.sort_array(F.collect_set(v)).alias("known"), F.max(F.col(v).isNull()).alias("missing")).alias(v) for v in values]
    before = Window.partitionBy(key).orderBy(date)
    row, last, next_date = F.struct(*values), F.lag(date).over(before), F.lead(date).over(before)
    # the only row of its date, equal to the only row of the date before
    alone = (last != F.col(date)) & ~next_date.eqNullSafe(F.col(date)) & ~F.lag(date, 2).over(before).eqNullSafe(last)
    usable = extracts.where(F.col(key).isNotNull() & F.col(date).isNotNull()).select(key, date, *values)
    marked = usable.withColumn("__repeats", F.coalesce(alone & F.lag(row).over(before).eqNullSafe(row), F.lit(False)))
    needed = marked.withColumn("__last", F.lead("__repeats", 1, True).over(before)).where("NOT __repeats OR NOT __last")
    by_date = needed.groupBy(key, date).agg(*sets)
    new = by_date.select(key, date, *(F.when(~F.lag(v).over(before).eqNullSafe(F.col(v)), F.col(v)).alias(v) for v in values))
    new.where(reduce(or_, (F.col(v).isNotNull() for v in values))).write.parquet(changes)
    out = {}
    for value in values:
        path = f"{folder.rstrip('/')}/{value}.parquet"
        rows = spark.read.parquet(changes).where(F.col(value).isNotNull())
        known = rows.select(key, date, F.explode(F.col(value).known).alias(value))
        known.union(rows.where(F.col(value).missing).select(key, date, F.lit(None))).write.parquet(path)
        out[value] = spark.read.parquet(path)
    fs, path = hadoop_fs(spark, changes)
    fs.delete(path, True)
    return out
