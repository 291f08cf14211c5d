"""Point-in-time snapshots: wide entity rows rebuilt from attribute histories.

A snapshot as of ``d`` looks up every history as of ``d`` and joins the
lookups on the entity key, in list order.  Each attribute is resolved on its
own, so one output row can mix values from different dates.  The result is a
bag: ties multiply across the join and nothing is de-duplicated or ordered.

The whole snapshot is one lazy plan: N scans with the cutoff pushed into each,
one shuffle per history, and inner joins that reuse the lookups' key
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histsnap.history import History
from histsnap.operators.asof import as_of
from histsnap.operators.intervals import expand_over_cutoffs
from histsnap.operators.join import join_on_key
from histsnap.plans.base import _aligned, check_histories
from histsnap.plans.dimension import change_point_rows
from histsnap.session import new_run_folder
from histsnap.sources.sinks import hadoop_fs, replace_partitions


def lookups(
    histories: Sequence[History],
    d,
    match: str = "backward",
    with_dates: bool = False,
    key: str | None = None,
) -> list[DataFrame]:
    """One as-of lookup per history, each ``(key, value[, value_dat])``."""
    check_histories(histories)
    key = key or histories[0].key
    frames = []
    for h in _aligned(histories, key):
        lk = as_of(h, d, match, keep_time=with_dates)
        if with_dates:
            if h.value + "_dat" in {x.value for x in histories}:
                raise ValueError(f"date column name {h.value}_dat collides with a value")
            lk = lk.withColumnRenamed(h.time, h.value + "_dat")
        frames.append(lk)
    return frames


def snapshot(
    histories: Sequence[History],
    d,
    match: str = "backward",
    keep_key: bool = False,
    how: str = "inner",
    with_dates: bool = False,
    key: str | None = None,
) -> DataFrame:
    """Every entity's attribute values as of ``d``.

    ``match`` is ``backward`` (latest row on or before ``d``) or ``mirror``
    (the literal absolute-distance rule, see ``histsnap.operators.asof``).
    ``how="inner"`` keeps keys with a value in every history; ``"full"`` keeps
    keys with a value in any, nulls standing in for the rest.  With
    ``keep_key`` the key comes first (named after the first history's key
    unless ``key`` is given); ``with_dates`` adds ``<value>_dat``, the date of
    the row each value came from, after each value.
    """
    key = key or histories[0].key if histories else key
    frames = lookups(histories, d, match, with_dates, key)
    joined = join_on_key(frames, key, how)
    values = [c for f in frames for c in f.columns[1:]]
    return joined.select(*([key] if keep_key else []), *values)


def expand_change_points(
    rows: DataFrame,
    cutoffs: DataFrame,
    key: str,
    values: Sequence[str],
    cutoff_col: str = "d",
    out_col: str = "cutoff_date",
) -> DataFrame:
    """Pair change-point snapshot rows (see ``change_point_rows``) with the
    cutoffs up to each row's next change point: ``(out_col, key, values)``."""
    expanded = expand_over_cutoffs(rows, "valid_from", "valid_to", cutoffs, cutoff_col, out_col)
    return expanded.select(out_col, key, *values)


def snapshot_series(
    histories: Sequence[History],
    cutoffs: DataFrame,
    cutoff_col: str = "d",
    out_col: str = "cutoff_date",
    key: str | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Keyed backward snapshots at every cutoff in ``cutoffs``, in one pass.

    Returns ``(out_col, key, v1..vN)``; the rows of one cutoff equal
    ``snapshot(histories, cutoff, keep_key=True)``, or its distinct rows with
    ``distinct``.  The snapshot is built
    once per change point of each key (a date where any history changes) and
    each change point's rows are then paired with the cutoffs up to the next
    change point.  All joins work on history-sized data; the expansion over
    cutoffs is the last step and needs no shuffle.
    """
    check_histories(histories)
    key = key or histories[0].key
    rows = change_point_rows(histories, key, distinct)
    values = [h.value for h in histories]
    return expand_change_points(rows, cutoffs, key, values, cutoff_col, out_col)


def write_snapshots(
    histories: Sequence[History], dates: Sequence, target: str, out_col: str = "cutoff_date", key: str | None = None, dates_per_job: int = 64
) -> Iterator[list]:
    """Write the keyed snapshot of every date to its own partition of
    ``target``; yields the dates of each job once they are written.

    The rows of all change points are stored once.  Each date then reads those
    that hold on it and writes them where they are read, so snapshots, which
    together are many times larger than the histories, are never shuffled.
    """
    spark, staged = histories[0].df.sparkSession, new_run_folder(histories[0].df.sparkSession, "change-points")
    key = key or histories[0].key
    points = change_point_rows(histories, key, distinct=False)
    points.write.parquet(staged)
    rows = spark.read.schema(points.schema).parquet(staged)

    def holding(d) -> DataFrame:
        day = F.lit(d).cast(points.schema["valid_from"].dataType)
        holds = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
        return rows.where(holds).select(day.alias(out_col), key, *(h.value for h in histories))

    try:
        for i in range(0, len(dates), dates_per_job):
            chunk = list(dates[i : i + dates_per_job])
            replace_partitions(reduce(DataFrame.union, map(holding, chunk)), target, [out_col], rebalance=False)
            yield chunk
    finally:
        fs, path = hadoop_fs(spark, staged)
        fs.delete(path, True)
