"""Slowly changing entity dimension built from several histories.

Per key, the change points are the distinct dates at which any history has a
row.  Between two consecutive change points every attribute is constant, so
one dimension row per change point and combination of values, valid until the
next change point, describes the entity completely.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histsnap.history import History
from histsnap.plans.base import _aligned, check_histories


def change_points(histories: Sequence[History], key: str | None = None) -> DataFrame:
    """Per key and change point ``valid_from``: the next change point
    ``valid_to`` (null for the last) and, per history, ``__t<i>``, the
    history's latest date on or before the change point (null before its
    first row).

    Histories are reduced to distinct ``(key, date, history)`` triples, so a
    key costs its distinct dates, and one window per key carries the running
    latest date of every history.
    """
    check_histories(histories)
    key = key or histories[0].key
    hs = _aligned(histories, key)
    dated = reduce(
        lambda a, b: a.unionByName(b),
        [
            h.df.where(F.col(key).isNotNull() & F.col(h.time).isNotNull())
            .select(key, F.col(h.time).alias("valid_from"), F.lit(i).alias("__h"))
            .distinct()
            for i, h in enumerate(hs)
        ],
    )
    running = Window.partitionBy(key).orderBy("valid_from").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = [F.max(F.when(F.col("__h") == i, F.col("valid_from"))).over(running).alias(f"__t{i}") for i in range(len(hs))]
    per_point = dated.select(key, "valid_from", *latest).dropDuplicates([key, "valid_from"])
    nxt = Window.partitionBy(key).orderBy("valid_from")
    return per_point.withColumn("valid_to", F.lead("valid_from").over(nxt))


def change_point_rows(histories: Sequence[History], key: str | None = None, distinct: bool = True) -> DataFrame:
    """``key, valid_from, valid_to, v1..vN``: per change point, the rows of the
    keyed inner backward snapshot at that point (the product of each
    history's rows at its latest date).

    With ``distinct`` copies collapse (the dimension); without, every row of
    the snapshot is kept, ties and copies multiplying as in a snapshot.
    Change points where some history has no value yet give no row; rows with
    a null key or date are ignored.
    """
    check_histories(histories)
    key = key or histories[0].key
    hs = _aligned(histories, key)
    points = change_points(histories, key)
    ready = reduce(lambda a, b: a & b, [F.col(f"__t{i}").isNotNull() for i in range(len(hs))])
    out = points.where(ready)
    for i, h in enumerate(hs):
        vals = h.df.where(F.col(key).isNotNull() & F.col(h.time).isNotNull()).select(
            key, F.col(h.time).alias(f"__t{i}"), h.value
        )
        if distinct:
            vals = vals.distinct()
        out = out.join(vals, [key, f"__t{i}"], "inner")
    out = out.select(key, "valid_from", "valid_to", *[h.value for h in hs])
    return out.distinct() if distinct else out


def scd2(histories: Sequence[History], key: str | None = None) -> DataFrame:
    """Distinct dimension rows ``key, valid_from, valid_to, v1..vN``.

    Each row holds the backward snapshot at its change point (ties give
    several rows over one interval).  Change points where some history has no
    value yet give no row.  Rows with a null key or date are ignored.
    """
    return change_point_rows(histories, key, distinct=True)
