"""Reports over snapshots that never materialise the joined fan-out: they
work on per-key lookup counts and distinct values instead.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histsnap.functions.timecols import cutoff_lit, time_as_comparable
from histsnap.functions.values import distinct_values_sorted
from histsnap.history import History
from histsnap.operators.asof import as_of
from histsnap.plans.base import _aligned, check_histories
from histsnap.plans.snapshot import lookups


def snapshot_counts(histories: Sequence[History], d, key: str | None = None, count_col: str = "copies") -> DataFrame:
    """The keyed backward snapshot with each distinct row once.

    ``count_col`` is how many rows of the plain snapshot the distinct row
    stands for.  Each lookup is first reduced to distinct ``(key, value)``
    with a count, and the counts are multiplied across the join, so the
    fan-out of ties is never built.
    """
    check_histories(histories)
    key = key or histories[0].key
    frames = []
    for i, lk in enumerate(lookups(histories, d, key=key)):
        v = lk.columns[1]
        frames.append(lk.groupBy(key, v).agg(F.count(F.lit(1)).alias(f"__c{i}")))
    out = reduce(lambda a, b: a.join(b, key, "inner"), frames)
    product = reduce(lambda a, b: a * b, [F.col(f"__c{i}") for i in range(len(frames))])
    return out.select(key, *[h.value for h in histories], product.cast("long").alias(count_col))


def fanout(histories: Sequence[History], d, key: str | None = None) -> DataFrame:
    """Keys whose lookups multiply into several snapshot rows.

    Returns ``key, n_<value>..., out_rows`` for keys present in every lookup
    with ``out_rows`` (the product of the lookup counts) above one.
    """
    check_histories(histories)
    key = key or histories[0].key
    frames = []
    for h, lk in zip(histories, lookups(histories, d, key=key)):
        frames.append(lk.groupBy(key).agg(F.count(F.lit(1)).alias(f"n_{h.value}")))
    out = reduce(lambda a, b: a.join(b, key, "inner"), frames)
    product = reduce(lambda a, b: a * b, [F.col(f"n_{h.value}") for h in histories])
    return out.withColumn("out_rows", product.cast("long")).where(F.col("out_rows") > 1)


def coverage(histories: Sequence[History], d, key: str | None = None) -> DataFrame:
    """Per key seen in any history: ``has_<value>`` for each history (a row
    dated on or before ``d`` exists; a null value still counts) and
    ``in_snapshot`` (all of them).

    All histories are unioned into one narrow ``(key, history, flag)`` stream
    and grouped once, combined map-side.
    """
    check_histories(histories)
    key = key or histories[0].key
    parts = []
    for i, h in enumerate(_aligned(histories, key)):
        has = F.col(h.time).isNotNull() & (time_as_comparable(F.col(h.time), h.time_type) <= cutoff_lit(d, h.time_type))
        parts.append(
            h.df.where(F.col(key).isNotNull()).select(key, F.lit(i).alias("__h"), has.cast("int").alias("__has"))
        )
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    flags = [
        F.coalesce(F.max(F.when(F.col("__h") == i, F.col("__has"))), F.lit(0)).cast("boolean").alias(f"has_{h.value}")
        for i, h in enumerate(histories)
    ]
    out = rows.groupBy(key).agg(*flags)
    all_have = reduce(lambda a, b: a & b, [F.col(f"has_{h.value}") for h in histories])
    return out.withColumn("in_snapshot", all_have)


def changed_bags(then: DataFrame, now: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Keys whose bag of value rows differs between two keyed snapshots.

    Both sides are reduced to distinct rows with counts, matched with
    null-safe equality on the values, and compared per key.  Returns
    ``key, rows_then, rows_now``.
    """
    def counted(df, name):
        return df.groupBy(key, *values).agg(F.count(F.lit(1)).alias(name))

    a, b = counted(then, "__then").alias("a"), counted(now, "__now").alias("b")
    cond = F.col(f"a.{key}") == F.col(f"b.{key}")
    for v in values:
        cond = cond & F.col(f"a.{v}").eqNullSafe(F.col(f"b.{v}"))
    j = a.join(b, cond, "full").select(
        F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias(key),
        F.coalesce(F.col("__then"), F.lit(0)).alias("__then"),
        F.coalesce(F.col("__now"), F.lit(0)).alias("__now"),
    )
    per_key = j.groupBy(key).agg(
        F.sum("__then").cast("long").alias("rows_then"),
        F.sum("__now").cast("long").alias("rows_now"),
        F.max((F.col("__then") != F.col("__now")).cast("int")).alias("__diff"),
    )
    return per_key.where(F.col("__diff") == 1).drop("__diff")


def value_set_diff(h: History, d1, d2, before: str = "before", after: str = "after") -> DataFrame:
    """Keys whose set of distinct lookup values differs between two cutoffs.

    Sets are arrays sorted by code point with null first.  ``change`` is
    ``added`` when the key has no lookup at ``d1``, else ``changed``.
    """
    def sets(d, name):
        lk = as_of(h, d)
        return lk.groupBy(h.key).agg(distinct_values_sorted(F.col(h.value)).alias(name))

    j = sets(d1, before).join(sets(d2, after), h.key, "full")
    differs = ~F.col(before).eqNullSafe(F.col(after))
    return j.where(differs).withColumn(
        "change", F.when(F.col(before).isNull(), F.lit("added")).otherwise(F.lit("changed"))
    )
