"""Aggregates of point-in-time snapshots at many cutoffs, computed by a sweep
over change dates instead of by expanding every key at every cutoff.

Each key contributes, per validity interval ``[from, to)``, a +1 (or an
amount) at ``from`` and the opposite at ``to``.  Summing these deltas per date
(map-side combined) and taking running sums in date order gives the
aggregate's value over constant intervals, which are then matched to the
cutoffs.  The work grows with the number of changes, not with keys times
cutoffs, and no group ever holds more than one row per distinct date.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histsnap.history import History
from histsnap.operators.intervals import expand_over_cutoffs
from histsnap.plans.dimension import scd2


def _levels(deltas: DataFrame, groups: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Running sums of per-date deltas, as intervals ``[__at, __until)``."""
    per_date = deltas.groupBy(*groups, "__at").agg(*[F.sum(m).alias(m) for m in measures])
    order = Window.partitionBy(*groups).orderBy("__at")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = per_date.select(
        *groups,
        "__at",
        F.lead("__at").over(order).alias("__until"),
        *[F.sum(m).over(running).alias(m) for m in measures],
    )
    return out


def combination_counts(
    histories: Sequence[History],
    cutoffs: DataFrame,
    cutoff_col: str = "d",
    out_col: str = "cutoff_date",
    count_col: str = "keys",
    key: str | None = None,
) -> DataFrame:
    """Per cutoff and combination of values present in the keyed inner
    backward snapshot, the number of distinct keys having it.

    A key with ties counts once for every distinct combination it has.
    Combinations with no key at a cutoff are not listed; values group
    exactly as stored, null included.
    """
    dim = scd2(histories, key)
    values = [h.value for h in histories]
    ends = F.array(F.struct(F.col("valid_from").alias("__at"), F.lit(1).alias("__n")), F.struct(F.col("valid_to").alias("__at"), F.lit(-1).alias("__n")))
    deltas = dim.select(*values, F.inline(ends)).where(F.col("__at").isNotNull())
    levels = _levels(deltas, values, ["__n"]).where(F.col("__n") > 0)
    expanded = expand_over_cutoffs(levels, "__at", "__until", cutoffs, cutoff_col, out_col)
    return expanded.select(out_col, *values, F.col("__n").cast("long").alias(count_col))


def value_totals(
    h: History,
    cutoffs: DataFrame,
    cutoff_col: str = "d",
    out_col: str = "cutoff_date",
) -> DataFrame:
    """Per cutoff, over the backward lookup's distinct non-null ``(key, value)``
    pairs: ``keys`` (keys with a value), ``total`` (sum of the values) and
    ``conflicted_keys`` (keys with more than one distinct value).  Every
    distinct non-null cutoff gets a row; totals are null where no key has a
    value yet.
    """
    nonnull = h.df.where(F.col(h.key).isNotNull() & F.col(h.time).isNotNull())
    # A date with only null values still ends the previous date's validity.
    per_date = nonnull.select(h.key, h.time, h.value).distinct().groupBy(h.key, h.time).agg(
        F.count(h.value).alias("__c"), F.sum(h.value).alias("__s")
    )
    spans = per_date.select(
        F.col(h.time).alias("__from"),
        F.lead(h.time).over(Window.partitionBy(h.key).orderBy(h.time)).alias("__until"),
        F.when(F.col("__c") > 0, 1).otherwise(0).alias("__keys"),
        F.coalesce(F.col("__s"), F.lit(0).cast(h.df.schema[h.value].dataType)).alias("__total"),
        F.when(F.col("__c") > 1, 1).otherwise(0).alias("__conflicted"),
    )
    measures = ["__keys", "__total", "__conflicted"]
    ends = F.array(
        F.struct(F.col("__from").alias("__at"), *measures),
        F.struct(F.col("__until").alias("__at"), *((-F.col(m)).alias(m) for m in measures)),
    )
    deltas = spans.select(F.inline(ends), F.lit(0).alias("__g")).where(F.col("__at").isNotNull())
    levels = _levels(deltas, ["__g"], measures)
    expanded = expand_over_cutoffs(levels, "__at", "__until", cutoffs, cutoff_col, out_col)
    cut = cutoffs.where(F.col(cutoff_col).isNotNull()).select(F.col(cutoff_col).alias(out_col)).distinct()
    return cut.join(expanded.drop("__g", "__at", "__until"), out_col, "left").select(
        out_col,
        F.col("__keys").alias("keys"),
        F.col("__total").alias("total"),
        F.col("__conflicted").alias("conflicted_keys"),
    )

