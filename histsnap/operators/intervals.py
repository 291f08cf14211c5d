"""Validity intervals and lookups at many cutoffs at once.

A history row of key ``k`` dated ``t`` is the backward lookup at cutoff ``c``
exactly when ``t <= c < next(k, t)``, where ``next`` is the key's next greater
distinct date.  Turning each row into that interval lets a whole series of
cutoffs be answered in one pass instead of one lookup per cutoff, and it is
also the shape of a slowly changing dimension.

Next dates are computed over distinct ``(key, date)`` pairs only, which Spark
reduces map-side, so a key with very many rows costs only its distinct dates
in the per-key window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap.functions.timecols import is_date
from histsnap.history import History


def next_times(h: History, name: str = "valid_to") -> DataFrame:
    """Distinct non-null ``(key, time)`` pairs with the key's next greater time."""
    pairs = h.df.where(F.col(h.key).isNotNull() & F.col(h.time).isNotNull()).select(h.key, h.time).distinct()
    w = Window.partitionBy(h.key).orderBy(h.time)
    return pairs.withColumn(name, F.lead(h.time).over(w))


def validity_intervals(h: History, distinct: bool = True, name: str = "valid_to") -> DataFrame:
    """Rows of the history with the end of their validity interval.

    Each row with non-null key and time gets ``name`` = the key's next greater
    distinct time (exclusive end), null for the key's latest time.  With
    ``distinct`` copies collapse to one row per ``(key, time, value)``, nulls
    equal; otherwise every row is kept.
    """
    rows = h.df.where(F.col(h.key).isNotNull() & F.col(h.time).isNotNull()).select(h.key, h.time, h.value)
    if distinct:
        rows = rows.distinct()
    return rows.join(next_times(h, name), [h.key, h.time], "inner")


def _day(c, dtype: T.DataType):
    return F.unix_date(c) if is_date(dtype) else F.floor(c).cast(T.LongType())


def _day_after(c, dtype: T.DataType):
    """The first whole day (or unit) that does not begin before ``c``."""
    return F.unix_date(c) if is_date(dtype) else F.ceil(c).cast(T.LongType())


def expand_over_cutoffs(
    intervals: DataFrame,
    time_col: str,
    end_col: str,
    cutoffs: DataFrame,
    cutoff_col: str,
    out_col: str = "cutoff_date",
) -> DataFrame:
    """Pair every interval ``[time_col, end_col)`` with the cutoffs it covers.

    ``end_col`` null means open-ended.  Distinct non-null cutoffs are used.
    Both sides meet on equal time bins of about eight cutoffs, each interval
    listing the bins it spans, so an interval is compared with few cutoffs that
    it does not cover.  Spark broadcasts the cutoffs where they are small.
    """
    dtype = intervals.schema[time_col].dataType
    cuts = cutoffs.where(F.col(cutoff_col).isNotNull()).select(F.col(cutoff_col).cast(dtype).alias(out_col)).distinct()
    day = _day(F.col(out_col), dtype)
    n, lo, hi = cuts.agg(F.count(F.lit(1)), F.min(day), F.max(day)).first()
    if n == 0:
        return intervals.withColumn(out_col, F.lit(None).cast(dtype)).where(F.lit(False))
    cond = (F.col(out_col) >= F.col(time_col)) & (F.col(end_col).isNull() | (F.col(out_col) < F.col(end_col)))
    width = max(1, ((hi - lo + 1) * 8) // n)
    start_bin = F.floor((_day(F.col(time_col), dtype) - F.lit(lo)) / width)
    last_day = F.when(F.col(end_col).isNull(), F.lit(hi)).otherwise(_day_after(F.col(end_col), dtype) - 1)
    end_bin = F.floor((F.least(last_day, F.lit(hi)) - F.lit(lo)) / width)
    begun = _day(F.col(time_col), dtype) <= F.lit(hi)
    lasting = F.col(end_col).isNull() | (_day_after(F.col(end_col), dtype) > F.lit(lo))
    binned = intervals.where(begun & lasting).withColumn(
        "__bin", F.explode(F.sequence(F.greatest(start_bin, F.lit(0)).cast("long"), end_bin.cast("long")))
    )
    cut_bins = cuts.withColumn("__bin", F.floor((day - F.lit(lo)) / width).cast("long"))
    return binned.join(cut_bins, "__bin", "inner").where(cond).drop("__bin")


def as_of_series(
    h: History,
    cutoffs: DataFrame,
    cutoff_col: str = "d",
    out_col: str = "cutoff_date",
    keep_time: bool = False,
) -> DataFrame:
    """Backward lookups of one history at every cutoff of ``cutoffs``.

    Returns ``(out_col, key, value[, time])``: for each cutoff, exactly the rows
    ``as_of(h, cutoff)`` returns, copies kept.  Cutoffs where a key has no row
    yet give nothing for it.
    """
    end = "__valid_to"
    iv = validity_intervals(h, distinct=False, name=end)
    expanded = expand_over_cutoffs(iv, h.time, end, cutoffs, cutoff_col, out_col)
    cols = [out_col, h.key, h.value] + ([h.time] if keep_time else [])
    return expanded.select(*cols)


def value_sets(h: History, set_col: str = "__set") -> DataFrame:
    """Per non-null ``(key, time)``: the distinct values as a sorted array,
    with a flag for whether null is among them, and ``__rows``, the number of
    rows.  Two dates carry the same value set exactly when the first two are
    equal."""
    rows = h.df.where(F.col(h.key).isNotNull() & F.col(h.time).isNotNull())
    return rows.groupBy(h.key, h.time, h.value).agg(F.count(F.lit(1)).alias("__rows")).groupBy(h.key, h.time).agg(
        F.sum("__rows").alias("__rows"),
        F.sort_array(F.collect_set(h.value)).alias(set_col),
        F.max(F.col(h.value).isNull().cast("int")).alias(set_col + "_null"),
    )


def change_dates(h: History) -> DataFrame:
    """Per non-null ``(key, time)``: ``__rows`` (how many rows it has), ``first``
    (the key's first date) and ``changed`` (the set of distinct values differs from the previous date's;
    null counts as a value, text compares exactly).

    The window per key runs over distinct dates only, one row each.
    """
    w = Window.partitionBy(h.key).orderBy(h.time)
    sets = (
        value_sets(h)
        .withColumn("__prev_set", F.lag("__set").over(w))
        .withColumn("__prev_null", F.lag("__set_null").over(w))
        .withColumn("first", F.row_number().over(w) == 1)
    )
    same = F.col("__prev_set").eqNullSafe(F.col("__set")) & F.col("__prev_null").eqNullSafe(F.col("__set_null"))
    return sets.select(h.key, h.time, "__rows", "first", (~F.col("first") & ~same).alias("changed"))


def compact(h: History) -> DataFrame:
    """Drop dates whose value set repeats the one already in force.

    Per key, dates are taken in order; a date is kept if it is the key's first
    or its set of distinct values (null counts, text exact) differs from the
    previous date's.  Returns one row per kept date and distinct value.  Any
    backward lookup, de-duplicated, is unchanged.
    """
    kept = change_dates(h).where(F.col("first") | F.col("changed"))
    rows = h.df.where(F.col(h.key).isNotNull() & F.col(h.time).isNotNull()).select(h.key, h.time, h.value).distinct()
    return rows.join(kept.select(h.key, h.time), [h.key, h.time], "left_semi")
