"""As-of lookups of one history against one cutoff.

For a key ``k`` and cutoff ``d`` let ``t*`` be the greatest non-null time on or
before ``d``.  The *backward* lookup returns every row of ``k`` at ``t*``:
exact copies and conflicting ties are all kept and the value is returned as
stored, so a null latest value stays null.  The *mirror* lookup is the literal
"smallest absolute distance" rule: besides the rows at ``t*`` it also returns
the rows dated exactly ``d + (d - t*)``.  A key with no row on or before ``d``
yields nothing in either mode; null keys and null times never match.

Plans:

* ``backward`` filters ``k`` not null and ``t <= d`` (pushed into the scan),
  then keeps ``rank() == 1`` over ``PARTITION BY k ORDER BY t DESC``.  Spark
  runs a partial group limit before the shuffle, so each map task ships only
  its local latest rows per key: a hot key costs no more than its ties.  The
  output is hash-partitioned on the key, so joins of several lookups on the
  key add no further exchange.
* ``mirror`` needs future rows, so the cutoff cannot prune the value side.  It
  first reduces each key to ``t*`` with a map-side-combined aggregate, turns
  that into at most two candidate times per key and equi-joins the history on
  ``(key, time)``.  Rows of a hot key spread over tasks by time and never meet
  in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histsnap.functions.timecols import (
    cutoff_lit,
    days_between,
    gap_type,
    mirror_time,
    time_as_comparable,
)
from histsnap.history import History

MATCH_MODES = ("backward", "mirror")


def fresh_name(df: DataFrame, base: str) -> str:
    """A column name not used in ``df``, starting from ``base``."""
    name, i = base, 0
    existing = set(df.columns)
    while name in existing:
        i += 1
        name = f"{base}_{i}"
    return name


def _cmp_time(h: History) -> Column:
    return time_as_comparable(F.col(h.time), h.time_type)


def up_to(h: History, d) -> DataFrame:
    """Rows effective on or before ``d`` (inclusive); null times are dropped.

    Null keys are kept: this is a filter on time only.
    """
    return h.df.where(F.col(h.time).isNotNull() & (_cmp_time(h) <= cutoff_lit(d, h.time_type)))


def with_distance(h: History, d, name: str = "gap") -> DataFrame:
    """Every row with ``|t - d|`` in whole days (or time units) as ``name``.

    Past and future rows alike; the distance is null when the time is null.
    """
    if name in h.df.columns:
        raise ValueError(f"column {name!r} already exists")
    dist = F.abs(days_between(F.col(h.time), cutoff_lit(d, h.time_type), h.time_type))
    return h.df.withColumn(name, dist.cast(gap_type(h.time_type)))


def latest_times(h: History, d, name: str = "t_star") -> DataFrame:
    """``(key, t*)`` for every non-null key with a time on or before ``d``.

    A grouped ``max`` that Spark combines map-side, so each task ships at most
    one row per key however skewed the keys are.
    """
    base = up_to(h, d).where(F.col(h.key).isNotNull())
    return base.groupBy(h.key).agg(F.max(h.time).alias(name))


def min_gap(h: History, d, name: str = "gap") -> DataFrame:
    """Per key, days from its latest row on or before ``d`` to ``d``.

    The null key forms one group of its own, as in SQL ``GROUP BY``.  Keys
    with only later or null-dated rows are absent.
    """
    latest = up_to(h, d).groupBy(h.key).agg(F.max(h.time).alias("__t"))
    gap = days_between(cutoff_lit(d, h.time_type), F.col("__t"), h.time_type)
    return latest.select(h.key, gap.cast(gap_type(h.time_type)).alias(name))


def as_of(
    h: History,
    d,
    match: str = "backward",
    keep_time: bool = False,
    keep_extras: bool = False,
) -> DataFrame:
    """The history's lookup as of ``d``: ``(key, value)`` rows, ties kept.

    With ``keep_time`` the time column (the row's own date, ``t*`` or the
    mirror date) is returned after the value; with ``keep_extras`` the
    history's extra columns follow.
    """
    if match not in MATCH_MODES:
        raise ValueError(f"match must be one of {MATCH_MODES}, got {match!r}")
    out = [h.key, h.value] + ([h.time] if keep_time else []) + (list(h.extras) if keep_extras else [])
    if match == "backward":
        return _backward(h, d).select(*out)
    return _mirror(h, d).select(*out)


def _backward(h: History, d) -> DataFrame:
    rank = fresh_name(h.df, "__rank")
    w = Window.partitionBy(h.key).orderBy(F.col(h.time).desc())
    base = up_to(h, d).where(F.col(h.key).isNotNull())
    return base.withColumn(rank, F.rank().over(w)).where(F.col(rank) == 1).drop(rank)


def _mirror(h: History, d) -> DataFrame:
    t_star = fresh_name(h.df, "__t_star")
    latest = latest_times(h, d, t_star)
    dtype = h.time_type
    d_col = cutoff_lit(d, dtype)
    candidates = latest.select(
        h.key,
        F.explode(
            F.array_distinct(F.array(F.col(t_star), mirror_time(F.col(t_star), d_col, dtype).try_cast(dtype)))
        ).alias(h.time),
    )
    rows = h.df.where(F.col(h.key).isNotNull() & F.col(h.time).isNotNull())
    return rows.join(candidates, [h.key, h.time], "inner")


def mirror_leaks(h: History, d) -> DataFrame:
    """Future rows the mirror rule adds: per key, ``t*``, the mirror date and
    the number of rows dated there (copies included), for keys with any.
    """
    t_star = fresh_name(h.df, "__t_star")
    dtype = h.time_type
    d_col = cutoff_lit(d, dtype)
    latest = latest_times(h, d, t_star).where(time_as_comparable(F.col(t_star), dtype) < d_col)
    candidates = latest.select(
        h.key, F.col(t_star), mirror_time(F.col(t_star), d_col, dtype).try_cast(dtype).alias(h.time)
    )
    rows = h.df.where(F.col(h.key).isNotNull() & F.col(h.time).isNotNull()).select(h.key, h.time)
    counted = rows.groupBy(h.key, h.time).count()
    return counted.join(candidates, [h.key, h.time], "inner").select(
        h.key, F.col(t_star).alias("t_star"), F.col(h.time).alias("leak_date"), F.col("count").alias("leaked_rows")
    )
