"""Data-quality operators over raw history tables: profiles, copies, ties,
quarantine of rows that can never match, heavy keys and value ages.

All of them are grouped aggregates that Spark combines map-side before the
shuffle; none collects a group into one task.  Per-table results are single
rows tagged with the table name, so several tables can be unioned into one
report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap.functions.timecols import cutoff_lit, days_between, gap_type
from histsnap.history import History
from histsnap.operators.asof import latest_times


def _tag(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), *df.columns)


def profile(df: DataFrame, name: str, key: int = 0, time: int = 1, value: int = 2) -> DataFrame:
    """One row describing a raw history table.

    ``rows``; ``null_keys``, ``null_dates``, ``null_values`` (a struct with
    null fields is not null); ``distinct_keys``; ``copy_rows`` (rows minus
    distinct whole rows, nulls equal); ``conflict_pairs`` (non-null
    ``(key, date)`` pairs with more than one distinct value, null counting as
    a value); ``min_date`` and ``max_date`` over non-null dates.

    The table is scanned once: whole rows are counted, then summed up per key,
    date and value, per key and date, per key, and in total.
    """
    cols = df.columns
    k, t, v = cols[key], cols[time], cols[value]

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    whole = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    values = whole.groupBy(k, t, v).agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__whole"))
    dates = values.groupBy(k, t).agg(
        F.sum("__n").alias("__n"),
        F.sum("__whole").alias("__whole"),
        F.sum(F.when(F.col(v).isNull(), F.col("__n"))).alias("__null_values"),
        F.count(F.lit(1)).alias("__values"),
    )
    conflict = F.col(k).isNotNull() & F.col(t).isNotNull() & (F.col("__values") > 1)
    keys = dates.groupBy(k).agg(
        F.sum("__n").alias("__n"),
        F.sum("__whole").alias("__whole"),
        F.sum("__null_values").alias("__null_values"),
        F.sum(F.when(F.col(t).isNull(), F.col("__n"))).alias("__null_dates"),
        F.sum(conflict.cast("long")).alias("__conflicts"),
        F.min(t).alias("__min"),
        F.max(t).alias("__max"),
    )
    summary = keys.agg(
        total("__n").alias("rows"),
        total(F.when(F.col(k).isNull(), F.col("__n"))).alias("null_keys"),
        total("__null_dates").alias("null_dates"),
        total("__null_values").alias("null_values"),
        F.count(k).alias("distinct_keys"),
        (total("__n") - total("__whole")).alias("copy_rows"),
        total("__conflicts").alias("conflict_pairs"),
        F.min("__min").alias("min_date"),
        F.max("__max").alias("max_date"),
    )
    return _tag(summary, name)


def dedupe(h: History, loaded_col: str) -> DataFrame:
    """One row per distinct ``(key, time, value)``, nulls equal and text exact,
    with the first arrival time and the number of copies."""
    return h.df.groupBy(h.key, h.time, h.value).agg(
        F.min(loaded_col).alias("first_loaded_at"), F.count(F.lit(1)).alias("copies")
    )


def tie_conflicts(h: History) -> DataFrame:
    """Non-null ``(key, time)`` pairs carrying more than one distinct value.

    ``n_values`` counts distinct values with null as one of them;
    ``<value>_values`` lists the distinct non-null values sorted by code point.
    Rows are first reduced to distinct triples, so the arrays hold only the
    conflicting values themselves.
    """
    triples = h.df.where(F.col(h.key).isNotNull() & F.col(h.time).isNotNull()).select(h.key, h.time, h.value).distinct()
    grouped = triples.groupBy(h.key, h.time).agg(
        F.count(F.lit(1)).cast("int").alias("n_values"),
        F.sort_array(F.collect_list(h.value)).alias(f"{h.value}_values"),
    )
    return grouped.where(F.col("n_values") > 1)


def quarantine(df: DataFrame, key: int = 0, time: int = 1) -> tuple[DataFrame, DataFrame]:
    """Split a raw history into rows usable by as-of lookups and rows that can
    never match (null key or null time).

    Returns ``(accepted, quarantined)``, together the rows of ``df``; the
    quarantined ones also carry ``quarantine_reason``: ``null_key``, or
    ``null_date`` if only the time is missing.
    """
    k, t = F.col(df.columns[key]), F.col(df.columns[time])
    reason = F.when(k.isNull(), F.lit("null_key")).otherwise(F.lit("null_date"))
    accepted = df.where(k.isNotNull() & t.isNotNull())
    return accepted, df.where(k.isNull() | t.isNull()).withColumn("quarantine_reason", reason)


def heaviest_keys(df: DataFrame, name: str, key: int = 0, top: int = 5) -> DataFrame:
    """The ``top`` keys with most rows: ``table_name, rank, key_value, rows,
    share`` (share of all rows, null keys included in the total).

    Counting is a map-side-combined aggregate; the top rows are taken with a
    distributed ordered limit, so no task sees more than the per-task top.
    The table's total joins them through a union of a handful of rows.
    """
    k = df.columns[key]
    counts = df.where(F.col(k).isNotNull()).groupBy(k).agg(F.count(F.lit(1)).alias("rows"))
    best = counts.orderBy(F.col("rows").desc(), F.col(k).asc()).limit(top).select(
        F.col(k).cast("long").alias("key_value"), F.col("rows").cast("long"), F.lit(None).cast("long").alias("__total")
    )
    total = df.agg(F.count(F.lit(1)).alias("__total")).select(
        F.lit(None).cast("long").alias("key_value"), F.lit(None).cast("long").alias("rows"), F.col("__total").cast("long")
    )
    both = _tag(best.unionByName(total), name)
    per_table = Window.partitionBy("table_name")
    ranked = both.withColumn("__all", F.max("__total").over(per_table)).where(F.col("rows").isNotNull())
    order = Window.partitionBy("table_name").orderBy(F.col("rows").desc(), F.col("key_value").asc())
    return ranked.select(
        "table_name",
        F.row_number().over(order).cast("int").alias("rank"),
        "key_value",
        "rows",
        (F.col("rows") / F.col("__all")).alias("share"),
    )


def approx_distinct_keys(df: DataFrame, name: str, key: int = 0, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys (relative error ``rsd``)."""
    k = df.columns[key]
    return df.agg(F.approx_count_distinct(k, rsd).cast("long").alias("approx_keys")).select(
        F.lit(name).alias("table_name"), "approx_keys"
    )


def value_ages(h: History, d) -> DataFrame:
    """Per non-null key with a time on or before ``d``: ``age`` = d - t*."""
    latest = latest_times(h, d, "__t_star")
    age = days_between(cutoff_lit(d, h.time_type), F.col("__t_star"), h.time_type).cast(gap_type(h.time_type))
    return latest.select(h.key, age.alias("age"))


def staleness(h: History, d, name: str) -> DataFrame:
    """``table_name, keys, min_age, p50_age, max_age, mean_age`` at ``d``.

    ``p50_age`` is the smallest age that at least half the keys do not
    exceed.  It is computed exactly from a histogram of ages (one row per
    distinct age), so no per-key values are ever gathered in one place.  A
    table with no such key gives ``keys = 0`` and nulls.
    """
    ages = value_ages(h, d)
    hist = ages.groupBy("age").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("__cum", F.sum("__n").over(w)).withColumn("__total", F.sum("__n").over(Window.partitionBy()))
    summary = cum.agg(
        F.coalesce(F.max("__total"), F.lit(0)).cast("long").alias("keys"),
        F.min("age").cast("int").alias("min_age"),
        F.min(F.when(F.col("__cum") * 2 >= F.col("__total"), F.col("age"))).cast("int").alias("p50_age"),
        F.max("age").cast("int").alias("max_age"),
        (F.sum(F.col("age") * F.col("__n")) / F.sum("__n")).cast("double").alias("mean_age"),
    )
    return summary.select(F.lit(name).alias("table_name"), *summary.columns)


def staleness_quantiles(h: History, d, name: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of value age: ``table_name, q, age``.

    Uses Spark's mergeable quantile sketch (relative rank error about
    ``1 / accuracy``), computed map-side and merged, for registries too
    large for exact ranks.
    """
    ages = value_ages(h, d)
    arr = ages.agg(F.percentile_approx("age", list(qs), accuracy).alias("__ages"))
    q_arr = F.array(*[F.lit(float(q)) for q in qs])
    zipped = arr.select(F.explode(F.arrays_zip(q_arr.alias("q"), F.col("__ages").alias("age"))).alias("z"))
    return zipped.select(
        F.lit(name).alias("table_name"), F.col("z.q").cast(T.DoubleType()).alias("q"), F.col("z.age").cast("int").alias("age")
    )
