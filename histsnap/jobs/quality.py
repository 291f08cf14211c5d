"""Data-quality and maintenance jobs over the registry's history tables:
profiles, copies, ties, quarantine, heavy keys, value ages, the long change
log, retention pruning, compaction, validity intervals and the dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.functions.values import value_as_text
from histsnap.jobs.common import (
    CUTOFF,
    ENTITY_HISTORIES,
    ROLE_NAMES,
    STUDENT_HISTORIES,
    history,
    sql_date,
    table,
    union_all,
)
from histsnap.operators import quality as q
from histsnap.operators.intervals import change_dates, compact, validity_intervals
from histsnap.plans.dimension import scd2
from histsnap.session import new_run_folder
from histsnap.sources.sinks import write_snapshot


def history_profiles(spark: SparkSession, base: str) -> DataFrame:
    """One data-quality row per history table."""
    return union_all(q.profile(table(spark, base, n), n) for n in STUDENT_HISTORIES)


def _profile_sql(t):
    k, d, v = ROLE_NAMES[t]
    return (
        f"SELECT '{t}' AS table_name, count(*) AS rows, count(*) FILTER (WHERE {k} IS NULL) AS null_keys, "
        f"count(*) FILTER (WHERE {d} IS NULL) AS null_dates, count(*) FILTER (WHERE {v} IS NULL) AS null_values, "
        f"count(DISTINCT {k}) AS distinct_keys, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS copy_rows, "
        f"(SELECT count(*) FROM (SELECT {k}, {d} FROM (SELECT DISTINCT {k}, {d}, {v} FROM {t} "
        f"WHERE {k} IS NOT NULL AND {d} IS NOT NULL) GROUP BY ALL HAVING count(*) > 1)) AS conflict_pairs, "
        f"min({d}) AS min_date, max({d}) AS max_date FROM {t}"
    )


HISTORY_PROFILES_SQL = " UNION ALL ".join(_profile_sql(t) for t in STUDENT_HISTORIES)


def surname_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Surname history with copies and re-sent rows collapsed, first arrival kept."""
    return q.dedupe(history(spark, base, "stud_fam", extras=("loaded_at",)), "loaded_at")


SURNAME_DEDUPE_SQL = (
    "SELECT id_stud, dat, fam, min(loaded_at) AS first_loaded_at, count(*) AS copies FROM stud_fam GROUP BY ALL"
)


def surname_tie_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Student-and-date pairs of the surname history with conflicting values."""
    return q.tie_conflicts(history(spark, base, "stud_fam"))


SURNAME_TIE_CONFLICTS_SQL = (
    "SELECT id_stud, dat, count(*)::INTEGER AS n_values, list_sort(list(fam) FILTER (WHERE fam IS NOT NULL)) "
    "AS fam_values FROM (SELECT DISTINCT id_stud, dat, fam FROM stud_fam WHERE id_stud IS NOT NULL "
    "AND dat IS NOT NULL) GROUP BY id_stud, dat HAVING count(*) > 1"
)


def quarantine_histories(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Split every history into accepted and quarantined rows and write both.

    Accepted rows go unchanged to ``<target>/accepted/<table>``; the others to
    ``<target>/quarantine/<table>``, whole and with the reason, so that they can
    be repaired and loaded again.  Returns a report of the quarantine as
    written: table, reason, key, date and load time of each row.
    """
    report = []
    for n in STUDENT_HISTORIES:
        raw = table(spark, base, n)
        accepted, bad = q.quarantine(raw)
        write_snapshot(accepted, f"{target}/accepted/{n}")
        write_snapshot(bad, f"{target}/quarantine/{n}")
        written = spark.read.schema(bad.schema).parquet(f"{target}/quarantine/{n}")
        report.append(
            written.select(
                F.lit(n).alias("table_name"),
                F.col("quarantine_reason").alias("reason"),
                F.col(raw.columns[0]).cast("long").alias("key_value"),
                F.col(raw.columns[1]).alias("dat"),
                "loaded_at",
            )
        )
    return union_all(report)


def quarantined_rows(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine every history into a fresh folder; return the quarantined rows."""
    return quarantine_histories(spark, base, new_run_folder(spark, "quarantine"))


def _quarantine_sql(t):
    k, d, _ = ROLE_NAMES[t]
    return (
        f"SELECT '{t}' AS table_name, CASE WHEN {k} IS NULL THEN 'null_key' ELSE 'null_date' END AS reason, "
        f"{k} AS key_value, {d} AS dat, loaded_at FROM {t} WHERE {k} IS NULL OR {d} IS NULL"
    )


QUARANTINED_ROWS_SQL = " UNION ALL ".join(_quarantine_sql(t) for t in STUDENT_HISTORIES)


def heaviest_keys_report(spark: SparkSession, base: str, top: int = 5) -> DataFrame:
    """The five heaviest keys of every history table and their share of rows."""
    return union_all(q.heaviest_keys(table(spark, base, n), n, top=top) for n in STUDENT_HISTORIES)


def _heavy_sql(t):
    k = ROLE_NAMES[t][0]
    return (
        f"SELECT * FROM (SELECT '{t}' AS table_name, "
        f"(row_number() OVER (ORDER BY count(*) DESC, {k}))::INTEGER AS rank, {k} AS key_value, count(*) AS rows, "
        f"count(*) / (SELECT count(*) FROM {t}) AS share FROM {t} WHERE {k} IS NOT NULL GROUP BY {k}) WHERE rank <= 5"
    )


HEAVIEST_KEYS_REPORT_SQL = " UNION ALL ".join(_heavy_sql(t) for t in STUDENT_HISTORIES)


def distinct_keys_estimate(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct students per history table (HyperLogLog++, 1% error)."""
    return union_all(q.approx_distinct_keys(table(spark, base, n), n) for n in STUDENT_HISTORIES)


def staleness_report(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Age of the current values per history at the cutoff."""
    return union_all(q.staleness(history(spark, base, n), d, n) for n in ENTITY_HISTORIES)


def _stale_sql(t):
    k, dcol, _ = ROLE_NAMES[t]
    c = sql_date(CUTOFF)
    return (
        f"SELECT '{t}' AS table_name, count(*) AS keys, min(age)::INTEGER AS min_age, "
        f"min(age) FILTER (WHERE cum * 2 >= total)::INTEGER AS p50_age, max(age)::INTEGER AS max_age, "
        f"avg(age)::DOUBLE AS mean_age FROM (SELECT age, count(*) OVER (ORDER BY age) AS cum, "
        f"count(*) OVER () AS total FROM (SELECT {c} - max({dcol}) AS age FROM {t} WHERE {k} IS NOT NULL "
        f"AND {dcol} <= {c} GROUP BY {k}))"
    )


STALENESS_REPORT_SQL = " UNION ALL ".join(_stale_sql(t) for t in ENTITY_HISTORIES)


def staleness_quantiles(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of value age per history."""
    return union_all(q.staleness_quantiles(history(spark, base, n), d, n) for n in ENTITY_HISTORIES)


CHANGE_LOG_TABLES = ("stud_fam", "stud_rost", "stud_grp", "stud_status")


def attribute_change_log(spark: SparkSession, base: str) -> DataFrame:
    """The scalar histories as one long log: attribute, key, date, value as text."""
    parts = []
    for n in CHANGE_LOG_TABLES:
        h = history(spark, base, n, extras=("loaded_at",))
        parts.append(
            h.df.select(
                F.lit(h.value).alias("attribute"),
                F.col(h.key).cast("long").alias("id_stud"),
                F.col(h.time).alias("dat"),
                value_as_text(F.col(h.value), h.df.schema[h.value].dataType).alias("value"),
                F.col("loaded_at"),
            )
        )
    return union_all(parts)


ATTRIBUTE_CHANGE_LOG_SQL = " UNION ALL ".join(
    f"SELECT '{ROLE_NAMES[t][2]}' AS attribute, {ROLE_NAMES[t][0]} AS id_stud, {ROLE_NAMES[t][1]} AS dat, "
    f"CAST({ROLE_NAMES[t][2]} AS VARCHAR) AS value, loaded_at FROM {t}"
    for t in CHANGE_LOG_TABLES
)

RETENTION_DATE = dt.date(2018, 1, 1)


def prune_history(spark: SparkSession, raw: DataFrame, r, target: str, key: int = 0, time: int = 1) -> DataFrame:
    """Drop rows that no lookup at or after ``r`` can return; write the rest.

    Per key, ``t_r`` is its latest date on or before ``r``; rows dated before
    ``t_r`` are dropped, and a key with no date on or before ``r`` keeps all.
    Rows with a null key or date are dropped.  ``t_r`` comes from a
    map-side-combined aggregate joined back on the key, so a hot key is never
    sorted in one window; adaptive execution splits its join partition.
    """
    k, t = raw.columns[key], raw.columns[time]
    rows = raw.where(F.col(k).isNotNull() & F.col(t).isNotNull())
    floor = rows.where(F.col(t) <= F.lit(r)).groupBy(k).agg(F.max(t).alias("__t_r"))
    kept = rows.join(floor, k, "left").where(F.col("__t_r").isNull() | (F.col(t) >= F.col("__t_r")))
    write_snapshot(kept.select(*raw.columns), target)
    return spark.read.parquet(target)


def height_retention_prune(spark: SparkSession, base: str, r=RETENTION_DATE) -> DataFrame:
    """The height history pruned for retention at ``r``, written and read back."""
    return prune_history(spark, table(spark, base, "stud_rost"), r, new_run_folder(spark, "pruned-rost"))


HEIGHT_RETENTION_PRUNE_SQL = (
    f"SELECT id_stud, dat, rost, loaded_at, src FROM (SELECT *, max(dat) FILTER (WHERE dat <= {sql_date(RETENTION_DATE)}) "
    f"OVER (PARTITION BY id_stud) AS t_r FROM stud_rost WHERE id_stud IS NOT NULL AND dat IS NOT NULL) "
    f"WHERE t_r IS NULL OR dat >= t_r"
)


def group_compaction(spark: SparkSession, base: str) -> DataFrame:
    """The group history without dates that repeat the value set in force."""
    return compact(history(spark, base, "stud_grp"))


GROUP_COMPACTION_SQL = (
    "WITH r AS (SELECT DISTINCT student_no, since, grp FROM stud_grp WHERE student_no IS NOT NULL AND since IS NOT NULL), "
    "s AS (SELECT student_no, since, list_sort(list(grp) FILTER (WHERE grp IS NOT NULL)) AS vals, "
    "bool_or(grp IS NULL) AS has_null FROM r GROUP BY ALL), "
    "k AS (SELECT student_no, since FROM (SELECT *, lag(vals) OVER w AS pv, lag(has_null) OVER w AS pn, "
    "row_number() OVER w AS rn FROM s WINDOW w AS (PARTITION BY student_no ORDER BY since)) "
    "WHERE rn = 1 OR pv IS DISTINCT FROM vals OR pn IS DISTINCT FROM has_null) "
    "SELECT r.* FROM r SEMI JOIN k USING (student_no, since)"
)


def stipend_intervals(spark: SparkSession, base: str) -> DataFrame:
    """Stipend validity intervals: from each date to the key's next date."""
    h = history(spark, base, "stud_stipend")
    iv = validity_intervals(h, distinct=True, name="valid_to")
    return iv.select("id_stud", F.col("dat").alias("valid_from"), "valid_to", "stipend")


STIPEND_INTERVALS_SQL = (
    "SELECT id_stud, dat AS valid_from, n.valid_to, stipend FROM (SELECT DISTINCT id_stud, dat, stipend FROM stud_stipend "
    "WHERE id_stud IS NOT NULL AND dat IS NOT NULL) JOIN (SELECT id_stud, dat, lead(dat) OVER "
    "(PARTITION BY id_stud ORDER BY dat) AS valid_to FROM (SELECT DISTINCT id_stud, dat FROM stud_stipend "
    "WHERE id_stud IS NOT NULL AND dat IS NOT NULL)) n USING (id_stud, dat)"
)


def student_dimension(spark: SparkSession, base: str) -> DataFrame:
    """Slowly changing dimension of surname, group and status."""
    hs = [history(spark, base, n) for n in ("stud_fam", "stud_grp", "stud_status")]
    return scd2(hs, key="id_stud")


STUDENT_DIMENSION_SQL = (
    "WITH f AS (SELECT DISTINCT id_stud, dat, fam FROM stud_fam WHERE id_stud IS NOT NULL AND dat IS NOT NULL), "
    "g AS (SELECT DISTINCT student_no AS id_stud, since AS dat, grp FROM stud_grp WHERE student_no IS NOT NULL "
    "AND since IS NOT NULL), "
    "s AS (SELECT DISTINCT id_stud, dat, status FROM stud_status WHERE id_stud IS NOT NULL AND dat IS NOT NULL), "
    "c AS (SELECT id_stud, dat AS c FROM f UNION SELECT id_stud, dat FROM g UNION SELECT id_stud, dat FROM s), "
    "cn AS (SELECT id_stud, c, lead(c) OVER (PARTITION BY id_stud ORDER BY c) AS n FROM c), "
    "cp AS (SELECT cn.*, (SELECT max(dat) FROM f WHERE f.id_stud = cn.id_stud AND f.dat <= cn.c) AS tf, "
    "(SELECT max(dat) FROM g WHERE g.id_stud = cn.id_stud AND g.dat <= cn.c) AS tg, "
    "(SELECT max(dat) FROM s WHERE s.id_stud = cn.id_stud AND s.dat <= cn.c) AS ts FROM cn) "
    "SELECT DISTINCT cp.id_stud, cp.c AS valid_from, cp.n AS valid_to, f.fam, g.grp, s.status FROM cp "
    "JOIN f ON f.id_stud = cp.id_stud AND f.dat = cp.tf JOIN g ON g.id_stud = cp.id_stud AND g.dat = cp.tg "
    "JOIN s ON s.id_stud = cp.id_stud AND s.dat = cp.ts"
)


CHANGE_COUNT_TABLES = ENTITY_HISTORIES


def attribute_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per history and calendar month of the effective date: ``rows`` taking
    effect, ``new_keys`` (keys whose first date falls in the month) and
    ``changes`` (dates on which a key's value set really changed).

    Rows with a null key or date are not counted.  Months come from the
    data; a month with no row is absent.
    """
    parts = []
    for n in CHANGE_COUNT_TABLES:
        h = history(spark, base, n)
        counts = change_dates(h).groupBy(F.trunc(h.time, "month").alias("month")).agg(
            F.sum("__rows").alias("rows"),
            F.sum(F.col("first").cast("long")).alias("new_keys"),
            F.sum(F.col("changed").cast("long")).alias("changes"),
        )
        parts.append(counts.select(F.lit(n).alias("table_name"), "month", "rows", "new_keys", "changes"))
    return union_all(parts)


def _change_count_sql(t):
    k, d, v = ROLE_NAMES[t]
    sets = (
        f"SELECT {k}, {d}, list_sort(list(DISTINCT {v}) FILTER (WHERE {v} IS NOT NULL)) AS vals, "
        f"bool_or({v} IS NULL) AS hn FROM {t} WHERE {k} IS NOT NULL AND {d} IS NOT NULL GROUP BY {k}, {d}"
    )
    lagged = (
        f"SELECT *, lag(vals) OVER w AS pv, lag(hn) OVER w AS pn, row_number() OVER w AS rn FROM ({sets}) "
        f"WINDOW w AS (PARTITION BY {k} ORDER BY {d})"
    )
    return (
        f"SELECT '{t}' AS table_name, m AS month, rows, new_keys, changes FROM "
        f"(SELECT date_trunc('month', {d})::DATE AS m, count(*) AS rows FROM {t} "
        f"WHERE {k} IS NOT NULL AND {d} IS NOT NULL GROUP BY 1) "
        f"JOIN (SELECT date_trunc('month', {d})::DATE AS m, count(*) FILTER (WHERE rn = 1) AS new_keys, "
        f"count(*) FILTER (WHERE rn > 1 AND (pv IS DISTINCT FROM vals OR pn IS DISTINCT FROM hn)) AS changes "
        f"FROM ({lagged}) GROUP BY 1) USING (m)"
    )


ATTRIBUTE_CHANGE_COUNTS_SQL = " UNION ALL ".join(_change_count_sql(t) for t in CHANGE_COUNT_TABLES)
