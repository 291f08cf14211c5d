"""Snapshot jobs over the student registry: the surname-and-height snapshot
in its variants, the wide entity, outer and audit forms, and reports that
compare snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.history import bind_roles
from histsnap.jobs.common import (
    CUTOFF,
    ENTITY_HISTORIES,
    MIRROR_CUTOFF,
    backward_sql,
    history,
    mirror_sql,
    sql_date,
    table,
)
from histsnap.plans.reports import changed_bags, coverage, fanout, snapshot_counts, value_set_diff
from histsnap.plans.snapshot import snapshot
from histsnap.plans.sql_functions import create_snapshot_function

# Moment a published report was produced, for "as known then" snapshots.
KNOWN_AT = dt.datetime(2020, 7, 1, 0, 0, 0)

_FAM = backward_sql("stud_fam", "id_stud", "dat", "fam", CUTOFF)
_ROST = backward_sql("stud_rost", "id_stud", "dat", "rost", CUTOFF)
_GRP = backward_sql("stud_grp", "student_no", "since", "grp", CUTOFF)
_STATUS = backward_sql("stud_status", "id_stud", "dat", "status", CUTOFF)


def surname_group_status(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Surname, group and status lookups joined on the student, key kept.

    The group history names its key ``student_no``; the key column takes the
    first history's name.
    """
    hs = [history(spark, base, n) for n in ("stud_fam", "stud_grp", "stud_status")]
    return snapshot(hs, d, keep_key=True)


SURNAME_GROUP_STATUS_SQL = (
    f"SELECT f.id_stud, f.fam, g.grp, s.status FROM ({_FAM}) f "
    f"JOIN ({_GRP}) g ON g.student_no = f.id_stud JOIN ({_STATUS}) s ON s.id_stud = f.id_stud"
)


def surname_height(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Surname and height as of the cutoff, values only."""
    hs = [history(spark, base, n) for n in ("stud_fam", "stud_rost")]
    return snapshot(hs, d)


SURNAME_HEIGHT_SQL = f"SELECT f.fam, r.rost FROM ({_FAM}) f JOIN ({_ROST}) r USING (id_stud)"


def surname_height_keyed(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Surname and height as of the cutoff with the student number first."""
    hs = [history(spark, base, n) for n in ("stud_fam", "stud_rost")]
    return snapshot(hs, d, keep_key=True)


SURNAME_HEIGHT_KEYED_SQL = f"SELECT id_stud, f.fam, r.rost FROM ({_FAM}) f JOIN ({_ROST}) r USING (id_stud)"


def surname_group_mirror(spark: SparkSession, base: str, d=MIRROR_CUTOFF) -> DataFrame:
    """Surname and group by the literal absolute-distance rule."""
    hs = [history(spark, base, n) for n in ("stud_fam", "stud_grp")]
    return snapshot(hs, d, match="mirror")


SURNAME_GROUP_MIRROR_SQL = (
    f"SELECT f.fam, g.grp FROM ({mirror_sql('stud_fam', 'id_stud', 'dat', 'fam', MIRROR_CUTOFF)}) f "
    f"JOIN ({mirror_sql('stud_grp', 'student_no', 'since', 'grp', MIRROR_CUTOFF)}) g ON g.student_no = f.id_stud"
)


def wide_entity(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """All six student attributes as of the cutoff, keyed; the address stays a struct."""
    hs = [history(spark, base, n) for n in ENTITY_HISTORIES]
    return snapshot(hs, d, keep_key=True)


WIDE_ENTITY_SQL = (
    f"SELECT f.id_stud, f.fam, r.rost, g.grp, s.status, p.stipend, a.addr FROM ({_FAM}) f "
    f"JOIN ({_ROST}) r ON r.id_stud = f.id_stud "
    f"JOIN ({_GRP}) g ON g.student_no = f.id_stud "
    f"JOIN ({_STATUS}) s ON s.id_stud = f.id_stud "
    f"JOIN ({backward_sql('stud_stipend', 'id_stud', 'dat', 'stipend', CUTOFF)}) p ON p.id_stud = f.id_stud "
    f"JOIN ({backward_sql('stud_addr', 'id_stud', 'dat', 'addr', CUTOFF)}) a ON a.id_stud = f.id_stud"
)


def surname_height_with_dates(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Keyed surname and height with the date each value took effect."""
    hs = [history(spark, base, n) for n in ("stud_fam", "stud_rost")]
    return snapshot(hs, d, keep_key=True, with_dates=True)


SURNAME_HEIGHT_WITH_DATES_SQL = (
    f"SELECT id_stud, f.fam, f.dat AS fam_dat, r.rost, r.dat AS rost_dat "
    f"FROM ({backward_sql('stud_fam', 'id_stud', 'dat', 'fam', CUTOFF, 'dat')}) f "
    f"JOIN ({backward_sql('stud_rost', 'id_stud', 'dat', 'rost', CUTOFF, 'dat')}) r USING (id_stud)"
)


def surname_height_status_outer(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Every student with any value as of the cutoff; missing attributes null."""
    hs = [history(spark, base, n) for n in ("stud_fam", "stud_rost", "stud_status")]
    return snapshot(hs, d, keep_key=True, how="full")


SURNAME_HEIGHT_STATUS_OUTER_SQL = (
    f"SELECT id_stud, f.fam, r.rost, s.status FROM ({_FAM}) f "
    f"FULL JOIN ({_ROST}) r USING (id_stud) FULL JOIN ({_STATUS}) s USING (id_stud)"
)


def _known_history(spark, base, name, known_at):
    raw = table(spark, base, name)
    # A wall-clock literal of the load-time type, independent of time zones.
    moment = F.lit(known_at.isoformat(sep=" ")).cast(raw.schema["loaded_at"].dataType)
    return bind_roles(raw.where(F.col("loaded_at") <= moment), 0, 1, 2, name=name)


def surname_height_as_known(spark: SparkSession, base: str, d=CUTOFF, known_at=KNOWN_AT) -> DataFrame:
    """The keyed surname-and-height snapshot from rows loaded by ``known_at``."""
    hs = [_known_history(spark, base, n, known_at) for n in ("stud_fam", "stud_rost")]
    return snapshot(hs, d, keep_key=True)


_KNOWN = f"TIMESTAMP '{KNOWN_AT.isoformat(sep=' ')}'"
SURNAME_HEIGHT_AS_KNOWN_SQL = (
    f"SELECT id_stud, f.fam, r.rost FROM "
    f"({backward_sql(f'(SELECT * FROM stud_fam WHERE loaded_at <= {_KNOWN})', 'id_stud', 'dat', 'fam', CUTOFF)}) f "
    f"JOIN ({backward_sql(f'(SELECT * FROM stud_rost WHERE loaded_at <= {_KNOWN})', 'id_stud', 'dat', 'rost', CUTOFF)}) r "
    f"USING (id_stud)"
)


def surname_height_distinct(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Distinct keyed surname-and-height rows with how often each repeats."""
    hs = [history(spark, base, n) for n in ("stud_fam", "stud_rost")]
    return snapshot_counts(hs, d)


SURNAME_HEIGHT_DISTINCT_SQL = (
    f"SELECT id_stud, fam, rost, count(*) AS copies FROM "
    f"(SELECT id_stud, f.fam, r.rost FROM ({_FAM}) f JOIN ({_ROST}) r USING (id_stud)) GROUP BY ALL"
)


def attribute_coverage(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Which of the six attributes each student has as of the cutoff."""
    hs = [history(spark, base, n) for n in ENTITY_HISTORIES]
    return coverage(hs, d, key="id_stud")


def _has(tbl, key, time):
    return (
        f"SELECT {key} AS id_stud, max(CASE WHEN {time} <= {sql_date(CUTOFF)} THEN 1 ELSE 0 END) = 1 AS h "
        f"FROM {tbl} WHERE {key} IS NOT NULL GROUP BY 1"
    )


ATTRIBUTE_COVERAGE_SQL = (
    "WITH k AS (SELECT id_stud FROM stud_fam UNION SELECT id_stud FROM stud_rost "
    "UNION SELECT student_no FROM stud_grp UNION SELECT id_stud FROM stud_status "
    "UNION SELECT id_stud FROM stud_stipend UNION SELECT id_stud FROM stud_addr), "
    f"f AS ({_has('stud_fam', 'id_stud', 'dat')}), r AS ({_has('stud_rost', 'id_stud', 'dat')}), "
    f"g AS ({_has('stud_grp', 'student_no', 'since')}), s AS ({_has('stud_status', 'id_stud', 'dat')}), "
    f"p AS ({_has('stud_stipend', 'id_stud', 'dat')}), a AS ({_has('stud_addr', 'id_stud', 'dat')}) "
    "SELECT k.id_stud, coalesce(f.h, false) AS has_fam, coalesce(r.h, false) AS has_rost, "
    "coalesce(g.h, false) AS has_grp, coalesce(s.h, false) AS has_status, coalesce(p.h, false) AS has_stipend, "
    "coalesce(a.h, false) AS has_addr, coalesce(f.h AND r.h AND g.h AND s.h AND p.h AND a.h, false) AS in_snapshot "
    "FROM k LEFT JOIN f USING (id_stud) LEFT JOIN r USING (id_stud) LEFT JOIN g USING (id_stud) "
    "LEFT JOIN s USING (id_stud) LEFT JOIN p USING (id_stud) LEFT JOIN a USING (id_stud) WHERE k.id_stud IS NOT NULL"
)


def tie_fanout(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Students whose tied rows multiply into several snapshot rows."""
    hs = [history(spark, base, n) for n in ("stud_fam", "stud_rost", "stud_status")]
    return fanout(hs, d)


TIE_FANOUT_SQL = (
    f"SELECT id_stud, n_fam, n_rost, n_status, n_fam * n_rost * n_status AS out_rows FROM "
    f"(SELECT id_stud, count(*) AS n_fam FROM ({_FAM}) GROUP BY 1) "
    f"JOIN (SELECT id_stud, count(*) AS n_rost FROM ({_ROST}) GROUP BY 1) USING (id_stud) "
    f"JOIN (SELECT id_stud, count(*) AS n_status FROM ({_STATUS}) GROUP BY 1) USING (id_stud) "
    f"WHERE n_fam * n_rost * n_status > 1"
)


def restatements(spark: SparkSession, base: str, d=CUTOFF, known_at=KNOWN_AT) -> DataFrame:
    """Students whose published snapshot changed after publication."""
    then = surname_height_as_known(spark, base, d, known_at)
    now = surname_height_keyed(spark, base, d)
    return changed_bags(then, now, "id_stud", ["fam", "rost"])


RESTATEMENTS_SQL = (
    f"WITH t AS (SELECT id_stud, fam, rost, count(*) AS n FROM ({SURNAME_HEIGHT_AS_KNOWN_SQL}) GROUP BY ALL), "
    f"w AS (SELECT id_stud, fam, rost, count(*) AS n FROM ({SURNAME_HEIGHT_KEYED_SQL}) GROUP BY ALL), "
    "j AS (SELECT coalesce(t.id_stud, w.id_stud) AS id_stud, coalesce(t.n, 0) AS a, coalesce(w.n, 0) AS b "
    "FROM t FULL JOIN w ON t.id_stud = w.id_stud AND t.fam IS NOT DISTINCT FROM w.fam "
    "AND t.rost IS NOT DISTINCT FROM w.rost) "
    "SELECT id_stud, sum(a)::BIGINT AS rows_then, sum(b)::BIGINT AS rows_now FROM j GROUP BY id_stud "
    "HAVING bool_or(a <> b)"
)

DIFF_FROM = dt.date(2019, 6, 30)


def status_changes(spark: SparkSession, base: str, d1=DIFF_FROM, d2=CUTOFF) -> DataFrame:
    """Students whose set of status values differs between two cutoffs."""
    h = history(spark, base, "stud_status")
    return value_set_diff(h, d1, d2)


def _status_set(d):
    return (
        f"SELECT id_stud, list_sort(list_distinct(list(status)), 'ASC', 'NULLS FIRST') AS vals, "
        f"bool_or(status IS NULL) AS has_null FROM ({backward_sql('stud_status', 'id_stud', 'dat', 'status', d)}) "
        f"GROUP BY id_stud"
    )


STATUS_CHANGES_SQL = (
    f"WITH a AS ({_status_set(DIFF_FROM)}), b AS ({_status_set(CUTOFF)}), "
    "a2 AS (SELECT id_stud, CASE WHEN has_null THEN list_prepend(NULL, vals) ELSE vals END AS v FROM a), "
    "b2 AS (SELECT id_stud, CASE WHEN has_null THEN list_prepend(NULL, vals) ELSE vals END AS v FROM b) "
    "SELECT id_stud, a2.v AS before, b2.v AS after, "
    "CASE WHEN a2.v IS NULL THEN 'added' ELSE 'changed' END AS change "
    "FROM a2 FULL JOIN b2 USING (id_stud) WHERE a2.v IS DISTINCT FROM b2.v"
)


def group_transfers(spark: SparkSession, base: str, d1=DIFF_FROM, d2=CUTOFF) -> DataFrame:
    """Students whose set of study groups differs between two cutoffs.

    ``before`` and ``after`` are the distinct group values in force at each
    cutoff (sorted, null first); ``change`` is ``added`` for students with no
    group yet at the first cutoff.
    """
    return value_set_diff(history(spark, base, "stud_grp"), d1, d2)


def _set_at(tbl, key, time, value, d):
    return (
        f"SELECT {key}, list_sort(list_distinct(list({value})), 'ASC', 'NULLS FIRST') AS vals, "
        f"bool_or({value} IS NULL) AS has_null FROM ({backward_sql(tbl, key, time, value, d)}) GROUP BY {key}"
    )


GROUP_TRANSFERS_SQL = (
    f"WITH a AS ({_set_at('stud_grp', 'student_no', 'since', 'grp', DIFF_FROM)}), "
    f"b AS ({_set_at('stud_grp', 'student_no', 'since', 'grp', CUTOFF)}), "
    "a2 AS (SELECT student_no, CASE WHEN has_null THEN list_prepend(NULL, vals) ELSE vals END AS v FROM a), "
    "b2 AS (SELECT student_no, CASE WHEN has_null THEN list_prepend(NULL, vals) ELSE vals END AS v FROM b) "
    "SELECT student_no, a2.v AS before, b2.v AS after, "
    "CASE WHEN a2.v IS NULL THEN 'added' ELSE 'changed' END AS change "
    "FROM a2 FULL JOIN b2 USING (student_no) WHERE a2.v IS DISTINCT FROM b2.v"
)


def wide_entity_outer(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """All six attributes as of the cutoff for every student with any of
    them; attributes without a value yet are null."""
    hs = [history(spark, base, n) for n in ENTITY_HISTORIES]
    return snapshot(hs, d, keep_key=True, how="full")


WIDE_ENTITY_OUTER_SQL = (
    f"SELECT id_stud, f.fam, r.rost, g.grp, s.status, p.stipend, a.addr FROM ({_FAM}) f "
    f"FULL JOIN ({_ROST}) r USING (id_stud) "
    f"FULL JOIN (SELECT student_no AS id_stud, grp FROM ({_GRP})) g USING (id_stud) "
    f"FULL JOIN ({_STATUS}) s USING (id_stud) "
    f"FULL JOIN ({backward_sql('stud_stipend', 'id_stud', 'dat', 'stipend', CUTOFF)}) p USING (id_stud) "
    f"FULL JOIN ({backward_sql('stud_addr', 'id_stud', 'dat', 'addr', CUTOFF)}) a USING (id_stud)"
)


STUDENTS_AS_OF_CALLS = """
SELECT DATE '2019-06-30' AS d, * FROM students_as_of(DATE '2019-06-30')
UNION ALL SELECT DATE '2020-06-30', * FROM students_as_of(DATE '2020-06-30')
UNION ALL SELECT CAST(NULL AS DATE), * FROM students_as_of(NULL)
"""


def students_as_of_calls(spark: SparkSession, base: str) -> DataFrame:
    """Define ``students_as_of(d)``, the surname-and-height snapshot as an SQL
    table function, and call it for two dates and for null."""
    create_snapshot_function(spark, "students_as_of", [history(spark, base, n) for n in ("stud_fam", "stud_rost")])
    return spark.sql(STUDENTS_AS_OF_CALLS)


STUDENTS_AS_OF_SQL = " UNION ALL ".join(
    f"SELECT {sql_date(d)} AS d, f.fam, r.rost FROM ({backward_sql('stud_fam', 'id_stud', 'dat', 'fam', d)}) f "
    f"JOIN ({backward_sql('stud_rost', 'id_stud', 'dat', 'rost', d)}) r USING (id_stud)"
    for d in (dt.date(2019, 6, 30), dt.date(2020, 6, 30))
)
