"""Single-history jobs: role binding, cutoff filter, distances and as-of
lookups of one registry table.

Each job takes the Spark session and the folder holding the registry tables
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.history import bind_roles
from histsnap.jobs.common import (
    CUTOFF,
    MIRROR_CUTOFF,
    backward_sql,
    history,
    mirror_sql,
    sql_date,
    table,
)
from histsnap.operators.asof import as_of, min_gap, mirror_leaks, up_to, with_distance


def surname_roles(spark: SparkSession, base: str) -> DataFrame:
    """The surname history with only its key, date and value columns."""
    return bind_roles(table(spark, base, "stud_fam"), 0, 1, 2).df


SURNAME_ROLES_SQL = "SELECT id_stud, dat, fam FROM stud_fam"


def height_rows_up_to(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Height rows effective on or before the cutoff."""
    return up_to(history(spark, base, "stud_rost"), d)


HEIGHT_ROWS_UP_TO_SQL = f"SELECT id_stud, dat, rost FROM stud_rost WHERE dat <= {sql_date(CUTOFF)}"


def height_distance(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Every height row with its absolute distance in days from the cutoff."""
    return with_distance(history(spark, base, "stud_rost"), d, "gap")


HEIGHT_DISTANCE_SQL = (
    f"SELECT id_stud, dat, rost, CAST(abs(dat - {sql_date(CUTOFF)}) AS INTEGER) AS gap FROM stud_rost"
)


def height_age(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Days from each student's latest height on or before the cutoff."""
    return min_gap(history(spark, base, "stud_rost"), d, "gap")


HEIGHT_AGE_SQL = (
    f"SELECT id_stud, CAST({sql_date(CUTOFF)} - max(dat) AS INTEGER) AS gap "
    f"FROM stud_rost WHERE dat <= {sql_date(CUTOFF)} GROUP BY id_stud"
)


def group_as_of_mirror(spark: SparkSession, base: str, d=MIRROR_CUTOFF) -> DataFrame:
    """Study group per student by the literal absolute-distance rule."""
    return as_of(history(spark, base, "stud_grp"), d, match="mirror")


GROUP_AS_OF_MIRROR_SQL = mirror_sql("stud_grp", "student_no", "since", "grp", MIRROR_CUTOFF)


def surname_as_of(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Latest surname per student on or before the cutoff, ties kept."""
    return as_of(history(spark, base, "stud_fam"), d)


SURNAME_AS_OF_SQL = backward_sql("stud_fam", "id_stud", "dat", "fam", CUTOFF)


def rating_as_of(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Latest rating per student on or before the cutoff.

    The rating history is the largest and has a placeholder key holding a
    large share of all rows; the partial group limit before the shuffle keeps
    only each task's latest rows of it.
    """
    return as_of(history(spark, base, "stud_rating"), d)


RATING_AS_OF_SQL = backward_sql("stud_rating", "id_stud", "dat", "rating", CUTOFF)


MIRROR_AUDIT_TABLES = ("stud_fam", "stud_rost", "stud_grp", "stud_status", "stud_stipend")


def mirror_leak_audit(spark: SparkSession, base: str, d=MIRROR_CUTOFF) -> DataFrame:
    """Per table and key, the future rows the literal rule would return."""
    parts = []
    for name in MIRROR_AUDIT_TABLES:
        h = history(spark, base, name)
        leaks = mirror_leaks(h, d)
        parts.append(
            leaks.select(
                F.lit(name).alias("table_name"),
                F.col(h.key).cast("long").alias("key_value"),
                "t_star",
                "leak_date",
                "leaked_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _leak_sql(tbl: str, key: str, time: str) -> str:
    d = sql_date(MIRROR_CUTOFF)
    return (
        f"SELECT '{tbl}' AS table_name, l.{key} AS key_value, l.t_star, "
        f"CAST({d} + CAST({d} - l.t_star AS INTEGER) AS DATE) AS leak_date, count(*) AS leaked_rows "
        f"FROM (SELECT {key}, max({time}) AS t_star FROM {tbl} WHERE {key} IS NOT NULL AND {time} <= {d} "
        f"GROUP BY {key}) l JOIN {tbl} r ON r.{key} = l.{key} "
        f"AND r.{time} = CAST({d} + CAST({d} - l.t_star AS INTEGER) AS DATE) "
        f"WHERE l.t_star < {d} GROUP BY ALL"
    )


MIRROR_LEAK_AUDIT_SQL = " UNION ALL ".join(
    _leak_sql(t, "student_no" if t == "stud_grp" else "id_stud", "since" if t == "stud_grp" else "dat")
    for t in MIRROR_AUDIT_TABLES
)


def rating_by_course_as_of(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Latest rating per student and course on or before the cutoff, ties kept.

    The key is the pair (student, course), carried as one struct column, so
    the lookup is the same single-key plan: one shuffle on the pair with the
    partial group limit before it.
    """
    raw = table(spark, base, "stud_rating")
    keyed = raw.select(F.struct("id_stud", "course").alias("student_course"), "dat", "rating")
    lk = as_of(bind_roles(keyed, 0, 1, 2), d)
    return lk.select("student_course.id_stud", "student_course.course", "rating")


RATING_BY_COURSE_AS_OF_SQL = (
    f"SELECT id_stud, course, rating FROM (SELECT *, max(dat) OVER (PARTITION BY id_stud, course) AS latest__ "
    f"FROM stud_rating WHERE dat IS NOT NULL AND dat <= {sql_date(CUTOFF)}) WHERE dat = latest__"
)
