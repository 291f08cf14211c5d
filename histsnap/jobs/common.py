"""Shared pieces of the registry jobs: table access, default cutoffs and SQL
text used to cross-check the jobs against an independent engine.

The registry keeps one history table per student attribute in a folder of
Parquet tables named ``<table>.parquet``.  In every history the key is at
position 0, the effective date at position 1 and the value at position 2;
later columns are bookkeeping (load time, source system, decree number).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from histsnap.history import History, bind_roles

# The registry's attribute histories, in the order reports list them.
STUDENT_HISTORIES = (
    "stud_fam",
    "stud_rost",
    "stud_grp",
    "stud_status",
    "stud_stipend",
    "stud_addr",
    "stud_rating",
)
# The six that describe a student (the rating history is assessment data).
ENTITY_HISTORIES = STUDENT_HISTORIES[:6]

CUTOFF = dt.date(2020, 6, 30)
MIRROR_CUTOFF = dt.date(2019, 9, 8)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def history(spark: SparkSession, base: str, name: str, extras=()) -> History:
    """A registry table bound by position: key 0, date 1, value 2."""
    return bind_roles(table(spark, base, name), 0, 1, 2, name=name, extras=extras)


def sql_date(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


def backward_sql(tbl: str, key: str, time: str, value: str, d: dt.date, extra: str = "") -> str:
    """SQL for the backward lookup of one table: rows at each key's latest
    date on or before ``d``; ``extra`` adds columns to the output."""
    more = f", {extra}" if extra else ""
    return (
        f"SELECT {key}, {value}{more} FROM ("
        f"SELECT *, max({time}) OVER (PARTITION BY {key}) AS latest__ FROM {tbl} "
        f"WHERE {key} IS NOT NULL AND {time} IS NOT NULL AND {time} <= {sql_date(d)}"
        f") WHERE {time} = latest__"
    )


def mirror_sql(tbl: str, key: str, time: str, value: str, d: dt.date) -> str:
    """SQL for the literal rule: rows at ``t*`` or at ``d + (d - t*)``."""
    return (
        f"SELECT {key}, {value} FROM ("
        f"SELECT *, max({time}) FILTER (WHERE {time} <= {sql_date(d)}) OVER (PARTITION BY {key}) AS latest__ "
        f"FROM {tbl} WHERE {key} IS NOT NULL AND {time} IS NOT NULL"
        f") WHERE latest__ IS NOT NULL AND ({time} = latest__ "
        f"OR {time} = {sql_date(d)} + CAST({sql_date(d)} - latest__ AS INTEGER))"
    )


# Column names at positions 0, 1 and 2 of each history, for the SQL texts.
ROLE_NAMES = {
    "stud_fam": ("id_stud", "dat", "fam"),
    "stud_rost": ("id_stud", "dat", "rost"),
    "stud_grp": ("student_no", "since", "grp"),
    "stud_status": ("id_stud", "dat", "status"),
    "stud_stipend": ("id_stud", "dat", "stipend"),
    "stud_addr": ("id_stud", "dat", "addr"),
    "stud_rating": ("id_stud", "dat", "rating"),
}


def union_all(frames):
    """Union DataFrames with the same columns, by name."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
