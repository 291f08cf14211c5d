"""Enquiry jobs: requests for a document describing a student as of a date.

Each enquiry carries its own cutoff (the date asked about), so these are
as-of joins with a cutoff per row rather than snapshots at one date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.jobs.common import ENTITY_HISTORIES, ROLE_NAMES, history, table, union_all
from histsnap.operators.join import asof_join, asof_join_many
from histsnap.plans.base import _aligned
from histsnap.session import new_run_folder
from histsnap.sources.sinks import write_snapshot


def enquiry_surnames(spark: SparkSession, base: str) -> DataFrame:
    """Each enquiry with the surname valid on its asked-about date."""
    enq = table(spark, base, "enquiries").select("enq_id", "id_stud", "asked_on")
    fam = history(spark, base, "stud_fam")
    return asof_join(enq, "id_stud", "asked_on", fam, "fam", "fam_dat")


def _enq_match(t, alias):
    k, d, v = ROLE_NAMES[t]
    return (
        f"(SELECT e.enq_id, h.{v}, h.{d} AS {alias}_dat FROM enquiries e JOIN {t} h ON h.{k} = e.id_stud "
        f"AND h.{d} = (SELECT max(x.{d}) FROM {t} x WHERE x.{k} = e.id_stud AND x.{d} <= e.asked_on))"
    )


ENQUIRY_SURNAMES_SQL = (
    f"SELECT e.enq_id, e.id_stud, e.asked_on, m.fam, m.fam_dat FROM enquiries e "
    f"LEFT JOIN {_enq_match('stud_fam', 'fam')} m USING (enq_id)"
)


def enquiry_certificates(spark: SparkSession, base: str) -> DataFrame:
    """Surname, group and status as they stood on each enquiry's date.

    One multi-history as-of join: every enquiry is kept, an attribute without
    a value contributes one null and tied values multiply.
    """
    enq = table(spark, base, "enquiries").select("enq_id", "id_stud", "asked_on")
    hs = [history(spark, base, name) for name in ("stud_fam", "stud_grp", "stud_status")]
    return asof_join_many(enq, "id_stud", "asked_on", hs).select("enq_id", "fam", "grp", "status")


ENQUIRY_CERTIFICATES_SQL = (
    f"SELECT e.enq_id, f.fam, g.grp, s.status FROM enquiries e "
    f"LEFT JOIN {_enq_match('stud_fam', 'fam')} f USING (enq_id) "
    f"LEFT JOIN {_enq_match('stud_grp', 'grp')} g USING (enq_id) "
    f"LEFT JOIN {_enq_match('stud_status', 'status')} s USING (enq_id)"
)


def enquiry_flags(spark: SparkSession, base: str) -> DataFrame:
    """Every enquiry with ``reason`` null when it can be answered, else
    ``null_student``, ``unknown_student`` or ``too_early``.

    A student is known when any of the six entity histories has a row for
    them; an enquiry is too early when none of those rows is dated on or
    before the date asked about.  The per-student first date is one grouped
    aggregate over the union of the histories, joined to the enquiries.
    """
    enq = table(spark, base, "enquiries").select("enq_id", "id_stud", "asked_on")
    hs = _aligned([history(spark, base, n) for n in ENTITY_HISTORIES], "id_stud")
    dates = union_all(
        h.df.where(F.col("id_stud").isNotNull()).select("id_stud", F.col(h.time).alias("__t")) for h in hs
    )
    students = dates.groupBy("id_stud").agg(F.min("__t").alias("__first"), F.lit(True).alias("__known"))
    j = enq.join(students, "id_stud", "left")
    reason = (
        F.when(F.col("id_stud").isNull(), F.lit("null_student"))
        .when(F.col("__known").isNull(), F.lit("unknown_student"))
        .when(F.col("__first").isNull() | (F.col("__first") > F.col("asked_on")), F.lit("too_early"))
    )
    return j.select("enq_id", "id_stud", "asked_on", reason.alias("reason"))


def validate_enquiries(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Write answerable enquiries to ``<target>/valid`` and flagged ones, with
    their reason, to ``<target>/quarantine``; return the quarantine."""
    flags = enquiry_flags(spark, base)
    enq = table(spark, base, "enquiries")
    valid = enq.join(flags.where(F.col("reason").isNull()).select("enq_id"), "enq_id", "left_semi")
    write_snapshot(valid, f"{target}/valid")
    write_snapshot(flags.where(F.col("reason").isNotNull()), f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


def flagged_enquiries(spark: SparkSession, base: str) -> DataFrame:
    """Validate enquiries into a fresh folder; return the flagged ones."""
    return validate_enquiries(spark, base, new_run_folder(spark, "enquiry-check"))


FLAGGED_ENQUIRIES_SQL = (
    "WITH s AS (SELECT id_stud, min(dat) AS first FROM (SELECT id_stud, dat FROM stud_fam UNION ALL "
    "SELECT id_stud, dat FROM stud_rost UNION ALL SELECT student_no, since FROM stud_grp UNION ALL "
    "SELECT id_stud, dat FROM stud_status UNION ALL SELECT id_stud, dat FROM stud_stipend UNION ALL "
    "SELECT id_stud, dat FROM stud_addr) WHERE id_stud IS NOT NULL GROUP BY id_stud), "
    "f AS (SELECT e.enq_id, e.id_stud, e.asked_on, CASE WHEN e.id_stud IS NULL THEN 'null_student' "
    "WHEN s.id_stud IS NULL THEN 'unknown_student' WHEN s.first IS NULL OR s.first > e.asked_on "
    "THEN 'too_early' END AS reason FROM enquiries e LEFT JOIN s ON s.id_stud = e.id_stud) "
    "SELECT * FROM f WHERE reason IS NOT NULL"
)
