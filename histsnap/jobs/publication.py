"""Correction of the surname-and-height snapshots published for report dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.jobs.common import CUTOFF, history, sql_date, table, union_all
from histsnap.plans.republish import correct_published, publish_dates
from histsnap.session import new_run_folder

PUBLISHED_AT = dt.datetime(2020, 7, 1)


def republish_corrections(spark: SparkSession, base: str, published_at: dt.datetime = PUBLISHED_AT) -> DataFrame:
    """Publish the snapshot of every report date up to the cutoff from the rows
    that had arrived by ``published_at``, then correct the published snapshots
    from all rows; return the snapshot rows whose number of copies changed."""
    dates = table(spark, base, "report_dates").where(F.col("d") <= F.lit(CUTOFF)).select("d")
    moment = F.lit(published_at.isoformat(sep=" ")).cast("timestamp_ntz")
    loaded = [history(spark, base, n, extras=["loaded_at"]) for n in ("stud_fam", "stud_rost")]
    target = new_run_folder(spark, "published-dates")
    publish_dates([h.with_df(h.df.where(F.col("loaded_at") <= moment)) for h in loaded], dates, target)
    late = union_all(h.df.where(F.col("loaded_at") > moment).select("id_stud") for h in loaded)
    return correct_published(loaded, dates, target, late)


def _lookups_sql(tbl: str, value: str, rows: str) -> str:
    return (
        f"SELECT d, id_stud, {value} FROM (SELECT d, id_stud, {value}, dat, max(dat) OVER (PARTITION BY d, id_stud) AS latest "
        f"FROM {tbl} JOIN (SELECT DISTINCT d FROM report_dates WHERE d <= {sql_date(CUTOFF)}) ON dat <= d "
        f"WHERE id_stud IS NOT NULL AND {rows}) WHERE dat = latest"
    )


def _snapshots_sql(rows: str) -> str:
    return f"({_lookups_sql('stud_fam', 'fam', rows)}) JOIN ({_lookups_sql('stud_rost', 'rost', rows)}) USING (d, id_stud)"


REPUBLISH_CORRECTIONS_SQL = (
    "SELECT d, id_stud, fam, rost, sum(p)::BIGINT AS published, sum(c)::BIGINT AS corrected FROM ("
    f"SELECT d, id_stud, fam, rost, 1 AS p, 0 AS c FROM {_snapshots_sql(f'''loaded_at <= TIMESTAMP '{PUBLISHED_AT}' ''')} UNION ALL "
    f"SELECT d, id_stud, fam, rost, 0, 1 FROM {_snapshots_sql('true')}) GROUP BY ALL HAVING sum(p) <> sum(c)"
)
