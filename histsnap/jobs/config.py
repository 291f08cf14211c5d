"""Configured entry jobs: a snapshot driven by a comma-separated source list,
a check of such a list, and publishing a snapshot to a folder.

A source list names history tables in the order their values appear in the
snapshot.  Names are trimmed and empty names ignored; a missing table is
either skipped with a warning or aborts the run before anything is written.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from histsnap.jobs.common import CUTOFF, backward_sql, history
from histsnap.plans.snapshot import snapshot
from histsnap.session import new_run_folder
from histsnap.sources.catalog import Source, load_histories, parquet_folder, source_check
from histsnap.sources.sinks import write_snapshot


@dataclass(frozen=True)
class SnapshotConfig:
    """Everything a configured snapshot run needs.

    ``sources`` is the comma-separated table list; ``key``, ``time`` and
    ``value`` the zero-based positions used for every table.
    """

    sources: str
    cutoff: dt.date
    key: int = 0
    time: int = 1
    value: int = 2
    on_missing: str = "skip"
    match: str = "backward"
    keep_key: bool = False
    target_format: str = "parquet"


def run_snapshot(spark: SparkSession, source: Source, config: SnapshotConfig, target: str) -> DataFrame:
    """Read the listed histories, bind roles by position, build the snapshot
    and write it to ``target``, replacing earlier output.  Returns the
    written snapshot read back.

    All validation (missing tables with ``on_missing="error"``, no histories,
    duplicate value names, positions out of range, timestamp dates) happens
    while the plan is built, before anything is written.
    """
    hs = load_histories(
        spark, source, config.sources, config.key, config.time, config.value, on_missing=config.on_missing
    )
    snap = snapshot(hs, config.cutoff, match=config.match, keep_key=config.keep_key)
    write_snapshot(snap, target, format=config.target_format)
    return spark.read.format(config.target_format).load(target)


# The example source list of the configured jobs: a stray space, an empty
# entry and a table that does not exist.
EXAMPLE_SOURCES = "stud_fam, stud_rost,,stud_weight , stud_grp"
CHECK_SOURCES = "stud_fam, stud_rost,,stud_weight , stud_grp, stud_addr"


def snapshot_from_config(spark: SparkSession, base: str) -> DataFrame:
    """The configured snapshot of the example source list, missing table skipped."""
    config = SnapshotConfig(sources=EXAMPLE_SOURCES, cutoff=CUTOFF, on_missing="skip")
    return run_snapshot(spark, parquet_folder(base), config, new_run_folder(spark, "config-snapshot"))


def check_sources(spark: SparkSession, base: str) -> DataFrame:
    """Which tables of the example check list exist, what the positions bind
    and how many rows each has."""
    return source_check(spark, parquet_folder(base), CHECK_SOURCES, 0, 1, 2)


def publish(spark: SparkSession, snap: DataFrame, target: str) -> DataFrame:
    """Write ``snap`` as Parquet to ``target``, replacing what was there;
    return the folder read back."""
    write_snapshot(snap, target)
    return spark.read.parquet(target)


def publish_keyed_snapshot(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """Publish the keyed surname-and-height snapshot to a folder and return the
    folder's content."""
    hs = [history(spark, base, n) for n in ("stud_fam", "stud_rost")]
    return publish(spark, snapshot(hs, d, keep_key=True), new_run_folder(spark, "published"))


def publish_values_snapshot(spark: SparkSession, base: str, d=CUTOFF) -> DataFrame:
    """The values-only surname-and-height snapshot, written to a fresh
    target and read back."""
    config = SnapshotConfig(sources="stud_fam, stud_rost", cutoff=d, on_missing="error")
    return run_snapshot(spark, parquet_folder(base), config, new_run_folder(spark, "snapshot"))


_FAM = backward_sql("stud_fam", "id_stud", "dat", "fam", CUTOFF)
_ROST = backward_sql("stud_rost", "id_stud", "dat", "rost", CUTOFF)
_GRP = backward_sql("stud_grp", "student_no", "since", "grp", CUTOFF)
CONFIG_SNAPSHOT_SQL = (
    f"SELECT f.fam, r.rost, g.grp FROM ({_FAM}) f JOIN ({_ROST}) r ON r.id_stud = f.id_stud "
    f"JOIN ({_GRP}) g ON g.student_no = f.id_stud"
)

CHECK_SOURCES_SQL = (
    "SELECT 1 AS seq, 'stud_fam' AS table_name, true AS found, 'id_stud' AS key_col, 'dat' AS date_col, "
    "'fam' AS value_col, true AS date_is_date, (SELECT count(*) FROM stud_fam) AS rows "
    "UNION ALL SELECT 2, 'stud_rost', true, 'id_stud', 'dat', 'rost', true, (SELECT count(*) FROM stud_rost) "
    "UNION ALL SELECT 3, 'stud_weight', false, NULL, NULL, NULL, NULL, NULL "
    "UNION ALL SELECT 4, 'stud_grp', true, 'student_no', 'since', 'grp', true, (SELECT count(*) FROM stud_grp) "
    "UNION ALL SELECT 5, 'stud_addr', true, 'id_stud', 'dat', 'addr', true, (SELECT count(*) FROM stud_addr)"
)
