"""Maintenance jobs that merge the registry's daily loads into stored tables: a
copy-free status history and a table of current statuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from histsnap.jobs.common import table
from histsnap.operators.daily import CurrentStateStore, HistoryStore
from histsnap.session import new_run_folder

STATUS_IDENTITY = ("id_stud", "dat", "status", "order_no")


def merge_status_history(spark: SparkSession, base: str, store: str) -> DataFrame:
    """Merge all load days of the status history not yet in ``store``."""
    merged = HistoryStore(spark, store, STATUS_IDENTITY, "loaded_at").merge(table(spark, base, "stud_status"))
    return merged.select(*STATUS_IDENTITY, "loaded_at")


def merged_status_history(spark: SparkSession, base: str) -> DataFrame:
    """Merge every load day of the status history into a fresh store."""
    return merge_status_history(spark, base, new_run_folder(spark, "status-history"))


MERGED_STATUS_HISTORY_SQL = (
    "SELECT id_stud, dat, status, order_no, min(loaded_at) AS loaded_at FROM stud_status GROUP BY ALL"
)


def upsert_current_status(spark: SparkSession, base: str, store: str) -> DataFrame:
    """Upsert all load days not yet in the keyed table at ``store``."""
    state = CurrentStateStore(spark, store, "id_stud", "dat", "status", "loaded_at")
    return state.merge(table(spark, base, "stud_status"))


def current_status(spark: SparkSession, base: str) -> DataFrame:
    """Upsert every load day of the status history into a fresh keyed table."""
    return upsert_current_status(spark, base, new_run_folder(spark, "current-status"))


CURRENT_STATUS_SQL = (
    "SELECT DISTINCT id_stud, dat, status FROM (SELECT *, max(dat) OVER (PARTITION BY id_stud) AS m FROM stud_status "
    "WHERE id_stud IS NOT NULL AND dat IS NOT NULL) WHERE dat = m"
)
