"""Published snapshots of many dates, and their correction after late rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap.history import History
from histsnap.plans.snapshot import snapshot_series, write_snapshots
from histsnap.session import new_run_folder
from histsnap.sources.sinks import path_exists


def publish_dates(histories: Sequence[History], dates: DataFrame, target: str) -> None:
    """Write the keyed snapshot of every date ``d`` to its own partition of ``target``."""
    days = sorted(r.d for r in dates.select("d").distinct().collect() if r.d is not None)
    for _ in write_snapshots(histories, days, target, "d"):
        pass


def published_rows(histories: Sequence[History], target: str) -> DataFrame:
    """The stored snapshots: ``d``, the key and the values."""
    spark, key = histories[0].df.sparkSession, histories[0].key
    fields = [T.StructField("d", T.DateType()), histories[0].df.schema[key], *(h.df.schema[h.value] for h in histories)]
    if not path_exists(spark, target):
        return spark.createDataFrame([], T.StructType(fields))
    return spark.read.schema(T.StructType(fields)).parquet(target).select(*(f.name for f in fields))


def correct_published(
    histories: Sequence[History], dates: DataFrame, target: str, late_keys: DataFrame | None = None
) -> DataFrame:
    """Bring the snapshots stored in ``target`` up to date; return what changed.

    One row per date and distinct snapshot row whose number of copies differs:
    ``published`` copies before and ``corrected`` copies now.  Nulls are equal.
    ``late_keys`` holds, in one column named like the key, every key with rows
    that came after publication; with it only these keys are looked up again
    and compared.  Only dates with a difference are rewritten, so a second run
    finds nothing.  The report is stored before any date is rewritten.
    Histories only gain rows: a date whose snapshot has become empty keeps its
    old partition.
    """
    spark, key = histories[0].df.sparkSession, histories[0].key
    stored, again = published_rows(histories, target), list(histories)
    if late_keys is not None:
        late = late_keys.select(key).distinct()
        stored = stored.join(late, key, "left_semi")
        again = [h.with_df(h.df.join(late.withColumnRenamed(key, h.key), h.key, "left_semi")) for h in histories]
    row = ["d", key, *(h.value for h in histories)]
    before = stored.join(dates.select("d").distinct(), "d", "left_semi").select(*row, F.lit(1).alias("was"), F.lit(0).alias("is"))
    now = snapshot_series(again, dates, "d", "d").select(*row, F.lit(0).alias("was"), F.lit(1).alias("is"))
    counted = before.union(now).groupBy(*row).agg(F.sum("was").alias("published"), F.sum("is").alias("corrected"))
    report = new_run_folder(spark, "corrections")
    counted.where("published <> corrected").write.parquet(report)
    changes = spark.read.schema(counted.schema).parquet(report)
    changed = changes.select("d").distinct()
    if not changed.isEmpty():
        publish_dates(histories, changed, target)
    return changes
