"""Stored tables built from daily loads.

A load day is the calendar day on which rows were loaded.  Stored rows carry the
day that brought them, and each day is recorded once its rows are written, so
that

* the table can be read as it stood after any day,
* loading a day again changes nothing,
* a run that was stopped goes on with the first day that has no record, and
* the last recorded day is applied again, so that rows which arrived after it
  was first applied are not lost.

Each run writes one partition: a day's rows, or, after a backlog, those of all
its days, for which the source is read only once.

* ``HistoryStore`` keeps a history without copies: a day stores only rows that
  no earlier day brought (all identity columns equal, nulls equal), with their
  earliest load time.
* ``CurrentStateStore`` keeps, per key, its greatest date seen so far and the
  distinct values at that date.  A row with a greater date replaces them, an
  equal date adds its value, an older-dated late row changes nothing.

Rows without a load time belong to no day and are not stored.
"""

from __future__ import annotations

import datetime as dt
import json
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap.operators.merge import CommitLog
from histsnap.sources.sinks import path_exists, read_text_marker, write_text_marker

DAY = "load_day"
RECORD = f"{DAY} date, run long"


class DailyStore:
    """What both stores share; they differ in the rows a day adds."""

    def __init__(self, spark: SparkSession, store: str, loaded_col: str):
        self.spark = spark
        self.store = store.rstrip("/")
        self.loaded_col = loaded_col

    def new_rows(self, loaded: DataFrame) -> DataFrame:
        """The rows to store of ``loaded``, each with its load day."""
        raise NotImplementedError

    def days(self) -> DataFrame:
        """A record for each load day and run that added rows of it."""
        if not path_exists(self.spark, f"{self.store}/days"):
            return self.spark.createDataFrame([], RECORD)
        return self.spark.read.schema(RECORD).parquet(f"{self.store}/days")

    def last_day(self) -> dt.date | None:
        return self.days().agg(F.max(DAY)).first()[0]

    def stored(self, upto: dt.date | None = None, after_run: int = 0) -> DataFrame | None:
        """Stored rows of recorded days, up to ``upto`` and added after the run
        ``after_run`` if given."""
        last, run = self.days().agg(F.max(DAY), F.max("run")).first()
        if last is None:
            return None
        columns = T.StructType.fromJson(json.loads(read_text_marker(self.spark, f"{self.store}/columns")))
        rows = self.spark.read.schema(columns.add("run", "long")).parquet(f"{self.store}/data")
        return rows.where(F.col("run").between(after_run + 1, run) & (F.col(DAY) <= F.lit(upto or last))).drop("run")

    def merge(self, rows: DataFrame) -> DataFrame:
        """Apply the last recorded load day again and every day after it;
        return the table."""
        last, done = self.days().agg(F.max(DAY), F.max("run")).first()
        loaded, run = F.col(self.loaded_col), (done or 0) + 1
        pending = rows.where(loaded.isNotNull())
        if last is not None:
            # a bound on the column itself reaches the scan
            pending = pending.where(loaded >= F.lit(last).cast(rows.schema[self.loaded_col].dataType))
        pending = pending.withColumn(DAY, F.to_date(loaded))
        new = self.new_rows(pending)
        if last is None:
            write_text_marker(self.spark, f"{self.store}/columns", new.schema.json())
        # a run without a record is written again under its number
        written = f"{self.store}/data/run={run}"
        new.sortWithinPartitions(DAY).write.mode("overwrite").parquet(written)
        # one file of days, so that a run is recorded whole or not at all; the
        # last day is recorded again only if rows were added to it
        days = pending.select(DAY) if last is None else pending.where(F.col(DAY) > F.lit(last)).select(DAY)
        days = days.union(self.spark.read.schema(new.schema).parquet(written).select(DAY)).distinct().withColumn("run", F.lit(run).cast("long"))
        days.coalesce(1).write.mode("append").parquet(f"{self.store}/days")
        return self.table()

    def table(self, upto: dt.date | None = None) -> DataFrame:
        """The table as it stands, or as it stood after the day ``upto``."""
        out = self.stored(upto)
        if out is None:
            raise ValueError(f"nothing stored in {self.store} yet")
        return out.drop(DAY)


class HistoryStore(DailyStore):
    """A stored history without copies (see the module docstring)."""

    def __init__(self, spark: SparkSession, store: str, identity: Sequence[str], loaded_col: str):
        super().__init__(spark, store, loaded_col)
        self.identity = list(identity)

    def new_rows(self, loaded: DataFrame) -> DataFrame:
        first = loaded.groupBy(*self.identity).agg(F.min(self.loaded_col).alias(self.loaded_col), F.min(DAY).alias(DAY))
        stored = self.stored()
        if stored is None:
            return first
        known = stored.select(*(F.col(c).alias(f"{c}__") for c in self.identity))
        return first.join(known, [F.col(c).eqNullSafe(F.col(f"{c}__")) for c in self.identity], "left_anti")


class CurrentStateStore(DailyStore):
    """A keyed table of each key's latest-dated values (see the module docstring).

    A day stores its own latest rows per key.  Once ``days_per_base`` days were
    added, the whole table is written as a new base, so that readers combine a
    base with few days.
    """

    def __init__(
        self, spark: SparkSession, store: str, key: str, time: str, value: str, loaded_col: str, days_per_base: int = 16
    ):
        super().__init__(spark, store, loaded_col)
        self.key, self.time, self.value = key, time, value
        self.days_per_base = days_per_base
        self.bases = CommitLog(spark, f"{self.store}/bases")

    def latest_rows(self, rows: DataFrame, *within: str) -> DataFrame:
        """The distinct rows at each key's greatest date (of each ``within``)."""
        columns = [self.key, self.time, self.value, *within]
        dated = rows.where(F.col(self.key).isNotNull() & F.col(self.time).isNotNull()).select(*columns).distinct()
        w = Window.partitionBy(self.key, *within).orderBy(F.col(self.time).desc())
        return dated.withColumn("__r", F.rank().over(w)).where("__r = 1").drop("__r")

    def new_rows(self, loaded: DataFrame) -> DataFrame:
        latest, stored = self.latest_rows(loaded, DAY), self.stored()
        return latest if stored is None else latest.subtract(stored.where(F.col(DAY) == F.lit(self.last_day())).select(latest.columns))

    def merge(self, rows: DataFrame) -> DataFrame:
        out = super().merge(rows)
        number, _, base_run = self.base()
        days, last, run = self.days().where(F.col("run") > base_run).agg(F.count_distinct(DAY), F.max(DAY), F.max("run")).first()
        if days < self.days_per_base:
            return out
        out.write.mode("overwrite").parquet(f"{self.store}/base-{number + 1:06d}")
        self.bases.record(number + 1, f"{last} {run}")
        return self.table()

    def base(self) -> tuple[int, str, int]:
        """Number, last load day and last run of the newest base."""
        number, note = self.bases.last()
        day, run = (note or " 0").split(" ")
        return number, day, int(run)

    def table(self, upto: dt.date | None = None) -> DataFrame:
        number, day, run = self.base()
        use_base = number > 0 and (upto is None or day <= str(upto))
        rows = self.stored(upto, run if use_base else 0)
        if rows is None:
            raise ValueError(f"nothing stored in {self.store} yet")
        rows = rows.drop(DAY)
        if use_base:
            rows = rows.unionByName(self.spark.read.schema(rows.schema).parquet(f"{self.store}/base-{number:06d}"))
        return self.latest_rows(rows)
