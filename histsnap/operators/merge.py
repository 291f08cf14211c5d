"""A keyed table that streams update by appending to it, and its commit log."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap.sources.sinks import hadoop_fs, path_exists, read_text_marker, replace_partitions, write_text_marker


class CommitLog:
    """Numbered commit records under ``<store>/_commits``."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.dir = f"{store.rstrip('/')}/_commits"

    def _names(self) -> list[str]:
        fs, p = hadoop_fs(self.spark, self.dir)
        if not fs.exists(p):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.getPath().getName().isdigit())

    def last(self) -> tuple[int, str | None]:
        """``(commit number, last batch)``; ``(0, None)`` before any commit."""
        names = self._names()
        if not names:
            return 0, None
        return int(names[-1]), read_text_marker(self.spark, f"{self.dir}/{names[-1]}")

    def record(self, number: int, last_batch: str) -> None:
        write_text_marker(self.spark, f"{self.dir}/{number:010d}", last_batch)


class MergeOnReadTable:
    """A keyed table updated by appending deltas and merged when read.

    ``commit(rows, note)`` appends the rows as delta partition ``n`` (replaced
    if commit ``n`` is retried) and records ``n`` with the caller's ``note``,
    so each commit costs only its own rows.  ``table()`` combines the base
    with the deltas committed after it, using ``combine``, a function from the
    stacked rows (with ``__commit``) to the current rows.  Every
    ``compact_every`` commits the combined table is written as a new base
    generation, which bounds the deltas a reader merges.  Deltas written by a
    commit that never recorded itself are ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, combine, compact_every: int = 16):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.combine = combine
        self.compact_every = compact_every
        self.log = CommitLog(spark, f"{self.folder}/_commits")
        self.bases = CommitLog(spark, f"{self.folder}/_bases")

    def last_note(self) -> tuple[int, str | None]:
        return self.log.last()

    def _base(self) -> tuple[int, int]:
        """``(generation, last commit folded into it)``; ``(0, 0)`` before any."""
        gen, text = self.bases.last()
        return (gen, int(text)) if text is not None else (0, 0)

    def _stacked(self, upto: int) -> DataFrame | None:
        gen, folded = self._base()
        text = read_text_marker(self.spark, f"{self.folder}/_columns")
        if text is None:
            return None
        # an explicit schema, since commits may have held no rows
        columns = T.StructType.fromJson(json.loads(text))
        parts = []
        if gen:
            parts.append(self.spark.read.schema(columns).parquet(f"{self.folder}/base-{gen:06d}"))
        if upto > folded and not path_exists(self.spark, f"{self.folder}/delta"):
            parts.append(self.spark.createDataFrame([], columns))
        elif upto > folded:
            deltas = self.spark.read.schema(columns).parquet(f"{self.folder}/delta")
            parts.append(deltas.where((F.col("__commit") > folded) & (F.col("__commit") <= upto)))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def commit(self, rows: DataFrame, note: str) -> int:
        number, _ = self.log.last()
        n = number + 1
        rows = rows.withColumn("__commit", F.lit(n).cast("long"))
        if read_text_marker(self.spark, f"{self.folder}/_columns") is None:
            write_text_marker(self.spark, f"{self.folder}/_columns", rows.schema.json())
        replace_partitions(rows, f"{self.folder}/delta", ["__commit"])
        self.log.record(n, note)
        gen, folded = self._base()
        if n - folded >= self.compact_every:
            self.compact(n)
        return n

    def compact(self, upto: int | None = None) -> None:
        """Fold all recorded deltas into a new base generation."""
        upto = upto if upto is not None else self.log.last()[0]
        stacked = self._stacked(upto)
        if stacked is None:
            return
        gen, _ = self._base()
        current = self.combine(stacked).withColumn("__commit", F.lit(upto).cast("long"))
        current.write.mode("overwrite").parquet(f"{self.folder}/base-{gen + 1:06d}")
        self.bases.record(gen + 1, str(upto))

    def rows(self) -> DataFrame | None:
        """The base and the deltas since, not combined, for callers that go on
        to need few keys; None before any commit."""
        stacked = self._stacked(self.log.last()[0])
        return None if stacked is None else stacked.drop("__commit")

    def table(self) -> DataFrame | None:
        upto, _ = self.log.last()
        stacked = self._stacked(upto)
        return None if stacked is None else self.combine(stacked).drop("__commit")


def needed_from(key: str, time: str, day):
    """``combine`` for histories: the rows that lookups on ``day()`` or later can
    return.  These are each key's latest rows by then and all later ones; rows
    without key or time never match."""

    def combine(stacked: DataFrame) -> DataFrame:
        begun = F.when(F.col(time) <= F.lit(day()), F.col(time))
        latest = stacked.where(F.col(time).isNotNull()).groupBy(key).agg(F.max(begun).alias("__latest"))
        return stacked.join(latest, key).where(F.col("__latest").isNull() | (F.col(time) >= F.col("__latest"))).drop("__latest")

    return combine


def latest_per_key(key: str):
    """``combine`` for upserts: each key's rows from its latest commit."""

    def combine(stacked: DataFrame) -> DataFrame:
        w = Window.partitionBy(key)
        return stacked.withColumn("__last", F.max("__commit").over(w)).where(
            F.col("__commit") == F.col("__last")
        ).drop("__last")

    return combine
