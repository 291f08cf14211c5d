"""Joins of lookups: attribute joins on the entity key and as-of joins with a
cutoff per probe row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap.functions.timecols import time_as_comparable
from histsnap.functions.values import common_type
from histsnap.history import History
from histsnap.sources.sinks import read_text_marker, write_text_marker

JOIN_MODES = ("inner", "full")


def join_on_key(frames: Sequence[DataFrame], key: str, how: str = "inner") -> DataFrame:
    """Join frames whose first column is the entity key, in list order.

    Each frame's key is renamed to ``key``; the other columns must have
    distinct names.  ``inner`` keeps keys present in every frame, ``full``
    keeps keys present in any (absent frames give nulls).  A key with
    m1, ..., mN rows yields m1 x ... x mN rows either way.

    Every join is on the same key, so when the inputs come hash-partitioned by
    it (as backward lookups do) the inner joins reuse that partitioning.
    """
    if how not in JOIN_MODES:
        raise ValueError(f"how must be one of {JOIN_MODES}, got {how!r}")
    if not frames:
        raise ValueError("at least one frame is needed")
    renamed = []
    seen: set[str] = {key}
    for f in frames:
        first = f.columns[0]
        if first != key:
            if key in f.columns:
                raise ValueError(f"column {key!r} already exists besides the key {first!r}")
            f = f.withColumnRenamed(first, key)
        for c in f.columns[1:]:
            if c in seen:
                raise ValueError(f"duplicate output column {c!r}")
            seen.add(c)
        renamed.append(f)
    out = renamed[0]
    for f in renamed[1:]:
        out = out.join(f, key, how)
    return out


def join_attributes(lookups: Sequence[DataFrame], how: str = "inner") -> DataFrame:
    """Join as-of lookups ``(key, value...)`` on the key, in list order.

    The key takes the first lookup's key name; key names of later lookups may
    differ.  See ``join_on_key``.
    """
    if not lookups:
        raise ValueError("at least one lookup is needed")
    return join_on_key(lookups, lookups[0].columns[0], how)


class AsOfIndex:
    """A history prepared for as-of joins with a cutoff per probe row.

    ``dates`` holds the distinct non-null ``(key, time)`` pairs (reduced
    map-side, so a key costs its distinct dates, not its rows) and ``rows``
    the rows that can match.  ``materialize`` writes both to a folder so that
    repeated joins, such as one per streaming micro-batch, reuse them instead
    of rescanning the history; ``for_probes`` then picks the part a join needs.
    """

    def __init__(self, h: History, dates: DataFrame | None = None, rows: DataFrame | None = None, buckets: int = 1):
        self.h = h
        self.buckets = buckets
        dtype = h.time_type
        self.key_type = h.df.schema[h.key].dataType
        nonnull = h.df.where(F.col(h.key).isNotNull() & F.col(h.time).isNotNull())
        self.dates = dates if dates is not None else (
            nonnull.select(F.col(h.key).alias("__k"), time_as_comparable(F.col(h.time), dtype).alias("__pt")).distinct()
        )
        self.rows = rows if rows is not None else nonnull.select(
            F.col(h.key).alias("__k"),
            time_as_comparable(F.col(h.time), dtype).alias("__t_star"),
            F.col(h.time).alias("__t_orig"),
            F.col(h.value).alias("__v"),
        )

    def materialize(self, folder: str, bucket_rows: int = 1_000_000) -> "AsOfIndex":
        """Write the prepared frames under ``folder`` and read them back.

        Both are divided by key into buckets of about ``bucket_rows`` rows, at
        most 10,000 of them; ``for_probes`` reads only those it needs.  A folder
        that holds a whole index already is used as it is.
        """
        spark, done = self.h.df.sparkSession, f"{folder}/buckets"
        stored = read_text_marker(spark, done)
        if stored is None:
            stored = str(min(10_000, self.rows.count() // bucket_rows + 1))
            for name, frame in (("dates", self.dates), ("rows", self.rows)):
                placed = frame.withColumn("__bucket", self._bucket("__k", int(stored)))
                placed.hint("rebalance", "__bucket").write.mode("overwrite").partitionBy("__bucket").parquet(f"{folder}/{name}")
            write_text_marker(spark, done, stored)
        schemas = (T.StructType([*f.schema, T.StructField("__bucket", T.IntegerType())]) for f in (self.dates, self.rows))
        dates, rows = (spark.read.schema(s).parquet(f"{folder}/{n}") for s, n in zip(schemas, ("dates", "rows")))
        return AsOfIndex(self.h, dates, rows, int(stored))

    def _bucket(self, key, buckets: int):
        return F.pmod(F.xxhash64(F.col(key).try_cast(self.key_type)), F.lit(buckets)).cast("int")

    def for_probes(self, probes: DataFrame, probe_key: str) -> "AsOfIndex":
        """The part of a stored index that holds the keys of ``probes``, which are
        broadcast: rows of other keys are not moved.  ``probes`` should be few,
        such as those of one micro-batch."""
        known = probes.where(F.col(probe_key).isNotNull())
        asked = known.select(self._bucket(probe_key, self.buckets).alias("b")).distinct()
        near = F.col("__bucket").isin([r.b for r in asked.collect()])
        keys = F.broadcast(known.select(F.col(probe_key).try_cast(self.key_type).alias("__k")).distinct())
        dates, rows = (f.where(near).drop("__bucket").join(keys, "__k", "left_semi") for f in (self.dates, self.rows))
        return AsOfIndex(self.h, dates, rows)

    def latest_times(self, probes: DataFrame, probe_key: str, probe_time: str, partitions: int | None = None) -> DataFrame:
        """For every distinct non-null ``(key, probe time)``: ``t*``, the key's
        greatest history time on or before the probe time (null if none).

        Returns columns ``__k, __pt, __t_star``.  Probes are reduced to
        distinct ``(key, time)`` pairs too, then merged with the history's
        dates in one window per key ordered by time: a probe takes the running
        maximum of history times up to and including its own time.  No pairs
        of probe and history rows are ever formed.
        """
        dtype = self.h.time_type
        hist = self.dates.select("__k", "__pt", F.lit(True).alias("__is_hist"))
        asked = (
            probes.where(F.col(probe_key).isNotNull() & F.col(probe_time).isNotNull())
            .select(
                F.col(probe_key).try_cast(self.key_type).alias("__k"),
                time_as_comparable(F.col(probe_time), dtype).alias("__pt"),
            )
            .distinct()
            .withColumn("__is_hist", F.lit(False))
        )
        w = Window.partitionBy("__k").orderBy("__pt").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        merged = hist.unionByName(asked)
        if partitions is not None:
            merged = merged.repartition(partitions, "__k")
        merged = merged.withColumn("__t_star", F.max(F.when(F.col("__is_hist"), F.col("__pt"))).over(w))
        return merged.where(~F.col("__is_hist")).select("__k", "__pt", "__t_star")

    def join(
        self,
        probes: DataFrame,
        probe_key: str,
        probe_time: str,
        value_name: str | None = None,
        time_name: str | None = None,
        partitions: int | None = None,
    ) -> DataFrame:
        """Left as-of join of ``probes``; see ``asof_join``."""
        h = self.h
        value_name = value_name or h.value
        for c in (value_name, time_name):
            if c is not None and c in probes.columns:
                raise ValueError(f"column {c!r} already exists in the probes")
        latest = self.latest_times(probes, probe_key, probe_time, partitions).where(F.col("__t_star").isNotNull())
        matches = latest.join(self.rows, ["__k", "__t_star"], "inner")
        p = probes.alias("__p")
        cond = (F.col(probe_key).try_cast(self.key_type) == F.col("__k")) & (
            time_as_comparable(F.col(probe_time), h.time_type) == F.col("__pt")
        )
        joined = p.join(matches, cond, "left")
        cols = [F.col(f"__p.{c}") for c in probes.columns] + [F.col("__v").alias(value_name)]
        if time_name is not None:
            cols.append(F.col("__t_orig").alias(time_name))
        return joined.select(*cols)


def asof_join(
    probes: DataFrame,
    probe_key: str,
    probe_time: str,
    h: History,
    value_name: str | None = None,
    time_name: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Left as-of join with a cutoff per probe row.

    Each probe row gets every history row of its key at ``t*``, the key's
    greatest time on or before the probe's own time (inclusive), copies kept
    and values as stored.  A probe without a match (null or unknown key, or a
    time before the key's first row) appears once with nulls.  The output is
    the probe's columns, then the value as ``value_name`` and ``t*`` as
    ``time_name`` (omitted when ``None``).

    Both lookups of the plan are equi-joins on ``(key, time)``, so the rows of
    a hot key spread over tasks by time.  ``partitions`` sets over how many tasks
    the keys are spread when their dates are put in order; by default Spark goes
    by the size of the shuffled data, which is small for very many similar dates.
    """
    return AsOfIndex(h).join(probes, probe_key, probe_time, value_name, time_name, partitions)


def asof_join_many(
    probes: DataFrame,
    probe_key: str,
    probe_time: str,
    histories: Sequence[History],
    value_names: Sequence[str] | None = None,
) -> DataFrame:
    """Left as-of join of several histories at once, a cutoff per probe row.

    Per probe row and history, the matches are the history's rows of the key
    at its greatest time on or before the probe's time; the output has one
    row per combination of matches (the product), an empty match set counting
    as one null.  Columns: the probe's, then one value per history.

    The latest times of every history come from one window per key over the
    union of all histories' distinct ``(key, time)`` pairs and the probes'
    distinct pairs, so the probes are ordered once however many histories
    there are.
    """
    if not histories:
        raise ValueError("at least one history is needed")
    names = list(value_names or [h.value for h in histories])
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate value names {names}")
    for c in names:
        if c in probes.columns:
            raise ValueError(f"column {c!r} already exists in the probes")
    key_type = common_type(histories[0].df.sparkSession, [h.df.schema[h.key].dataType for h in histories])
    dtype = histories[0].time_type
    for h in histories:
        if type(h.time_type) is not type(dtype):
            raise ValueError("all histories need the same time type")

    def dated(h: History, tag: int) -> DataFrame:
        return (
            h.df.where(F.col(h.key).isNotNull() & F.col(h.time).isNotNull())
            .select(F.col(h.key).cast(key_type).alias("__k"), time_as_comparable(F.col(h.time), dtype).alias("__pt"))
            .distinct()
            .withColumn("__tag", F.lit(tag))
        )

    asked = (
        probes.where(F.col(probe_key).isNotNull() & F.col(probe_time).isNotNull())
        .select(F.col(probe_key).try_cast(key_type).alias("__k"), time_as_comparable(F.col(probe_time), dtype).alias("__pt"))
        .distinct()
        .withColumn("__tag", F.lit(-1))
    )
    merged = asked
    for i, h in enumerate(histories):
        merged = merged.unionByName(dated(h, i))
    w = Window.partitionBy("__k").orderBy("__pt").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = merged.select(
        "__k",
        "__pt",
        "__tag",
        *[F.max(F.when(F.col("__tag") == i, F.col("__pt"))).over(w).alias(f"__t{i}") for i in range(len(histories))],
    ).where(F.col("__tag") == -1)
    answers = latest.drop("__tag")
    for i, (h, name) in enumerate(zip(histories, names)):
        rows = h.df.where(F.col(h.key).isNotNull() & F.col(h.time).isNotNull()).select(
            F.col(h.key).cast(key_type).alias("__k"),
            time_as_comparable(F.col(h.time), dtype).alias(f"__t{i}"),
            F.col(h.value).alias(name),
        )
        answers = answers.join(rows, ["__k", f"__t{i}"], "left")
    answers = answers.select("__k", "__pt", *names)
    p = probes.alias("__p")
    cond = (F.col(probe_key).try_cast(key_type) == F.col("__k")) & (
        time_as_comparable(F.col(probe_time), dtype) == F.col("__pt")
    )
    return p.join(answers, cond, "left").select(*[F.col(f"__p.{c}") for c in probes.columns], *names)
