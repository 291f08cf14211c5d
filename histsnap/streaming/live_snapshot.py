"""A snapshot kept current while history rows stream in.

Rows of several histories arrive as files.  One streaming query reads all of
them (a union of the sources, each row tagged with its history) and, per
micro-batch:

1. appends the rows to the stored histories (once, also if the micro-batch is
   replayed).  Every few micro-batches these are cut down to what a later
   refresh can need: each key's rows in force and those dated ahead.  So what a
   micro-batch reads doesn't grow with the age of the histories;
2. refreshes the keyed snapshot as of the current date (or a fixed cutoff).
   Only the keys in the micro-batch are recomputed, from their stored rows,
   and appended; they replace the keys' previous rows when the table is read
   (merge-on-read, compacted every few micro-batches).  Adding rows never
   removes a key from an inner snapshot, so this is exact.  On a new day the
   keys with rows dated since the last refresh are recomputed as well; reading
   the snapshot does this too, so it is current even if nothing arrives.  The
   cutoff never moves back.

Every applied micro-batch is recorded with its cutoff and generation in a
commit log; a replayed micro-batch that was recorded is skipped.
"""

from __future__ import annotations

import datetime as dt
import threading
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap.history import bind_roles
from histsnap.operators.merge import CommitLog, MergeOnReadTable, latest_per_key, needed_from
from histsnap.plans.snapshot import snapshot


def run_live_snapshot(
    spark: SparkSession,
    sources: Sequence[tuple[str, str, T.StructType]],
    store: str,
    key: int = 0,
    time: int = 1,
    value: int = 2,
    cutoff: dt.date | None = None,
    max_files_per_trigger: int = 2,
    available_now: bool = True,
    compact_every: int = 16,
):
    """Stream ``(name, landing folder, schema)`` sources into ``store``.

    Positions bind the roles of every source.  ``cutoff=None`` means the
    current date at each refresh.  Returns ``(query, snapshot reader)``; the
    snapshot is keyed, values in source order.
    """
    if not sources:
        raise ValueError("at least one source is needed")
    roles = []
    for name, _, schema in sources:
        cols = schema.fieldNames()
        roles.append((name, cols[key], cols[time], cols[value], schema))
    key_name = roles[0][1]
    key_type = roles[0][4][roles[0][1]].dataType
    value_fields = [(v, schema[v].dataType) for _, _, _, v, schema in roles]
    if len({v for v, _ in value_fields}) != len(value_fields):
        raise ValueError("value column names must differ between sources")

    streams = []
    for (name, k, t, v, schema), (_, landing, _) in zip(roles, sources):
        s = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("recursiveFileLookup", "true")
            .parquet(landing)
        )
        cols = [F.lit(name).alias("__source"), F.col(k).cast(key_type).alias(key_name), F.col(t).alias("__time")]
        for vn, vt in value_fields:
            cols.append((F.col(v) if vn == v else F.lit(None)).cast(vt).alias(vn))
        streams.append(s.select(*cols))
    unioned = reduce(lambda a, b: a.unionByName(b), streams)

    snap_dir = f"{store}/snapshot"
    commits = CommitLog(spark, snap_dir)

    def generation(gen: int) -> MergeOnReadTable:
        return MergeOnReadTable(spark, f"{snap_dir}/gen-{gen:06d}", latest_per_key(key_name), compact_every)

    def last_commit():
        number, text = commits.last()
        if text is None:
            return number, None, None, 0
        batch, day, gen = text.split("|")
        return number, int(batch), day, int(gen)

    def refresh_day() -> dt.date:
        last_day = last_commit()[2]
        day = cutoff or dt.date.today()
        return max(day, dt.date.fromisoformat(last_day)) if last_day else day

    if cutoff is not None and refresh_day() > cutoff:
        raise ValueError(f"the stored snapshot is already as of {refresh_day()}, later than {cutoff}")
    needed = needed_from(key_name, "__time", refresh_day)
    stores = {name: MergeOnReadTable(spark, f"{store}/history/{name}", needed, compact_every) for name, *_ in roles}

    def stored(name: str, v: str, vt: T.DataType) -> DataFrame:
        rows = stores[name].rows()
        if rows is not None:
            return rows
        return spark.createDataFrame([], T.StructType([T.StructField(key_name, key_type), T.StructField("__time", T.DateType()), T.StructField(v, vt)]))

    lock = threading.RLock()

    def bring_up_to_date(arrived: DataFrame | None, batch_id: int) -> None:
        """Recompute the keys that arrived, and those whose rows took effect
        since the last commit's day; all keys the first time."""
        number, _, last_day, gen = last_commit()
        d = refresh_day()
        since = dt.date.fromisoformat(last_day) if last_day else None
        full = since is None
        histories = [(name, stored(name, vn, vt)) for (name, *_), (vn, vt) in zip(roles, value_fields)]
        touched = [] if arrived is None else [arrived.select(key_name)]
        if not full and since < d:
            touched += [df.where((F.col("__time") > F.lit(since)) & (F.col("__time") <= F.lit(d))).select(key_name) for _, df in histories]
        if not full:
            keys = reduce(lambda a, b: a.union(b), touched).where(F.col(key_name).isNotNull()).distinct()
            histories = [(name, df.join(keys, key_name, "left_semi")) for name, df in histories]
        snap = snapshot([bind_roles(df, 0, 1, 2, name=name) for name, df in histories], d, keep_key=True)
        # The touched keys' new rows replace their old ones when read.
        generation(gen + full).commit(snap, str(batch_id))
        commits.record(number + 1, f"{batch_id}|{d.isoformat()}|{gen + full}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        with lock:
            _, last_batch, _, _ = last_commit()
            if last_batch is not None and last_batch >= batch_id:
                return
            for (name, *_), (vn, _) in zip(roles, value_fields):
                _, applied = stores[name].last_note()
                if applied is None or int(applied) < batch_id:
                    stores[name].commit(batch.where(F.col("__source") == name).select(key_name, "__time", vn), str(batch_id))
            bring_up_to_date(batch, batch_id)

    writer = unioned.writeStream.option("checkpointLocation", f"{store}/checkpoint").foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()

    def read() -> DataFrame:
        """The snapshot as of today, also if nothing arrived since yesterday."""
        with lock:
            _, last_batch, last_day, gen = last_commit()
            if last_batch is None:
                raise ValueError("no snapshot committed yet")
            if last_day != refresh_day().isoformat():
                bring_up_to_date(None, last_batch)
                gen = last_commit()[3]
            return generation(gen).table()

    return query, read
