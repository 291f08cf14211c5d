"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.session import new_run_folder

if TYPE_CHECKING:  # workers that never see a frame need not hold the package
    import pandas as pd


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


class Workspace:
    """Intermediate tables of one run, written under the shared folder.

    A written table survives lost executors and cuts the lineage of loops.
    ``drop`` deletes a table this workspace wrote once nothing reads it.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = new_run_folder(spark, purpose)
        self.written: dict[int, str] = {}
        self.count = 0

    def save(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        self.count += 1
        path = f"{self.root}/t{self.count}"
        df.write.parquet(path, compression=compression)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.written[id(out)] = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for t in tables:
            path = jvm.org.apache.hadoop.fs.Path(self.written.pop(id(t)))
            path.getFileSystem(conf).delete(path, True)

    def clear(self) -> None:
        """Delete all tables that this workspace still has."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for written in self.written.values():
            path = jvm.org.apache.hadoop.fs.Path(written)
            path.getFileSystem(conf).delete(path, True)
        self.written = {}


def bitmap_bits(ids: DataFrame) -> int:
    """The size of a bitmap for ``probably_in`` that keeps nearly all other rows
    out, up to 32 MB."""
    return min(28, max(16, (16 * ids.count()).bit_length()))


def whole_groups(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Cut key-sorted frames so that each key's rows stay in one frame."""
    import pandas as pd

    held = []
    for f in frames:
        if not len(f):
            continue
        k = f[key].to_numpy()
        if held and held[-1][key].iloc[-1] == k[0] == k[-1]:
            held.append(f)
            continue
        cut = int((k != k[-1]).nonzero()[0][-1]) + 1 if k[0] != k[-1] else 0
        if held and held[-1][key].iloc[-1] != k[0]:
            yield pd.concat(held, ignore_index=True)
            held = []
        if cut:
            yield pd.concat([*held, f.iloc[:cut]], ignore_index=True)
            held = []
        held.append(f.iloc[cut:])
    if held:
        yield pd.concat(held, ignore_index=True)


def map_groups(df: DataFrame, key: str, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``fn`` to frames that hold whole groups of ``key``, many groups
    per call, so that small groups do not pay for a call each."""

    def run(frames):
        for f in whole_groups(frames, key):
            out = fn(f)
            if len(out):
                yield out

    return df.repartition(key).sortWithinPartitions(key).mapInPandas(run, schema)


def group_bounds(keys) -> list[tuple[int, int]]:
    """Start and end of each run of equal values in a sorted array."""
    import numpy as np

    if not len(keys):
        return []
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)]))


def probably_in(rows: DataFrame, ids: DataFrame, key: str, bits: int = 23, others: bool = False) -> DataFrame:
    """Rows whose key may be in ``ids``, so that a join with it moves few
    others; or, with ``others``, the rest: rows whose key is surely not in it.

    ``ids`` sets bits of a bitmap of 2 ** bits places (1 MB by default, however
    many ids there are), which is broadcast.  No row of ``ids`` is lost; with
    very many ids more other rows pass.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << bits)) + 1
    bitmaps = ids.select(place.alias("place")).groupBy(F.expr("bitmap_bucket_number(place)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("set_bits")
    )
    bitmaps = bitmaps.toDF("part__", "set_bits__")
    at = rows.withColumn("place__", place)
    at = at.join(F.broadcast(bitmaps), F.expr("bitmap_bucket_number(place__)") == F.col("part__"), "left")
    octet = F.expr("CAST(conv(hex(substring(set_bits__, CAST(bitmap_bit_position(place__) DIV 8 AS int) + 1, 1)), 16, 10) AS long)")
    bit = F.coalesce(F.getbit(octet, F.expr("CAST(bitmap_bit_position(place__) % 8 AS int)")), F.lit(0))
    return at.where(bit == (0 if others else 1)).select(*(F.col(f"`{c}`") for c in rows.columns))
