"""Exact comparison of two copies of a table.

Both copies are first summed up: rows fall into branches by their key, and each
branch gets a digest of its rows that doesn't depend on their order.  Digests of
branches add up to those of larger branches and of the whole table, and they
are small enough to be stored or sent.  Only rows of branches whose digests
differ are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BRANCHES = 1 << 16


def _hashed(c: Column, kind: T.DataType) -> list[Column]:
    """What to hash of a value so that nulls count: by itself, a null leaves a
    hash as it is, wherever it stands."""
    if isinstance(kind, T.StructType):
        return [c.isNull(), *(x for f in kind for x in _hashed(c[f.name], f.dataType))]
    if isinstance(kind, T.ArrayType):
        return [F.size(c), F.transform(c, lambda x: F.struct(*_hashed(x, kind.elementType)))]
    return [c.isNull(), c]


def branch_of(key: str, branches: int = BRANCHES) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(branches))


def summarise(df: DataFrame, key: str, branches: int = BRANCHES) -> DataFrame:
    """(branch, rows, digest) of every branch that has rows: at most
    ``branches`` rows, however large the table."""
    parts = [x for f in df.schema for x in _hashed(F.col(f"`{f.name}`"), f.dataType)]
    digest = lambda seed: F.sum(F.xxhash64(F.lit(seed), *parts).cast("decimal(38,0)"))
    return df.groupBy(branch_of(key, branches).alias("branch")).agg(F.count("*").alias("rows"), F.array(digest(1), digest(2)).alias("digest"))


def differing_branches(left: DataFrame, right: DataFrame) -> DataFrame:
    """The branches whose summaries differ, or which only one side has."""
    return left.union(right).groupBy("branch").agg(F.count("*").alias("n"), F.count_distinct("rows", "digest").alias("kinds")).where(
        "n < 2 OR kinds > 1"
    ).select("branch")


def differing_keys(left: DataFrame, right: DataFrame, key: str, branches: int = BRANCHES) -> DataFrame:
    """Keys whose rows differ between two tables with the same columns:
    (key, missing_rows, extra_rows).

    Rows are compared as a bag with all their columns: ``missing_rows`` of the
    left table are not in the right one, ``extra_rows`` only there, repetitions
    counted.  Nulls are equal, and so are NaNs.  Rows without a key form one key.
    """
    open_branches = F.broadcast(differing_branches(summarise(left, key, branches), summarise(right, key, branches)))
    names = {c: f"c{i}" for i, c in enumerate(left.columns)}

    def side(df: DataFrame, missing: int) -> DataFrame:
        own = df.join(open_branches, branch_of(key, branches) == F.col("branch"), "left_semi")
        return own.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()), F.lit(missing).alias("missing"))

    # every distinct row is counted on both sides at once, so a hot key's rows stay spread
    surplus = side(left, 1).union(side(right, -1)).groupBy(*names.values()).agg(F.sum("missing").alias("missing")).where("missing <> 0")
    return surplus.groupBy(F.col(names[key]).alias(key)).agg(
        F.sum(F.greatest("missing", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("missing"), F.lit(0))).alias("extra_rows")
    )
