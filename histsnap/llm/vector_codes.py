"""Compression of vectors to short codes by one small codebook per part.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry of its codebook.  The nearest entry is found without comparing
all: every entry has a list of the others, sorted by distance.  The search
walks the list of the best entry so far, jumps to the list of any better one it
meets, and stops at the first entry more than twice as far from the current one
as the vector is, since none behind it can be nearer.

All distances and means are integers, so results don't depend on how the rows
are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.llm.common import Workspace, read_table

SUMS = "part int, entry int, position int, n long, total long"
# components beyond this size would let squared distances overflow
LARGEST = 1 << 18
ROWS_AT_ONCE = 8192


class Codebook:
    """The entries of one part and, for each entry, all entries by distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.near = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.near, axis=1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every row of ``x`` (the lowest number, if equally
        near) and its squared distance.  All rows walk their lists at once."""
        best = np.zeros(len(x), np.int64)
        far = ((x - self.entries[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(x), len(self.entries)), bool)
        visited[:, 0] = True
        step = np.zeros(len(x), np.int64)
        open_rows = np.arange(len(x))
        while len(open_rows):
            # twice the distance is four times its square
            at = best[open_rows], step[open_rows]
            open_rows = open_rows[self.apart[at] <= 4 * far[open_rows]]
            entry = self.near[best[open_rows], step[open_rows]]
            step[open_rows] += 1
            new = ~visited[open_rows, entry]
            rows, entry = open_rows[new], entry[new]
            visited[rows, entry] = True
            d = ((x[rows] - self.entries[entry]) ** 2).sum(axis=1)
            better = (d < far[rows]) | ((d == far[rows]) & (entry < best[rows]))
            rows = rows[better]
            best[rows], far[rows], step[rows] = entry[better], d[better], 0
            open_rows = open_rows[step[open_rows] < len(self.entries)]
        return best, far


def whole_numbers(vectors: pa.Array, length: int, scale: int) -> np.ndarray:
    """Vectors of one length as floor(scale * component)."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * flat).astype(np.int64).reshape(len(vectors), length)


def parts_of(x: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.array_split(x, parts, axis=1)


def usable(table: DataFrame) -> DataFrame:
    """Rows whose vector has finite components only, none beyond ``LARGEST``
    (NaN counts as larger than any number)."""
    return table.where(F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False))))


def learn_codebooks(vectors: DataFrame, length: int, parts: int = 16, size: int = 64, rounds: int = 2, scale: int = 256) -> list[Codebook]:
    """A codebook for each part of the vectors (vec_id, embedding), all of
    ``length`` components.

    The entries start as the vectors with the ``size`` smallest vec_ids.  In
    each round all parts go to their nearest entry, which then becomes their
    mean, rounded down; an entry without parts stays as it is.
    """
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(size).select("embedding").toArrow()["embedding"]
    books = [Codebook(p) for p in parts_of(whole_numbers(first.combine_chunks(), length, scale), parts)]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = [np.zeros(len(b.entries), np.int64) for b in books]
        total = [np.zeros_like(b.entries) for b in books]
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                x = whole_numbers(whole.column(0).slice(at, ROWS_AT_ONCE), length, scale)
                for i, part in enumerate(parts_of(x, parts)):
                    entry, _ = books[i].nearest(part)
                    n[i] += np.bincount(entry, minlength=len(n[i]))
                    np.add.at(total[i], entry, part)
        rows = [(p, e, c, n[p][e], total[p][e, c]) for p in range(parts) for e in np.flatnonzero(n[p]) for c in range(total[p].shape[1])]
        columns = np.array(rows, np.int64).reshape(-1, 5).T.copy()
        kinds = [pa.int32()] * 3 + [pa.int64()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)], names=["part", "entry", "position", "n", "total"])

    for _ in range(rounds):
        found = vectors.select("embedding").mapInArrow(sums, SUMS).groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        new = [b.entries.copy() for b in books]
        for r in found.collect():  # one row per component of the codebooks
            new[r.part][r.entry, r.position] = r.total // r.n
        books = [Codebook(e) for e in new]
    return books


def encode(vectors: DataFrame, books: list[Codebook], length: int, scale: int = 256) -> DataFrame:
    """The columns of ``vectors`` but embedding, with ``codes`` (one byte per
    part) and ``error``, the squared distance between the vector's whole numbers
    and the entries."""
    kept = [c for c in vectors.columns if c != "embedding"]
    schema = vectors.select(*(F.col(f"`{c}`") for c in kept)).schema.add("codes", "binary").add("error", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                b = whole.slice(at, ROWS_AT_ONCE)
                found = [book.nearest(p) for book, p in zip(books, parts_of(whole_numbers(b.column(b.num_columns - 1), length, scale), len(books)))]
                codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
                error = sum(far for _, far in found)
                yield pa.RecordBatch.from_arrays(
                    [*b.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], names=schema.names
                )

    return vectors.select(*(F.col(f"`{c}`") for c in kept), "embedding").mapInArrow(run, schema)


def decode(codes: bytes, books: list[Codebook], scale: int = 256) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([b.entries[c] for b, c in zip(books, codes)]) / scale


def compress(table: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2, scale: int = 256) -> DataFrame:
    """Codes of all vectors: vec_id, label, codes, error and codebooks_sha256,
    the digest of the codebooks' numbers.

    Left out are vectors that are null, hold null or non-finite components, or
    components beyond 262,144.  Vectors of different lengths get codebooks of
    their own; lengths that ``parts`` doesn't divide give parts that differ by
    one.  Repeated rows are coded each.  ``size`` is at most 256.
    """
    own = usable(table.select(F.col("vec_id").cast("long"), "label", "embedding"))
    found = None
    for r in own.groupBy(F.size("embedding").alias("length")).count().orderBy("length").toLocalIterator():
        same = own.where(F.size("embedding") == r.length)
        books = learn_codebooks(same, r.length, parts, size, rounds, scale)
        numbers = ",".join(str(v) for b in books for v in b.entries.ravel().tolist())
        coded = encode(same, books, r.length, scale).withColumn("codebooks_sha256", F.lit(hashlib.sha256(numbers.encode()).hexdigest()))
        found = coded if found is None else found.union(coded)
    if found is None:
        return own.select("vec_id", "label", F.lit(b"").alias("codes"), F.lit(0).cast("long").alias("error"), F.lit("").alias("codebooks_sha256"))
    return found


def compressed_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The code of every embedding in hexadecimal digits, its error and the
    error of all embeddings with its label (null if beyond a long)."""
    coded = Workspace(spark, "vector-codes").save(compress(read_table(spark, base, "embeddings")))
    by_label = coded.groupBy(F.col("label").alias("same_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", "codebooks_sha256"
    )
