"""Nearest neighbours by inner product from randomly rotated one-bit codes.

The index turns every vector by one random rotation into a longer space and
keeps a bit per coordinate with two scalars: the vector's length, and how well
its code points along it.  Bits and scalars give an estimate of the inner
product with a query and a bound on its error.  A vector is compared exactly
only if its upper bound reaches the lower bounds of enough others.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histsnap.llm.common import Workspace, read_table
from histsnap.llm.vectors import component_type, matrix, unit_rows, usable_vectors

CODE_BITS = 512
FOUND = "query_id long, vec_id long, score double"


def rotation(dimension: int, bits: int) -> np.ndarray:
    """The part of a random rotation that acts on vectors padded with zeros."""
    return np.linalg.qr(np.random.default_rng(11).standard_normal((bits, dimension)))[0].T


def build_index(vectors: DataFrame, dimension: int, kind: type, bits: int) -> DataFrame:
    """Per vector its packed code and the scalars length and alignment."""

    def run(batches):
        turn = rotation(dimension, bits)
        for b in batches:
            if not len(b):
                continue
            x = np.asarray(b.column(1).flatten()).reshape(len(b), dimension)
            z = unit_rows(x.astype(np.float64)) @ turn
            codes = np.packbits(z > 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0), pa.array([r.tobytes() for r in x], pa.binary()), pa.array([c.tobytes() for c in codes], pa.binary()),
                    pa.array(np.linalg.norm(x.astype(np.float64), axis=1)), pa.array(np.abs(z).sum(axis=1) / math.sqrt(bits)),
                ],
                names=["vec_id", "vec", "code", "length", "alignment"],
            )

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(
        run, "vec_id long, vec binary, code binary, length double, alignment double"
    )


def search_block(index: DataFrame, queries: list, k: int, dimension: int, kind: type, bits: int, spread: float) -> DataFrame:
    """The k best candidates of every part of the index for each query."""
    shared = index.sparkSession.sparkContext.broadcast(
        (np.array([r.vec_id for r in queries]), matrix([bytes(r.vec) for r in queries], kind))
    )

    def run(frames):
        ids, q = shared.value
        turned = (q @ rotation(dimension, bits)).astype(np.float32)
        reach = np.linalg.norm(q, axis=1)
        best = [(np.empty(0), np.empty(0, np.int64)) for _ in ids]
        for f in frames:
            x, own = matrix(f.vec, kind), f.vec_id.to_numpy()
            signs = np.unpackbits(np.frombuffer(b"".join(f.code), np.uint8).reshape(len(f), -1), axis=1).astype(np.float32) * 2 - 1
            length, fit = f.length.to_numpy(), f.alignment.to_numpy()
            scale = (length / fit / math.sqrt(bits)).astype(np.float32)
            error = length * np.sqrt(np.maximum(1 - fit**2, 0)) / fit * spread / math.sqrt(bits - 1)
            for a in range(0, len(ids), 256):
                guess = (turned[a : a + 256] @ signs.T) * scale
                for i, row in enumerate(guess, a):
                    margin = error * reach[i]
                    low = row - margin
                    low[own == ids[i]] = -np.inf
                    score, found = best[i]
                    floor = score[-1] if len(score) == k else -np.inf
                    if len(low) > k:
                        floor = max(floor, np.partition(low, -k)[-k])
                    near = np.flatnonzero((row + margin >= floor) & (own != ids[i]))
                    score = np.concatenate([score, x[near] @ q[i]])
                    found = np.concatenate([found, own[near]])
                    keep = np.lexsort((found, -score))[:k]
                    best[i] = score[keep], found[keep]
        sizes = [len(s) for s, _ in best]
        yield pd.DataFrame({
            "query_id": np.repeat(ids, sizes), "vec_id": np.concatenate([v for _, v in best]), "score": np.concatenate([s for s, _ in best]),
        })

    return index.mapInPandas(run, FOUND)


def nearest_neighbours(
    table: DataFrame, every: int = 20, k: int = 20, query_block: int = 16_384, part: int = 8_192, bits: int = CODE_BITS, spread: float = 4.0
) -> DataFrame:
    """The k vectors with the largest inner product for each query, nearest
    first: query_id, rank (from 1), vec_id and score.

    Queries are the rows whose vec_id is divisible by ``every``, candidates all
    other rows; equal scores go to the smaller vec_id.  Vectors that cannot be
    compared take no part.  Queries are broadcast in blocks of at most
    ``query_block``.  ``spread`` is the error bound in standard deviations.
    """
    spark, kind = table.sparkSession, component_type(table)
    vectors, dimension = usable_vectors(table)
    work = Workspace(spark, "vector-search")
    index = work.save(build_index(vectors, dimension, kind, bits))
    queries = index.where(F.col("vec_id") % every == 0).select("vec_id", "vec")
    blocks = max(1, math.ceil(1.1 * queries.count() / query_block))
    index = index.repartition(max(1, math.ceil(index.count() / part)))
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect() if blocks > 1 else queries.collect()
        if own:
            part_found = search_block(index, own, k, dimension, kind, bits, spread)
            found = part_found if found is None else found.union(part_found)
    if found is None:
        found = spark.createDataFrame([], FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, base, "embeddings"))
