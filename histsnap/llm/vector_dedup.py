"""Near-duplicate vectors by descent through a neighbour graph.

Each vector starts with neighbours from small random cells, then meets the
neighbours of its neighbours until few lists change.
Equal vectors are searched as one, which counts for all of them.

A list full of links is saturated: it may have more than it can hold.  So the
vectors meet once more in cells of random planes, where all pairs are compared
that are not yet in one saturated group.  There are so many sets of planes that
two vectors just near enough miss each other in all of them with a chance of at
most 1 - recall.  Links inside a saturated group are counted block by block;
only their number leaves a block, never the pairs.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histsnap.llm.common import Workspace, group_bounds, map_groups, read_table
from histsnap.llm.graph import connected_components
from histsnap.llm.vectors import component_type, matrix, unit_rows, usable_vectors

EDGES = "src long, dst long, sim double"


def _cells(table: DataFrame, dimension: int, planes: int, kind: type) -> DataFrame:
    """Packed vectors, each with a long code of sides of random planes per tree."""

    def run(frames):
        for f in frames:
            x = np.stack(f.embedding.to_numpy()).astype(kind)
            codes = []
            for tree in range(planes // 32):
                normal = np.random.default_rng(tree).standard_normal((dimension, 32))
                codes.append((x @ normal > 0) @ (1 << np.arange(31, -1, -1, dtype=np.int64)))
            yield pd.DataFrame({"vec_id": f.vec_id, "label": f.label, "vec": [r.tobytes() for r in x], "codes": list(np.stack(codes, axis=1))})

    return table.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").mapInPandas(
        run, "vec_id long, label string, vec binary, codes array<long>"
    )


def compare_cells(kind: type, k: int):
    """In each group: for every vector its k nearest of those that are nearer
    than the furthest in its list."""

    def run(f: pd.DataFrame) -> pd.DataFrame:
        x, ids, worst = unit_rows(matrix(f.vec, kind)), f.vec_id.to_numpy(), f.worst.to_numpy()
        src, dst, sim = [], [], []
        for a, z in group_bounds(f.cell.to_numpy()):
            if z - a < 2:
                continue
            s = x[a:z] @ x[a:z].T
            s[ids[a:z, None] == ids[a:z]] = -2
            if z - a > k + 1:
                s[s < np.partition(s, -k, axis=1)[:, [-k]]] = -2
            i, j = np.nonzero(s > worst[a:z, None])
            src.append(ids[a + i])
            dst.append(ids[a + j])
            sim.append(s[i, j])
        if not src:
            return pd.DataFrame({"src": [], "dst": [], "sim": []})
        return pd.DataFrame({"src": np.concatenate(src), "dst": np.concatenate(dst), "sim": np.concatenate(sim)})

    return run


def _in_cells(rows: DataFrame, key: list, size: int) -> DataFrame:
    """``cell`` for rows of one key, at most about ``size`` rows in each."""
    n = rows.groupBy(*key).agg(F.count("*").alias("n"))
    share = F.expr(f"pmod(xxhash64(vec_id, {key[0]}), CAST(ceil(n / {size}) AS int))")
    return rows.join(n, key).withColumn("cell", F.xxhash64(*key, share)).drop("n")


def trees_needed(bits: int, threshold: float, recall: float) -> int:
    """Sets of ``bits`` random planes of which, with a chance of ``recall``, at
    least one has two vectors at the threshold on the same sides throughout."""
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return 1 if meet == 1 else math.ceil(math.log(1 - recall) / math.log(1 - meet))


def block_pairs(rows: DataFrame, key: str, block: int = 1024) -> DataFrame:
    """Rows repeated so that any two rows of a key meet in exactly one ``cell``.
    ``side`` is 0 and 1 for the two blocks of a pair, 2 for a block with itself."""
    sizes = rows.groupBy(key).agg(F.expr(f"CAST(ceil(count(*) / {block}) AS int)").alias("blocks"))
    own = rows.join(sizes, key).withColumn("own", F.expr("CAST(pmod(xxhash64(vec_id), blocks) AS int)"))
    met = own.select("*", F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
    return met.select(
        *(c for c in rows.columns if c != key), F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")).alias("cell"),
        F.expr("CASE WHEN own < other THEN 0 WHEN own > other THEN 1 ELSE 2 END").alias("side"),
    )


def near_blocks(f: pd.DataFrame, kind: type, threshold: float):
    """For each cell, in steps: rows of the left side, rows of the right side,
    which of them are near, and whether the sides are two blocks."""
    x, side = unit_rows(matrix(f.vec, kind)), f.side.to_numpy()
    for a, z in group_bounds(f.cell.to_numpy()):
        left, right = a + np.flatnonzero(side[a:z] != 1), a + np.flatnonzero(side[a:z] != 0)
        for i in range(0, len(left), 512):
            some = left[i : i + 512]
            yield some, right, x[some] @ x[right].T >= threshold, side[a] != 2


def block_links(kind: type, threshold: float):
    """Links of each vector inside a block, or between the two of a pair."""

    def run(f: pd.DataFrame) -> pd.DataFrame:
        ids, copies = f.vec_id.to_numpy(), f.copies.to_numpy()
        n = np.zeros(len(f), np.int64)
        for left, right, near, two in near_blocks(f, kind, threshold):
            near &= ids[left, None] != ids[right]
            n[left] += near @ copies[right]
            if two:
                n[right] += copies[left] @ near
        return pd.DataFrame({"vec_id": ids, "n": n})

    return run


def group_links(kind: type, threshold: float):
    """Pairs of different groups that have a link in a cell."""

    def run(f: pd.DataFrame) -> pd.DataFrame:
        group, found = f.group.to_numpy(), [np.empty((0, 2), np.int64)]
        for left, right, near, _ in near_blocks(f, kind, threshold):
            i, j = np.nonzero(near & (group[left, None] != group[right]))
            pairs = np.stack([group[left[i]], group[right[j]]], axis=1)
            if len(pairs):
                found.append(np.unique(np.sort(pairs, axis=1), axis=0))
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return run


def count_inside(members: DataFrame, kind: type, threshold: float) -> DataFrame:
    """Exact number of links of every vector within its component."""
    pairs = block_pairs(members, "component_id")
    return map_groups(pairs, "cell", block_links(kind, threshold), "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))


def links_of_length(table: DataFrame, dimension: int, threshold: float, k: int, cell: int, rounds: int, recall: float) -> DataFrame:
    """vec_id, component_id and n_links of the vectors with ``dimension`` components."""
    kind = component_type(table)
    work = Workspace(table.sparkSession, "vector-dedup")
    usable, _ = usable_vectors(table, dimension)
    usable = usable.dropDuplicates(["vec_id"])
    bits = f"CAST(greatest(0, ceil(log2(count(*) / {cell / 2}))) AS int)"
    most = usable.groupBy("label").agg(F.expr(bits).alias("bits")).agg(F.max("bits")).first()[0] or 0
    trees = max(4, trees_needed(most, threshold, recall))
    rows = work.save(_cells(usable, dimension, 32 * trees, kind).withColumn("digest", F.sha2("vec", 256)))
    # equal vectors are one, named by the smallest vec_id
    vectors = work.save(rows.groupBy("label", "digest").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("vec").alias("vec"), F.first("codes").alias("codes")
    ))
    counts = vectors.groupBy("label").agg(F.expr(bits).alias("bits"))
    coded = vectors.join(counts, "label")

    def random_cells(trees: int) -> DataFrame:
        one = coded.select(
            "vec_id", "vec", "label", F.lit(-2.0).alias("worst"), "bits",
            F.posexplode(F.slice("codes", 1, trees)).alias("tree", "code"),
        ).withColumn("code", F.expr("shiftright(code, 32 - bits)"))
        return _in_cells(one, ["tree", "code", "label"], cell)

    def nearest(edges: DataFrame) -> DataFrame:
        order = Window.partitionBy("src").orderBy(F.desc("sim"), "dst")
        best = edges.groupBy("src", "dst").agg(F.max("sim").alias("sim"), F.min("fresh").alias("fresh"))
        return best.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k).drop("r")

    def met(cells: DataFrame) -> DataFrame:
        return map_groups(cells.select("cell", "vec_id", "vec", "worst"), "cell", compare_cells(kind, k), EDGES)

    graph = work.save(nearest(met(random_cells(4)).withColumn("fresh", F.lit(1))))
    total = vectors.count()
    for _ in range(rounds):
        changed = graph.where("fresh = 1").select(F.col("src").alias("via")).distinct()
        both = graph.select(F.col("src").alias("via"), F.col("dst").alias("vec_id")).union(
            graph.select(F.col("dst").alias("via"), F.col("src").alias("vec_id"))
        ).union(changed.select("via", F.col("via").alias("vec_id"))).join(changed, "via", "left_semi").distinct()
        worst = graph.groupBy("src").agg(F.expr(f"IF(count(*) = {k}, min(sim), -2D)").alias("worst"))
        carried = vectors.select("vec_id", "vec").join(worst, vectors.vec_id == worst.src, "left").select(
            "vec_id", "vec", F.coalesce("worst", F.lit(-2.0)).alias("worst")
        )
        new = met(_in_cells(both, ["via"], cell).select("cell", "vec_id").join(carried, "vec_id"))
        old = graph
        graph = work.save(nearest(old.withColumn("fresh", F.lit(0)).union(new.withColumn("fresh", F.lit(1)))))
        work.drop(old)
        if graph.where(f"fresh = 1 AND sim >= {threshold}").count() <= 0.001 * total:
            break
    half = graph.where(F.col("sim") >= threshold).select("src", "dst")
    links = work.save(half.union(half.select("dst", "src")).distinct())
    parts = work.save(connected_components(links.select(F.col("src").alias("a"), F.col("dst").alias("b")), work))
    full = links.groupBy(F.col("src").alias("id")).count().where(F.col("count") >= k)
    saturated = work.save(parts.join(full, "id", "left_semi").select("component_id").distinct())
    grouped = parts.join(saturated, "component_id", "left_semi").select(F.col("id").alias("vec_id"), F.col("component_id").alias("group"))
    enough = F.array(*(F.lit(trees_needed(b, threshold, recall)) for b in range(most + 1)))
    placed = coded.join(grouped, "vec_id", "left").select(
        "vec_id", F.coalesce("group", "vec_id").alias("group"), "label", "bits", F.posexplode(F.slice("codes", 1, enough[F.col("bits")])).alias("tree", "code")
    ).select("vec_id", "group", F.expr("xxhash64(tree, shiftright(code, 32 - bits), label)").alias("place"))
    mixed = placed.groupBy("place").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b").select("place")
    pairs = block_pairs(placed.join(mixed, "place", "left_semi"), "place").join(vectors.select("vec_id", "vec"), "vec_id")
    more = work.save(map_groups(pairs, "cell", group_links(kind, threshold), "a long, b long").distinct())
    links = links.union(more).union(more.select("b", "a")).distinct()
    parts = work.save(connected_components(links.select(F.col("src").alias("a"), F.col("dst").alias("b")), work))
    dense = parts.join(saturated.toDF("id"), "id", "left_semi").select("component_id").distinct()
    inside = parts.join(dense, "component_id", "left_semi").withColumnRenamed("id", "vec_id").join(vectors.select("vec_id", "vec", "copies"), "vec_id")
    exact = count_inside(inside, kind, threshold)
    listed = links.join(vectors.select(F.col("vec_id").alias("dst"), "copies"), "dst").groupBy(F.col("src").alias("vec_id")).agg(F.sum("copies").alias("links"))
    answer = vectors.select("vec_id", "label", "digest", "copies").join(parts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    answer = answer.join(listed, "vec_id", "left").join(exact, "vec_id", "left").select(
        "label", "digest", F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("n", "links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return rows.select("vec_id", "label", "digest").join(answer, ["label", "digest"]).select("vec_id", "component_id", "n_links")


def linked_vectors(table: DataFrame, threshold: float = 0.98, k: int = 10, cell: int = 64, rounds: int = 12, recall: float = 0.99) -> DataFrame:
    """One row per vector: vec_id, n_links (other vectors with the same label
    and a cosine of at least ``threshold``), component_id (the smallest vec_id
    reachable by links) and kept (it is that one).

    Vectors of different lengths are never linked; each length is searched by
    itself.  Vectors without a label, and those that cannot be compared, link with
    nothing.  A null vec_id gives a null component and is kept.  Rows that
    repeat a vec_id count as one vector, the first of them in vector order.
    """
    labelled = table.where("label IS NOT NULL AND size(embedding) > 0")
    lengths = [r.d for r in labelled.groupBy(F.size("embedding").alias("d")).count().where("count > 1").orderBy("d").collect()]
    found = [links_of_length(labelled, d, threshold, k, cell, rounds, recall) for d in lengths]
    nothing = table.sparkSession.createDataFrame([], "vec_id long, component_id long, n_links long")
    answer = reduce(DataFrame.union, found) if found else nothing
    if len(found) > 1:
        # a repeated vec_id may have vectors of several lengths
        best = F.max(F.struct("n_links", "component_id")).alias("best")
        answer = answer.groupBy("vec_id").agg(best).select("vec_id", "best.component_id", "best.n_links")
    out = table.select(F.col("vec_id").cast("long")).join(answer, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of near-equal embeddings with the same label."""
    return linked_vectors(read_table(spark, base, "embeddings"))
