"""Near-duplicate documents by a chosen-path set similarity join.

Every document has a set of five-word shingles and, from it, one minwise token
for each of many hash functions.  A tree starts with all documents in its root.
A node with many documents branches: it picks hash functions (1/threshold of
them on average) and sends each document to a child for the token it has there,
so similar documents keep meeting and others part.  A node with few documents
is compared exhaustively.  Independent trees repeat this until the chance to
miss a link is small.

A first, quick search with one branch a node joins most of each large group.
The full search then skips pairs that are joined already, and with them every
node in which all documents are.

Comparisons have two steps: minwise tokens find the documents of a node that
may be similar, then the full sets of only those are fetched and compared.
Inside a group that is already linked no further pairs are compared, and what
leaves a group is a spanning set of links, never all of its pairs.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.llm.common import Workspace, group_bounds, map_groups, probably_in, read_table
from histsnap.llm.graph import connected_components
from histsnap.llm.words import shingles

FUNCTIONS = 128  # minwise hash functions
SKETCHED = "doc_id long, n_shingles long, set_digest string, tokens binary, sketch binary"


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Per document the size and digest of its set, its minwise tokens (four
    bytes each) and one byte of each token for quick comparisons."""

    def run(batches):
        odd = np.random.default_rng(7).integers(1, 2**63, FUNCTIONS, dtype=np.uint64) | np.uint64(1)
        for b in batches:
            n, digest, tokens, sketch = [], [], [], []
            for text in b.column(1):
                own = shingles(text.as_py())
                n.append(len(own))
                digest.append(hashlib.sha256(own.tobytes()).hexdigest() if len(own) else None)
                low = np.fromiter(((own * m).min() for m in odd), np.uint64, FUNCTIONS) if len(own) else np.empty(0, np.uint64)
                low = (low >> np.uint64(8)).astype("<u4")
                tokens.append(low.tobytes())
                sketch.append((low & 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(digest, pa.string()), pa.array(tokens, pa.binary()), pa.array(sketch, pa.binary())],
                names=["doc_id", "n_shingles", "set_digest", "tokens", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, SKETCHED)


def trees_needed(threshold: float, depth: int, recall: float) -> int:
    """Trees of which, with a chance of ``recall``, at least one keeps a pair at
    the threshold together for ``depth`` levels."""
    second, lost = min(1.0, 1 / threshold - 1), 0.0
    for _ in range(depth):
        one = 1 - threshold * (1 - lost)
        lost = one * (1 - second + second * one)
    return math.ceil(math.log(1 - recall) / math.log(lost)) if lost > 0 else 1


def branches(members: DataFrame, threshold: float, quick: bool) -> DataFrame:
    """Children (node, doc_id, part) of nodes; one of each node if ``quick``."""
    second = F.expr(f"pmod(xxhash64(node, 'branches'), 1000) < {0 if quick else round(1000 / threshold) - 1000}")
    picks = F.when(second, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    out = members.select("doc_id", "part", "node", "tokens", F.explode(picks).alias("pick"))
    out = out.withColumn("f", F.expr(f"CAST(pmod(xxhash64(node, pick), {FUNCTIONS}) AS int)"))
    return out.select(F.expr("xxhash64(node, f, substring(tokens, 4 * f + 1, 4))").alias("node"), "doc_id", "part")


def cut_nodes(large: DataFrame, node_limit: int) -> DataFrame:
    """(node, doc_id) of small nodes in which every document outside the main
    part of a large node meets all documents of that node."""
    shares, blocks = (f"CAST(ceil(2 * {n} / {node_limit}) AS int)" for n in ("n", "others"))
    share, block = f"pmod(xxhash64(doc_id, node), {shares})", f"pmod(xxhash64(doc_id, node, 1), {blocks})"
    everyone = large.select("node", "doc_id", F.expr(share).cast("int").alias("i"), F.explode(F.expr(f"sequence(0, {blocks} - 1)")).alias("j"))
    others = large.where("part <> main").select(
        "node", "doc_id", F.explode(F.expr(f"sequence(0, {shares} - 1)")).alias("i"), F.expr(block).cast("int").alias("j")
    )
    return everyone.union(others).select(F.xxhash64("node", "i", "j").alias("node"), "doc_id").distinct()


def small_nodes(sets: DataFrame, work: Workspace, trees: int, threshold: float, node_limit: int, max_depth: int, quick: bool) -> DataFrame:
    """(node, doc_id) of every node small enough to compare exhaustively.

    ``part`` names what a document is joined with already; nodes of one part
    are left out.  A large node is cut into small ones if few of its documents
    are outside its main part, or if it is still large at ``max_depth``.  Only
    documents of other large nodes carry their tokens on.
    """
    roots = sets.select("doc_id", "part", "tokens", F.explode(F.expr(f"sequence(1L, {trees}L)")).alias("node"))
    members, leaves = branches(roots, threshold, quick), []
    for depth in range(1, max_depth + 1):
        parts = members.groupBy("node", "part").agg(F.count("*").alias("m"), F.min("doc_id").alias("first"))
        sizes = parts.groupBy("node").agg(F.sum("m").alias("n"), F.max(F.struct("m", "part")).alias("top"), F.min("first").alias("first"))
        sizes = sizes.select("node", "n", "first", F.col("top.part").alias("main"), (F.col("n") - F.col("top.m")).alias("others"))
        level = work.save(members.join(sizes.where("others > 0"), "node"))
        leaves.append(level.where(F.col("n") <= node_limit).select("node", "doc_id"))
        large = level.where(F.col("n") > node_limit)
        if large.isEmpty():
            break
        if depth == max_depth and quick:
            # shares, each compared with the same first document as well
            share = F.expr(f"pmod(xxhash64(doc_id, node), CAST(ceil(2 * n / {node_limit}) AS int))")
            cut = large.select(F.xxhash64("node", share).alias("node"), "doc_id", "first")
            leaves.append(cut.select("node", "doc_id").union(cut.select("node", "first")).distinct())
            break
        few = F.lit(depth == max_depth) | (F.col("n") * F.col("others") <= node_limit**2)
        leaves.append(cut_nodes(large.where(few), node_limit))
        large = large.where(~few)
        if large.isEmpty():
            break
        sets = work.save(sets.select("doc_id", "tokens").join(large.select("doc_id").distinct(), "doc_id", "left_semi"))
        members = branches(large.select("node", "doc_id", "part").join(sets, "doc_id"), threshold, quick)
    out = leaves[0]
    for more in leaves[1:]:
        out = out.union(more)
    return out


def _components(linked: np.ndarray) -> np.ndarray:
    """A label per row of a symmetric boolean matrix."""
    label = np.full(len(linked), -1)
    for i in range(len(linked)):
        if label[i] >= 0:
            continue
        label[i], front = i, [i]
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & (label < 0))
            label[front] = i
    return label


def candidate_groups(least: float):
    """From small nodes to groups of possibly similar documents that are not
    all joined yet.  Equal groups of different nodes get equal names, so that
    they are compared once."""

    def run(f: pd.DataFrame) -> pd.DataFrame:
        names, members = [], []
        docs, part = f.doc_id.to_numpy(), f.part.to_numpy()
        rows = np.frombuffer(b"".join(f.sketch), np.uint8).reshape(len(f), FUNCTIONS)
        for a, z in group_bounds(f.node.to_numpy()):
            x = rows[a:z]
            need = least * FUNCTIONS
            if z - a == 2:
                label = np.zeros(2, int) if part[a] != part[a + 1] and (x[0] == x[1]).sum() >= need else np.arange(2)
            else:
                same = np.empty((z - a, z - a), bool)
                for i in range(0, z - a, 64):
                    same[i : i + 64] = (x[i : i + 64, None] == x).sum(axis=2) >= need
                label = _components(same & (part[a:z, None] != part[a:z]))
            for k in np.unique(label):
                own = np.sort(docs[a:z][label == k])
                if len(own) > 1:
                    names.append(np.full(len(own), xxhash.xxh3_64_intdigest(own.tobytes()), np.uint64).view(np.int64))
                    members.append(own)
        if not names:
            return pd.DataFrame({"candidates": [], "doc_id": []}, dtype="int64")
        return pd.DataFrame({"candidates": np.concatenate(names), "doc_id": np.concatenate(members)})

    return run


def confirmed_links(threshold_pct: int):
    """Compare the full sets of each group: every document in turn against
    those not yet linked to it.  Returns links that span the linked parts."""

    def run(f: pd.DataFrame) -> pd.DataFrame:
        a_out, b_out = [], []
        docs, keys = f.doc_id.to_numpy(), f.candidates.to_numpy()
        for a, z in group_bounds(keys):
            sets = [shingles(t) for t in f.text.iloc[a:z]]
            size = np.array([len(s) for s in sets])
            distinct, number = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.cumsum(size) - size
            part = f.part.to_numpy()[a:z].copy()
            seen = np.zeros(len(distinct), bool)
            for i in range(z - a - 1):
                own = number[starts[i] : starts[i] + size[i]]
                seen[own] = True
                later = i + 1 + np.flatnonzero(part[i + 1 :] != part[i])
                fits = (100 * np.minimum(size[later], size[i]) >= threshold_pct * np.maximum(size[later], size[i]))
                for j in later[fits]:
                    if part[j] == part[i]:
                        continue
                    both = np.count_nonzero(seen[number[starts[j] : starts[j] + size[j]]])
                    if 100 * both >= threshold_pct * (size[i] + size[j] - both):
                        part[part == part[j]] = part[i]
                        a_out.append(docs[a + i])
                        b_out.append(docs[a + j])
                seen[own] = False
        return pd.DataFrame({"a": np.array(a_out, "int64"), "b": np.array(b_out, "int64")})

    return run


def near_duplicates(
    docs: DataFrame, threshold_pct: int = 75, recall: float = 0.99, node_limit: int = 1000, max_depth: int = 12
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest
    doc_id linked to it directly or through others) and kept (it is the
    smallest itself).

    Documents are linked if their shingle sets have at least threshold_pct
    percent of their union in common; a pair with just that much is found with
    a chance of at least ``recall``.  Documents without words link with
    nothing.  A null doc_id takes no part: its component_id is null and it is
    kept.  Rows that repeat a doc_id get the answer of that document.
    """
    work = Workspace(docs.sparkSession, "near-dedup")
    threshold = threshold_pct / 100
    sketches = work.save(sketch_documents(docs))
    usable = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    # equal sets are one class, searched by its smallest document
    classes = usable.groupBy("set_digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    sets = usable.join(classes, "set_digest").where("doc_id = first").dropDuplicates(["set_digest"])
    sets = work.save(sets.select("doc_id", "tokens", "sketch"))
    # a pair at the threshold agrees in this share of tokens or more, but for a few in a million
    least = threshold - 4.5 * (threshold * (1 - threshold) / FUNCTIONS) ** 0.5
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))

    def search(sets: DataFrame, trees: int, quick: bool, compared: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
        """Groups whose texts were compared, without those of ``compared``, and links."""
        nodes = small_nodes(sets.select("doc_id", "part", "tokens"), work, trees, threshold, node_limit, max_depth, quick)
        own = nodes.join(sets.select("doc_id", "part", "sketch"), "doc_id")
        groups = map_groups(own, "node", candidate_groups(least), "candidates long, doc_id long").distinct()
        if compared is not None:
            groups = groups.join(compared.select("candidates").distinct(), "candidates", "left_anti")
        groups = work.save(groups)
        wanted = probably_in(texts, groups, "doc_id").join(groups.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        full = groups.join(sets.select("doc_id", "part"), "doc_id").join(wanted, "doc_id")
        return groups, work.save(map_groups(full, "candidates", confirmed_links(threshold_pct), "a long, b long"))

    compared, first = search(sets.withColumn("part", F.col("doc_id")), 3, True)
    joined = connected_components(first, work).select(F.col("id").alias("doc_id"), F.col("component_id").alias("part"))
    parted = work.save(sets.join(joined, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id")))
    _, second = search(parted, trees_needed(threshold, max_depth, recall), False, compared)
    parts = connected_components(first.union(second), work)
    answer = classes.join(parts, F.col("first") == F.col("id"), "left").select(
        "set_digest", F.coalesce("component_id", "first").alias("component_id")
    )
    out = sketches.select("doc_id", "n_shingles", "set_digest").join(answer, "set_digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, base, "documents"))
