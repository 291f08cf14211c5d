"""Best-fit packing of tokenised documents into fixed-length sequences.

Linear grouping: the lengths of the large pieces are cut into groups of equal
cardinality and rounded up to the largest of their group.  With so few sizes
it is cheap to search the best-filled combinations of sizes for a sequence and
to use each as often as it fits.  Actual pieces take the places of the rounded
ones, and the small pieces go, longest first, where the least room is left.

Only the number of pieces of each length reaches the driver: at most as many
numbers as a sequence has tokens, whatever the size of the corpus.  The plan is
a table of runs (the pieces of one length with ranks a to b go to consecutive
sequences at one offset), and Spark ranks the pieces and joins them with it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histsnap.llm.common import Workspace, read_table
from histsnap.llm.tokens import encoder, vocabulary_path

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"


def cut_pieces(n: int, size: int) -> list[tuple[int, int]]:
    """(start, end) of a document of n tokens: whole if it fits, else pieces
    of ``size`` tokens of which the first may be shorter."""
    first = (n - 1) % size + 1
    bounds = [0, *range(first, n + 1, size)]
    return list(zip(bounds, bounds[1:]))


class _Runs:
    """Runs of consecutive, equally filled sequences, found by room left."""

    def __init__(self):
        self.by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.rooms: list[int] = []
        self.sequences = 0
        self.placed: list[tuple[int, int, int, int, int]] = []
        self.rank: Counter = Counter()

    def open(self, n: int, room: int) -> None:
        self.put(self.sequences, n, room)
        self.sequences += n

    def put(self, first: int, n: int, room: int) -> None:
        if room not in self.by_room or not self.by_room[room]:
            insort(self.rooms, room)
        self.by_room[room].append((first, n))

    def take(self, room: int) -> tuple[int, int]:
        run = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms.pop(bisect_left(self.rooms, room))
        return run

    def place(self, length: int, first: int, n: int, offset: int) -> None:
        """n pieces of one length, one for each sequence from ``first``."""
        a = self.rank[length]
        self.placed.append((length, a, a + n, first, offset))
        self.rank[length] += n


def best_combination(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Indices of the sizes (descending, each at most as often as left) that
    fill a sequence best, starting with the largest size left."""
    start = next(i for i, n in enumerate(left) if n)
    reach: dict[int, tuple[int, ...]] = {sizes[start]: (start,)}
    best = sizes[start]
    for i in range(start, len(sizes)):
        room = min(left[i] - (i == start), (capacity - sizes[start]) // sizes[i])
        if room <= 0:
            continue
        for total, used in list(reach.items()):
            for k in range(1, room + 1):
                t = total + k * sizes[i]
                if t > capacity:
                    break
                if t not in reach:
                    reach[t] = used + (i,) * k
                    best = max(best, t)
        if best == capacity:
            break
    return list(reach[best])


def plan_packing(counts: dict[int, int], size: int, groups: int = 48, small: float = 0.125) -> tuple[list, int]:
    """Runs (length, rank_from, rank_to, first_sequence, offset) that place
    every piece, and the number of sequences."""
    runs = _Runs()
    large = [(l, counts[l]) for l in sorted(counts, reverse=True) if size * small < l < size]
    if counts.get(size):
        runs.place(size, runs.sequences, counts[size], 0)
        runs.sequences += counts[size]
    # groups of equal cardinality over the descending lengths
    per = max(1, -(-sum(n for _, n in large) // groups))
    grouped: list[list[list[int]]] = [[]]
    held = 0
    for length, n in large:
        while n:
            if held == per:
                grouped.append([])
                held = 0
            k = min(n, per - held)
            grouped[-1].append([length, k])
            held += k
            n -= k
    grouped = [g for g in grouped if g]
    sizes = [g[0][0] for g in grouped]
    left = [sum(n for _, n in g) for g in grouped]
    while any(left):
        used = Counter(best_combination(sizes, left, size))
        times = min(left[i] // k for i, k in used.items())
        for i, k in used.items():
            left[i] -= k * times
        # actual pieces take the rounded places, in runs of equal lengths
        places = [i for i, k in used.items() for _ in range(k)]
        while times:
            heads, need = [], Counter()
            for i in places:
                g = grouped[i]
                at = next(j for j in range(len(g)) if g[j][1] > need[i, j])
                need[i, at] += 1
                heads.append((i, at))
            n = min([times, *(grouped[i][j][1] // k for (i, j), k in need.items())])
            first, offset = runs.sequences, 0
            for i, j in heads:
                runs.place(grouped[i][j][0], first, n, offset)
                offset += grouped[i][j][0]
            for (i, j), k in need.items():
                grouped[i][j][1] -= k * n
            for i in set(places):
                grouped[i] = [x for x in grouped[i] if x[1]]
            runs.open(n, size - offset)
            times -= n
    for length in sorted((l for l in counts if l <= size * small and l < size), reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(runs.rooms, length)
            if at == len(runs.rooms):
                runs.open(-(-n // (size // length)), size)
                continue
            room = runs.rooms[at]
            first, k = runs.take(room)
            m = min(n, k)
            runs.place(length, first, m, size - room)
            if m < k:
                runs.put(first + m, k - m, room)
            if room > length:
                runs.put(first, m, room - length)
            n -= m
    return runs.placed, runs.sequences


def tokenised_pieces(docs: DataFrame, size: int, vocabulary: str) -> DataFrame:
    """One row per piece with its length and checksum; the ids themselves are
    not kept."""

    def run(batches):
        enc = encoder(vocabulary)
        for b in batches:
            cols = [[] for _ in range(5)]
            for doc, text in zip(b.column(0), b.column(1)):
                ids = np.append(enc.encode(text.as_py()), np.uint32(0)).astype("<u4")
                for piece, (a, z) in enumerate(cut_pieces(len(ids), size)):
                    crc = zlib.crc32(ids[a:z].tobytes())
                    for c, v in zip(cols, (doc.as_py(), piece, a, z - a, crc)):
                        c.append(v)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(cols, (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def pack(docs: DataFrame, size: int = 2048, vocabulary: str | None = None, slices: int = 256) -> DataFrame:
    """One row per piece of every document: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset.

    A document is its ids and then id 0.  Null and empty texts are one token
    long.  A null or repeated doc_id is packed like any other row.  ``slices``
    only spreads the ranking over tasks; raise it with the size of the corpus.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "packing")
    pieces = tokenised_pieces(docs, size, vocabulary or vocabulary_path())
    # spreads pieces of equal length over tasks when they are ranked
    pieces = work.save(pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices))))
    per_slice = pieces.groupBy("length", "slice").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in per_slice.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placed, _ = plan_packing(counts, size)
    plan = spark.createDataFrame(
        placed, "length int, rank_from long, rank_to long, first_sequence long, offset long"
    )
    before = F.sum("n").over(Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = per_slice.select("length", "slice", F.coalesce(before, F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "slice").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("within", within).join(starts, ["length", "slice"])
    ranked = ranked.withColumn("rank", F.col("before") + F.col("within") - 1)
    # the plan has runs for at most `size` lengths, whatever the corpus
    out = ranked.join(F.broadcast(plan), "length").where("rank >= rank_from AND rank < rank_to")
    return out.select(
        "doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("rank_from")).alias("sequence_id"), "offset",
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document packed into sequences of 2,048 tokens."""
    return pack(read_table(spark, base, "documents"))
