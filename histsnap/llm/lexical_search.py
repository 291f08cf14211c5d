"""Ranked word search for a fixed set of items over all documents.

The search runs in reverse: the items are indexed by their terms, that index
is broadcast, and the documents stream through it once.  Every task keeps the
best documents of each item in a heap of fixed size; the heaps are merged at
the end.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from histsnap.llm.common import Workspace, read_table

COUNTED = "doc_id long, n long, terms array<int>, times array<int>"
FOUND = "item_id long, doc_id long, score long"
# letters in lower case; every ASCII character that is no letter or digit separates terms
TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
PIECE = 1 << 20
DOCS_AT_ONCE = 512

RANKED_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT 'd' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'i', item_id, text FROM benchmark
), counted AS (
    SELECT kind, id, term, count(*) AS times FROM (
        SELECT kind, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts)
    GROUP BY ALL
), lengths AS (SELECT id, sum(times)::BIGINT AS n FROM counted WHERE kind = 'd' GROUP BY id),
total AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS words FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM counted, total WHERE kind = 'd' GROUP BY term, docs
), scored AS (
    SELECT i.id AS item_id, d.id AS doc_id,
        sum(i.times * w * ((1000000000 * d.times) // (1000 * d.times + 12 * (75 + (25 * n * docs) // words))))::BIGINT AS score
    FROM counted i JOIN counted d ON i.term = d.term AND i.kind = 'i' AND d.kind = 'd'
    JOIN weights ON weights.term = d.term JOIN lengths ON lengths.id = d.id CROSS JOIN total
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER best)::INT AS rank, doc_id, score FROM scored WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY row_number() OVER best <= 20
"""


def count_terms(text: bytes | None) -> Counter:
    """How often each term occurs in a text; long texts are split in pieces."""
    text, counts, at = (text or b"").translate(TERM_BYTES), Counter(), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        counts.update(text[at:end].split())
        at = end
    return counts


class ItemIndex:
    """An inverted index of items: for every term the items that hold it, and
    how often."""

    def __init__(self, items: dict[int, Counter]):
        self.items = np.array(sorted(items), np.int64)
        held: dict[bytes, list[tuple[int, int]]] = {}
        for place, item in enumerate(self.items.tolist()):
            for term, times in items[item].items():
                held.setdefault(term, []).append((place, times))
        self.terms = {t: i for i, t in enumerate(held)}
        self.size = np.array([len(p) for p in held.values()], np.int64)
        self.start = np.cumsum(self.size) - self.size
        flat = np.array([p for found in held.values() for p in found], np.int64).reshape(-1, 2)
        self.place, self.times = flat[:, 0], flat[:, 1]

    def scores(self, docs: int, doc: np.ndarray, term: np.ndarray, value: np.ndarray) -> np.ndarray:
        """Documents by items: the values of a document's terms, summed over
        the terms of each item."""
        size = self.size[term]
        first = np.cumsum(size) - size
        at = np.arange(size.sum()) + np.repeat(self.start[term] - first, size)
        out = np.zeros(docs * len(self.items), np.int64)
        np.add.at(out, np.repeat(doc, size) * len(self.items) + self.place[at], np.repeat(value, size) * self.times[at])
        return out.reshape(docs, -1)


def counted_documents(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and how often it holds each of ``terms``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n, found, times, ends = [], [], [], [0]
            for text in b.column(1):
                counts = count_terms(text.as_buffer().to_pybytes() if text.is_valid else None)
                own = counts.keys() & terms.keys()
                n.append(counts.total())
                found += map(terms.__getitem__, own)
                times += map(counts.__getitem__, own)
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (found, times)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(n, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, COUNTED)


def best_of_tasks(counted: DataFrame, index, weight: np.ndarray, n_docs: int, n_words: int, k: int) -> DataFrame:
    """Each task's k best documents of every item.  ``index`` is broadcast."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: ItemIndex = index.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in items.items]
        # the worst entry of each full heap: later documents have to beat it
        low_score, low_doc = np.zeros(len(heaps), np.int64), np.full(len(heaps), np.iinfo(np.int64).min)
        for whole in batches:
            for at in range(0, whole.num_rows, DOCS_AT_ONCE):
                b = whole.slice(at, DOCS_AT_ONCE)
                ids, n = b.column(0).to_numpy(), b.column(1).to_numpy()
                doc = np.repeat(np.arange(len(ids)), b.column(2).value_lengths().to_numpy())
                term, times = (b.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
                norm = 75 + (25 * n * n_docs) // n_words
                score = items.scores(len(ids), doc, term, weight[term] * ((1_000_000_000 * times) // (1000 * times + 12 * norm[doc])))
                better = (score > low_score) | ((score == low_score) & (ids[:, None] < low_doc))
                where, item = np.nonzero(better)
                for i, entry in zip(item.tolist(), zip(score[where, item].tolist(), (-ids[where]).tolist())):
                    if len(heaps[i]) < k:
                        heapq.heappush(heaps[i], entry)
                    else:
                        heapq.heappushpop(heaps[i], entry)
                for i in np.unique(item).tolist():
                    if len(heaps[i]) == k:
                        low_score[i], low_doc[i] = heaps[i][0][0], -heaps[i][0][1]
        flat = np.array([(i, -d, s) for i, h in zip(items.items.tolist(), heaps) for s, d in h], np.int64).reshape(-1, 3)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in flat.T.copy()], names=["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, FOUND)


def search(docs: DataFrame, items: DataFrame, k: int = 20, block_chars: int = 1 << 26) -> DataFrame:
    """The k documents that match each item best: item_id, rank (from 1),
    doc_id and score.

    Terms are runs of letters, digits and non-ASCII characters; only A-Z is
    lower-cased.  A document scores by the frequency of the item's terms in it,
    set against its length, and by their rarity in all documents.  Equal scores
    go to the smaller doc_id.  Documents without a term of the item are never
    returned, so an item without terms returns nothing, and neither does an
    item without item_id.  Rows of one item_id count as one item, equal rows
    once.  Documents without doc_id count in the statistics only.

    Items are broadcast in blocks of about ``block_chars`` characters; each
    block takes one pass over the documents.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "lexical-search")
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    results = []
    for block in range(blocks):
        own: dict[int, Counter] = {}
        for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            own.setdefault(r.item_id, Counter()).update(count_terms(r.text.encode()))
        items_index = ItemIndex(own)
        counted = work.save(counted_documents(docs, items_index.terms))
        n_docs, n_words = counted.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        holders = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        weight = np.zeros(len(items_index.terms), np.int64)
        for r in holders:
            weight[r.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["count"] + 1)))
        index = spark.sparkContext.broadcast(items_index)
        usable = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
        results.append(work.save(best_of_tasks(usable, index, weight, n_docs, n_words or 1, k)))
        index.unpersist()
        work.drop(counted)
    found = results[0]
    for other in results[1:]:
        found = found.union(other)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents closest in wording to each benchmark item."""
    return search(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
