"""Removal of passages that an earlier document already holds.

1.  Anchors: in every stretch of text as long as a passage, the eight-word
    phrase with the smallest hash is its anchor.  Equal passages have equal
    anchors, and there is one for about twenty words.
2.  Anchors that occur in two documents or more are confirmed as recurring.
3.  The recurring phrases are compiled into Aho-Corasick automata, one for each
    batch of documents that hold any, and these documents are streamed through
    them.  No automaton grows with the corpus, and no document is sent twice.
4.  The passages around each occurrence are hashed, and each passage learns the
    smallest doc_id that holds it.  Words in a passage of a smaller document go.
"""

from __future__ import annotations

import hashlib
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.llm.common import Workspace, bitmap_bits, probably_in, read_table
from histsnap.llm.words import hashed_runs, hashed_words

PHRASE = 8  # words in an anchor
WORD = re.compile(rb"\S+")
PROFILE = "doc_id long, text_hash long, n_words long, all_sha256 string, anchors array<long>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").split()


def sha256_of(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    out, span = values, 1
    while span * 2 <= width:
        out = pick(out[: len(out) - span], out[span:])
        span *= 2
    n = len(values) - width + 1
    return pick(out[:n], out[width - span : width - span + n])


def anchors_of(phrases: np.ndarray, window: int) -> np.ndarray:
    """The distinct phrases that are the smallest of some ``window``
    consecutive ones."""
    if len(phrases) < window:
        return phrases[:0]
    low = np.pad(_sliding(phrases, window, np.minimum), window - 1)
    return np.unique(phrases[_sliding(low, window, np.maximum) == phrases])


def profile_documents(docs: DataFrame, passage: int) -> DataFrame:
    """Per document its number of words, the digest of them all and its anchors."""

    def run(batches):
        for b in batches:
            n, sha, anchors = [], [], []
            for text in b.column(2):
                words = words_of(text.as_py())
                n.append(len(words))
                sha.append(sha256_of(words))
                own = anchors_of(hashed_runs(hashed_words(words), PHRASE), passage - PHRASE + 1) if len(words) >= passage else np.empty(0, np.uint64)
                anchors.append(own.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), pa.array(n, pa.int64()), pa.array(sha, pa.string()), pa.array(anchors, pa.list_(pa.int64()))],
                names=["doc_id", "text_hash", "n_words", "all_sha256", "anchors"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("binary")).mapInArrow(run, PROFILE)


def compile_phrases(texts: list[np.ndarray], anchors: list[np.ndarray]) -> ahocorasick.Automaton:
    """The automaton of the recurring phrases of some documents, over the low
    bits of word hashes."""
    automaton, known = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE), set()
    for words, own in zip(texts, anchors):
        phrases = hashed_runs(words, PHRASE)
        for at in np.flatnonzero(np.isin(phrases, own)).tolist():
            if phrases[at] not in known:
                known.add(phrases[at])
                automaton.add_word(tuple((words[at : at + PHRASE] & np.uint64(0x7FFFFFFF)).tolist()))
    automaton.make_automaton()
    return automaton


def passages_at_phrases(candidates: DataFrame, passage: int) -> DataFrame:
    """(passage, doc_id) of the passages that hold a recurring phrase."""

    def run(batches):
        for b in batches:
            texts = [hashed_words(words_of(t.as_py())) for t in b.column(1)]
            anchors = [np.asarray(a.values).view(np.uint64) for a in b.column(2)]
            automaton = compile_phrases(texts, anchors)
            ids, found = [], []
            for doc, words in zip(b.column(0).to_pylist(), texts):
                windows = len(words) - passage + 1
                ends = np.fromiter((e for e, _ in automaton.iter(tuple((words & np.uint64(0x7FFFFFFF)).tolist()))), np.int64)
                edge = np.zeros(windows + 1, np.int64)
                np.add.at(edge, np.clip(ends - passage + 1, 0, windows), 1)
                np.add.at(edge, np.clip(ends - PHRASE + 2, 0, windows), -1)
                own = np.unique(hashed_runs(words, passage)[np.cumsum(edge[:-1]) > 0])
                found.append(own.view(np.int64))
                ids.append(np.full(len(own), doc, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(ids))], names=["passage", "doc_id"])

    return candidates.select("doc_id", "text", "anchors").mapInArrow(run, "passage long, doc_id long")


def without_words(text: bytes, keep: np.ndarray) -> bytes:
    """A text without some of its words; all others keep the spaces and line
    breaks between them.  Of those around a removed passage, the side with more
    line breaks stays."""
    spans = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], keep, [True]]).astype(np.int8)))
    out, at = [], 0
    for first, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        before = spans[first - 1][1] if first else 0
        after = spans[end][0] if end < len(spans) else len(text)
        gaps = text[before : spans[first][0]], text[spans[end - 1][1] : after]
        out += text[at:before], max(gaps, key=lambda g: g.count(b"\n")) if first and end < len(spans) else b""
        at = after
    return b"".join([*out, text[at:]])


def cut_passages(candidates: DataFrame, passage: int) -> DataFrame:
    """Texts without the words of the given passages."""

    def run(batches):
        for b in batches:
            before, removed, sha, texts = [], [], [], []
            for text, gone in zip(b.column(1), b.column(2)):
                words = words_of(text.as_py())
                before.append(sha256_of(words))
                hit = np.isin(hashed_runs(hashed_words(words), passage).view(np.int64), np.asarray(gone.values))
                edge = np.zeros(len(words) + 1, np.int64)
                edge[: len(hit)] += hit
                edge[passage : passage + len(hit)] -= hit
                keep = np.cumsum(edge[:-1]) == 0
                removed.append(len(words) - int(keep.sum()))
                sha.append(sha256_of([words[i] for i in np.flatnonzero(keep).tolist()]))
                texts.append(without_words(text.as_py(), keep).decode())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(before), pa.array(removed, pa.int64()), pa.array(sha), pa.array(texts)],
                names=["doc_id", "all_sha256", "n_removed", "kept_sha256", "kept_text"],
            )

    return candidates.select("doc_id", "text", "gone").mapInArrow(
        run, "doc_id long, all_sha256 string, n_removed long, kept_sha256 string, kept_text string"
    )


def remove_repeats(docs: DataFrame, passage: int = 50, work: Workspace | None = None) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256 (of the
    kept words joined by one space), kept_text (the text without the removed
    words, null if all were kept) and text_hash (xxhash64 of the text).

    A word goes if it lies in ``passage`` consecutive words that also occur in
    a document with a smaller doc_id.  Null texts have no words.  A null doc_id
    takes no part and keeps its words.  Rows that share a doc_id do not remove
    passages from each other.  Intermediate tables go to ``work``.
    """
    work = work or Workspace(docs.sparkSession, "phrase-dedup")
    profiles = work.save(profile_documents(docs, passage))
    # of equal word sequences only the first document is searched: the others go whole
    firsts = profiles.where("doc_id IS NOT NULL").groupBy("all_sha256").agg(F.min("doc_id").alias("first_doc"))
    long_docs = profiles.where(f"doc_id IS NOT NULL AND n_words >= {passage}")
    searched = long_docs.join(firsts, (long_docs.all_sha256 == firsts.all_sha256) & (F.col("doc_id") == F.col("first_doc")), "left_semi")
    anchors = searched.select("doc_id", F.explode("anchors").alias("anchor"))
    recurring = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    held = work.save(anchors.join(recurring, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).where(F.col("text").isNotNull())
    # only documents that hold a recurring phrase are moved
    candidates = work.save(probably_in(texts, held, "doc_id", bitmap_bits(held)).join(held, "doc_id"))
    passages = work.save(passages_at_phrases(candidates, passage))
    first_in = passages.groupBy("passage").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")
    gone = passages.join(first_in, "passage").where("doc_id > a").groupBy("doc_id").agg(F.collect_set("passage").alias("gone"))
    # one answer per text, also where rows or doc_ids repeat
    cut = cut_passages(candidates.join(gone, "doc_id"), passage).groupBy("doc_id", "all_sha256").agg(
        *(F.first(c).alias(c) for c in ("n_removed", "kept_sha256", "kept_text"))
    )
    copy = (F.col("doc_id") > F.col("first_doc")) & (F.col("n_words") >= passage)
    out = profiles.select("doc_id", "text_hash", "n_words", "all_sha256").join(firsts, "all_sha256", "left").join(
        cut, ["doc_id", "all_sha256"], "left"
    )
    return out.select(
        "doc_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.lit(sha256_of([]))).otherwise(F.coalesce("kept_sha256", "all_sha256")).alias("kept_sha256"),
        F.when(copy, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"), "text_hash",
    )


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Removed words and the digest of the kept ones for every document."""
    return remove_repeats(read_table(spark, base, "documents")).drop("kept_text", "text_hash")
