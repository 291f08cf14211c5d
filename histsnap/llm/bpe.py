"""BPE encoding and decoding of whole texts with a compiled word lexicon.

The corpus' frequent words and their ids are compiled into a minimal acyclic
automaton: words share their beginnings and their endings, and the number of
words passed on the way to a word is its row in the table of ids.  The file is
handed to every executor once and memory-mapped by its workers.  Words outside
the lexicon are merged exactly, so the lexicon changes the speed, never the
result.
"""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.llm.common import read_table
from histsnap.llm.tokens import encoder, vocabulary_path
from histsnap.session import new_run_folder

ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
CHUNK_CHARS = 1 << 20


class Lexicon:
    """A minimal acyclic automaton over UTF-8 words with an id list for each.

    Arrays: ``edges`` holds state * 256 + byte in ascending order, ``targets``
    the next state, ``skipped`` the words that precede those behind the edge,
    ``final`` whether a word ends in the state; ``starts`` and ``ids`` hold the
    id lists in word order.
    """

    PARTS = ("edges", "targets", "skipped", "final", "starts", "ids")

    def __init__(self, arrays: dict[str, np.ndarray]):
        for k in self.PARTS:
            setattr(self, k, arrays[k])

    @classmethod
    def compile(cls, words: dict[bytes, list[int]]) -> Lexicon:
        """Sorted words are added one by one; a branch that no later word can
        extend is replaced by an equal state if one exists."""
        known: dict[tuple, int] = {}
        states: list[tuple[bool, tuple]] = []
        below: list[int] = []
        path: list[list] = [[False, []]]  # per depth: word ends here, [(byte, state)]

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, out = path.pop()
                key = (final, tuple(out))
                if key not in known:
                    known[key] = len(states)
                    states.append(key)
                    below.append(final + sum(below[s] for _, s in out))
                path[-1][1][-1] = (path[-1][1][-1][0], known[key])

        ordered, last = sorted(w for w in words if w), b""
        for w in ordered:
            shared = next((i for i, (a, b) in enumerate(zip(w, last)) if a != b), min(len(w), len(last)))
            close(shared)
            for byte in w[shared:]:
                path[-1][1].append((byte, -1))
                path.append([False, []])
            path[-1][0] = True
            last = w
        close(0)
        states.append((False, tuple(path[0][1])))
        edges, targets, skipped = [], [], []
        for number, (final, out) in enumerate(states):
            passed = int(final)
            for byte, to in out:
                edges.append(number << 8 | byte)
                targets.append(to)
                skipped.append(passed)
                passed += below[to]
        sizes = [len(words[w]) for w in ordered]
        return cls({
            "edges": np.array(edges, np.int64), "targets": np.array(targets, np.int32),
            "skipped": np.array(skipped, np.int32), "final": np.array([s[0] for s in states], np.uint8),
            "starts": np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64),
            "ids": np.array([i for w in ordered for i in words[w]], "<u4"),
        })

    def to_bytes(self) -> bytes:
        """The lengths of the arrays, then the arrays, each on a multiple of 8."""
        parts = [np.array([len(getattr(self, k)) for k in self.PARTS], np.int64).tobytes()]
        for k in self.PARTS:
            raw = getattr(self, k).tobytes()
            parts.append(raw + bytes(-len(raw) % 8))
        return b"".join(parts)

    @classmethod
    def open(cls, path: str) -> Lexicon:
        """Map a lexicon file into memory, read-only."""
        raw = np.memmap(path, np.uint8, "r")
        sizes = raw[: 8 * len(cls.PARTS)].view(np.int64).tolist()
        at, arrays = 8 * len(cls.PARTS), {}
        for k, n, kind in zip(cls.PARTS, sizes, (np.int64, np.int32, np.int32, np.uint8, np.int64, "<u4")):
            size = n * np.dtype(kind).itemsize
            arrays[k] = raw[at : at + size].view(kind)
            at += size + -size % 8
        return cls(arrays)

    def find(self, words: list[str]) -> dict[str, bytes]:
        """The ids of those words that the lexicon has, all walked at once."""
        if not words or not len(self.edges):
            return {}
        raw = [w.encode() for w in words]
        length = np.fromiter(map(len, raw), np.int64, len(raw))
        text = np.frombuffer(b"".join(raw), np.uint8)
        first = np.cumsum(length) - length
        alive = np.arange(len(raw))
        state = np.full(len(raw), len(self.final) - 1, np.int64)
        rank = np.zeros(len(raw), np.int64)
        found: dict[str, bytes] = {}
        step = 0
        while len(alive):
            ended = length[alive] == step
            for i in alive[ended & (self.final[state[alive]] == 1)].tolist():
                a, z = self.starts[rank[i] : rank[i] + 2]
                found[words[i]] = self.ids[a:z].tobytes()
            alive = alive[~ended]
            want = state[alive] << 8 | text[first[alive] + step]
            at = np.minimum(np.searchsorted(self.edges, want), len(self.edges) - 1)
            hit = self.edges[at] == want
            alive, at = alive[hit], at[hit]
            state[alive] = self.targets[at]
            rank[alive] += self.skipped[at]
            step += 1
        return found


def frequent_words(docs: DataFrame, vocabulary: str, size: int) -> list[str]:
    """The corpus' most frequent words, at most ``size`` of them.  Words seen
    once by a task are not counted: they gain nothing from a lexicon."""

    def run(batches):
        enc, counts = encoder(vocabulary), Counter()

        def out():
            kept = [(w, n) for w, n in counts.items() if n > 1]
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"]
            )

        for b in batches:
            for text in b.column(0):
                for _, words in enc.parts(text.as_py()):
                    counts.update(words)
                if len(counts) > 1_000_000:
                    yield out()
        yield out()

    counted = docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counted.orderBy(F.desc("n"), "word").limit(size).collect()]


def share_lexicon(spark: SparkSession, lexicon: Lexicon) -> str:
    """Write the lexicon to the shared folder and have Spark hand it to every
    executor, also to later ones; returns its name."""
    folder = new_run_folder(spark, "lexicon")
    name = f"{folder.rsplit('/', 1)[1]}.bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(lexicon.to_bytes())
    out.close()
    spark.sparkContext.addFile(path.toString() if "://" in folder else f"{folder}/{name}")
    return name


def encode_texts(docs: DataFrame, vocabulary: str | None = None, lexicon_words: int = 100_000) -> DataFrame:
    """One row per document: doc_id, n_tokens and the SHA-256 of its decimal
    ids joined by commas and of the text decoded from them.

    Null texts count as empty.  Every row is encoded, whatever its doc_id.
    """
    spark, vocabulary = docs.sparkSession, vocabulary or vocabulary_path()
    enc = encoder(vocabulary)
    words = frequent_words(docs, vocabulary, lexicon_words)
    name = share_lexicon(spark, Lexicon.compile({w.encode(): np.frombuffer(enc.words.merge(w), "<u4").tolist() for w in words}))

    def run(batches):
        enc, lexicon = encoder(vocabulary), Lexicon.open(SparkFiles.get(name))
        decimal = [str(i) for i in range(len(enc.token_bytes))]

        def encoded(texts: list[str | None]):
            """Ids of some texts; their new words are looked up together."""
            parts = [list(enc.parts(t)) for t in texts]
            new = set().union(*(words for p in parts for _, words in p)).difference(enc.words)
            enc.words.update(lexicon.find(list(new)))
            for p in parts:
                known = b"".join(s or b"".join(map(enc.words.__getitem__, words)) for s, words in p)
                yield np.frombuffer(known, "<u4").tolist()

        for b in batches:
            texts, n, sha, back = b.column(1).to_pylist(), [], [], []
            at = 0
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and (end == at or chars < CHUNK_CHARS):
                    chars += len(texts[end] or "")
                    end += 1
                for ids in encoded(texts[at:end]):
                    n.append(len(ids))
                    sha.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                    back.append(hashlib.sha256(enc.decode(ids).encode()).hexdigest())
                at = end
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(sha, pa.string()), pa.array(back, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ENCODED)


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded."""
    return encode_texts(read_table(spark, base, "documents"))
