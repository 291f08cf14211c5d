"""Probabilities of texts under a hierarchical Pitman-Yor language model.

The model learns from all training texts, and every pair of neighbouring words
on its own.  The most frequent words are classes of their own; the others form
one class per final byte.  Classes predict a word by the class given the class
before it and, for rarer words, by the word given its class.

Classes are seated as in a Chinese restaurant: one restaurant per preceding
class.  Restaurants whose preceding words end in the same byte share a parent,
and the parents share a root.  How many tables a class has in a restaurant is
sampled by Gibbs sweeps, in several independent chains; the probabilities of all
samples are averaged.  Within a class every table has a word of its own, so
there the seating follows from the counts.

Pairs with a rarer word have restaurants below these, with the prediction of the
classes as parent: one for every rarer preceding word, with all words as dishes,
and one for every frequent preceding word and class of rarer words, with the
words of that class.  Spark brings each restaurant's pairs together, those of
training texts and those to be scored, and sums the scores by text.

All tables that are broadcast or brought to the driver have a fixed greatest
size: the probabilities of the classes, and the counts of common words.  Counts
of all other words stay in Spark and are joined to the texts that hold them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.llm.common import Workspace, group_bounds, read_table
from histsnap.llm.words import hashed_words, mixed

PIECE = 1 << 20
TOKENS_AT_ONCE = 1 << 22
STRENGTH = 1.0
GAP = re.compile(rb"\s")
END = int(hashed_words([b""])[0].astype(np.int64))
SCORED = (
    "doc long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
    "words array<long>, endings array<int>, befores array<long>"
)
# pairs of numbered words take one number: two words and the text's distance from the first one
WORD_BITS, TEXT_BITS = 21, 21
PAIRS = "part int, first long, numbered binary, named binary"
NAMED = np.dtype([("before", "<i8"), ("word", "<i8"), ("doc", "<i8"), ("n", "<i8")])
PAIRS_AT_ONCE = 1 << 20
# a text gets about one row from each of these tasks, so their number must not grow with the texts
SEATING_TASKS = 64


def tokens(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the final byte of each word in lower case (A-Z only), then
    of the end of the text.  Long texts are split in pieces."""
    text, at = (text or b"").lower(), 0
    hashes, endings = [], []
    while at < len(text):
        gap = GAP.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        words = text[at:end].split()
        hashes.append(hashed_words(words))
        endings.append(np.fromiter((w[-1] for w in words), np.uint8, len(words)))
        at = end
    hashes.append(np.array([END], np.int64).view(np.uint64))
    endings.append(np.zeros(1, np.uint8))
    return np.concatenate(hashes).view(np.int64), np.concatenate(endings)


def texts_of(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[bytes | None]:
    for b in batches:
        for text in b.column(column):
            yield text.as_buffer().to_pybytes() if text.is_valid else None


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, n) of all words of ``texts``, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out() -> pa.RecordBatch:
            word, ending = map(np.concatenate, zip(*held))
            word, first, n = np.unique(word, return_index=True, return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(word), pa.array(ending[first].astype(np.int32)), pa.array(n)], names=["word", "ending", "n"])

        for text in texts_of(batches):
            held.append(tokens(text))
            size += len(held[-1][0])
            if size > TOKENS_AT_ONCE:
                yield out()
                size = 0
        if held:
            yield out()

    counted = texts.mapInArrow(run, "word long, ending int, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


class Classes:
    """Frequent words, each a class, and 256 classes of other words by their
    final byte.  ``group`` is the parent restaurant of what follows a class."""

    def __init__(self, words: np.ndarray, endings: np.ndarray, n: np.ndarray):
        order = np.argsort(words)
        self.words, self.n = words[order], n[order]
        self.count = len(words) + 256
        self.group = np.concatenate([endings[order], np.arange(256)])
        self.group[np.searchsorted(self.words, END)] = 256

    def of(self, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, word), len(self.words) - 1)
        return np.where(self.words[at] == word, at, len(self.words) + ending.astype(np.int64))

    def pairs(self, classes: np.ndarray) -> np.ndarray:
        """Each class with the one before it, as one number; a text follows the
        end of another."""
        before = np.concatenate([np.searchsorted(self.words, [END]), classes[:-1]])
        return before * self.count + classes


def count_pairs(texts: DataFrame, classes: Classes) -> DataFrame:
    """(pair, n) of all neighbouring classes in ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def out() -> pa.RecordBatch:
            pair, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

        for text in texts_of(batches):
            held.append(classes.pairs(classes.of(*tokens(text))))
            size += len(held[-1])
            if size > TOKENS_AT_ONCE:
                yield out()
                size = 0
        if held:
            yield out()

    return texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def seat(customers: np.ndarray, others: np.ndarray, parent: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat the customers of each dish again; returns the dish's tables.

    ``others`` is the number of tables of other dishes in the restaurant and
    ``parent`` the dish's probability in the parent restaurant.  Customers come
    one by one, later ones in groups of a sixteenth of those seated.  The
    discount is one number or one for each dish.
    """
    order = np.argsort(-customers, kind="stable")
    discount = np.broadcast_to(discount, customers.shape)[order]
    c, start, p = customers[order], (STRENGTH + discount * others[order]) * parent[order], discount * parent[order]
    tables, seated, falling = np.minimum(c, 1).astype(np.float64), 1, -c
    while (n := np.searchsorted(falling, -seated)) > 0:  # dishes with more customers
        new, old = start[:n] + p[:n] * tables[:n], seated - discount[:n] * tables[:n]
        step = max(1, seated // 16)
        tables[:n] += np.floor(np.minimum(step, c[:n] - seated) * new / (new + old) + rng.random(n))
        seated += step
    out = np.empty_like(tables)
    out[order] = tables
    return out


def discount_of(customers: np.ndarray) -> float:
    """The discount that the numbers of dishes with one and two customers suggest."""
    one, two = (customers == 1).sum(), (customers == 2).sum()
    return float(np.clip(one / max(one + 2 * two, 1), 0.05, 0.95))


def sample_probabilities(pair: np.ndarray, n: np.ndarray, classes: Classes, seed: int, burn_in: int, samples: int) -> np.ndarray:
    """One chain: the probability of every class after every class, averaged
    over ``samples`` sweeps.

    A sweep seats all customers of a level again, from the restaurants up to
    the root, given the tables of the sweep before.
    """
    rng, size, groups = np.random.default_rng(seed), classes.count, 257
    before, after = np.divmod(pair, size)
    cell = classes.group[before] * size + after
    counts, total = n.astype(np.float64), np.bincount(before, n, size)
    tables = np.ones(len(pair))
    middle = np.bincount(cell, tables, groups * size)
    middle_tables = np.minimum(middle, 1)
    top = middle_tables.reshape(groups, size).sum(axis=0)
    top_tables = np.minimum(top, 1)
    d = [discount_of(top), discount_of(middle), discount_of(counts)]
    average = np.zeros((size, size), np.float32)
    for sweep in range(burn_in + samples):
        root = (top - d[0] * top_tables + (STRENGTH + d[0] * top_tables.sum()) / size) / (STRENGTH + top.sum())
        used = middle_tables.reshape(groups, size).sum(axis=1)
        share = (STRENGTH + d[1] * used) / (STRENGTH + middle.reshape(groups, size).sum(axis=1))
        own = (middle - d[1] * middle_tables).reshape(groups, size) / (STRENGTH + middle.reshape(groups, size).sum(axis=1))[:, None]
        parent = own + share[:, None] * root
        used_below = np.bincount(before, tables, size)
        if sweep >= burn_in:
            rest = (STRENGTH + d[2] * used_below) / (STRENGTH + total)
            p = rest[:, None] * parent[classes.group]
            p[before, after] += (counts - d[2] * tables) / (STRENGTH + total[before])
            average += (p / samples).astype(np.float32)
        tables = seat(counts, used_below[before] - tables, parent.ravel()[cell], d[2], rng)
        middle = np.bincount(cell, tables, groups * size)
        held = np.flatnonzero(middle)
        middle_tables = np.zeros_like(middle)
        middle_tables[held] = seat(middle[held], used[held // size], root[held % size], d[1], rng)
        top = middle_tables.reshape(groups, size).sum(axis=0)
        top_tables = seat(top, np.full(size, top_tables.sum()), np.full(size, 1 / size), d[0], rng)
    return average


def common_words(words: DataFrame, most: int) -> DataFrame:
    """The most frequent words, as many as fit into ``most`` without splitting
    words of equal frequency."""
    least, held = None, 0
    for r in words.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        held += r["count"]
        if held > most:
            break
        least = r.n
    return words.where(F.col("n") >= F.lit(least))


def learn_classes(pairs: DataFrame, classes: Classes, work: Workspace, chains: int, burn_in: int, samples: int) -> np.ndarray:
    """log10 of the probability of every class after every class.  Each chain
    is one task; the means over the chains are taken in Spark as well."""
    spark = work.spark
    counted = pairs.toArrow()
    data = spark.sparkContext.broadcast((counted["pair"].to_numpy(), counted["n"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for seed in b.column(0).to_pylist():
                p = sample_probabilities(*data.value, classes, seed, burn_in, samples)
                yield rows_of(range(len(p)), p)

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for before, p in zip(b.column(0).to_pylist(), b.column(1)):
                total[before] = total.get(before, 0) + np.frombuffer(p.as_buffer(), np.float32)
        yield rows_of(total, [np.log10(p / chains) for p in total.values()])

    def rows_of(before, p) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(before, pa.int32()), pa.array([r.tobytes() for r in p], pa.binary())], names=["before", "p"])

    schema = "before int, p binary"
    sampled = spark.range(chains, numPartitions=chains).mapInArrow(run, schema)
    averaged = work.save(sampled.repartition("before").mapInArrow(mean, schema))
    data.destroy()
    log_p = np.empty((classes.count, classes.count), np.float32)
    for r in averaged.toLocalIterator():
        log_p[r.before] = np.frombuffer(r.p, np.float32)
    return log_p.ravel()


class Vocabulary:
    """Numbers for frequent words, as in ``classes``, and for the common words
    after them.  Other words have a negative name: their hash and final byte."""

    def __init__(self, classes: Classes, words: np.ndarray, n: np.ndarray, endings: np.ndarray):
        self.classes, self.common, self.frequent = classes, words, len(classes.words)
        self.n = np.concatenate([classes.n, n])
        self.class_of_number = np.concatenate([np.arange(self.frequent), self.frequent + endings.astype(np.int64)]).astype(np.int32)
        self.name_of_number = self.names(np.concatenate([classes.words, words]), np.concatenate([classes.group[: self.frequent] & 255, endings]))
        self.end = int(np.searchsorted(classes.words, END))

    @staticmethod
    def names(word: np.ndarray, ending: np.ndarray) -> np.ndarray:
        return (word & ~255) | ending | np.iinfo(np.int64).min

    def find(self, word: np.ndarray, ending: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The number or name of each word; ``own`` is its class."""
        out, rare = own.copy(), np.flatnonzero(own >= self.frequent)
        word, ending = word[rare], ending[rare]
        out[rare] = self.names(word, ending)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, word), len(self.common) - 1)
            hit = self.common[at] == word
            out[rare[hit]] = self.frequent + at[hit]
        return out

    def before(self, found: np.ndarray) -> np.ndarray:
        return np.concatenate([[self.end], found[:-1]])

    def look_up(self, values: np.ndarray, found: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.where(found < 0, others, values[np.maximum(found, 0)])

    def class_of(self, found: np.ndarray) -> np.ndarray:
        return self.look_up(self.class_of_number, found, self.frequent + (found & 255))

    def name_of(self, found: np.ndarray) -> np.ndarray:
        return self.look_up(self.name_of_number, found, found)

    def restaurant(self, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The restaurant of each pair: the word before and, if that is
        frequent, the class of the word."""
        kind = np.where((before >= 0) & (before < self.frequent), self.class_of(word) + 1, 0)
        return mixed(self.name_of(before).view(np.uint64) * np.uint64(3) + mixed(kind.astype(np.uint64)))


def parts_of(pairs: np.ndarray, restaurant: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """The pairs of each part of the restaurants."""
    part = (restaurant % np.uint64(parts)).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    part, pairs = part[order], pairs[order]
    for start, end in group_bounds(part):
        yield int(part[start]), pairs[start:end].tobytes()


def pairs_of_texts(rows: DataFrame, vocabulary, parts: int) -> DataFrame:
    """All neighbouring words of the texts, by parts of the restaurants, but for
    two frequent words, which the classes predict, and for words without a
    number after another word.  ``vocabulary`` is broadcast."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v: Vocabulary = vocabulary.value
        held, size, first = [], 0, 0

        def out() -> Iterator[pa.RecordBatch]:
            before, word, doc = map(np.concatenate, zip(*held))
            held.clear()
            restaurant, numbered = v.restaurant(before, word), before >= 0
            near = (before << WORD_BITS | word) << TEXT_BITS | doc - first
            far = np.zeros((~numbered).sum(), NAMED)
            far["before"], far["word"], far["doc"] = before[~numbered], word[~numbered], doc[~numbered]
            yield pairs_batch(parts_of(near[numbered], restaurant[numbered], parts), first, "numbered")
            yield pairs_batch(parts_of(far, restaurant[~numbered], parts), first, "named")

        for b in batches:
            for doc, text in zip(b.column(0).to_pylist(), texts_of([b], 1)):
                if held and (size > PAIRS_AT_ONCE or not 0 <= doc - first < 1 << TEXT_BITS):
                    yield from out()
                if not held:
                    first, size = doc, 0
                word, ending = tokens(text)
                word = v.find(word, ending, v.classes.of(word, ending))
                before = v.before(word)
                rare = (word >= 0) & ((word >= v.frequent) | (before >= v.frequent) | (before < 0))
                held.append((before[rare], word[rare], np.full(rare.sum(), doc)))
                size += len(held[-1][0])
        if held:
            yield from out()

    return rows.select("doc", "text").mapInArrow(run, PAIRS)


def pairs_batch(found: Iterator[tuple[int, bytes]], first: int, kind: str) -> pa.RecordBatch:
    part, pairs = zip(*found) if (found := list(found)) else ((), ())
    columns = {"numbered": pa.nulls(len(part), pa.binary()), "named": pa.nulls(len(part), pa.binary()), kind: pa.array(pairs, pa.binary())}
    return pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "first": pa.array([first] * len(part), pa.int64()), **columns})


def pairs_of_rare_words(rare: DataFrame, vocabulary, parts: int) -> DataFrame:
    """Words without a number, with the word before and their count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            pairs = np.zeros(b.num_rows, NAMED)
            word, ending, pairs["before"], pairs["doc"], pairs["n"] = (c.to_numpy() for c in b.columns)
            pairs["word"] = Vocabulary.names(word, ending)
            yield pairs_batch(parts_of(pairs, vocabulary.value.restaurant(pairs["before"], pairs["word"]), parts), 0, "named")

    return rare.select("word", "ending", "before", "doc", F.coalesce("n", F.lit(0)).alias("n")).mapInArrow(run, PAIRS)


def seat_pairs(restaurant: np.ndarray, customers: np.ndarray, parent: np.ndarray, seed: int, burn_in: int, samples: int) -> np.ndarray:
    """How many times as probable as in the parent each dish is, averaged over
    ``samples`` sweeps.  Dishes are sorted by ``restaurant``, numbered from 0.

    Each restaurant has the discount that its own dishes suggest, where one half
    counts as much as one dish.
    """
    rng, c = np.random.default_rng(seed), customers.astype(np.float64)
    one, two = np.bincount(restaurant, c == 1), np.bincount(restaurant, c == 2)
    discount = ((one + 0.5) / (one + 2 * two + 1))[restaurant]
    total = STRENGTH + np.bincount(restaurant, c)[restaurant]
    tables, shared, average = np.minimum(c, 1), np.flatnonzero(c > 1), np.zeros(len(c))
    for sweep in range(burn_in + samples):
        used = np.bincount(restaurant, tables)[restaurant]
        if sweep >= burn_in:
            average += ((c - discount * tables) / parent + STRENGTH + discount * used) / total / samples
        tables[shared] = seat(c[shared], (used - tables)[shared], parent[shared], discount[shared], rng)
    return average


def pair_gains(pairs: DataFrame, vocabulary, model, discount: float, burn_in: int, samples: int) -> DataFrame:
    """(doc, gain): what pairs with rarer words add to the score that texts have
    by classes.  A text may have several rows.  ``vocabulary``
    and ``model`` are broadcast."""

    def gains(part: int, held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray]:
        v, (log_p, total) = vocabulary.value, model.value
        before, word, doc, n = map(np.concatenate, zip(*held))
        restaurant, name = v.restaurant(before, word), v.name_of(word)
        order = np.lexsort((name, restaurant))
        restaurant, name = restaurant[order], name[order]
        other = np.concatenate([[True], restaurant[1:] != restaurant[:-1]])
        starts = other | np.concatenate([[True], name[1:] != name[:-1]])
        dish, at = np.cumsum(starts) - 1, order[starts]
        customers = np.bincount(dish, doc[order] & 1 == 0)
        before, word, n = before[at], word[at], v.look_up(v.n, word[at], n[at])
        own, last = v.class_of(word), v.class_of(before)
        parent = np.where(last < v.frequent, 1, 10.0 ** log_p[last.astype(np.int64) * v.classes.count + own])
        rare = own >= v.frequent
        parent[rare] *= np.maximum(n[rare] - discount, 1 - discount) / total[own[rare] - v.frequent]
        gain = np.log10(seat_pairs(np.cumsum(other)[starts] - 1, customers, parent, part, burn_in, samples))
        return doc[order], gain[dish]

    def by_text(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        doc, gain = map(np.concatenate, zip(*found))
        doc, at = np.unique(doc, return_inverse=True)
        return doc, np.bincount(at, gain)

    def batch(doc: np.ndarray, gain: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(gain)], names=["doc", "gain"])

    def unpacked(first: int, numbered: bytes | None, named: bytes | None) -> tuple[np.ndarray, ...]:
        if named is not None:
            pairs = np.frombuffer(named, NAMED)
            return tuple(pairs[c] for c in NAMED.names)
        pairs, word = np.frombuffer(numbered, np.int64), (1 << WORD_BITS) - 1
        return pairs >> WORD_BITS + TEXT_BITS, pairs >> TEXT_BITS & word, first + (pairs & (1 << TEXT_BITS) - 1), np.zeros(len(pairs), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, now, found, size = [], None, [], 0
        for b in batches:
            for part, *pairs in zip(*(c.to_pylist() for c in b.columns)):
                if held and part != now:
                    found.append(gains(now, held))
                    held, size = [], size + len(found[-1][0])
                    if size > TOKENS_AT_ONCE:
                        found = [by_text(found)]
                        size = len(found[0][0])
                        if size > TOKENS_AT_ONCE // 2:
                            yield batch(*found.pop())
                            size = 0
                now = part
                held.append(unpacked(*pairs))
        if held:
            yield batch(*by_text([*found, gains(now, held)]))

    return pairs.repartition(SEATING_TASKS, "part").sortWithinPartitions("part").mapInArrow(run, "doc long, gain double")


def score_texts(
    docs: DataFrame, held_out: Column, frequent: int = 2000, common: int = 1 << 20, chains: int = 4, burn_in: int = 3, samples: int = 3
) -> DataFrame:
    """log10 probabilities of all texts; the model learns from the documents
    that are not held out.

    Returns doc_id, held_out, n_tokens (words and the end of the text), n_known
    (tokens that occur in training), train_tokens, base_score (single words,
    with one added to each count) and score (this model).  Null texts count as
    empty: they have only their end.  A null ``held_out`` counts as false.
    Repeated rows are scored and learnt from each.  An unseen word counts as
    the event that its class brings a new word.  Without training texts all
    classes are equally likely.

    The ``frequent`` most frequent words are classes.  Counts of up to
    ``common`` words are broadcast; this saves joins and changes no result.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "language-model")
    # texts get numbers that stay the same in every pass; those held out have odd ones
    rows = work.save(docs.select(
        F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text"),
    ).select((F.monotonically_increasing_id() * 2 + F.col("held_out").cast("long")).alias("doc"), "*"), compression="zstd")
    training = rows.where("NOT held_out").select("text")
    words = work.save(count_words(training))
    top = {r.word: (r.ending, r.n) for r in words.orderBy(F.desc("n"), "word").limit(frequent).collect()}
    top.setdefault(END, (0, sum(r.n for r in words.where(F.col("word") == END).collect())))
    classes = Classes(np.array(list(top)), *np.array(list(top.values()), np.int64).T)
    rare = words.where(~F.col("word").isin([int(w) for w in classes.words]))
    once, twice, known, n_rare = rare.agg(
        F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2), F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
    ).first()
    discount = min(max(once / max(once + 2 * twice, 1), 0.05), 0.95)
    different = known + int((classes.n > 0).sum())
    train_tokens = n_rare + int(classes.n.sum())
    unseen = -np.log10(train_tokens + different + 1)
    new_word, total = np.full(256, STRENGTH), np.full(256, STRENGTH)
    for r in rare.groupBy("ending").agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect():
        new_word[r.ending] += discount * r.words
        total[r.ending] += r.n
    chance_of_new = np.log10(new_word / total)

    near = common_words(rare, min(common, (1 << WORD_BITS) - len(classes.words))).orderBy("word").select("word", "n", F.col("ending").cast("short")).toArrow()
    vocabulary = spark.sparkContext.broadcast(Vocabulary(classes, *(near[c].to_numpy() for c in ("word", "n", "ending"))))
    model = spark.sparkContext.broadcast((learn_classes(count_pairs(training, classes), classes, work, chains, burn_in, samples), total))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, log_p = vocabulary.value, model.value[0]
        n_frequent = v.frequent
        near_n, near_ending = v.n[n_frequent:], v.class_of_number[n_frequent:] - n_frequent
        # what a known word adds to the score of an unseen one of its class
        base_gain, gain = np.log10(near_n + 1), np.log10((near_n - discount) / new_word[near_ending])
        base = np.concatenate([np.log10(classes.n + 1), np.zeros(256)]) + unseen
        seen = np.concatenate([classes.n > 0, np.zeros(256, bool)])
        new = np.concatenate([np.zeros(n_frequent), chance_of_new])
        for b in batches:
            n, sums, far, ends = [], [], [], [0]
            for text in texts_of([b], 3):
                word, ending = tokens(text)
                own = classes.of(word, ending)
                found = v.find(word, ending, own)
                at, other = found[found >= n_frequent] - n_frequent, found < 0
                n.append((len(word), seen[own].sum() + len(at)))
                score = log_p[classes.pairs(own)].sum(dtype=np.float64) + new[own].sum()
                sums.append((base[own].sum() + base_gain[at].sum(), score + gain[at].sum()))
                far.append((word[other], ending[other].astype(np.int32), v.before(found)[other]))
                ends.append(ends[-1] + len(far[-1][0]))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(c))) for c in zip(*far)]
            numbers = [pa.array(c) for v_, k in ((n, np.int64), (sums, np.float64)) for c in np.array(v_, k).T.copy()]
            yield pa.RecordBatch.from_arrays([*b.columns[:3], *numbers, *lists], names=names)

    names = ["doc", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "words", "endings", "befores"]
    scored = work.save(rows.mapInArrow(run, SCORED))
    each = scored.select("doc", F.explode(F.arrays_zip("words", "endings", "befores")).alias("w")).select(
        "doc", F.col("w.words").alias("word"), F.col("w.endings").alias("ending"), F.col("w.befores").alias("before")
    )
    far = work.save(each.join(rare.select("word", "n"), "word", "left"))
    # with more texts, both the parts and what each holds grow
    parts = max(1, math.isqrt(train_tokens) // 16)
    pairs = pairs_of_texts(rows, vocabulary, parts).union(pairs_of_rare_words(far, vocabulary, parts))
    by_ending = F.element_at(F.lit(new_word.tolist()), F.col("ending") + 1)
    gains = far.where("n IS NOT NULL").select(
        "doc", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base_gain"), F.log10((F.col("n") - discount) / by_ending).alias("gain")
    ).unionByName(pair_gains(pairs, vocabulary, model, discount, burn_in, samples), allowMissingColumns=True)
    added = work.save(gains.groupBy("doc").agg(*(F.sum(c).alias(c) for c in ("known", "base_gain", "gain"))))
    model.destroy()
    vocabulary.destroy()
    plus = lambda a, b: (F.col(a) + F.coalesce(F.col(b), F.lit(0))).alias(a)
    return scored.join(added, "doc", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        plus("base_score", "base_gain"), plus("score", "gain"),
    )


def document_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Log probabilities of all documents.  The model learns from those for
    which crc32(doc_id) mod 7 is not 2; the others measure it."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, base, "documents"), held_out)
