"""Word search, vector codes and the language model against SQL and plain
Python, on small, made-up rows and on the test tables."""

import hashlib
import math
import os
import random
from collections import Counter

import duckdb
import numpy as np
from pyspark.sql import functions as F

from histsnap.llm import language_model, lexical_search, vector_codes
from tests.conftest import assert_bags_equal

DOCS = "doc_id long, text string, terms string, n long, word long, score double"
ITEMS = "item_id long, text string, score double, rank int"


def documents():
    r = random.Random(3)
    words = "the The cat sat über naïve a1 b-2 dog\tran\nfar 東京 x".split(" ")
    rows = [(i, " ".join(r.choices(words, k=r.randrange(1, 40))), "t", 1, 2, 0.5) for i in range(300)]
    copies = [(1000 + i, rows[5][1], None, None, None, None) for i in range(40)]
    return rows + copies + [(2000, None, "t", 1, 2, 0.5), (2001, "", "t", 1, 2, 0.5), (2002, "-- \t", "t", 1, 2, 0.5), (2003, "cat " * 400_000, "t", 1, 2, 0.5)]


def ranked_by_sql(docs, items):
    con = duckdb.connect()
    for name, key, rows in (("documents", "doc_id", docs), ("benchmark", "item_id", items)):
        con.execute(f"CREATE TABLE {name} ({key} BIGINT, text VARCHAR)")
        con.executemany(f"INSERT INTO {name} VALUES (?, ?)", [r[:2] for r in rows])
    return con.execute(lexical_search.RANKED_DOCUMENTS_SQL).fetchall()


def test_search_equals_sql(spark):
    docs = documents()
    items = [(1, "The cat, the CAT", 1.0, 1), (2, "ÜBER über", 1.0, 1), (3, "", 1.0, 1), (4, None, 1.0, 1), (5, "unseen words", 1.0, 1), (6, "dog x a1", 1.0, 1)]
    want = ranked_by_sql(docs, items)
    docs, items = spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items, ITEMS)
    assert_bags_equal(lexical_search.search(docs, items).collect(), want)
    # blocks of items, repeated items and an item without item_id change nothing
    more = items.union(items).union(spark.createDataFrame([(None, "cat", 1.0, 1)], ITEMS))
    assert_bags_equal(lexical_search.search(docs, more, block_chars=20).collect(), want)


def test_search_in_empty_tables(spark):
    docs, items = spark.createDataFrame(documents()[:5], DOCS), spark.createDataFrame([(1, "cat", 1.0, 1)], ITEMS)
    assert lexical_search.search(docs.limit(0), items).collect() == []
    assert lexical_search.search(docs, items.limit(0)).collect() == []
    nameless = spark.createDataFrame([(None, "cat", None, None, None, None)], DOCS)
    assert lexical_search.search(nameless, items).collect() == []


def test_search_over_test_tables(spark):
    for sf in ("sf0.01", "odd"):
        base = os.path.join(os.environ["TEST_DATA_DIR"], sf)
        con = duckdb.connect()
        for t in ("documents", "benchmark"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
        want = con.execute(lexical_search.RANKED_DOCUMENTS_SQL).fetchall()
        assert_bags_equal(lexical_search.documents_for_benchmark(spark, base).collect(), want)


def compressed_by_hand(rows, parts, size, rounds):
    """Every part compared with every entry."""
    rows = sorted(rows, key=lambda r: r[0])
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    cut = np.array_split(x, parts, axis=1)
    books = [p[:size].copy() for p in cut]
    distances = lambda i: ((cut[i][:, None] - books[i][None]) ** 2).sum(axis=2)
    for _ in range(rounds):
        for i in range(parts):
            nearest = distances(i).argmin(axis=1)
            for e in set(nearest.tolist()):
                own = cut[i][nearest == e]
                books[i][e] = own.sum(axis=0) // len(own)
    all_distances = [distances(i) for i in range(parts)]
    numbers = ",".join(str(v) for b in books for v in b.ravel())
    return {
        (r[0], r[2], bytes(int(d[j].argmin()) for d in all_distances), int(sum(d[j].min() for d in all_distances)), hashlib.sha256(numbers.encode()).hexdigest())
        for j, r in enumerate(rows)
    }


VECTORS = "vec_id long, embedding array<float>, label int, codes string, error long"


def test_codes_equal_brute_force(spark):
    r = np.random.default_rng(1)
    # coarse numbers make many distances equal
    rows = [(int(i), (r.integers(-3, 4, 8) / 256).tolist(), int(i % 3), "c", 1) for i in r.permutation(400)]
    short = [(1000 + i, r.standard_normal(3).astype(np.float32).tolist(), None, "c", 1) for i in range(20)]
    unusable = [(2000 + i, v, 1, "c", 1) for i, v in enumerate([None, [None] + [1.0] * 7, [float("nan")] * 8, [float("-inf")] * 8, [1e30] * 8])]
    got = vector_codes.compress(spark.createDataFrame(rows + short + unusable, VECTORS).repartition(4), parts=4, size=16)
    want = compressed_by_hand(rows, 4, 16, 2) | compressed_by_hand(short, 4, 16, 2)
    assert {(g.vec_id, g.label, bytes(g.codes), g.error, g.codebooks_sha256) for g in got.collect()} == want
    assert vector_codes.compress(spark.createDataFrame([], VECTORS)).collect() == []


def test_search_in_codebook_needs_few_comparisons():
    """Far entries are never compared: the walk stops before them."""
    entries = np.array([[0], [10], [1000], [1010]] + [[10**6 + i] for i in range(60)])
    book = vector_codes.Codebook(entries)
    assert [e.tolist() for e in book.nearest(np.array([[4], [5], [1006], [10**6 + 7]]))] == [[0, 0, 3, 11], [16, 25, 16, 0]]


def test_decoded_vectors_are_close(spark):
    r = np.random.default_rng(2)
    x = r.integers(0, 4, (200, 8)) + 0.01 * r.standard_normal((200, 8))
    table = spark.createDataFrame([(i, v.tolist(), 0, "c", 1) for i, v in enumerate(x.astype(np.float32))], VECTORS).select("vec_id", "embedding")
    books = vector_codes.learn_codebooks(table, 8, parts=8, size=64)
    for row in vector_codes.encode(table, books, 8).collect():
        assert np.abs(vector_codes.decode(row.codes, books) - x[row.vec_id]).max() < 0.1


def test_label_errors_are_summed(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = vector_codes.compressed_embeddings(spark, base).collect()
    total = Counter()
    known = {r.vec_id: r.label for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()}
    for r in rows:
        total[known[r.vec_id]] += r.error
    assert rows and all(len(r.code) == 32 and r.label_error == total[known[r.vec_id]] for r in rows)


def test_model_counts_and_base_score(spark):
    docs = documents()
    table = spark.createDataFrame(docs, DOCS)
    held_out = F.col("doc_id") % 5 == 0
    got = {r.doc_id: r for r in language_model.score_texts(table, held_out, frequent=4, chains=2).collect()}
    words = {d[0]: (d[1] or "").encode().lower().split() + [None] for d in docs}
    seen = Counter(w for i, own in words.items() if i % 5 for w in own)
    size = seen.total() + len(seen) + 1
    assert len(got) == len(docs)
    for i, own in words.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 0, len(own), sum(w in seen for w in own), seen.total())
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / size) for w in own), rel_tol=1e-9)
        assert r.score < 0
    # words joined in Spark count like those that are broadcast
    joined = {r.doc_id: r for r in language_model.score_texts(table, held_out, frequent=4, common=0, chains=2).collect()}
    assert all(math.isclose(joined[i].score, got[i].score, rel_tol=1e-9) and joined[i].n_known == got[i].n_known for i in got)


def test_class_probabilities_sum_to_one():
    r = np.random.default_rng(4)
    words = np.array([*range(1, 30), language_model.END])
    classes = language_model.Classes(words, r.integers(97, 123, 30), np.ones(30, np.int64))
    before, after = r.integers(0, classes.count, (2, 5000))
    pair, n = np.unique(before * classes.count + after % 40, return_counts=True)
    p = language_model.sample_probabilities(pair, n * r.integers(1, 400, len(n)), classes, 0, 2, 2)
    assert np.allclose(p.sum(axis=1), 1, atol=1e-4) and (p > 0).all()


def test_model_learns_pairs_of_rare_words(spark):
    """All words here have the same counts, endings and neighbouring classes."""
    learnt = [(i, f"x{i % 20}a y{i % 20}a", None, None, None, None) for i in range(200)]
    asked = [(1000, "x3a y3a", None, None, None, None), (1001, "x3a y4a", None, None, None, None)]
    table = spark.createDataFrame(learnt + asked, DOCS)
    for common in (1 << 20, 20, 0):
        score = {r.doc_id: r.score for r in language_model.score_texts(table, F.col("doc_id") >= 1000, frequent=1, common=common, chains=1).collect()}
        assert score[1000] > score[1001] + 1 and math.isclose(score[3], score[1000], rel_tol=1e-9)


def test_pair_probabilities_sum_to_one():
    r = np.random.default_rng(6)
    parent = r.random((50, 30))
    parent /= parent.sum(axis=1, keepdims=True)
    customers = r.integers(0, 5, parent.shape) * r.integers(0, 20, parent.shape)
    gain = language_model.seat_pairs(np.repeat(np.arange(50), 30), customers.ravel(), parent.ravel(), 0, 2, 2)
    assert np.allclose((gain.reshape(parent.shape) * parent).sum(axis=1), 1) and (gain > 0).all()


def test_tables_follow_the_restaurant_process():
    """With a fixed parent the mean number of tables is known."""
    rng, strength, parent, customers = np.random.default_rng(5), language_model.STRENGTH, 0.5, 30
    n = 20_000
    tables = language_model.seat(np.full(n, float(customers)), np.zeros(n), np.full(n, parent), 0.0, rng)
    expected = sum(strength * parent / (strength * parent + i) for i in range(customers))
    assert abs(tables.mean() - expected) < 0.03
    assert language_model.seat(np.array([0.0, 1.0]), np.zeros(2), np.ones(2), 0.5, rng).tolist() == [0, 1]


def test_model_predicts_held_out_texts_better_than_word_counts(spark):
    rows = language_model.document_probabilities(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    r = rows.where("held_out").agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    assert r[0] > r[1] + 0.5


def test_model_without_training_texts(spark):
    table = spark.createDataFrame([(1, "a b", None, None, None, None), (1, "a b", None, None, None, None), (None, None, None, None, None, None)], DOCS)
    rows = language_model.score_texts(table, F.lit(True), chains=1).collect()
    assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(1, 3, 0, 0, 0.0)] * 2 + [(None, 1, 0, 0, 0.0)]
    assert language_model.score_texts(table.limit(0), F.lit(False), chains=1).collect() == []
