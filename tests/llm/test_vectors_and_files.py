"""Vector, archive and token-file operators against plain Python on small,
made-up rows."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from histsnap.llm.token_counts import count_tokens
from histsnap.llm.vector_dedup import linked_vectors
from histsnap.llm.vector_search import nearest_neighbours
from histsnap.llm.web_archive import read_archive, write_archive

VECTORS = "vec_id long, embedding array<float>, label int, sim double"


def vectors():
    """A large close group, some pairs, noise, and vectors that cannot be compared."""
    r = np.random.default_rng(5)
    centre = r.standard_normal(16)
    x = np.vstack([centre + 0.04 * r.standard_normal((60, 16)), r.standard_normal((200, 16))])
    x[100:110] = x[110:120] * 1.5
    rows = [(i, v.astype(np.float32).tolist(), int(i % 7 == 0 and i >= 60), 0.0) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0] * 3]
    return rows, [(1000 + i, v, 0, None) for i, v in enumerate(odd)] + [(2000, rows[0][1], None, None)]


def test_links_equal_brute_force(spark):
    rows, odd = vectors()
    x = np.array([r[1] for r in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (x @ x.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    component = np.arange(len(x))
    while (low := np.minimum(component, np.where(near, component, len(x)).min(axis=1))).tolist() != component.tolist():
        component = low
    got = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows + odd, VECTORS), k=5, cell=16).collect()}
    assert len(got) == len(rows) + len(odd)
    for i in range(len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum(), component[i], component[i] == i)
    assert all((got[r[0]].n_links, got[r[0]].component_id) == (0, r[0]) for r in odd)
    assert linked_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_full_lists_hide_no_links(spark):
    """Copies, or many close vectors, fill every list; the two groups are
    linked all the same."""
    a, b, side = np.zeros(8), np.zeros(8), np.sqrt(1 - 0.985**2)
    a[0], b[0], b[1] = 1, 0.985, side
    for noise in (0, 1e-4):
        r = np.random.default_rng(2)
        x = np.repeat([a, b], 20, axis=0) + noise * r.standard_normal((40, 8))
        table = spark.createDataFrame([(i, v.tolist(), 0, 0.0) for i, v in enumerate(x)], VECTORS)
        assert {(r.n_links, r.component_id) for r in linked_vectors(table).collect()} == {(39, 0)}


def test_vectors_of_every_length_are_compared(spark):
    rows = [(i, [1.0, 0.0, 0.0], 0, 0.0) for i in range(5)] + [(i, [1.0, 0.0], i // 8, 0.0) for i in range(5, 10)]
    rows += [(10, [1.0], 0, 0.0), (11, [], 0, 0.0), (12, None, 0, 0.0), (13, [], 0, 0.0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(spark.createDataFrame(rows, VECTORS)).collect()}
    groups = [range(5), range(5, 8), range(8, 10), *([i] for i in range(10, 14))]
    assert got == {i: (len(g) - 1, g[0]) for g in groups for i in g}


def test_rare_links_are_found_without_descent(spark):
    r = np.random.default_rng(4)
    x = r.standard_normal((3000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = r.standard_normal((200, 32))
    aside -= (aside * x[:200]).sum(axis=1, keepdims=True) * x[:200]
    x[200:400] = 0.981 * x[:200] + np.sqrt(1 - 0.981**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), 0, 0.0) for i, v in enumerate(x)], VECTORS)
    found = linked_vectors(table, cell=4, rounds=0).where("NOT kept").collect()
    assert len(found) >= 0.97 * 200 and all(v.component_id == v.vec_id - 200 for v in found)


def test_search_finds_the_nearest(spark):
    rows, odd = vectors()
    x = np.array([r[1] for r in rows], np.float64)
    table = spark.createDataFrame(rows + odd[:-1] + [(None, rows[0][1], 0, None)], VECTORS)
    got = nearest_neighbours(table, every=20, k=10, query_block=8, part=64).collect()
    found = {}
    for r in sorted(got):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, len(rows), 20))
    hits = 0
    for q, ids in found.items():
        score = x @ x[q]
        score[q] = -np.inf
        hits += len(set(ids) & set(np.argsort(-score, kind="stable")[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert nearest_neighbours(spark.createDataFrame([], VECTORS)).collect() == []


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = [(3, "http://a/1", "<p>é</p>"), (1, "http://a/\r\n2", "<p>é</p>"), (2, None, None), (4, "http://a/4", ""), (None, "http://a/5", "<p>é</p>")]
    path = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 2
    got = {r.page_id: r for r in read_archive(spark, path).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("revisit", 2), None: ("response", None),
    }
    for i, _, html in pages:
        raw = (html or "").encode()
        assert bytes(got[i].payload) == raw and got[i].payload_bytes == len(raw)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        head, _, body = bytes(got[i].record).partition(b"\r\n\r\n")
        length = int(head.decode().split("Content-Length: ")[1])
        assert len(body) == length + 4 and head.startswith(b"WARC/1.1\r\n")
        assert body[:-4].endswith(raw if got[i].record_type == "response" else b"\r\n\r\n")
    assert got[1].url == "http://a/2" and got[2].url is None


def test_documents_over_several_blocks(spark, tmp_path):
    files = {"a": [[1, 2, 3], [], [4] * 25, [5]], "b": [[7] * 9], "c": [], "open": [[1], [2, 2]]}
    for name, docs in files.items():
        ids = [i for d in docs for i in (*d, 9999)]
        (tmp_path / name).write_bytes(np.array(ids[:-1] if name == "open" else ids, "<u2").tobytes())
    for block in (1, 4, 10, 1000):
        got = count_tokens(spark, str(tmp_path), 9999, block_tokens=block).orderBy("token_file", "document").collect()
        want, at = [], 0
        for name, docs in files.items():
            at = 0
            for n, d in enumerate(docs):
                want.append((name, n, at, len(d)))
                at += len(d) + 1
        assert [tuple(r) for r in got] == want, block
    assert count_tokens(spark, str(tmp_path / "c"), 9999).agg(F.count("*")).first()[0] == 0


def test_tasks_read_ranges_of_a_file(spark, tmp_path):
    """Files longer than one task may hold, with ids whose bytes look like the
    separator's or like a byte order mark."""
    settings = {"spark.sql.sources.binaryFile.maxLength": "10", "spark.sql.files.maxPartitionBytes": "7"}
    r = np.random.default_rng(6)
    for separator in (0x0150, 0x5050, 0xBFEF, 0x01BF):
        few = [b for b in (separator & 255, separator >> 8, 7)]
        ids = r.choice([a + 256 * b for a in few for b in few], 60)
        ids[:2] = 0xBBEF, 0x01BF
        path = tmp_path / str(separator)
        path.write_bytes(ids.astype("<u2").tobytes())
        cuts = np.flatnonzero(np.append(ids, separator) == separator)
        begins = [0, *(cuts[:-1] + 1)]
        want = [(n, a, z - a) for n, (a, z) in enumerate(zip(begins, cuts)) if a < len(ids)]
        try:
            for k, v in settings.items():
                spark.conf.set(k, v)
            got = count_tokens(spark, str(path), separator, block_tokens=16).orderBy("document").collect()
        finally:
            for k in settings:
                spark.conf.unset(k)
        assert [tuple(r)[1:] for r in got] == want, separator
