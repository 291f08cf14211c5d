"""Comparison of copies, corrected answers, linked identities, survival curves,
SQL table functions and stored summaries against plain Python and SQL."""

import datetime as dt
import random
import tempfile
import unicodedata
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from histsnap.history import bind_roles
from histsnap.jobs import snapshots, summaries
from histsnap.operators.compare import differing_branches, differing_keys, summarise
from histsnap.operators.components import connected
from histsnap.plans.identities import linked_cards
from histsnap.plans.levels import best_cuts, steady_periods
from histsnap.plans.paths import frequent_paths
from histsnap.plans.snapshot import snapshot
from histsnap.plans.sql_functions import create_snapshot_function
from histsnap.plans.survival import survival_curve
from tests.conftest import assert_bags_equal, sf_dir

D, TS = dt.date, dt.datetime
SQL_JOBS = [
    (snapshots.students_as_of_calls, snapshots.STUDENTS_AS_OF_SQL),
    (summaries.retained_students_by_year, summaries.RETAINED_STUDENTS_SQL),
]


def registry(base):
    con = duckdb.connect()
    for t in ("stud_fam", "stud_rost", "stud_status", "stud_rating", "report_dates"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job, sql", SQL_JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_equal_sql(spark, job, sql):
    for sf in ("sf0.01", "odd"):
        assert_bags_equal(job(spark, sf_dir(sf)).collect(), registry(sf_dir(sf)).execute(sql).fetchall())


def test_table_function_pushes_the_cutoff_and_quotes_names(spark):
    rows = [(1, D(2020, 1, 1), "a"), (1, D(2020, 1, 1), None), (1, D(2020, 3, 1), "b"), (2, D(2021, 1, 1), "c"), (None, D(2020, 1, 1), "d")]
    h = bind_roles(spark.createDataFrame(rows, "`the key` long, d date, `a value` string"), name="odd")
    create_snapshot_function(spark, "odd_names", [h])
    call = lambda d: [r[0] for r in spark.sql(f"SELECT * FROM odd_names({d})").collect()]
    assert Counter(call("DATE '2020-02-01'")) == Counter(["a", None]) and call("DATE '2020-03-01'") == ["b"] and call("NULL") == []
    hs = [bind_roles(spark.read.parquet(f"{sf_dir()}/{n}.parquet"), name=n) for n in ("stud_fam", "stud_rost")]
    create_snapshot_function(spark, "as_of", hs)
    plan = spark.sql("SELECT * FROM as_of(DATE '2018-02-03')")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("LessThanOrEqual(dat,2018-02-03)") == 2
    assert_bags_equal(spark.sql("SELECT * FROM as_of(DATE '2018-02-03')").collect(), snapshot(hs, D(2018, 2, 3)).collect())


def test_survival_curve_by_hand(spark):
    rows = [("a", 5, True), ("a", 5, True), ("a", 5, False), ("a", 7, False), ("a", 9, True), ("b", 1, True), ("b", 1, True), ("c", 3, False)]
    got = survival_curve(spark.createDataFrame(rows, "g string, days int, ended boolean"), "g", "days", "ended")
    want = [("a", 5, 5, 2, 0.6), ("a", 9, 1, 1, 0.0), ("b", 1, 2, 2, 0.0)]
    assert_bags_equal(got.collect(), want)


COPY = "k long, v double, s string, a struct<x:string,y:string>, l array<string>"


def test_differing_keys_equal_bag_difference(spark):
    r = random.Random(1)
    nan = float("nan")
    pick = lambda: (r.choice([None, *range(30)]), r.choice([None, nan, 1.0]), r.choice([None, "", " t"]),
                    r.choice([None, (None, None), ("x", None), (None, "x")]), r.choice([None, [], [None], ["a", None], [None, "a"]]))
    left = [pick() for _ in range(400)]
    right = [x for x in left if r.random() < 0.97] + [pick() for _ in range(5)]
    a, b = spark.createDataFrame(left, COPY), spark.createDataFrame(right, COPY)
    count = lambda rows: Counter(repr(x) for x in rows)
    key = lambda text: eval(text, {"nan": nan})[0]
    missing, extra = Counter(), Counter()
    for text, n in (count(left) - count(right)).items():
        missing[key(text)] += n
    for text, n in (count(right) - count(left)).items():
        extra[key(text)] += n
    want = {(k, missing[k], extra[k]) for k in missing | extra}
    assert {tuple(x) for x in differing_keys(a, b, "k").collect()} == want
    assert {(k, e, m) for k, m, e in want} == {tuple(x) for x in differing_keys(b, a, "k", branches=4).collect()}
    assert differing_keys(a, a.repartition(3), "k").collect() == []
    assert len(differing_keys(a, a.limit(0), "k").collect()) == 31


def test_only_differing_branches_are_compared(spark):
    """A null in another place changes the digest of its branch only."""
    rows = [(i, 1.0, None, (None, "x"), None) for i in range(1000)]
    changed = [*rows[:7], (7, 1.0, None, ("x", None), None), *rows[8:]]
    a, b = (summarise(spark.createDataFrame(x, COPY), "k") for x in (rows, changed))
    assert differing_branches(a, b).count() == 1 and a.count() > 900


def brute_components(ids, linked):
    root = {i: i for i in ids}
    while True:
        new = {i: min([root[i]] + [root[j] for j in linked[i]]) for i in ids}
        if new == root:
            return root
        root = new


def test_components_of_chains_and_stars(spark):
    r = random.Random(2)
    pairs = [(i, i + 1) for i in range(0, 60)] + [(100, j) for j in range(101, 160)] + [(r.randrange(200, 300), r.randrange(200, 300)) for _ in range(60)]
    linked = {i: set() for p in pairs for i in p}
    for a, b in pairs:
        linked[a].add(b), linked[b].add(a)
    want = {i: c for i, c in brute_components(linked, linked).items() if linked[i] - {i}}
    table = spark.createDataFrame([*pairs, (None, 5), (7, None), (999, 999)], "a long, b long")
    assert {x.id: x.component for x in connected(table).collect()} == want
    assert connected(table.limit(0)).collect() == []


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def test_linked_cards_equal_brute_force(spark):
    r = random.Random(3)
    letters = "aábЖ"
    names = [(str(r.randrange(150)), "".join(r.choices(letters, k=r.randrange(0, 6)))) for _ in range(260)]
    names += [("7", None), ("8", " Abba\t"), ("9", unicodedata.normalize("NFD", "ÁBBA")), ("10", "b" * 300), ("11", "b" * 299)]
    places = [(str(r.randrange(150)), r.choice("xy"), r.choice(["s", None]), str(r.randrange(9))) for _ in range(300)]
    places += [(c, "z", "s", "1") for c in ("8", "9", "10", "11")]
    clean = lambda n: unicodedata.normalize("NFC", n or "").lower().strip(" \t")
    own, home = {}, {}
    for c, n in names:
        own.setdefault(c, set()).update({clean(n)} - {""})
    for c, *p in places:
        home.setdefault(c, set()).update([tuple(p)] if None not in p else [])
    cards = sorted(own.keys() & home.keys())
    linked = {a: {b for b in cards if a != b and home[a] & home[b] and any(one_edit(x, y) for x in own[a] for y in own[b])} for a in cards}
    want = {c: p for c, p in brute_components(cards, linked).items() if linked[c]}
    got = linked_cards(spark.createDataFrame(names * 2, "card string, name string"), spark.createDataFrame(places * 2, "card string, city string, street string, house string"))
    assert want["9"] == want["8"] != want["10"] or want["10"] == want["11"]
    assert {x.card: x.person for x in got.collect()} == want


def sent_by_hand(rows, enquiries, period):
    """All answers of one student, each computed from all rows known by then."""
    def answer(asked, moment):
        known = [(d, v) for at, d, v in rows if at <= moment and d <= asked]
        latest = max((d for d, _ in known), default=None)
        return sorted({v for d, v in known if d == latest}, key=lambda v: (v is not None, v or ""))

    for enquiry, received, asked in enquiries:
        sent = []
        for moment in sorted({received} | {at for at, _, _ in rows if received < at <= received + period}):
            if not sent or answer(asked, moment) != sent[-1][1]:
                sent.append((moment, answer(asked, moment)))
        yield from ((enquiry, i, moment, values) for i, (moment, values) in enumerate(sent, 1))


def test_stored_quantiles_are_close(spark):
    """Each quantile is a rating of the period, off by at most 2% of the ratings."""
    got = summaries.rating_quantiles_of_terms(spark, sf_dir("sf0.1")).collect()
    con = registry(sf_dir("sf0.1"))
    for start, end in summaries.PERIODS:
        own = dict(con.execute(
            "SELECT course, list(rating) FROM stud_rating WHERE rating IS NOT NULL AND NOT isnan(rating) AND dat BETWEEN ? AND ? GROUP BY course", [start, end]
        ).fetchall())
        rows = [r for r in got if (r.period_start, r.period_end) == (start, end)]
        assert len(rows) == 3 * len(own)
        for r in rows:
            ratings = own[r.course]
            assert r.rating in ratings and sum(x < r.rating for x in ratings) <= (r.q + 0.02) * len(ratings)
            assert sum(x <= r.rating for x in ratings) >= (r.q - 0.02) * len(ratings)


def test_sets_beyond_the_sketch_size_stay_close(spark):
    ids = spark.range(300_000)
    estimate = ids.agg(F.theta_sketch_estimate(F.theta_sketch_agg("id", summaries.SET_SIZE))).first()[0]
    assert abs(estimate - 300_000) < 0.02 * 300_000


def test_frequent_paths_by_hand(spark):
    day = lambda n: D(2020, 1, 1) + dt.timedelta(n)
    rows = [(1, day(0), "a"), (1, day(10), "b"), (1, day(20), "a"), (1, day(30), "b"), (2, day(0), "a"), (2, day(11), "b"),
            (3, day(5), "a"), (3, day(5), "b"), (3, day(6), None), (4, None, "a"), (None, day(1), "a")]
    h = bind_roles(spark.createDataFrame(rows * 2, "k long, t date, v string"), name="h")
    got = {tuple(r.path): r["keys"] for r in frequent_paths(h, 0.3, 10).collect()}
    assert got == {("a", "b"): 1, ("b", "a"): 1, ("a", "b", "a"): 1, ("b", "a", "b"): 1, ("a", "b", "a", "b"): 1}
    assert {tuple(r.path): r["keys"] for r in frequent_paths(h, 0.6, 11).collect()} == {("a", "b"): 2}
    assert frequent_paths(bind_roles(h.df.limit(0), name="h"), 0.5, 10).collect() == []


def test_cuts_equal_brute_force():
    r = np.random.default_rng(6)
    for _ in range(40):
        days = [r.integers(0, 4, r.integers(1, 4)) + 10.0 * r.integers(0, 2) for _ in range(8)]
        cost = lambda cuts: sum(30 + ((x := np.concatenate(days[a:b])) - x.mean()) @ (x - x.mean()) for a, b in zip(cuts, cuts[1:]))
        every = [[0, *inner, 8] for k in range(8) for inner in combinations(range(1, 8), k)]
        best = min(every, key=lambda c: (round(cost(c), 6), len(c), c))
        assert best_cuts(*(np.array([f(d) for d in days], float) for f in (len, np.sum, lambda d: d @ d)), 30) == best


def test_planted_shifts_are_found(spark):
    r = random.Random(7)
    level = lambda course, n: 50 + (15 if course == "A" and 100 <= n < 200 else 0)
    rows = [(c, D(2020, 1, 1) + dt.timedelta(n), level(c, n) + r.uniform(-5, 5)) for c in "AB" for n in range(300) for _ in range(3)] + [("C", D(2020, 1, 1), 7.0)] * 5
    got = steady_periods(spark.createDataFrame(rows, "course string, dat date, rating double"), "course", "dat", "rating", 3000)
    start = lambda n: D(2020, 1, 1) + dt.timedelta(n)
    assert sorted((g.course, g.first_day, g.last_day, g.n) for g in got.collect()) == [
        ("A", start(0), start(99), 300), ("A", start(100), start(199), 300), ("A", start(200), start(299), 300),
        ("B", start(0), start(299), 900), ("C", start(0), start(0), 5),
    ]
