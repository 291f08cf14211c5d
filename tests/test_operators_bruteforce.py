"""Operators compared with plain-Python brute force on random histories.

The random histories are made up for the tests: few keys, few dates and few
values, so that ties, copies, null keys, null dates, null values and mirror
dates all occur.
"""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap import as_of, as_of_series, asof_join, bind_roles, snapshot
from histsnap.operators.intervals import compact, validity_intervals
from histsnap.plans.dimension import scd2
from tests.conftest import assert_bags_equal

BASE = dt.date(2020, 1, 1)
SCHEMA = T.StructType(
    [T.StructField("k", T.LongType()), T.StructField("t", T.DateType()), T.StructField("v", T.StringType())]
)


def random_rows(seed, n=300, keys=25, days=40, values="abcd"):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        k = rnd.randrange(keys) if rnd.random() > 0.03 else None
        if rnd.random() < 0.15 and k is not None:
            k = 0  # a hot key
        t = BASE + dt.timedelta(days=rnd.randrange(days)) if rnd.random() > 0.03 else None
        v = rnd.choice(values) if rnd.random() > 0.05 else None
        rows.append((k, t, v))
    rows += rows[: n // 20]  # exact copies
    return rows


def latest(rows, d):
    best = {}
    for k, t, _ in rows:
        if k is not None and t is not None and t <= d:
            best[k] = max(best.get(k, t), t)
    return best


def brute_backward(rows, d):
    best = latest(rows, d)
    return [(k, v) for k, t, v in rows if k in best and t == best[k]]


def brute_mirror(rows, d):
    best = latest(rows, d)
    return [
        (k, v)
        for k, t, v in rows
        if k in best and t is not None and (t == best[k] or t == d + (d - best[k]))
    ]


CUTOFFS = [BASE + dt.timedelta(days=x) for x in (-1, 0, 7, 19, 20, 33, 45)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_single_lookups(spark, seed):
    rows = random_rows(seed)
    h = bind_roles(spark.createDataFrame(rows, SCHEMA))
    for d in CUTOFFS[1:5]:
        assert_bags_equal(as_of(h, d).collect(), brute_backward(rows, d))
        assert_bags_equal(as_of(h, d, match="mirror").collect(), brute_mirror(rows, d))


@pytest.mark.parametrize("seed", [4, 5])
def test_snapshot_of_two(spark, seed):
    a, b = random_rows(seed), random_rows(seed + 100, values="xyz")
    ha = bind_roles(spark.createDataFrame(a, SCHEMA))
    hb = bind_roles(spark.createDataFrame(b, SCHEMA).withColumnRenamed("v", "w"))
    d = CUTOFFS[3]
    for match, brute in (("backward", brute_backward), ("mirror", brute_mirror)):
        left, right = defaultdict(list), defaultdict(list)
        for k, v in brute(a, d):
            left[k].append(v)
        for k, v in brute(b, d):
            right[k].append(v)
        want = [(k, x, y) for k in left for x in left[k] for y in right.get(k, [])]
        got = snapshot([ha, hb], d, match=match, keep_key=True).collect()
        assert_bags_equal(got, want)
        # Repartitioning the inputs changes nothing.
        ha2 = ha.with_df(ha.df.repartition(3))
        got2 = snapshot([ha2, hb], d, match=match, keep_key=True).collect()
        assert_bags_equal(got2, want)


@pytest.mark.parametrize("seed", [6, 7])
def test_backward_is_contained_in_mirror(spark, seed):
    rows = random_rows(seed)
    h = bind_roles(spark.createDataFrame(rows, SCHEMA))
    d = CUTOFFS[3]
    back = as_of(h, d)
    mirror = as_of(h, d, match="mirror")
    assert back.exceptAll(mirror).count() == 0


@pytest.mark.parametrize("seed", [8, 9])
def test_asof_join_per_row(spark, seed):
    rows = random_rows(seed)
    rnd = random.Random(seed)
    probes = [
        (i, rnd.choice([None, 0, 1, 2, 3, 99]) if rnd.random() < 0.3 else rnd.randrange(25),
         BASE + dt.timedelta(days=rnd.randrange(-5, 45)))
        for i in range(120)
    ]
    pschema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("k", T.LongType()), T.StructField("asked", T.DateType())]
    )
    h = bind_roles(spark.createDataFrame(rows, SCHEMA))
    got = asof_join(spark.createDataFrame(probes, pschema), "k", "asked", h, "v", "v_dat").collect()
    want = []
    for i, k, asked in probes:
        best = latest(rows, asked).get(k) if k is not None else None
        matches = [(v, t) for kk, t, v in rows if best is not None and kk == k and t == best]
        want += [(i, k, asked, v, t) for v, t in matches] or [(i, k, asked, None, None)]
    assert_bags_equal(got, want)


def test_series_equals_single_lookups(spark):
    rows = random_rows(10)
    h = bind_roles(spark.createDataFrame(rows, SCHEMA))
    cut = spark.createDataFrame([(d,) for d in CUTOFFS], "d date")
    got = as_of_series(h, cut, "d").collect()
    want = [(d, k, v) for d in CUTOFFS for k, v in brute_backward(rows, d)]
    assert_bags_equal(got, want)


def test_compaction_keeps_every_distinct_lookup(spark):
    rows = random_rows(11, values="ab")
    h = bind_roles(spark.createDataFrame(rows, SCHEMA))
    c = bind_roles(compact(h))
    assert c.df.count() < h.df.distinct().count()
    for d in CUTOFFS:
        assert_bags_equal(as_of(c, d).distinct().collect(), set(brute_backward(rows, d)))


def test_intervals_cover_the_distinct_lookup(spark):
    rows = random_rows(12)
    iv = validity_intervals(bind_roles(spark.createDataFrame(rows, SCHEMA)), distinct=True)
    for d in CUTOFFS:
        got = iv.where((F.col("t") <= F.lit(d)) & (F.col("valid_to").isNull() | (F.lit(d) < F.col("valid_to"))))
        assert_bags_equal(got.select("k", "v").collect(), set(brute_backward(rows, d)))


def test_dimension_matches_per_change_point_snapshots(spark):
    a, b = random_rows(13, n=120, keys=8), random_rows(14, n=120, keys=8, values="xy")
    ha = bind_roles(spark.createDataFrame(a, SCHEMA))
    hb = bind_roles(spark.createDataFrame(b, SCHEMA).withColumnRenamed("v", "w"))
    got = scd2([ha, hb], key="k").collect()
    points = defaultdict(set)
    for k, t, _ in a + b:
        if k is not None and t is not None:
            points[k].add(t)
    want = set()
    for k, ts in points.items():
        ts = sorted(ts)
        for i, c in enumerate(ts):
            nxt = ts[i + 1] if i + 1 < len(ts) else None
            xs = [v for kk, v in brute_backward(a, c) if kk == k]
            ys = [v for kk, v in brute_backward(b, c) if kk == k]
            want |= {(k, c, nxt, x, y) for x in xs for y in ys}
    assert_bags_equal(got, want)


def test_asof_join_many_is_the_product_of_single_joins(spark):
    from histsnap.operators import asof_join_many

    a, b = random_rows(15), random_rows(16, values="xyz")
    rnd = random.Random(15)
    probes = [(i, rnd.choice([None, rnd.randrange(27)]) if rnd.random() < 0.2 else rnd.randrange(25),
               BASE + dt.timedelta(days=rnd.randrange(-5, 45))) for i in range(100)]
    pschema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("k", T.LongType()), T.StructField("asked", T.DateType())]
    )
    ha = bind_roles(spark.createDataFrame(a, SCHEMA))
    hb = bind_roles(spark.createDataFrame(b, SCHEMA).withColumnRenamed("v", "w"))
    got = asof_join_many(spark.createDataFrame(probes, pschema), "k", "asked", [ha, hb]).collect()

    def matches(rows, k, asked):
        best = latest(rows, asked).get(k) if k is not None else None
        return [v for kk, t, v in rows if best is not None and kk == k and t == best] or [None]

    want = [(i, k, asked, x, y) for i, k, asked in probes for x in matches(a, k, asked) for y in matches(b, k, asked)]
    assert_bags_equal(got, want)


def test_snapshot_series_equals_snapshots_at_each_cutoff(spark):
    from histsnap.plans.snapshot import snapshot_series

    a, b = random_rows(17), random_rows(18, values="xyz")
    ha = bind_roles(spark.createDataFrame(a, SCHEMA))
    hb = bind_roles(spark.createDataFrame(b, SCHEMA).withColumnRenamed("v", "w"))
    cut = spark.createDataFrame([(d,) for d in CUTOFFS], "d date")
    got = snapshot_series([ha, hb], cut, "d").collect()
    want = [
        (d, k, x, y)
        for d in CUTOFFS
        for k, x in brute_backward(a, d)
        for kk, y in brute_backward(b, d)
        if kk == k
    ]
    assert_bags_equal(got, want)


def test_series_on_integer_time(spark):
    rows = random_rows(19)
    day_rows = [(k, None if t is None else (t - BASE).days, v) for k, t, v in rows]
    h = bind_roles(spark.createDataFrame(day_rows, "k long, t int, v string"))
    days = [(d - BASE).days for d in CUTOFFS]
    cut = spark.createDataFrame([(x,) for x in days], "d int")
    got = as_of_series(h, cut, "d").collect()
    want = [((d - BASE).days, k, v) for d in CUTOFFS for k, v in brute_backward(rows, d)]
    assert_bags_equal(got, want)
