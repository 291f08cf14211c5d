"""A key holding a third of all rows: the backward lookup ships only each
task's latest rows of it through the shuffle, and results stay whole.

The history is made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from histsnap import as_of, bind_roles
from histsnap.operators.join import AsOfIndex


def node_metrics(plan, out):
    """Collect (node name, numOutputRows) over an executed plan tree."""
    name = plan.nodeName()
    m = plan.metrics()
    rows = m.get("numOutputRows")
    if rows.isDefined():
        out.append((name, plan.toString().split("\n")[0], rows.get().value()))
    kids = plan.children()
    for i in range(kids.size()):
        node_metrics(kids.apply(i), out)
    if name.endswith("QueryStage"):
        node_metrics(plan.plan(), out)
    return out


def test_partial_group_limit_cuts_a_hot_key_before_the_shuffle(spark):
    base = dt.date(2020, 1, 1)
    n = 60_000
    df = (
        spark.range(n, numPartitions=8)
        .select(
            F.when(F.col("id") % 3 == 0, F.lit(999999)).otherwise(F.col("id") % 50).cast("long").alias("k"),
            F.date_add(F.lit(base), (F.floor(F.col("id") / 50) % 400).cast("int")).alias("t"),
            (F.col("id") % 97).cast("string").alias("v"),
        )
    )
    h = bind_roles(df)
    d = dt.date(2020, 12, 31)
    lk = as_of(h, d)
    rows = lk.collect()
    hot = [r for r in rows if r.k == 999999]
    # Every row of the hot key at its latest date comes back, however many.
    want_hot = df.where((F.col("k") == 999999) & (F.col("t") <= F.lit(d)))
    latest = want_hot.agg(F.max("t")).first()[0]
    assert len(hot) == want_hot.where(F.col("t") == F.lit(latest)).count()
    plan = lk._jdf.queryExecution().executedPlan()
    final = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    seen = node_metrics(final, [])
    partial = [r for name, desc, r in seen if name == "WindowGroupLimit" and "Partial" in desc]
    assert partial, seen
    # Without the partial limit every one of the hot key's rows up to the
    # cutoff would cross the shuffle; with it, each task ships only its local
    # latest rows per key, a small fraction of the hot key alone.
    hot_rows = want_hot.count()
    assert hot_rows > n / 4
    assert partial[0] < hot_rows / 10, (partial, hot_rows)


def test_stored_index_gives_only_the_keys_asked_about(spark, tmp_path):
    """Other keys of the same bucket are not moved for a join."""
    h = bind_roles(spark.range(100).selectExpr("id AS k", "DATE'2020-01-01' AS t", "id AS v"))
    asked = spark.createDataFrame([(3,), (3,), (7,), (500,), (None,)], "k long")
    part = AsOfIndex(h).materialize(str(tmp_path / "index")).for_probes(asked, "k")
    for frame in (part.dates, part.rows):
        assert sorted(r["__k"] for r in frame.collect()) == [3, 7]
