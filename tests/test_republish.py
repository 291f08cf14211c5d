"""Published snapshots that late rows change."""

import datetime as dt

from histsnap.history import bind_roles
from histsnap.plans.republish import correct_published, publish_dates, published_rows
from histsnap.plans.snapshot import snapshot, write_snapshots
from histsnap.sources.sinks import replace_partitions
from tests.conftest import assert_bags_equal

D = dt.date
DATES = [D(2020, 1, 31), D(2020, 2, 29), D(2020, 3, 31)]


def histories(spark, names, heights):
    return [
        bind_roles(spark.createDataFrame(names, "id long, dat date, fam string")),
        bind_roles(spark.createDataFrame(heights, "id_stud long, since date, rost int")),
    ]


def modified(target):
    return {p.name: sorted(f.name for f in p.glob("*.parquet")) for p in target.glob("d=*")}


def test_only_changed_dates_are_rewritten(spark, tmp_path):
    names = [(1, D(2020, 1, 1), "a"), (1, D(2020, 1, 1), None), (2, D(2020, 1, 5), "b"), (None, D(2020, 1, 1), "x"), (3, None, "y")]
    heights = [(1, D(2020, 1, 1), 170), (2, D(2020, 1, 1), 180), (3, D(2020, 1, 1), 190)]
    late = [(2, D(2020, 2, 10), "c"), (2, D(2020, 2, 10), "c"), (1, D(2021, 1, 1), "later")]
    dates = spark.createDataFrame([(d,) for d in [*DATES, DATES[0], None]], "d date")
    target = tmp_path / "published"
    publish_dates(histories(spark, names, heights), dates, str(target))
    before = modified(target)
    now = histories(spark, names + late, heights)
    keys = spark.createDataFrame([(r[0],) for r in late], "id long")
    changes = correct_published(now, dates, str(target), keys)
    expected = [(d, 2, "b", 180, 1, 0) for d in DATES[1:]] + [(d, 2, "c", 180, 0, 2) for d in DATES[1:]]
    assert_bags_equal(changes.collect(), expected)
    after = modified(target)
    assert [d for d in sorted(after) if after[d] != before[d]] == ["d=2020-02-29", "d=2020-03-31"]
    stored = published_rows(now, str(target)).collect()
    assert_bags_equal(stored, [(d, *r) for d in DATES for r in snapshot(now, d, keep_key=True).collect()])
    for late_keys in (keys, None):
        assert correct_published(now, dates, str(target), late_keys).count() == 0
    assert modified(target) == after


def test_nothing_published_yet(spark, tmp_path):
    """Every row is a correction of nothing."""
    hs = histories(spark, [(1, D(2020, 1, 1), "a")], [(1, D(2020, 1, 1), 170)])
    dates = spark.createDataFrame([(DATES[0],)], "d date")
    assert_bags_equal(correct_published(hs, dates, str(tmp_path / "new")).collect(), [(DATES[0], 1, "a", 170, 0, 1)])
    assert correct_published(histories(spark, [], []), dates, str(tmp_path / "none")).count() == 0


def test_snapshots_are_written_where_their_rows_are_read(spark, tmp_path, monkeypatch):
    """The snapshots of many dates are not shuffled, and each job's dates are complete."""
    plans = []

    def written(df, *args, rebalance=True):
        plans.append((rebalance, df._jdf.queryExecution().executedPlan().toString()))
        replace_partitions(df, *args, rebalance=rebalance)

    monkeypatch.setitem(write_snapshots.__globals__, "replace_partitions", written)
    hs = histories(spark, [(1, D(2020, 1, 1), "a"), (1, D(2020, 2, 9), "b"), (1, D(2020, 2, 9), "b")], [(1, D(2020, 1, 1), 170)])
    jobs = write_snapshots(hs, DATES, str(tmp_path / "out"), "d", dates_per_job=2)
    assert next(jobs) == DATES[:2]
    assert sorted(p.name for p in (tmp_path / "out").glob("d=*")) == ["d=2020-01-31", "d=2020-02-29"]
    assert list(jobs) == [DATES[2:]]
    assert_bags_equal(published_rows(hs, str(tmp_path / "out")).collect(), [(DATES[0], 1, "a", 170)] + [(d, 1, "b", 170) for d in DATES[1:]] * 2)
    assert not any(rebalance or "Exchange" in plan for rebalance, plan in plans)


def test_published_dates_are_not_shuffled(spark, tmp_path, monkeypatch):
    shuffled = []

    def written(df, *args, rebalance=True):
        shuffled.append(rebalance)
        replace_partitions(df, *args, rebalance=rebalance)

    for function in (publish_dates, write_snapshots):
        monkeypatch.setitem(function.__globals__, "replace_partitions", written)
    hs = histories(spark, [(1, D(2020, 1, 1), "a")], [(1, D(2020, 1, 1), 170)])
    publish_dates(hs, spark.createDataFrame([(d,) for d in DATES], "d date"), str(tmp_path / "out"))
    assert shuffled == [False]
    assert published_rows(hs, str(tmp_path / "out")).count() == 3
