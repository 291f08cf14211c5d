"""Stored tables and streams: idempotent re-application, restart after a stop,
and results equal to the one-shot computation.  All rows are made up for the
tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap.history import bind_roles
from histsnap.operators.daily import CurrentStateStore, HistoryStore
from histsnap.operators.join import AsOfIndex, asof_join
from histsnap.sources.sinks import partition_values, replace_partitions, switch_folders, write_snapshot
from histsnap.streaming import run_asof_answers, run_live_snapshot
from tests import fixtures as fx
from tests.conftest import assert_bags_equal

D = dt.date
TS = dt.datetime
STATUS = T.StructType(
    [
        T.StructField("id_stud", T.LongType()),
        T.StructField("dat", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("order_no", T.StringType()),
    ]
)
ROWS = [
    (1, D(2020, 1, 1), "enrolled", TS(2020, 1, 1, 9), "A1"),
    (1, D(2020, 1, 1), "enrolled", TS(2020, 1, 1, 9), "A1"),  # exact copy
    (1, D(2020, 1, 1), "enrolled", TS(2020, 1, 3, 9), "A1"),  # re-sent later
    (1, D(2020, 2, 1), "academic_leave", TS(2020, 2, 1, 9), None),
    (1, D(2019, 12, 1), "enrolled", TS(2020, 2, 5, 9), None),  # late, older date
    (2, D(2020, 1, 5), "enrolled", TS(2020, 1, 5, 9), "B1"),
    (2, D(2020, 1, 5), "ENROLLED ", TS(2020, 1, 6, 9), "B1"),  # tie, other text
    (2, D(2020, 3, 1), None, TS(2020, 3, 1, 9), None),  # null value
    (3, None, "enrolled", TS(2020, 1, 2, 9), None),  # null date
    (None, D(2020, 1, 2), "enrolled", TS(2020, 1, 2, 9), None),  # null key
    (4, D(2020, 9, 1), "enrolled", TS(2020, 1, 2, 9), "C1"),  # scheduled ahead
]


def loads(spark):
    return spark.createDataFrame(ROWS, STATUS)


def fresh(name):
    return tempfile.mkdtemp(prefix=f"histsnap-test-{name}-")


IDENTITY = ["id_stud", "dat", "status", "order_no"]


def first_arrivals(rows, upto):
    known = rows.where(F.to_date("loaded_at") <= F.lit(upto))
    return known.groupBy(*IDENTITY).agg(F.min("loaded_at").alias("loaded_at")).collect()


def test_history_store_as_it_stood_after_any_day(spark):
    rows = loads(spark)
    store = HistoryStore(spark, fresh("hist"), IDENTITY, "loaded_at")
    store.merge(rows)
    for day in (D(2020, 1, 1), D(2020, 1, 3), D(2020, 2, 5), D(2020, 3, 1)):
        assert_bags_equal(store.table(day).select(*IDENTITY, "loaded_at").collect(), first_arrivals(rows, day))
    assert store.days().count() == rows.select(F.to_date("loaded_at")).distinct().count()


def test_history_store_resumes_at_the_first_unapplied_day(spark):
    rows, folder = loads(spark), fresh("hist")
    early = rows.where(F.to_date("loaded_at") <= F.lit(D(2020, 1, 3)))
    HistoryStore(spark, folder, IDENTITY, "loaded_at").merge(early)
    # A run that stops after writing rows, before their days are recorded.
    stopped = HistoryStore(spark, folder, IDENTITY, "loaded_at")
    late = rows.where(F.to_date("loaded_at") > F.lit(D(2020, 1, 3))).withColumn("load_day", F.to_date("loaded_at"))
    stopped.new_rows(late).write.parquet(f"{folder}/data/run=2")
    assert_bags_equal(stopped.table().select(*IDENTITY, "loaded_at").collect(), first_arrivals(rows, D(2020, 1, 3)))
    for _ in range(2):  # the second run finds nothing to do
        got = HistoryStore(spark, folder, IDENTITY, "loaded_at").merge(rows)
        assert_bags_equal(got.select(*IDENTITY, "loaded_at").collect(), first_arrivals(rows, D(2021, 1, 1)))


@pytest.mark.parametrize("days_per_base", [2, 100])
def test_current_state_store(spark, days_per_base):
    rows, folder = loads(spark), fresh("state")

    def store():
        return CurrentStateStore(spark, folder, "id_stud", "dat", "status", "loaded_at", days_per_base)

    mid = [(1, D(2020, 1, 1), "enrolled"), (2, D(2020, 1, 5), "enrolled"),
           (2, D(2020, 1, 5), "ENROLLED "), (4, D(2020, 9, 1), "enrolled")]
    want = [(1, D(2020, 2, 1), "academic_leave"), (2, D(2020, 3, 1), None), (4, D(2020, 9, 1), "enrolled")]
    assert_bags_equal(store().merge(rows.where(F.to_date("loaded_at") <= F.lit(D(2020, 1, 6)))).collect(), mid)
    for _ in range(2):
        assert_bags_equal(store().merge(rows).collect(), want)
    assert_bags_equal(store().table(D(2020, 1, 6)).collect(), mid)


@pytest.mark.parametrize("days_per_base", [1, 100])
def test_rows_that_arrive_later_on_a_merged_day(spark, days_per_base):
    """A day is merged at noon and again in the evening; nothing is lost, and
    further merges add nothing."""
    rows = loads(spark).union(spark.createDataFrame([
        (9, D(2020, 1, 9), "enrolled", TS(2020, 4, 1, 9), "Z1"), (9, D(2020, 3, 9), "expelled", TS(2020, 4, 1, 20), "Z2"),
        (8, D(2020, 3, 9), None, TS(2020, 4, 1, 20), None),
    ], STATUS))
    noon = rows.where(F.col("loaded_at") < F.lit(TS(2020, 4, 1, 12)))
    history = HistoryStore(spark, fresh("hist"), IDENTITY, "loaded_at")
    state = CurrentStateStore(spark, fresh("state"), "id_stud", "dat", "status", "loaded_at", days_per_base)
    want = CurrentStateStore(spark, fresh("state"), "id_stud", "dat", "status", "loaded_at").merge(rows).collect()
    for part in (noon, rows, rows):
        merged, current = history.merge(part), state.merge(part)
    assert_bags_equal(merged.select(*IDENTITY, "loaded_at").collect(), first_arrivals(rows, D(2021, 1, 1)))
    assert_bags_equal(current.collect(), want)
    assert {(r.load_day, r.run) for r in history.days().where("run > 1").collect()} == {(D(2020, 4, 1), 2)}


def test_partition_replacement_touches_only_its_partitions(spark):
    target = os.path.join(fresh("parts"), "t")
    df = spark.createDataFrame([(D(2020, 1, 1), 1), (D(2020, 2, 1), 2)], "p date, x int")
    replace_partitions(df, target, ["p"])
    replace_partitions(spark.createDataFrame([(D(2020, 2, 1), 3)], "p date, x int"), target, ["p"])
    assert partition_values(spark, target, "p") == ["2020-01-01", "2020-02-01"]
    assert_bags_equal(spark.read.parquet(target).select("x", "p").collect(), [(1, D(2020, 1, 1)), (3, D(2020, 2, 1))])


RATING = T.StructType(
    [
        T.StructField("id_stud", T.LongType()),
        T.StructField("dat", T.DateType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_enquiry_stream_answers_each_once(spark):
    schema = T.StructType(
        [T.StructField("enq_id", T.LongType()), T.StructField("id_stud", T.LongType()),
         T.StructField("asked_on", T.DateType())]
    )
    h = bind_roles(fx.surnames(spark).withColumnRenamed("id", "id_stud"))
    landing, store = fresh("enq-landing"), fresh("enq")
    land(spark, [(1, 1, fx.day(6)), (2, None, fx.day(6))], schema, landing, "a")
    run_asof_answers(spark, landing, schema, "id_stud", "asked_on", h, store, "surname", "surname_dat",
                     ["enq_id", "id_stud", "asked_on"])
    land(spark, [(3, 5, fx.day(9)), (4, 3, fx.day(2))], schema, landing, "b")
    _, read = run_asof_answers(spark, landing, schema, "id_stud", "asked_on", h, store, "surname", "surname_dat",
                               ["enq_id", "id_stud", "asked_on"])
    want = [
        (1, 1, fx.day(6), "Baker", fx.day(5)),
        (2, None, fx.day(6), None, None),
        (3, 5, fx.day(9), "Hale", fx.day(8)),
        (3, 5, fx.day(9), "Hart", fx.day(8)),
        (4, 3, fx.day(2), None, None),
    ]
    assert_bags_equal(read().collect(), want)


def test_a_stored_index_reads_only_the_buckets_asked_about(spark):
    rows = [(k, fx.day(d), f"{k}-{d}") for k in range(200) for d in (1, 5, 5, 9)] + [(None, fx.day(1), "x"), (7, None, "y")]
    h = bind_roles(spark.createDataFrame(rows, "id long, dat date, name string"))
    folder = fresh("index")
    AsOfIndex(h).materialize(folder, bucket_rows=20)
    stored = AsOfIndex(h).materialize(folder)  # found again with its buckets
    assert stored.buckets == 41
    for asked in ([(3, fx.day(6)), (3, fx.day(9)), (150, fx.day(5)), (999, fx.day(5)), (None, fx.day(5))], [(None, None)], []):
        probes = spark.createDataFrame(asked, "who long, day date")
        part = stored.for_probes(probes, "who")
        want = asof_join(probes, "who", "day", h).collect()
        assert_bags_equal(part.join(probes, "who", "day").collect(), want)
        assert_bags_equal(stored.join(probes, "who", "day").collect(), want)
        assert part.rows.count() <= 3 * 60


def test_live_snapshot(spark):
    s_schema = fx.surnames(spark).schema
    h_schema = fx.heights(spark).schema
    ls, lh, store = fresh("ls"), fresh("lh"), fresh("live")
    land(spark, fx.surnames(spark).collect(), s_schema, ls, "a")
    land(spark, fx.heights(spark).collect(), h_schema, lh, "a")
    sources = [("surnames", ls, s_schema), ("heights", lh, h_schema)]
    _, read = run_live_snapshot(spark, sources, store, cutoff=fx.CUTOFF)
    assert_bags_equal(read().drop("id").collect(), fx.SNAP_BACKWARD)
    # More rows arrive after a stop: key 3 gets a surname in force, key 2 a
    # later height; only those keys are recomputed.
    land(spark, [(3, fx.day(5), "Quinn"), (12, fx.day(2), "Zed")], s_schema, ls, "b")
    land(spark, [(2, fx.day(10), 181)], h_schema, lh, "b")
    _, read = run_live_snapshot(spark, sources, store, cutoff=fx.CUTOFF)
    want = [r for r in fx.SNAP_BACKWARD if r != ("Diaz", 180)] + [("Diaz", 180), ("Diaz", 181), ("Quinn", 175)]
    assert_bags_equal(read().drop("id").collect(), want)


def test_live_snapshot_with_a_late_source_and_a_new_day(spark):
    s_schema, h_schema = fx.surnames(spark).schema, fx.heights(spark).schema
    ls, lh, store = fresh("ls"), fresh("lh"), fresh("live")
    land(spark, [(1, fx.day(1), "Old"), (1, fx.day(9), "New")], s_schema, ls, "a")
    sources = [("surnames", ls, s_schema), ("heights", lh, h_schema)]
    os.makedirs(lh, exist_ok=True)
    _, read = run_live_snapshot(spark, sources, store, cutoff=fx.day(8))
    assert read().count() == 0  # no heights yet
    land(spark, [(1, fx.day(2), 170)], h_schema, lh, "a")
    _, read = run_live_snapshot(spark, sources, store, cutoff=fx.day(8))
    assert_bags_equal(read().collect(), [(1, "Old", 170)])
    # Nothing arrives, but the next day a surname takes effect.
    _, read = run_live_snapshot(spark, sources, store, cutoff=fx.day(9))
    assert_bags_equal(read().collect(), [(1, "New", 170)])


def test_live_snapshot_keeps_only_rows_that_it_can_still_need(spark):
    s_schema, h_schema = fx.surnames(spark).schema, fx.heights(spark).schema
    ls, lh, store = fresh("ls"), fresh("lh"), fresh("live")
    sources = [("surnames", ls, s_schema), ("heights", lh, h_schema)]
    land(spark, [(1, fx.day(1), "Old"), (1, fx.day(4), "Now"), (1, fx.day(4), "Now"), (1, fx.day(9), "Soon"), (2, fx.day(9), "New"),
                 (None, fx.day(1), "x"), (3, None, "y")], s_schema, ls, "a")
    land(spark, [(1, fx.day(1), 170), (2, fx.day(1), 180)], h_schema, lh, "a")
    _, read = run_live_snapshot(spark, sources, store, cutoff=fx.day(5), compact_every=1)
    assert_bags_equal(read().collect(), [(1, "Now", 170)] * 2)
    kept = spark.read.parquet(f"{store}/history/surnames/base-000001").drop("__commit").collect()
    assert_bags_equal(kept, [(1, fx.day(4), "Now"), (1, fx.day(4), "Now"), (1, fx.day(9), "Soon"), (2, fx.day(9), "New")])
    land(spark, [(1, fx.day(3), "Late"), (2, fx.day(2), "First")], s_schema, ls, "b")
    _, read = run_live_snapshot(spark, sources, store, cutoff=fx.day(6), compact_every=1)
    assert_bags_equal(read().collect(), [(1, "Now", 170)] * 2 + [(2, "First", 180)])
    _, read = run_live_snapshot(spark, sources, store, cutoff=fx.day(9), compact_every=1)
    assert_bags_equal(read().collect(), [(1, "Soon", 170), (2, "New", 180)])
    with pytest.raises(ValueError, match="later than"):
        run_live_snapshot(spark, sources, store, cutoff=fx.day(5))


def test_a_failed_publish_keeps_the_earlier_output(spark):
    target = os.path.join(fresh("publish"), "out")
    write_snapshot(spark.createDataFrame([(1,)], "x int"), target)
    broken = spark.range(1).select(F.raise_error(F.lit("made to fail for the test")).cast("int").alias("x"))
    with pytest.raises(Exception, match="made to fail"):
        write_snapshot(broken, target)
    assert [r.x for r in spark.read.parquet(target).collect()] == [1]


def test_a_failed_switch_puts_the_earlier_output_back(spark):
    folder = fresh("publish")
    target = os.path.join(folder, "out")
    write_snapshot(spark.createDataFrame([(1,)], "x int"), target)
    with pytest.raises(Exception, match="missing"):
        switch_folders(spark, os.path.join(folder, "missing"), target, os.path.join(folder, "old"))
    assert [r.x for r in spark.read.parquet(target).collect()] == [1]


def test_an_output_can_be_replaced_by_rows_read_from_it(spark):
    folder = fresh("publish")
    target = os.path.join(folder, "out")
    write_snapshot(spark.createDataFrame([(1,), (2,)], "x int"), target)
    write_snapshot(spark.read.parquet(target).where("x > 1"), target)
    assert [r.x for r in spark.read.parquet(target).collect()] == [2]
    kept = [n for n in os.listdir(folder) if n.startswith(".out.replaced-")]
    assert len(kept) == 1 and spark.read.parquet(os.path.join(folder, kept[0])).count() == 2
    # what was replaced isn't part of the folder above
    assert spark.read.option("recursiveFileLookup", "true").parquet(folder).count() == 1
