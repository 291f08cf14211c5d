"""The lookup and snapshot rules on hand-derived fixtures, in both modes."""

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap import as_of, bind_roles, min_gap, snapshot
from histsnap.operators import join_attributes
from histsnap.sources import Source, TableNotFound, load_histories, parse_source_list
from tests import fixtures as fx
from tests.conftest import assert_bags_equal


@pytest.fixture(scope="module")
def hs(spark):
    return (
        bind_roles(fx.surnames(spark)),
        bind_roles(fx.heights(spark)),
        bind_roles(fx.cohorts(spark)),
    )


def test_min_gap(spark, hs):
    assert_bags_equal(min_gap(hs[0], fx.CUTOFF).collect(), fx.MIN_GAP)


def test_backward_lookup(spark, hs):
    assert_bags_equal(as_of(hs[0], fx.CUTOFF).collect(), fx.BACKWARD)


def test_mirror_lookup(spark, hs):
    assert_bags_equal(as_of(hs[0], fx.CUTOFF, match="mirror").collect(), fx.MIRROR)


@pytest.mark.parametrize("match,want", [("backward", fx.SNAP_BACKWARD), ("mirror", fx.SNAP_MIRROR)])
def test_two_history_snapshot(spark, hs, match, want):
    assert_bags_equal(snapshot(hs[:2], fx.CUTOFF, match=match).collect(), want)


@pytest.mark.parametrize("match,want", [("backward", fx.SNAP3_BACKWARD), ("mirror", fx.SNAP3_MIRROR)])
def test_three_histories_with_other_key_name(spark, hs, match, want):
    assert_bags_equal(snapshot(hs, fx.CUTOFF, match=match).collect(), want)


@pytest.mark.parametrize("d", [dt.date(2019, 12, 31), None])
def test_early_or_null_cutoff_gives_nothing(spark, hs, d):
    for match in ("backward", "mirror"):
        assert snapshot(hs[:2], d, match=match).count() == 0


def test_keyed_snapshot_puts_key_first(spark, hs):
    snap = snapshot(hs[:2], fx.CUTOFF, keep_key=True)
    assert snap.columns == ["id", "surname", "height"]
    assert_bags_equal(snap.drop("id").collect(), fx.SNAP_BACKWARD)


def test_single_history_snapshot(spark, hs):
    assert_bags_equal(snapshot(hs[:1], fx.CUTOFF).collect(), [(v,) for _, v in fx.BACKWARD])


def test_reordered_columns_and_extra_column(spark, hs):
    df = fx.surnames(spark).select("surname", F.lit("x").alias("junk"), "dat", "id")
    h = bind_roles(df, key=3, time=2, value=0)
    assert_bags_equal(snapshot([h, hs[1]], fx.CUTOFF).collect(), fx.SNAP_BACKWARD)
    h_neg = bind_roles(df, key=-1, time=-2, value=0)
    assert_bags_equal(snapshot([h_neg, hs[1]], fx.CUTOFF).collect(), fx.SNAP_BACKWARD)


def test_integer_day_time(spark):
    def numeric(df):
        return bind_roles(df.withColumn("dat", F.dayofmonth("dat")))

    for match, want in (("backward", fx.SNAP_BACKWARD), ("mirror", fx.SNAP_MIRROR)):
        got = snapshot([numeric(fx.surnames(spark)), numeric(fx.heights(spark))], 10, match=match)
        assert_bags_equal(got.collect(), want)


@pytest.mark.parametrize("name", ["d", "div", "mindiv"])
def test_value_named_like_helper_columns(spark, hs, name):
    h = bind_roles(fx.surnames(spark).withColumnRenamed("surname", name))
    assert_bags_equal(snapshot([h, hs[1]], fx.CUTOFF).collect(), fx.SNAP_BACKWARD)
    assert_bags_equal(snapshot([h, hs[1]], fx.CUTOFF, match="mirror").collect(), fx.SNAP_MIRROR)


def test_nested_values_come_back_whole(spark, hs):
    df = fx.surnames(spark).select(
        "id", "dat", F.struct(F.col("surname").alias("s"), F.array("surname").alias("a")).alias("wrapped")
    )
    got = snapshot([bind_roles(df), hs[1]], fx.CUTOFF).collect()
    want = [((s, (s,)), h) for s, h in fx.SNAP_BACKWARD]
    got = [((r.wrapped.s, tuple(r.wrapped.a)), r.height) for r in got]
    assert_bags_equal(got, want)


def test_adding_future_rows_changes_nothing(spark, hs):
    extra = spark.createDataFrame([(1, fx.day(11), "Later"), (12, fx.day(30), "Zed")], fx.surnames(spark).schema)
    h = bind_roles(fx.surnames(spark).unionByName(extra))
    assert_bags_equal(as_of(h, fx.CUTOFF).collect(), fx.BACKWARD)


def test_refusals(spark, hs):
    with pytest.raises(ValueError):
        snapshot([], fx.CUTOFF)
    with pytest.raises(ValueError):
        snapshot([hs[0], hs[0]], fx.CUTOFF)
    with pytest.raises(ValueError):
        bind_roles(fx.surnames(spark), key=0, time=1, value=3)
    with pytest.raises(ValueError):
        bind_roles(fx.surnames(spark).withColumn("dat", F.col("dat").cast(T.TimestampType())))
    with pytest.raises(ValueError):
        as_of(hs[0], fx.CUTOFF, match="nearest")


def test_source_list_parsing():
    assert parse_source_list("stud_fam, stud_rost,,stud_weight , stud_grp") == [
        "stud_fam",
        "stud_rost",
        "stud_weight",
        "stud_grp",
    ]
    assert parse_source_list(" , ,") == []


def test_missing_table_skip_or_error(spark, tmp_path, caplog):
    fx.surnames(spark).write.parquet(str(tmp_path / "surnames.parquet"))
    fx.heights(spark).write.parquet(str(tmp_path / "heights.parquet"))
    src = Source("parquet", str(tmp_path))
    with caplog.at_level(logging.WARNING):
        hs = load_histories(spark, src, "surnames, nothing_here ,heights", on_missing="skip")
    assert [h.name for h in hs] == ["surnames", "heights"]
    assert "nothing_here" in caplog.text
    assert_bags_equal(snapshot(hs, fx.CUTOFF).collect(), fx.SNAP_BACKWARD)
    with pytest.raises(TableNotFound):
        load_histories(spark, src, "surnames, nothing_here ,heights", on_missing="error")


def test_catalog_tables_and_missing_views(spark):
    fx.surnames(spark).createOrReplaceTempView("surnames_view")
    hs = load_histories(spark, Source("table"), "surnames_view,no_such_view", on_missing="skip")
    assert [h.name for h in hs] == ["surnames_view"]
    with pytest.raises(TableNotFound):
        load_histories(spark, Source("table"), "no_such_view")


def test_reordering_histories_only_reorders_columns(spark, hs):
    a = snapshot(list(hs), fx.CUTOFF, keep_key=True)
    b = snapshot([hs[2], hs[0], hs[1]], fx.CUTOFF, keep_key=True)
    assert b.columns == ["student_no", "cohort", "surname", "height"]
    assert_bags_equal(b.select("student_no", "surname", "height", "cohort").collect(), a.collect())


def test_join_attributes_keeps_first_key_name(spark, hs):
    lks = [as_of(h, fx.CUTOFF) for h in (hs[2], hs[0])]
    j = join_attributes(lks)
    assert j.columns == ["student_no", "cohort", "surname"]
    assert_bags_equal(j.collect(), [(1, "A", "Baker"), (4, "B", "Frost"), (6, "E", None)])


def test_timestamp_times_can_be_loaded_as_dates(spark, tmp_path):
    df = fx.surnames(spark).withColumn("dat", F.to_timestamp("dat"))
    df.write.parquet(str(tmp_path / "stamped.parquet"))
    src = Source("parquet", str(tmp_path))
    with pytest.raises(ValueError):
        load_histories(spark, src, "stamped")
    (h,) = load_histories(spark, src, "stamped", date_from_timestamp=True)
    assert_bags_equal(as_of(h, fx.CUTOFF).collect(), fx.BACKWARD)


def test_extras_and_dates_travel_with_the_lookup(spark):
    df = fx.surnames(spark).withColumn("note", F.concat(F.lit("n"), F.col("id").cast("string")))
    h = bind_roles(df, extras=("note",))
    got = as_of(h, fx.CUTOFF, keep_time=True, keep_extras=True).collect()
    assert all(r.note == f"n{r.id}" for r in got)
    want = [(k, v, d) for (k, v), d in zip(fx.BACKWARD, [5, 10, 7, 8, 8, 6, 3, 5, 1])]
    assert_bags_equal([(r.id, r.surname, r.dat.day) for r in got], want)


def test_numeric_time_distances(spark):
    from histsnap import with_distance

    h = bind_roles(fx.heights(spark).withColumn("dat", F.dayofmonth("dat")))
    gaps = {(r.id, r.dat): r.gap for r in with_distance(h, 10).collect()}
    assert gaps[(1, 2)] == 8 and gaps[(2, 10)] == 0
    assert_bags_equal(min_gap(h, 10).collect(), [(1, 1), (2, 0), (3, 9), (4, 6), (5, 4), (6, 9), (8, 9),
                                                  (9, 9), (10, 7), (11, 5), (None, 6)])


def test_map_values_come_back_whole(spark, hs):
    df = fx.surnames(spark).select("id", "dat", F.create_map(F.lit("s"), F.col("surname")).alias("m"))
    for match, want in (("backward", fx.SNAP_BACKWARD), ("mirror", fx.SNAP_MIRROR)):
        got = snapshot([bind_roles(df), hs[1]], fx.CUTOFF, match=match).collect()
        assert_bags_equal([(r.m["s"], r.height) for r in got], want)


def test_other_file_formats_through_path_sources(spark, tmp_path):
    fx.surnames(spark).write.orc(str(tmp_path / "surnames"))
    fx.heights(spark).write.orc(str(tmp_path / "heights"))
    src = Source("path", str(tmp_path), format="orc")
    hs = load_histories(spark, src, "surnames, heights, absent", on_missing="skip")
    assert [h.name for h in hs] == ["surnames", "heights"]
    assert_bags_equal(snapshot(hs, fx.CUTOFF).collect(), fx.SNAP_BACKWARD)


def test_mixed_integer_keys_widen_in_either_order(spark):
    narrow = bind_roles(spark.createDataFrame([(1, fx.day(1), "a")], "k int, t date, x string"))
    wide = bind_roles(spark.createDataFrame([(1, fx.day(1), "b"), (2**40, fx.day(1), "c")], "k long, t date, y string"))
    assert [tuple(r) for r in snapshot([narrow, wide], fx.day(5)).collect()] == [("a", "b")]
    assert [tuple(r) for r in snapshot([wide, narrow], fx.day(5)).collect()] == [("b", "a")]
