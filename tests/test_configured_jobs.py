"""Configured runs, publishing and backfills: failure before any write,
replacement of earlier output, and restart after a stop."""

import datetime as dt
import logging
import os
import tempfile

import pytest

from histsnap.jobs import config, quality, snapshots
from histsnap.sources import Source, TableNotFound, parquet_folder
from histsnap.sources.sinks import path_exists
from tests.conftest import assert_bags_equal, sf_dir

BASE = sf_dir("sf0.001")


def test_configured_run_with_missing_table_fails_before_writing(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="histsnap-test-cfg-"), "out")
    cfg = config.SnapshotConfig(sources=config.EXAMPLE_SOURCES, cutoff=dt.date(2020, 6, 30), on_missing="error")
    with pytest.raises(TableNotFound):
        config.run_snapshot(spark, parquet_folder(BASE), cfg, target)
    assert not path_exists(spark, target)


def test_configured_run_skips_and_replaces_earlier_output(spark, caplog):
    target = os.path.join(tempfile.mkdtemp(prefix="histsnap-test-cfg-"), "out")
    spark.range(3).write.parquet(target)  # earlier, unrelated output
    cfg = config.SnapshotConfig(sources=config.EXAMPLE_SOURCES, cutoff=dt.date(2020, 6, 30))
    with caplog.at_level(logging.WARNING):
        got = config.run_snapshot(spark, parquet_folder(BASE), cfg, target)
    assert "stud_weight" in caplog.text
    assert got.columns == ["fam", "rost", "grp"]
    assert got.count() == spark.read.parquet(target).count()


def test_publishing_twice_leaves_the_same_content(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="histsnap-test-pub-"), "out")
    snap = snapshots.surname_height_keyed(spark, BASE)
    first = config.publish(spark, snap, target).collect()
    second = config.publish(spark, snap, target).collect()
    assert_bags_equal(first, second)
    assert_bags_equal(second, snap.collect())


def small_registry(spark, surnames, heights):
    """A folder with made-up surname and height histories and three report dates."""
    base = tempfile.mkdtemp(prefix="histsnap-test-registry-")
    spark.createDataFrame(surnames, "id_stud long, dat date, fam string").write.parquet(f"{base}/stud_fam.parquet")
    spark.createDataFrame(heights, "id_stud long, dat date, rost int").write.parquet(f"{base}/stud_rost.parquet")
    days = [(dt.date(y, 6, 30),) for y in (2018, 2019, 2020)]
    spark.createDataFrame(days, "d date").write.parquet(f"{base}/report_dates.parquet")
    return base


def test_accepted_and_quarantined_rows_are_the_input(spark):
    target = tempfile.mkdtemp(prefix="histsnap-test-quarantine-")
    quality.quarantine_histories(spark, BASE, target)
    for name in ("stud_fam", "stud_rating"):
        raw = spark.read.parquet(f"{BASE}/{name}.parquet")
        bad = spark.read.parquet(f"{target}/quarantine/{name}").drop("quarantine_reason")
        both = spark.read.parquet(f"{target}/accepted/{name}").unionByName(bad)
        assert bad.count() > 0
        assert raw.exceptAll(both).isEmpty() and both.exceptAll(raw).isEmpty()


def test_source_check_warns_for_missing_tables(spark, caplog):
    with caplog.at_level(logging.WARNING):
        rows = config.check_sources(spark, BASE).orderBy("seq").collect()
    assert "stud_weight" in caplog.text
    assert [r.table_name for r in rows] == ["stud_fam", "stud_rost", "stud_weight", "stud_grp", "stud_addr"]
    assert [r.found for r in rows] == [True, True, False, True, True]
    assert rows[3].key_col == "student_no" and rows[2].rows is None


def test_command_line_writes_the_snapshot(spark):
    from histsnap.__main__ import main

    target = os.path.join(tempfile.mkdtemp(prefix="histsnap-test-cli-"), "out")
    argv = ["--source", f"parquet:{BASE}", "--tables", "stud_fam, stud_rost,, stud_weight",
            "--cutoff", "2020-06-30", "--target", target, "--keep-key"]
    assert main(argv) == 0
    assert_bags_equal(spark.read.parquet(target).collect(), snapshots.surname_height_keyed(spark, BASE).collect())
    with pytest.raises(TableNotFound):
        main(argv[:-1] + ["--on-missing", "error"])
    with pytest.raises(SystemExit):
        main(["--source", "nowhere", "--tables", "a", "--cutoff", "2020-06-30", "--target", target])


def test_command_line_source_and_position_parsing():
    import argparse

    from histsnap.__main__ import parse_positions, parse_source

    assert parse_source("parquet:/data/reg") == Source("parquet", "/data/reg")
    assert parse_source("path:orc:/data/reg") == Source("path", "/data/reg", format="orc")
    assert parse_source("table") == Source("table")
    assert parse_source("jdbc:postgresql://db/reg") == Source("jdbc", "jdbc:postgresql://db/reg")
    assert parse_positions("1, 4,3") == (1, 4, 3)
    for bad in ("parquet:", "path:orc", "ftp:/x"):
        with pytest.raises(argparse.ArgumentTypeError):
            parse_source(bad)
    for bad in ("0,1", "a,b,c"):
        with pytest.raises(argparse.ArgumentTypeError):
            parse_positions(bad)


def test_database_tables_are_split_by_their_own_key(tmp_path):
    from histsnap.__main__ import read_options

    file = tmp_path / "registry.options"
    # A made-up login for the test.
    file.write_text("# registry\nuser = reader\npassword=a=b\n\n")
    source = Source("jdbc", "jdbc:postgresql://db/reg", options=read_options(str(file)), parts=8)
    login = {"url": "jdbc:postgresql://db/reg", "user": "reader", "password": "a=b"}
    assert source.jdbc_options("stud_fam") == login | {"dbtable": "stud_fam"}
    for table, key in (("stud_fam", "id_stud"), ("ratings", "student_no")):
        split = {"partitionColumn": key, "lowerBound": "1", "upperBound": "900", "numPartitions": "8"}
        assert source.jdbc_options(table, key, 1, 900) == login | {"dbtable": table} | split
    assert source.jdbc_options("empty", "id_stud", None, None) == login | {"dbtable": "empty"}
