"""Physical plan checks: scans, exchanges, pushed filters, group limits and
no Python in the hot path."""

import re

import pytest

from histsnap.jobs import common, enquiries, quality, snapshots
from histsnap.plans.snapshot import snapshot
from tests.conftest import sf_dir


def plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def count(pattern, text):
    return len(re.findall(pattern, text))


def test_backward_snapshot_plan(spark, no_broadcast):
    base = sf_dir("sf0.01")
    hs = [common.history(spark, base, n) for n in ("stud_fam", "stud_rost", "stud_status")]
    p = plan(snapshot(hs, common.CUTOFF, keep_key=True))
    head = p.split("\n\n")[0]
    assert count(r"Scan parquet", head) == 3
    # One exchange per history; the joins reuse the lookups' key partitioning.
    assert count(r"Exchange", head) == 3
    assert count(r"WindowGroupLimit", head) == 6  # partial before, final after each shuffle
    assert count(r"LessThanOrEqual\(dat,2020-06-30\)", p) == 3
    assert "ReadSchema: struct<id_stud:bigint,dat:date,fam:string>" in p
    assert "loaded_at" not in p
    assert "EvalPython" not in p


def test_mirror_plan_never_windows_whole_keys(spark, no_broadcast):
    base = sf_dir("sf0.01")
    p = plan(snapshots.surname_group_mirror(spark, base))
    assert "Window" not in p  # hot keys are reduced map-side, then joined on (key, date)
    assert count(r"HashAggregate", p) >= 4
    assert "EvalPython" not in p


def test_reports_scan_each_history_once(spark, no_broadcast):
    base = sf_dir("sf0.01")
    for report in (quality.history_profiles, quality.attribute_change_counts):
        head = plan(report(spark, base)).split("\n\n")[0]
        assert count(r"Scan parquet", head) == (7 if report is quality.history_profiles else 6)


def test_per_row_asof_join_has_no_range_join(spark, no_broadcast):
    p = plan(enquiries.enquiry_surnames(spark, sf_dir("sf0.01")))
    assert "NestedLoop" not in p and "Cartesian" not in p
    assert "EvalPython" not in p
