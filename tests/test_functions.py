"""Column helpers: values as text, sorted distinct values and cutoff literals."""

import datetime as dt
import decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap import as_of, bind_roles
from histsnap.functions import distinct_values_sorted, value_as_text
from histsnap.operators.asof import min_gap, with_distance
from histsnap.operators.intervals import as_of_series
from tests import fixtures as fx


def test_values_as_text(spark):
    df = spark.createDataFrame(
        [(-5, decimal.Decimal("12.50"), " x", ("a", None))],
        "i int, d decimal(10,2), s string, st struct<p:string,q:string>",
    )
    row = df.select(*[value_as_text(F.col(c), df.schema[c].dataType).alias(c) for c in df.columns]).first()
    assert row.i == "-5" and row.d == "12.50" and row.s == " x"
    assert row.st == '{"p":"a"}'


def test_distinct_values_sorted_puts_null_first(spark):
    # Made-up values: a decomposed accent sorts by code point after plain letters.
    rows = [(1, "b"), (1, "a"), (1, None), (1, "b"), (1, "á"), (2, "z")]
    df = spark.createDataFrame(rows, "k int, v string")
    got = {r.k: r.vs for r in df.groupBy("k").agg(distinct_values_sorted(F.col("v")).alias("vs")).collect()}
    assert got == {1: [None, "a", "á", "b"], 2: ["z"]}


def test_cutoff_given_as_text(spark):
    h = bind_roles(fx.surnames(spark))
    assert sorted(map(tuple, as_of(h, "2020-01-10").collect()), key=str) == sorted(
        map(tuple, as_of(h, fx.CUTOFF).collect()), key=str
    )
    assert as_of(h, dt.datetime(2020, 1, 10, 23, 0)).count() == len(fx.BACKWARD)
    assert isinstance(h.time_type, T.DateType)


def test_decimal_times_compare_exactly(spark):
    d = decimal.Decimal
    rows = [(1, d("10.000001"), "a"), (1, d("10.000002"), "b"), (1, d("10.000004"), "c"), (2, d("9.5"), None), (2, None, "x"), (3, d("11"), "late")]
    h = bind_roles(spark.createDataFrame(rows, "k int, t decimal(20,6), v string"))
    assert sorted(map(tuple, as_of(h, "10.000003").collect())) == [(1, "b"), (2, None)]
    # the mirror of 10.000002 around the cutoff is 10.000004; that of 9.5 holds no row
    assert sorted(map(tuple, as_of(h, d("10.000003"), match="mirror").collect())) == [(1, "b"), (1, "c"), (2, None)]
    assert {r.k: r.gap for r in min_gap(h, d("10.000003")).collect()} == {1: d("0.000001"), 2: d("0.500003")}
    assert with_distance(h, 10).where("k = 3").first().gap == 1
    cutoffs = spark.createDataFrame([(d("9.7"),), (d("10.0000015"),), (d("10.000003"),), (d("12"),)], "d decimal(20,7)")
    got = sorted((r.k, r.v) for r in as_of_series(h, cutoffs.selectExpr("CAST(d AS decimal(20,6)) AS d")).collect() if r.k != 2)
    assert got == [(1, "b"), (1, "b"), (1, "c"), (3, "late")]
