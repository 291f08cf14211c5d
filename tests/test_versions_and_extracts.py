"""Two-axis histories and histories from wide extracts, with results by hand."""

import datetime as dt

import pandas as pd

from histsnap import bind_roles
from histsnap.operators.bitemporal import _ends, bitemporal
from histsnap.plans.extracts import split_extracts


def day(n):
    return dt.date(2020, 1, n)


def moment(n, micros=0):
    return dt.datetime(2021, 1, n, 12, 0, 0, micros)


def test_a_late_row_ends_a_value_earlier(spark):
    rows = [
        (1, day(1), "a", moment(1)), (1, day(1), "a", moment(9)),  # the copy adds nothing
        (1, day(20), "c", moment(2, 1)), (1, day(10), "b", moment(5)),  # b arrives after c
        (1, day(1), None, moment(7)),  # known only when b was
        (2, day(3), "x", moment(4)), (2, day(4), "y", moment(4)),  # never known without its end
        (None, day(1), "n", moment(1)), (3, None, "n", moment(1)), (3, day(1), "n", None),
    ]
    df = spark.createDataFrame(rows, "k long, t date, v string, at timestamp_ntz")
    got = {tuple(r) for r in bitemporal(bind_roles(df, extras=("at",)), "at").collect()}
    assert got == {
        (1, "a", day(1), None, moment(1), moment(2, 1)),
        (1, "a", day(1), day(20), moment(2, 1), moment(5)),
        (1, "a", day(1), day(10), moment(5), None),
        (1, None, day(1), day(10), moment(7), None),
        (1, "b", day(10), day(20), moment(5), None),
        (1, "c", day(20), None, moment(2, 1), None),
        (2, "x", day(3), day(4), moment(4), None),
        (2, "y", day(4), None, moment(4), None),
    }
    assert bitemporal(bind_roles(df.where("k > 9"), extras=("at",)), "at").collect() == []


def test_extracts_record_only_changes(spark, tmp_path):
    rows = [
        (1, day(1), "a", 5), (1, day(2), "a", 6), (1, day(2), "b", 6), (1, day(3), "b", 6), (1, day(3), "a", 6),
        (2, day(2), None, 1), (2, day(3), "z", 1),
    ]
    df = spark.createDataFrame(rows, "k long, d date, v string, w int")
    parts = split_extracts(df, "k", "d", ("v", "w"), str(tmp_path))
    assert {tuple(r) for r in parts["v"].collect()} == {
        (1, day(1), "a"), (1, day(2), "a"), (1, day(2), "b"), (2, day(2), None), (2, day(3), "z")
    }
    assert {tuple(r) for r in parts["w"].collect()} == {(1, day(1), 5), (1, day(2), 6), (2, day(2), 1)}


def test_dates_loaded_in_any_order_make_few_versions():
    """Each end is listed once, not again for every earlier date."""
    n = 2000
    for known in (range(n), range(n, 0, -1), [i * 7919 % n for i in range(n)]):
        rows = pd.DataFrame({"k": 1, "day": range(n, 0, -1), "known": list(known)})
        assert len(pd.concat(_ends([rows]))) < 2 * n


def test_long_unchanged_extracts_move_once_and_repeat_nothing(spark, tmp_path):
    """A value that returns after unchanged extracts, and ties that come and go."""
    values = ["a", "a", "a", "b", "b", "ab", "ab", "a", "a", "a", "b", "a"]
    rows = [(k, day(i + 1), v) for k in (1, 2) for i, text in enumerate(values) for v in text]
    df = spark.createDataFrame(rows, "k long, d date, v string")
    parts = split_extracts(df, "k", "d", ("v",), str(tmp_path))
    changes = [(1, "a"), (4, "b"), (6, "a"), (6, "b"), (8, "a"), (11, "b"), (12, "a")]
    assert sorted(tuple(r) for r in parts["v"].collect()) == [(k, day(d), v) for k in (1, 2) for d, v in changes]
