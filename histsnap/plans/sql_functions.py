"""Snapshots that SQL text can call: a table function with the cutoff as its
parameter.

Analysts write ``SELECT * FROM students_as_of(DATE '2020-06-30')``.  The call is
expanded into the same plan as ``snapshot``, so the cutoff still reaches the
scans.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import SparkSession

from histsnap.history import History
from histsnap.plans.base import _aligned, check_histories


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_snapshot_function(spark: SparkSession, name: str, histories: Sequence[History]) -> None:
    """Define ``name(d)`` for this session: the values of every entity as of
    ``d``, one column per history, by the rules of ``snapshot``.

    ``d`` has the type of the first history's time column; a null ``d`` gives
    no rows.  The histories are read when the function is called, through
    temporary views named after it.  A function of that name is replaced.
    """
    check_histories(histories)
    key, lookups = histories[0].key, []
    for number, h in enumerate(_aligned(histories, key)):
        view = f"{name}_history_{number}"
        h.df.select(h.key, h.time, h.value).createOrReplaceTempView(view)
        k, t, v = map(_quoted, (h.key, h.time, h.value))
        lookups.append(
            f"(SELECT {k}, {v} FROM (SELECT {k}, {v}, rank() OVER (PARTITION BY {k} ORDER BY {t} DESC) AS latest__ "
            f"FROM {_quoted(view)} WHERE {k} IS NOT NULL AND {t} <= {_quoted(name)}.d) WHERE latest__ = 1)"
        )
    kind = lambda h, column: h.df.schema[column].dataType.simpleString()
    returned = ", ".join(f"{_quoted(h.value)} {kind(h, h.value)}" for h in histories)
    joined = lookups[0] + "".join(f" JOIN {other} USING ({_quoted(key)})" for other in lookups[1:])
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {_quoted(name)}(d {kind(histories[0], histories[0].time)}) RETURNS TABLE ({returned}) "
        f"RETURN SELECT {', '.join(_quoted(h.value) for h in histories)} FROM {joined}"
    )
