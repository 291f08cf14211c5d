"""Attribute histories and role binding.

An attribute history is a table whose rows say "from time ``t`` on, entity ``k``
has value ``v``".  Which columns play the key, time and value roles is given by
position, so tables with different column names can be combined.  Any other
column is bookkeeping and is dropped, unless it is asked for as an extra.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from histsnap.functions.timecols import check_time_type


@dataclass(frozen=True)
class History:
    """A DataFrame with the names of its key, time and value columns.

    ``df`` holds the role columns first, then any extras.  ``name`` is the
    table the history came from, used in reports.
    """

    df: DataFrame
    key: str
    time: str
    value: str
    name: str | None = None
    extras: tuple[str, ...] = ()

    @property
    def roles(self) -> tuple[str, str, str]:
        return (self.key, self.time, self.value)

    @property
    def time_type(self) -> T.DataType:
        return self.df.schema[self.time].dataType

    def with_df(self, df: DataFrame) -> "History":
        """Same roles over another DataFrame (for example a filtered one)."""
        return replace(self, df=df)

    def renamed(self, key: str | None = None, value: str | None = None) -> "History":
        """Rename the key and/or value column."""
        df = self.df
        new_key, new_value = key or self.key, value or self.value
        if new_key != self.key:
            df = df.withColumnRenamed(self.key, new_key)
        if new_value != self.value:
            df = df.withColumnRenamed(self.value, new_value)
        return replace(self, df=df, key=new_key, value=new_value)


def _resolve(columns: Sequence[str], pos: int, role: str, table: str | None) -> str:
    n = len(columns)
    if not isinstance(pos, int) or isinstance(pos, bool):
        raise ValueError(f"{role} position must be an integer, got {pos!r}")
    if pos >= n or pos < -n:
        raise ValueError(
            f"{role} position {pos} is out of range for "
            f"{table or 'table'} with {n} columns {list(columns)}"
        )
    return columns[pos]


def bind_roles(
    df: DataFrame,
    key: int = 0,
    time: int = 1,
    value: int = 2,
    name: str | None = None,
    extras: Sequence[str] = (),
    check_time: bool = True,
) -> History:
    """Pick the key, time and value columns by zero-based position.

    Negative positions count from the end, as Python indexes do.  The result
    keeps only the three role columns, under their own names, plus the named
    ``extras``.  Rows are not filtered: nulls, copies and text stay as stored.

    Raises ``ValueError`` for a position out of range, for two roles on one
    column and, with ``check_time``, for a time column that is not a date or
    an integer (timestamps must be cast to dates first).
    """
    cols = df.columns
    k = _resolve(cols, key, "key", name)
    t = _resolve(cols, time, "time", name)
    v = _resolve(cols, value, "value", name)
    if len({k, t, v}) != 3:
        raise ValueError(f"key, time and value must be three different columns, got {k}, {t}, {v}")
    extras = tuple(e for e in extras if e not in (k, t, v))
    missing = [e for e in extras if e not in cols]
    if missing:
        raise ValueError(f"extra columns {missing} are not in {name or 'table'}")
    if check_time:
        check_time_type(df.schema[t].dataType, t)
    return History(df.select(k, t, v, *extras), k, t, v, name, extras)
