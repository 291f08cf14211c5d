"""Column expressions for the time role: type checks, cutoffs and distances.

A history's time is a date, an integer (for example a day number) or a decimal
(for example seconds with fractions).  Dates are compared as dates and distances
are whole days; integers are widened to ``long`` before subtracting so that ANSI
overflow checks never fire; decimals are compared and subtracted exactly.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def check_time_type(dtype: T.DataType, name: str = "time") -> None:
    """Raise ``ValueError`` unless ``dtype`` is a date, an integer or a decimal type."""
    if isinstance(dtype, (T.DateType, T.DecimalType, *_INTEGRAL)):
        return
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        raise ValueError(
            f"time column {name!r} is a timestamp; cast it to a date first, "
            "because day distances and cutoff comparisons would disagree"
        )
    raise ValueError(f"time column {name!r} has type {dtype.simpleString()}, expected date, integer or decimal")


def is_date(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.DateType)


def is_decimal(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.DecimalType)


def cutoff_lit(d, dtype: T.DataType) -> Column:
    """A literal cutoff of the history's time type.

    ``d`` may be a ``datetime.date``, an ISO string, an integer or, for decimal
    times, a decimal or its text; it is never resolved as a column name.
    """
    if isinstance(d, Column):
        return d.cast(dtype)
    if is_date(dtype):
        if isinstance(d, str):
            d = dt.date.fromisoformat(d)
        if isinstance(d, dt.datetime):
            d = d.date()
        return F.lit(d).cast(T.DateType())
    if is_decimal(dtype):
        return F.lit(Decimal(str(d)))
    return F.lit(d).cast(T.LongType())


def time_as_comparable(c: Column, dtype: T.DataType) -> Column:
    """The time column in a form that compares correctly with ``cutoff_lit``."""
    return c if is_date(dtype) or is_decimal(dtype) else c.cast(T.LongType())


def days_between(later: Column, earlier: Column, dtype: T.DataType) -> Column:
    """``later - earlier`` in time units (whole days for dates)."""
    if is_date(dtype):
        return F.datediff(later, earlier)
    if is_decimal(dtype):
        return later - earlier
    return later.cast(T.LongType()) - earlier.cast(T.LongType())


def shift(c: Column, n: Column, dtype: T.DataType) -> Column:
    """``c + n`` time units."""
    if is_date(dtype):
        return F.date_add(c, n.cast(T.IntegerType()))
    if is_decimal(dtype):
        return c + n
    return c.cast(T.LongType()) + n.cast(T.LongType())


def mirror_time(t_star: Column, d: Column, dtype: T.DataType) -> Column:
    """The date exactly as far after ``d`` as ``t_star`` lies before it."""
    return shift(d, days_between(d, t_star, dtype), dtype)


def gap_type(dtype: T.DataType) -> T.DataType:
    if is_decimal(dtype):
        return T.DecimalType(min(38, dtype.precision + 1), dtype.scale)
    return T.IntegerType() if is_date(dtype) else T.LongType()


def day_number(c: Column) -> Column:
    """Days since 1970-01-01 for a date column (null stays null)."""
    return F.unix_date(c)
