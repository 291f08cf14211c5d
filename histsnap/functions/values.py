"""Column expressions for the value role."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_as_text(c: Column, dtype: T.DataType) -> Column:
    """A value rendered as text: strings as stored, numbers in plain digits.

    Integers cast to their decimal digits with a leading minus sign when
    negative; nested values become JSON.  Null stays null.
    """
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    return c.cast(T.StringType())


def common_type(spark: SparkSession, types: Sequence[T.DataType]) -> T.DataType:
    """The narrowest type that Spark widens all the given ones to."""
    if all(t == types[0] for t in types):
        return types[0]
    columns = T.StructType([T.StructField(f"c{i}", t) for i, t in enumerate(types)])
    return spark.createDataFrame([], columns).select(F.coalesce(*columns.names).alias("c")).schema["c"].dataType


def distinct_values_sorted(values: Column, nulls_first: bool = True) -> Column:
    """Aggregate: the distinct values of a group as a sorted array.

    Strings sort by their UTF-8 bytes, which is Unicode code point order.  A
    null value, if any, is kept as one null element at the front (or dropped
    with ``nulls_first=None``).
    """
    arr = F.sort_array(F.collect_set(values))
    if nulls_first is None:
        return arr
    has_null = F.max(values.isNull().cast("int")) == 1
    with_null = F.array_prepend(arr, F.lit(None)) if nulls_first else F.array_append(arr, F.lit(None))
    return F.when(has_null, with_null).otherwise(arr)
