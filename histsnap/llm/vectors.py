"""Embedding vectors as the search and deduplication operators use them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = {"float": np.float32, "double": np.float64}


def usable_vectors(table: DataFrame, dimension: int | None = None) -> tuple[DataFrame, int]:
    """Rows whose vector can be compared, and the number of components.

    Left out are rows without vec_id and vectors that are null, zero, of
    another length than ``dimension`` (by default the most frequent length) or
    hold null or non-finite components.
    """
    t = table.where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    if dimension is None:
        row = t.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
        dimension = row.d if row else 1
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return t.where((F.size("embedding") == dimension) & finite & F.exists("embedding", lambda x: x != 0)), dimension


def component_type(table: DataFrame) -> type:
    """The numpy type of the vectors' components."""
    return KINDS[table.schema["embedding"].dataType.elementType.simpleString()]


def matrix(column: pd.Series | list, kind: type) -> np.ndarray:
    """Rows of packed components as a double-precision matrix."""
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1).astype(np.float64)


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component is taken out first, so
    that no square overflows or vanishes."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)
