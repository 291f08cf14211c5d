"""Checks and alignment shared by the plans that combine several histories."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import functions as F

from histsnap.functions.values import common_type
from histsnap.history import History


def check_histories(histories: Sequence[History]) -> None:
    """Refuse an empty list and duplicate value names."""
    if not histories:
        raise ValueError("a snapshot needs at least one history")
    seen: set[str] = set()
    for h in histories:
        if h.value in seen:
            raise ValueError(f"duplicate value column {h.value!r}; rename one history's value")
        seen.add(h.value)


def _aligned(histories: Sequence[History], key: str) -> list[History]:
    """Histories with one key name and one key type, so joins need no casts."""
    key_type = common_type(histories[0].df.sparkSession, [h.df.schema[h.key].dataType for h in histories])
    out = []
    for h in histories:
        if h.df.schema[h.key].dataType != key_type:
            h = h.with_df(h.df.withColumn(h.key, F.col(h.key).cast(key_type)))
        out.append(h.renamed(key=key) if h.key != key else h)
    return out
