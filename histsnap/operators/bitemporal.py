"""Histories with two time axes: when a value holds, and when that was known.

A value's end is the next date of its key, and moves to an earlier date when a
late row brings one.  The ends of a date are found in one pass over the key's
dates from the last to the first: a date hides later ones that became known at
the same time or after it, so only the others are kept at hand.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histsnap.history import History


def _ends(frames):
    """Per date, each end it has had and from when until when (microseconds).
    Rows come by key, latest date first."""
    key, later = None, []
    for f in frames:
        out = []
        for k, day, known in zip(f.k.tolist(), f.day.tolist(), f.known.tolist()):
            if k != key:
                key, later = k, []
            # ``later`` runs from the farthest date, known first, to the nearest, known last
            until = None
            while later and later[-1][1] > known:
                end, since = later.pop()
                out.append((k, day, end, since, until))
                until = since
            # the end that held when the date became known; earlier ones never mattered
            out.append((k, day, *(later[-1] if later else (None, None)), until))
            if later and later[-1][1] == known:
                later.pop()
            later.append((day, known))
        yield pd.DataFrame(out, columns=["k", "day", "end_day", "since", "until"]).astype(
            {"end_day": "Int64", "since": "Int64", "until": "Int64"}
        )


def bitemporal(h: History, loaded_at: str) -> DataFrame:
    """``(key, value, valid_from, valid_to, known_from, known_to)``: one row per
    distinct value of a key and date, and end it has had while known.

    Ends are exclusive and null where open.  For a day d and moment m, the rows
    with valid_from <= d < valid_to and known_from <= m < known_to are the
    distinct lookup at d over the rows loaded by m.  Rows without key, date or
    load time are ignored.  Keys are integers and times dates; ``loaded_at`` is
    an extra column of the history.
    """
    moment = F.col(loaded_at).cast("timestamp_ntz")
    rows = h.df.where(F.col(h.key).isNotNull() & F.col(h.time).isNotNull() & F.col(loaded_at).isNotNull())
    values = rows.groupBy(F.col(h.key).alias("k"), F.unix_date(h.time).alias("day"), F.col(h.value).alias("v")).agg(F.min(moment).alias("first_known"))
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    micros = lambda c: (F.expr(f"CAST(CAST({c} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS INTERVAL SECOND) AS decimal(18, 6))") * 1000000).cast("long")
    days = values.groupBy(F.col("k").cast("long").alias("k"), "day").agg(F.min("first_known").alias("first_known")).select("k", "day", micros("first_known").alias("known"))
    ends = days.repartition("k").sortWithinPartitions("k", F.desc("day")).mapInPandas(
        _ends, "k long, day int, end_day int, since long, until long"
    )
    at = lambda c: epoch + F.expr(f"make_dt_interval(0, 0, 0, CAST({c} AS decimal(18, 0)) / 1000000)")
    both = values.join(ends, ["k", "day"]).select(
        F.col("k").alias(h.key), F.col("v").alias(h.value), F.date_from_unix_date("day").alias("valid_from"),
        F.date_from_unix_date("end_day").alias("valid_to"), F.greatest("first_known", at("since")).alias("known_from"), at("until").alias("known_to"),
    )
    return both.where("known_to IS NULL OR known_from < known_to")
