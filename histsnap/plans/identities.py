"""Finding people who are registered more than once.

Two cards belong together if they have had an address in common and surnames at
most one edit apart.  Cards are never compared pair by pair: each writes down
its surname, and the surname without each of its letters, together with its
addresses.  Whatever two cards both write down links them, so a hall of
residence with thousands of students costs no more than their number.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from histsnap.operators.components import connected


@F.pandas_udf(T.StringType())
def comparable_name(names: pd.Series) -> pd.Series:
    """Composed Unicode form, lower case, no outer spaces and tabs; null if
    nothing is left.  Spark has no function for Unicode forms."""
    return names.map(lambda n: (unicodedata.normalize("NFC", n).lower().strip(" \t") or None) if n is not None else None)


def shared_notes(names: DataFrame, places: DataFrame) -> DataFrame:
    """(note, card, whole) of everything that cards write down.

    A surname with a letter left out is noted with that letter's place: equal
    notes are names that differ in this letter at most.  It is also noted
    without the place, where it meets the whole names that lack the letter.
    """
    own = names.select("card", comparable_name("name").alias("name")).where("name IS NOT NULL").distinct()
    place = [c for c in places.columns if c != "card"]
    homes = places.dropna().distinct()
    shared = homes.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    rows = homes.join(shared, place).join(own, "card")
    left_out = F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda i: F.struct(i.alias("place"), F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))).alias("text")),
    )
    note = lambda place, text, whole: F.struct(place.alias("place"), text.alias("text"), F.lit(whole).alias("whole"))
    notes = F.concat(
        F.array(note(F.lit(0), F.col("name"), True)),
        F.transform(left_out, lambda x: note(x.place, x.text, True)),
        F.transform(left_out, lambda x: note(F.lit(0), x.text, False)),
    )
    written = rows.select("card", *place, F.explode(notes).alias("n"))
    digest = [F.xxhash64(F.lit(seed), *place, "n.place", "n.text") for seed in (1, 2)]
    return written.select(F.struct(*digest).alias("note"), "card", F.col("n.whole").alias("whole"))


def linked_cards(names: DataFrame, places: DataFrame) -> DataFrame:
    """One person number for all cards that seem to be one person's:
    (card, person) for every card with a link to another one.

    ``names`` holds (card, name), ``places`` card and the columns that make up
    an address, all of which must be known.  ``person`` is the smallest card.
    """
    notes = shared_notes(names, places)
    # a surname with a letter left out links only to cards that have it whole
    groups = notes.groupBy("note").agg(F.min("card").alias("a"), F.max("card").alias("z"), F.bool_or("whole").alias("whole")).where("whole AND a < z")
    links = notes.join(groups.select("note", "a"), "note").select("a", F.col("card").alias("b"))
    return connected(links).select(F.col("id").alias("card"), F.col("component").alias("person"))
