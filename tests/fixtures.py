"""Small hand-made histories exercising every lookup rule, built by the tests.

All names and values are made up for the tests.  The cutoff is 2020-01-10;
a cell like ``(5, "Baker")`` is a row dated 2020-01-05.
"""

import datetime as dt

from pyspark.sql import types as T

CUTOFF = dt.date(2020, 1, 10)


def day(n):
    return None if n is None else dt.date(2020, 1, n)


SURNAMES = [
    (1, 1, "Adler"), (1, 5, "Baker"), (1, 20, "Clark"),
    (2, 9, "Dunn"), (2, 10, "Diaz"),
    (3, 11, "Evans"),
    (4, 7, "Frost"), (4, 13, "Grant"),
    (5, 8, "Hale"), (5, 8, "Hart"),
    (6, 2, "Ives"), (6, 6, None),
    (7, 3, "Jones"),
    (8, None, "Kerr"),
    (10, 5, "Baker"),
    (11, 1, "Moss"), (11, 11, "Nash"),
    (None, 4, "Lowe"),
]
HEIGHTS = [
    (1, 2, 168), (1, 9, 170),
    (2, 10, 180),
    (3, 1, 175),
    (4, 4, 160),
    (5, 6, 150), (5, 6, 151),
    (6, 1, 165),
    (8, 1, 172),
    (9, 1, 190),
    (10, 3, 170),
    (11, 5, 155),
    (None, 4, 199),
]
COHORTS = [(1, 1, "A"), (4, 9, "B"), (4, 11, "C"), (5, 12, "D"), (6, 10, "E")]


def frame(spark, rows, names, value_type):
    schema = T.StructType(
        [
            T.StructField(names[0], T.LongType()),
            T.StructField(names[1], T.DateType()),
            T.StructField(names[2], value_type),
        ]
    )
    return spark.createDataFrame([(k, day(d), v) for k, d, v in rows], schema)


def surnames(spark):
    return frame(spark, SURNAMES, ("id", "dat", "surname"), T.StringType())


def heights(spark):
    return frame(spark, HEIGHTS, ("id", "dat", "height"), T.IntegerType())


def cohorts(spark):
    return frame(spark, COHORTS, ("student_no", "since", "cohort"), T.StringType())


MIN_GAP = [(1, 5), (2, 0), (4, 3), (5, 2), (6, 4), (7, 7), (10, 5), (11, 9), (None, 6)]
BACKWARD = [
    (1, "Baker"), (2, "Diaz"), (4, "Frost"), (5, "Hale"), (5, "Hart"),
    (6, None), (7, "Jones"), (10, "Baker"), (11, "Moss"),
]
MIRROR = BACKWARD + [(4, "Grant")]
SNAP_BACKWARD = [
    ("Baker", 170), ("Baker", 170), ("Diaz", 180), ("Frost", 160), ("Hale", 150),
    ("Hale", 151), ("Hart", 150), ("Hart", 151), (None, 165), ("Moss", 155),
]
SNAP_MIRROR = SNAP_BACKWARD + [("Grant", 160)]
SNAP3_BACKWARD = [("Baker", 170, "A"), ("Frost", 160, "B"), (None, 165, "E")]
SNAP3_MIRROR = SNAP3_BACKWARD + [("Frost", 160, "C"), ("Grant", 160, "B"), ("Grant", 160, "C")]
