"""How long subjects last: the product-limit estimate of a survival curve.

Subjects that leave observation for another reason count as long as they were
observed, so they don't distort the curve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(subjects: DataFrame, group: str, duration: str, ended: str) -> DataFrame:
    """Per group and duration at which a subject ended: (group, duration,
    at_risk, ended, survival).

    ``subjects`` has one row per subject; ``ended`` tells whether its end was
    observed after ``duration`` or only that it lasted that long.  Subjects are
    counted per duration first, so the windows see one row per group and
    distinct duration.
    """
    counts = subjects.groupBy(group, duration).agg(F.count("*").alias("left__"), F.count_if(F.col(ended)).alias(ended))
    longest_first = Window.partitionBy(group).orderBy(F.desc(duration))
    steps = counts.withColumn("at_risk", F.sum("left__").over(longest_first)).where(F.col(ended) > 0)
    so_far = Window.partitionBy(group).orderBy(duration).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    survival = F.product(1 - F.col(ended) / F.col("at_risk")).over(so_far)
    return steps.select(group, duration, "at_risk", ended, survival.alias("survival"))
