"""Reports answered from small stored summaries instead of all ratings.

Summaries are mergeable sketches: a new month or year adds its own, and any
combination is answered without reading the histories again.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histsnap.jobs.common import table
from histsnap.session import new_run_folder

RANK_SIZE = 512  # of a quantile sketch: ranks are off by less than 1%
SET_SIZE = 16  # log2 of the students that a set sketch holds exactly
PERIODS = [(dt.date(2019, 9, 1), dt.date(2020, 1, 31)), (dt.date(2020, 2, 1), dt.date(2020, 6, 30)), (dt.date(2019, 9, 1), dt.date(2020, 6, 30))]
QUANTILES = [0.25, 0.5, 0.9]


def store_monthly_ratings(spark: SparkSession, base: str, store: str) -> None:
    """One quantile sketch per course and month."""
    ratings = table(spark, base, "stud_rating").where("dat IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)")
    months = ratings.groupBy("course", F.trunc("dat", "month").alias("month"))
    months.agg(F.kll_sketch_agg_double("rating", RANK_SIZE).alias("ratings")).write.mode("overwrite").parquet(f"{store}/ratings")


def rating_quantiles(spark: SparkSession, store: str, periods: Sequence[tuple] = PERIODS, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Rating quantiles per course for periods of whole months, from the stored
    sketches: (period_start, period_end, course, q, rating)."""
    asked = F.broadcast(spark.createDataFrame(list(periods), "period_start date, period_end date"))
    merged = (
        spark.read.parquet(f"{store}/ratings").join(asked, F.col("month").between(F.col("period_start"), F.col("period_end")))
        .groupBy("period_start", "period_end", "course").agg(F.kll_merge_agg_double("ratings").alias("ratings"))
    )
    answers = [F.struct(F.lit(q).alias("q"), F.kll_sketch_get_quantile_double("ratings", F.lit(q)).alias("rating")) for q in quantiles]
    return merged.select("period_start", "period_end", "course", F.inline(F.array(*answers)))


def rating_quantiles_of_terms(spark: SparkSession, base: str) -> DataFrame:
    """Summarise all months, then answer two terms and the year they make up."""
    store = new_run_folder(spark, "rating-summaries")
    store_monthly_ratings(spark, base, store)
    return rating_quantiles(spark, store)


def store_student_sets(spark: SparkSession, base: str, store: str) -> None:
    """One sketch of the students rated in each year, and one of all expelled."""
    rated = table(spark, base, "stud_rating").where("id_stud IS NOT NULL AND dat IS NOT NULL")
    active = rated.groupBy(F.year("dat").alias("year")).agg(F.theta_sketch_agg("id_stud", SET_SIZE).alias("students"))
    active.write.mode("overwrite").parquet(f"{store}/active")
    expelled = table(spark, base, "stud_status").where("id_stud IS NOT NULL AND status = 'expelled'")
    expelled.agg(F.theta_sketch_agg("id_stud", SET_SIZE).alias("expelled")).write.mode("overwrite").parquet(f"{store}/expelled")


def retained_students(spark: SparkSession, store: str) -> DataFrame:
    """Per year, about how many students were active, and how many of them were
    also active the year after and never expelled: (year, active, retained)."""
    active = spark.read.parquet(f"{store}/active")
    following = active.select((F.col("year") - 1).alias("year"), F.col("students").alias("later"))
    expelled = F.lit(spark.read.parquet(f"{store}/expelled").first().expelled)  # one small sketch
    stayed = F.theta_difference(F.theta_intersection("students", "later"), expelled)
    return active.join(following, "year", "left").select("year", F.theta_sketch_estimate("students").alias("active"), F.coalesce(F.theta_sketch_estimate(stayed), F.lit(0)).alias("retained"))


def retained_students_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Summarise every year, then answer from the summaries."""
    store = new_run_folder(spark, "student-sets")
    store_student_sets(spark, base, store)
    return retained_students(spark, store)


RETAINED_STUDENTS_SQL = """
WITH active AS (SELECT DISTINCT id_stud, year(dat)::INT AS year FROM stud_rating WHERE id_stud IS NOT NULL AND dat IS NOT NULL)
SELECT year, count(*) AS active, count(*) FILTER (WHERE (id_stud, year + 1) IN (SELECT (id_stud, year) FROM active)
    AND id_stud NOT IN (SELECT id_stud FROM stud_status WHERE status = 'expelled' AND id_stud IS NOT NULL)) AS retained
FROM active GROUP BY year
"""
