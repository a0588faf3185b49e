"""Judging branches: against each other, month by month, and against a fixed standard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.kpis import KPI_KEYS

# Differences up to this size are rounding, not merit.
TOLERANCE = 1e-9
PASS_MARK = 7.0
# Rated indicators with the scaled measure that each comes from.
INDICATORS = {"patients": "norm_jumlah_pasien", "profit": "norm_total_profit", "review": "norm_avg_review"}
RATINGS = [f"{name}_rating" for name in INDICATORS]


def standing(difference: Column) -> Column:
    """``above``, ``below`` or ``average`` for a difference from an average; NULL stays NULL."""
    return (F.when(difference > TOLERANCE, "above").when(difference < -TOLERANCE, "below")
            .when(difference.isNotNull(), "average"))


def passed(rating: Column, mark: float = PASS_MARK) -> Column:
    return rating >= F.lit(mark - TOLERANCE)


def branches_vs_average(index: DataFrame) -> DataFrame:
    """Each branch-month's score beside the mean score of all branches in that month."""
    peers = Window.partitionBy("year", "month")
    compared = index.select(*KPI_KEYS, "score", F.avg("score").over(peers).alias("month_average"))
    return (compared.withColumn("difference", F.col("score") - F.col("month_average"))
            .withColumn("standing", standing(F.col("difference"))))


def branch_month_rating(index: DataFrame) -> DataFrame:
    """The scaled indicators and the score of each branch-month as ratings from 1 to 10."""
    def rating(scaled: str) -> Column:
        return 1.0 + 9.0 * F.col(scaled)

    ratings = [rating(scaled).alias(f"{name}_rating") for name, scaled in INDICATORS.items()]
    return (index.select(*KPI_KEYS, *ratings, rating("score").alias("index_rating"))
            .withColumn("passed", passed(F.col("index_rating"))))


def branch_scorecard(ratings: DataFrame) -> DataFrame:
    """Each branch over all its months: mean ratings, overall rating, standing, weakest indicator."""
    means = ratings.groupBy("branch_name").agg(*[F.avg(c).alias(c) for c in RATINGS])
    total = reduce(lambda a, b: a + b, [F.col(c) for c in RATINGS])
    rated = means.withColumn("overall_rating", total / len(RATINGS))
    average = rated.agg(F.avg("overall_rating")).first()[0]
    lowest = F.least(*RATINGS)
    weakest = F.lit(None).cast(T.StringType())
    for name in reversed(INDICATORS):
        weakest = F.when(F.col(f"{name}_rating") <= lowest + TOLERANCE, name).otherwise(weakest)
    return (rated.withColumn("passed", passed(F.col("overall_rating")))
            .withColumn("standing", standing(F.col("overall_rating") - F.lit(average).cast("double")))
            .withColumn("weakest", weakest))
