"""What-if requests: validation against the form's limits, and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.dates import next_period
from carepulse.functions.kpi import clamp, score_message

# Inclusive ranges of the request form; a NULL field violates its rule.
MONTH_RANGE = (1, 12)
YEAR_RANGE = (2000, 2100)
REVIEW_RANGE = (1.0, 5.0)


def violations(branches: list[str]) -> F.Column:
    """Names of the violated rules, sorted; empty when the request is valid."""
    def broken(cond: F.Column) -> F.Column:
        return F.coalesce(~cond, F.lit(True))

    known = F.col("branch_name").isin(branches) if branches else F.lit(False)
    rules = {
        "avg_review": F.col("avg_review").between(*REVIEW_RANGE),
        "branch": known,
        "cogs": F.col("cogs") >= 0,
        "jumlah_pasien": F.col("jumlah_pasien").isNotNull(),
        "month": F.col("month").between(*MONTH_RANGE),
        "total_revenue": F.col("total_revenue") >= 0,
        "year": F.col("year").between(*YEAR_RANGE),
    }
    flagged = [F.when(broken(cond), F.lit(name)) for name, cond in sorted(rules.items())]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def validate(requests: DataFrame, branches: list[str]) -> DataFrame:
    """One row per request (repeats collapse) with its violations and validity."""
    unique = requests.distinct()
    return unique.withColumn("violations", violations(branches)).withColumn(
        "valid", F.size("violations") == 0)


def scenario_features(valid: DataFrame) -> DataFrame:
    """The index model's inputs; profit is revenue minus cogs."""
    return valid.withColumns({
        "jumlah_pasien": F.col("jumlah_pasien").cast(T.DoubleType()),
        "avg_review": F.col("avg_review").cast(T.DoubleType()),
        "total_profit": (F.col("total_revenue") - F.col("cogs")).cast(T.DoubleType()),
        "total_revenue": F.col("total_revenue").cast(T.DoubleType()),
    })


def caption(predicted: DataFrame) -> DataFrame:
    """Clamps the prediction to [0, 1] and captions it with the following month."""
    month_name, year = next_period("month", "year")
    scored = predicted.withColumn("score", clamp("prediction")).withColumn(
        "period_month", month_name).withColumn("period_year", year.cast(T.IntegerType()))
    return scored.withColumn("message", score_message(
        F.col("branch_name"), F.col("period_month"), F.col("period_year"), F.col("score")))
