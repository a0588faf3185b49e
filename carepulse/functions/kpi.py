"""Expressions used by the monthly KPIs and the performance index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Review label to its 1-5 value, as the index defines it. The middle label in
# this mapping is "Cukup Puas"; the review table's own middle label "Netral" is
# therefore not scored and drops out of the mean.
REVIEW_SCALE = {
    "Sangat Tidak Puas": 1,
    "Tidak Puas": 2,
    "Cukup Puas": 3,
    "Puas": 4,
    "Sangat Puas": 5,
}

# Weights of the performance index: patients, profit, review.
INDEX_WEIGHTS = {"jumlah_pasien": 0.20, "total_profit": 0.45, "avg_review": 0.35}


def review_value(c: str | Column, scale: dict[str, int] | None = None) -> Column:
    """The label's value on the review scale; any other label or NULL gives NULL."""
    scale = REVIEW_SCALE if scale is None else scale
    pairs = []
    for label, value in scale.items():
        pairs += [F.lit(label), F.lit(value)]
    col = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(F.create_map(*pairs), col).cast(T.DoubleType())


def patient_identity(name: str = "patient_name", gender: str = "gender", age: str = "age") -> Column:
    """``name_gender_age``; ``nan`` stands for a missing age; NULL if name or gender is."""
    age_text = F.coalesce(F.col(age).cast(T.StringType()), F.lit("nan"))
    return F.concat(F.col(name), F.lit("_"), F.col(gender), F.lit("_"), age_text)


def weighted_sum(parts: dict[str, float]) -> Column:
    """Sum of weight x column; NULL when any part is NULL."""
    total = None
    for column, weight in parts.items():
        term = F.lit(weight) * F.col(column)
        total = term if total is None else total + term
    return total


def clamp(c: str | Column, lo: float = 0.0, hi: float = 1.0) -> Column:
    """Limits a value to [lo, hi]; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col > hi, F.lit(hi)).when(col < lo, F.lit(lo)).otherwise(col)


def score_message(branch: Column, month_name: Column, year: Column, score: Column) -> Column:
    """``Performance score for <branch> in <month> <year> is: <score x 100, 2 decimals>``."""
    return F.concat(
        F.lit("Performance score for "), branch, F.lit(" in "), month_name, F.lit(" "),
        year.cast(T.StringType()), F.lit(" is: "),
        F.regexp_replace(F.format_number(score * F.lit(100.0), 2), ",", ""),
    )
