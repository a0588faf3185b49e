"""Field-by-field validation of current visits before billing.

Each check yields its name when it fails; a visit's failures are the sorted,
distinct names of the checks it fails. Label checks compare with the lookup
labels exactly; NULL and the not-applicable sentinel are never failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.text import INTEGER_PATTERN, NUMBER_PATTERN
from carepulse.operators.lookups import LABEL_LOOKUPS, literal_map
from pyspark.sql import types as T

NUMERIC_CHECKS = {"drug_qty": "drug_qty_invalid", "admin": "admin_invalid", "cogs": "cogs_invalid"}


def _blank(c: str, sentinel: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == F.lit(sentinel))


def visit_failures(labels: dict[str, list[str]], sentinel: str = "-") -> F.Column:
    """Sorted names of the failed checks; ``labels`` maps a visit column to its known labels."""
    checks = [
        F.when(F.col("date_in").isNull(), F.lit("date_in_missing")),
        F.when(F.col("date_out") < F.col("date_in"), F.lit("dates_reversed")),
        F.when(~_blank("age", sentinel) & ~F.trim(F.col("age")).rlike(INTEGER_PATTERN),
               F.lit("age_invalid")),
    ]
    for column, name in NUMERIC_CHECKS.items():
        checks.append(F.when(~_blank(column, sentinel) & ~F.trim(F.col(column)).rlike(NUMBER_PATTERN),
                             F.lit(name)))
    for lk in LABEL_LOOKUPS:
        known = literal_map([(label, True) for label in labels[lk.visit_column]],
                            T.StringType(), T.BooleanType())
        matched = F.coalesce(F.try_element_at(known, F.col(lk.visit_column)), F.lit(False))
        checks.append(F.when(~_blank(lk.visit_column, sentinel) & ~matched,
                             F.lit(f"{lk.visit_column}_unknown")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def split_valid(visits: DataFrame, labels: dict[str, list[str]]) -> tuple[DataFrame, DataFrame]:
    """(rejected with their failures, accepted visits)."""
    checked = visits.withColumn("failures", visit_failures(labels))
    rejected = checked.filter(F.size("failures") > 0)
    accepted = checked.filter(F.size("failures") == 0).drop("failures")
    return rejected, accepted
