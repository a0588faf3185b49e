"""Inpatient stays over time: beds in use by day, and patients who come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.people import PERSON_COLUMNS

INPATIENT = "Rawat Inap"
READMISSION_DAYS = 30


def is_closed_stay() -> Column:
    """An inpatient stay of a known branch with both dates in order."""
    return ((F.col("hospital_care") == INPATIENT) & F.col("branch_name").isNotNull()
            & (F.col("date_out") >= F.col("date_in")))


def bed_occupancy(billed: DataFrame) -> DataFrame:
    """Inpatients, arrivals and departures per branch, room class and day.

    A stay is two changes in the number of beds in use: one more on its first
    day, one less on the day after its last. Changes are added up by day before
    anything is put in order, so the ordered rows are at most one per branch,
    room class and day, and a stay costs the same however long it lasts.
    """
    def change(day: Column, beds: int, admissions: int, discharges: int) -> Column:
        return F.struct(day.alias("day"), F.lit(beds).alias("beds"), F.lit(admissions).alias("admissions"),
                        F.lit(discharges).alias("discharges"))

    first, last = F.col("date_in"), F.col("date_out")
    changes = billed.filter(is_closed_stay()).select("branch_name", "room_type", F.inline(F.array(
        change(first, 1, 1, 0), change(last, 0, 0, 1), change(F.date_add(last, 1), -1, 0, 0))))
    daily = changes.groupBy("branch_name", "room_type", "day").agg(
        *[F.sum(c).alias(c) for c in ("beds", "admissions", "discharges")])
    ward = Window.partitionBy("branch_name", "room_type").orderBy("day")
    counted = daily.select(
        "branch_name", "room_type", "day", "admissions", "discharges",
        F.sum("beds").over(ward.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("patients"),
        F.lead("day").over(ward).alias("_next_change"),
    ).filter(F.col("patients") > 0)
    # The count holds until the next change: give the days between a row each.
    days = F.sequence(F.col("day"), F.date_sub("_next_change", 1))
    same_day = F.col("_day") == F.col("day")
    return counted.withColumn("_day", F.explode(days)).select(
        "branch_name", "room_type", F.col("_day").alias("day"), "patients",
        *[F.when(same_day, F.col(c)).otherwise(0).cast(T.LongType()).alias(c)
          for c in ("admissions", "discharges")])


def readmissions(stays: DataFrame, within_days: int = READMISSION_DAYS) -> DataFrame:
    """Discharges per branch and month, and how many were followed by a new admission.

    ``stays`` holds billed visits with the columns of their person. Each
    person's days are counted first, so that even somebody with very many visits
    has at most one row per branch and day; a window over the following days then
    sees any new admission, and no visit is joined to another.
    """
    inpatient = stays.filter((F.col("hospital_care") == INPATIENT) & F.col("birth_date").isNotNull())
    admitted = F.struct(F.col("date_in").alias("day"), F.lit(1).alias("admissions"), F.lit(0).alias("discharges"))
    discharged = F.when(is_closed_stay(), F.struct(
        F.col("date_out").alias("day"), F.lit(0).alias("admissions"), F.lit(1).alias("discharges")))
    days = inpatient.select(*PERSON_COLUMNS, "branch_name", F.inline(F.array_compact(F.array(admitted, discharged))))
    days = days.groupBy(*PERSON_COLUMNS, "branch_name", "day").agg(
        F.sum("admissions").alias("admissions"), F.sum("discharges").alias("discharges"))
    soon = Window.partitionBy(*PERSON_COLUMNS).orderBy(F.unix_date("day")).rangeBetween(1, within_days)
    followed = days.withColumn("_back", F.coalesce(F.sum("admissions").over(soon), F.lit(0)) > 0)
    discharges = F.sum("discharges")
    readmitted = F.sum(F.when(F.col("_back"), F.col("discharges")).otherwise(0))
    return (followed.filter(F.col("discharges") > 0)
            .groupBy("branch_name", F.month("day").alias("month"), F.year("day").alias("year"))
            .agg(discharges.alias("discharges"), readmitted.alias("readmitted"),
                 (100.0 * readmitted / discharges).alias("readmitted_pct")))
