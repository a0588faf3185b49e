"""Management reports on patients, beds, money and the standing of branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import billing, forecasts, kpis, people, ratings, restatement, stays
from carepulse.plans.index import scored_index
from carepulse.plans.refresh import Stages


def _billed(stages: Stages) -> DataFrame:
    """Current visits billed; their patients are not looked up."""
    return billing.bill_without_patients(stages.visits, stages.dims, stages.inline)


def link_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind each visit, despite differently typed names and rising age."""
    return people.link_patients(Stages(spark, tables_dir).visits)


def readmissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inpatients of each branch who are admitted again within 30 days, by discharge month."""
    stages = Stages(spark, tables_dir)
    typed = stages.visits.filter("id IS NOT NULL").withColumnsRenamed({"gender": "typed_gender", "age": "typed_age"})
    billed = billing.bill_without_patients(typed, stages.dims, stages.inline, keep=("name", "typed_gender", "typed_age"))
    stay = ("hospital_care", "branch_name", "date_in", "date_out")
    inpatients = billed.filter(F.col("hospital_care") == stays.INPATIENT).select(
        F.col("id_trx").alias("id"), "name", F.col("typed_gender").alias("gender"), F.col("typed_age").alias("age"), *stay)
    return stays.readmissions(people.link_patients(inpatients, among=stages.visits, keep=stay))


def bed_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inpatients, arrivals and departures per branch, room class and day."""
    return stays.bed_occupancy(_billed(Stages(spark, tables_dir)))


def kpi_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far late and corrected invoices have changed each branch-month since it closed."""
    stages = Stages(spark, tables_dir)
    versions = billing.bill_without_patients(stages.feed, stages.dims, stages.inline, keep=("recorded_at",))
    return restatement.kpi_restatement(versions)


def revenue_by_charge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch-month's revenue by what was charged."""
    return kpis.revenue_by_charge(_billed(Stages(spark, tables_dir)))


def branches_vs_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which branches score above and which below each month's average index."""
    return ratings.branches_vs_average(scored_index(spark, tables_dir))


def branch_month_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every branch-month rated from 1 to 10, with the pass mark of 7."""
    return ratings.branch_month_rating(scored_index(spark, tables_dir))


def branch_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch judged over all its months."""
    return ratings.branch_scorecard(branch_month_rating(spark, tables_dir))


def forecast_next_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's expected index next month, and how good such forecasts have been."""
    return forecasts.forecast_index(scored_index(spark, tables_dir))


def drug_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each drug brand that every branch needs next month, and the stock that covers errors."""
    return forecasts.forecast_demand(_billed(Stages(spark, tables_dir)))
