"""Monthly KPIs per branch and the performance index built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse import settings
from carepulse.operators import billing, kpi_updates, kpis, versions
from carepulse.plans.refresh import Stages, stored_once
from carepulse.sources import catalog, csv_files, tables

MONTHLY_KPI_TABLE = "monthly_kpis"
KPI_STORE_TABLE = "branch_month_kpis"
TOUCHED_MONTHS_TABLE = "branch_months_touched"
KPI_EXPORT_DIR = "exports/branch_month_features_csv"
KPI_EXPORT_COLUMNS = ["jumlah_pasien", "avg_review", "total_revenue", "total_profit"]
# Default cut time between stored and newly arrived versions.
DEFAULT_CUT = "2024-12-01 00:00:00"

INDEX_TABLE = "branch_month_index"


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients, mean review and money sums per branch and discharge month."""
    return kpis.monthly_kpis(Stages(spark, tables_dir).billed_for_kpis())


def monthly_visit_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``monthly_kpis`` but counting identified visits instead of distinct patients."""
    return kpis.monthly_kpis(Stages(spark, tables_dir).billed_for_kpis(), count_visits=True)


def kpis_by_care_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.monthly_kpis(Stages(spark, tables_dir).billed_for_kpis(), extra_keys=["hospital_care"])


def approx_monthly_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.approx_monthly_patients(Stages(spark, tables_dir).billed_for_kpis())


def scored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored branch-months, over KPIs that are stored once per export."""
    stored = stored_once(spark, tables_dir, MONTHLY_KPI_TABLE, lambda: monthly_kpis(spark, tables_dir))
    return kpis.performance_index(stored)


def performance_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every branch-month and writes the scored table, replacing the previous one."""
    return catalog.write_table(scored_index(spark, tables_dir), INDEX_TABLE)


def column_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.extent_table(scored_index(spark, tables_dir), kpis.KPI_MEASURES)


def export_kpi_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the four model features of every branch-month as a headed CSV (no keys)."""
    path = f"{settings.output_dir(spark)}/{KPI_EXPORT_DIR}"
    csv_files.write_csv(scored_index(spark, tables_dir), path, KPI_EXPORT_COLUMNS)
    schema = T.StructType([
        T.StructField("jumlah_pasien", T.LongType()), T.StructField("avg_review", T.DoubleType()),
        T.StructField("total_revenue", kpis.KPI_SUM), T.StructField("total_profit", kpis.KPI_SUM),
    ])
    return csv_files.read_csv(spark, path, schema)


def index_after_new_month(spark: SparkSession, tables_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Stores KPIs of the versions recorded up to ``cut``, applies the later versions, rescores.

    Only branch-months that a later version leaves or enters are recomputed. The
    scores of every branch-month are then recomputed, as min and max are global.
    """
    stages = Stages(spark, tables_dir)
    billed = billing.bill_as_recorded(stages.feed, stages.dims, stages.inline, keep=("recorded_at",))
    billed = billed.select(*kpi_updates.VERSION_COLUMNS)
    earlier = F.col("recorded_at") <= F.to_timestamp(F.lit(cut))
    before, later = billed.filter(earlier), billed.filter(~earlier)
    current = versions.newest_versions(before, "id_trx")
    stored = catalog.write_table(kpi_updates.kpis_of_months(current), KPI_STORE_TABLE)
    touched = catalog.write_table(kpi_updates.touched_months(before, later), TOUCHED_MONTHS_TABLE)
    current = versions.newest_versions(billed, "id_trx")
    updated = catalog.write_table(kpi_updates.updated_kpis(stored, current, touched), KPI_STORE_TABLE)
    return catalog.write_table(kpis.performance_index(updated), INDEX_TABLE)
