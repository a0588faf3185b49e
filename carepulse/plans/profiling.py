"""Profiling jobs over the billed visit table and the scored branch-months.

The statistics need several passes (moments, then quantile selection, then
counts against the bounds), so the measured columns are checkpointed once to
the shared checkpoint folder and every pass starts from there instead of
recomputing the rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse import settings
from carepulse.operators import kpis, profiling
from carepulse.operators.billing import BILLED_COLUMNS
from carepulse.plans.index import scored_index
from carepulse.plans.refresh import billed_visits
from carepulse.sources import catalog

VISIT_MEASURES = ["Durasi_Rawat", "drug_qty", "cogs", "revenue", "profit"]

REVENUE_OUTLIERS_TABLE = "revenue_outliers"
REVENUE_INLIERS_TABLE = "revenue_inliers"


def _checkpointed(df: DataFrame) -> DataFrame:
    settings.checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def visit_measures(spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    cols = (extra or []) + VISIT_MEASURES
    return _checkpointed(billed_visits(spark, tables_dir).select(*cols))


def kpi_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checkpointed(scored_index(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_profile(billed_visits(spark, tables_dir))


def top_missing_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.top_missing(null_profile(spark, tables_dir), 20)


def rows_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.rows_with_nulls(billed_visits(spark, tables_dir))


def table_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_info(billed_visits(spark, tables_dir).select(*BILLED_COLUMNS))


def value_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.value_histograms(visit_measures(spark, tables_dir), VISIT_MEASURES)


def box_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.box_summary(visit_measures(spark, tables_dir), VISIT_MEASURES)


def skew_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.skew_profile(billed_visits(spark, tables_dir), VISIT_MEASURES)


def sigma_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.sigma_bounds(billed_visits(spark, tables_dir), VISIT_MEASURES)


def tail_percentages(spark: SparkSession, tables_dir: str) -> DataFrame:
    measures = visit_measures(spark, tables_dir)
    bounds = {r["column_name"]: (r["lower"], r["upper"])
              for r in profiling.sigma_bounds(measures, VISIT_MEASURES).collect()}
    return profiling.tail_percentages(measures, {c: bounds[c] for c in VISIT_MEASURES})


def iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.iqr_bounds(visit_measures(spark, tables_dir), VISIT_MEASURES)


def approx_iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.iqr_bounds(billed_visits(spark, tables_dir), VISIT_MEASURES, approximate=True)


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skew-driven outlier report over the branch-month measures."""
    return profiling.outlier_report(kpi_measures(spark, tables_dir), kpis.KPI_MEASURES)


def visit_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.outlier_report(visit_measures(spark, tables_dir), VISIT_MEASURES)


def outlier_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue outliers and inliers by the interquartile fences, written as two tables."""
    visits = visit_measures(spark, tables_dir, extra=["id_trx"])
    bounds = profiling.iqr_bounds(visits, ["revenue"]).first()
    outliers, inliers = profiling.split_by_bounds(visits, "revenue", bounds["lower"], bounds["upper"])
    keep = ["id_trx", "revenue"]
    written_out = catalog.write_table(outliers.select(*keep), REVENUE_OUTLIERS_TABLE)
    written_in = catalog.write_table(inliers.select(*keep), REVENUE_INLIERS_TABLE)
    return written_out.withColumn("side", F.lit("outlier")).unionByName(
        written_in.withColumn("side", F.lit("inlier"))
    )


def winsorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = kpi_measures(spark, tables_dir)
    return profiling.winsorize(scored, kpis.KPI_MEASURES).select(
        *kpis.KPI_KEYS, *kpis.KPI_MEASURES
    )
