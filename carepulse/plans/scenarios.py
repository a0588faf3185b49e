"""Scoring what-if requests submitted through the request form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import scenarios
from carepulse.operators.features import fit_categories
from carepulse.plans.modeling import prepared, saved_index_model
from carepulse.sources import catalog, tables

SCENARIO_QUARANTINE_TABLE = "scenario_quarantine"


def checked_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    branches = fit_categories(tables.read_lookups(spark, tables_dir)["branches"], "branch_name")
    return scenarios.validate(tables.read_scenarios(spark, tables_dir), branches)


def validate_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its violated rules; invalid requests go to the quarantine table."""
    checked = checked_requests(spark, tables_dir)
    written = catalog.write_table(checked, "scenario_checks")
    catalog.write_table(written.filter(~F.col("valid")), SCENARIO_QUARANTINE_TABLE)
    return written.select("request_id", "violations", "valid")


def score_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests scored by the saved index model, clamped and captioned."""
    model = saved_index_model(spark, tables_dir)
    valid = checked_requests(spark, tables_dir).filter("valid")
    predicted = model.transform(prepared(scenarios.scenario_features(valid)))
    return scenarios.caption(predicted).select(
        "request_id", "branch_name", "period_month", "period_year", "prediction", "score", "message")
