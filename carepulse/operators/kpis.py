"""Monthly KPIs per branch and the weighted performance index.

A visit belongs to the month of its discharge. Groups are tiny (branches x
months) but the input is the whole billed table, so every aggregate here is a
two-phase hash aggregate; the exact distinct patient count adds one shuffle
keyed by (group, identity), which partial aggregation keeps small even when a
placeholder patient holds a large share of the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.functions.kpi import INDEX_WEIGHTS, patient_identity, review_value, weighted_sum

KPI_SUM = T.DecimalType(38, 2)
KPI_KEYS = ["branch_name", "month", "year"]
KPI_MEASURES = ["jumlah_pasien", "avg_review", "cogs", "total_revenue", "total_profit"]


def kpi_input(billed: DataFrame, review_scale: dict[str, int] | None = None) -> DataFrame:
    """Billed visits with a discharge date and a branch, with period, identity and review value."""
    return (
        billed.filter(F.col("date_out").isNotNull() & F.col("branch_name").isNotNull())
        .withColumn("month", F.month("date_out"))
        .withColumn("year", F.year("date_out"))
        .withColumn("_identity", patient_identity())
        .withColumn("_review", review_value("review_name", review_scale))
    )


def _money_sum(column: str | F.Column) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(KPI_SUM)


def monthly_kpis(billed: DataFrame, extra_keys: list[str] | None = None, count_visits: bool = False,
                 review_scale: dict[str, int] | None = None) -> DataFrame:
    """Per branch and discharge month: patients, mean review and sums of money.

    ``jumlah_pasien`` counts distinct identities, or identified visits when
    ``count_visits`` is set. Sums ignore NULLs and are 0 when all are NULL.
    """
    extra_keys = extra_keys or []
    keys = ["branch_name", *extra_keys, "month", "year"]
    patients = F.count("_identity") if count_visits else F.count_distinct("_identity")
    return (
        kpi_input(billed, review_scale)
        .groupBy(*keys)
        .agg(
            patients.cast(T.LongType()).alias("jumlah_pasien"),
            F.avg("_review").alias("avg_review"),
            _money_sum("cogs").alias("cogs"),
            _money_sum("revenue").alias("total_revenue"),
            _money_sum("profit").alias("total_profit"),
        )
    )


def approx_monthly_patients(billed: DataFrame, relative_sd: float = 0.004) -> DataFrame:
    """Distinct patients per branch-month by HyperLogLog++, without a distinct shuffle.

    The default precision (2^17 registers, about 100 KB per group) keeps small
    groups, where one register collision would be a large relative error,
    close to exact; branch-month groups are few, so the buffers stay small.
    """
    return (
        kpi_input(billed)
        .groupBy(*KPI_KEYS)
        .agg(F.approx_count_distinct("_identity", relative_sd).cast(T.LongType())
             .alias("jumlah_pasien_approx"))
    )


def column_extents(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Global minimum and maximum of each column as doubles, in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.min(F.col(c).cast(T.DoubleType())).alias(f"min_{c}"),
                 F.max(F.col(c).cast(T.DoubleType())).alias(f"max_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in columns}


def extent_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column with its minimum and maximum as double."""
    parts = [
        F.struct(F.lit(c).alias("column_name"),
                 F.min(F.col(c).cast(T.DoubleType())).alias("min_value"),
                 F.max(F.col(c).cast(T.DoubleType())).alias("max_value"))
        for c in columns
    ]
    return df.agg(F.array(*parts).alias("_e")).select(F.explode("_e").alias("_e")).select("_e.*")


def minmax_scaled(column: str, extent: tuple[float | None, float | None]) -> F.Column:
    """(x - min) / (max - min) in double; 0 when max equals min; NULL stays NULL."""
    lo, hi = extent
    x = F.col(column).cast(T.DoubleType())
    if lo is None or hi is None:
        return F.lit(None).cast(T.DoubleType())
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def performance_index(kpis: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Adds the min-max scaled measures and the weighted score to monthly KPIs.

    Extents are taken over all rows together, so filter by branch or date only
    after scoring.
    """
    weights = INDEX_WEIGHTS if weights is None else weights
    columns = list(weights)
    extents = column_extents(kpis, columns)
    scaled = kpis.withColumns({f"norm_{c}": minmax_scaled(c, extents[c]) for c in columns})
    score = weighted_sum({f"norm_{c}": w for c, w in weights.items()})
    return scaled.withColumn("score", score).select(
        *kpis.columns, "norm_jumlah_pasien", "norm_total_profit", "norm_avg_review", "score"
    )


def revenue_by_charge(billed: DataFrame) -> DataFrame:
    """What each branch-month's revenue was charged for, one row per kind of charge."""
    days, known = F.col("Durasi_Rawat"), F.col("revenue").isNotNull()
    charges = {
        "infusion": days * F.col("infusion_cost"), "room": days * F.col("room_price"),
        "food": days * F.col("food_price"), "doctor": days * F.col("doctor_price"),
        "surgery": F.col("surgery_price"), "lab": F.col("lab_price"),
        "drug": F.col("drug_price") * F.col("drug_qty"), "admin": F.col("admin_price"),
    }
    months = (billed.filter(F.col("date_out").isNotNull() & F.col("branch_name").isNotNull())
              .groupBy("branch_name", F.month("date_out").alias("month"), F.year("date_out").alias("year"))
              .agg(*[_money_sum(F.when(known, amount)).alias(name) for name, amount in charges.items()]))
    return months.unpivot(KPI_KEYS, list(charges), "charge", "amount")
