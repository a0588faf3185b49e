"""How a closed month changes afterwards: figures at its close against figures now.

Two time axes meet here. A visit belongs to the month of its discharge; each
version of its invoice holds from the moment it was recorded until the next
version was. Whether a version counted when its month closed can be told from
those two moments alone, so every version is billed once, never once per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.operators.kpis import KPI_KEYS, KPI_SUM

MEASURES = ["revenue", "profit"]


def kpi_restatement(versions: DataFrame) -> DataFrame:
    """Visits, revenue and profit of each branch-month at its close and now.

    ``versions`` holds billed invoice versions with ``recorded_at``. Repeats of a
    version are folded before any row moves.
    """
    distinct = versions.select("id_trx", "recorded_at", "branch_name", "date_out", *MEASURES).distinct()
    invoice = Window.partitionBy("id_trx").orderBy("recorded_at")
    replaced_at = F.lead("recorded_at").over(invoice)
    close = F.add_months(F.trunc("date_out", "month"), 1).cast("timestamp")
    dated = distinct.withColumn("_replaced_at", replaced_at).filter(
        F.col("branch_name").isNotNull() & F.col("date_out").isNotNull())
    now = F.col("_replaced_at").isNull()
    at_close = (F.col("recorded_at") < close) & (now | (F.col("_replaced_at") >= close))
    figures = []
    for name, counts in (("at_close", "_at_close"), ("now", "_now")):
        figures.append(F.count_if(counts).alias(f"visits_{name}"))
    for measure in MEASURES:
        for name, counts in (("at_close", "_at_close"), ("now", "_now")):
            total = F.sum(F.when(F.col(counts), F.col(measure)))
            figures.append(F.coalesce(total, F.lit(0)).cast(KPI_SUM).alias(f"{measure}_{name}"))
    return (dated.withColumns({"_at_close": at_close, "_now": now}).filter("_at_close OR _now")
            .groupBy("branch_name", F.month("date_out").alias("month"), F.year("date_out").alias("year"))
            .agg(*figures).select(*KPI_KEYS, *[c for m in ("visits", *MEASURES) for c in (f"{m}_at_close", f"{m}_now")]))
