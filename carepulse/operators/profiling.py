"""Data profiling: missing values, column descriptions, distributions and outliers.

Every statistic is one aggregation over the whole table (a single pass with
partial aggregation); only the small per-column results are brought back, and
the per-row parts (tail shares, outlier flags, capping) apply those results as
literals in a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.quantiles import approx_quantiles, exact_quantiles

BOUND_FOLD = 1.5
SIGMA_FOLD = 3.0
SKEW_LIMIT = 0.5


def _stack(spark, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: missing cells and their share of all rows (NULL share for an empty table)."""
    total = F.count(F.lit(1))
    parts = [
        F.struct(F.lit(c).alias("column_name"),
                 F.count_if(F.col(c).isNull()).cast(T.LongType()).alias("missing"))
        for c in df.columns
    ]
    return (
        df.agg(total.alias("_total"), F.array(*parts).alias("_p"))
        .select("_total", F.explode("_p").alias("_p"))
        .select(
            "_p.column_name",
            "_p.missing",
            F.when(F.col("_total") > 0, F.col("_p.missing") * 100.0 / F.col("_total"))
            .cast(T.DoubleType()).alias("missing_pct"),
        )
    )


def top_missing(profile: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` columns with most missing values; ties by name. The profile has one row per column."""
    order = [F.col("missing").desc(), F.col("column_name").asc()]
    ranked = profile.orderBy(*order).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("rank"),
        "column_name", "missing", "missing_pct",
    )


def rows_with_nulls(df: DataFrame) -> DataFrame:
    any_null = None
    for c in df.columns:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    return df.agg(
        F.count_if(any_null).cast(T.LongType()).alias("rows_with_nulls"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def table_info(df: DataFrame) -> DataFrame:
    """Position, type and non-missing count of every column, with the row count."""
    parts = [
        F.struct(F.lit(c.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(c.dataType.simpleString()).alias("data_type"),
                 F.count(F.col(c.name)).alias("non_null"))
        for i, c in enumerate(df.schema.fields)
    ]
    return (
        df.agg(F.count(F.lit(1)).alias("total_rows"), F.array(*parts).alias("_p"))
        .select("total_rows", F.explode("_p").alias("_p"))
        .select("_p.column_name", F.col("_p.position").cast(T.IntegerType()).alias("position"),
                "_p.data_type", "_p.non_null", "total_rows")
    )


def moments(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    """n, mean, sample deviation, population deviation and population skewness per column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast(T.DoubleType())
        aggs += [F.count(x).alias(f"n_{c}"), F.avg(x).alias(f"mean_{c}"),
                 F.stddev_samp(x).alias(f"sd_{c}"), F.stddev_pop(x).alias(f"sdp_{c}"),
                 F.skewness(x).alias(f"g1_{c}"), F.min(x).alias(f"min_{c}"), F.max(x).alias(f"max_{c}")]
    row = df.agg(*aggs).first()
    return {c: {"n": row[f"n_{c}"], "mean": row[f"mean_{c}"], "sd": row[f"sd_{c}"],
                "sd_pop": row[f"sdp_{c}"], "g1": row[f"g1_{c}"],
                "min": row[f"min_{c}"], "max": row[f"max_{c}"]} for c in columns}


def adjusted_skewness(m: dict) -> float | None:
    """Sample skewness sqrt(n(n-1))/(n-2) x m3/m2^1.5; 0 for a constant column; NULL if n < 3."""
    n = m["n"]
    if n is None or n < 3:
        return None
    if m["min"] == m["max"] or not m["sd_pop"]:
        return 0.0
    g1 = m["g1"]
    if g1 is None:
        return 0.0
    return g1 * (n * (n - 1)) ** 0.5 / (n - 2)


def skew_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    stats = moments(df, columns)
    rows = []
    for c in columns:
        skew = adjusted_skewness(stats[c])
        rows.append((c, int(stats[c]["n"] or 0), skew, None if skew is None else abs(skew) >= SKEW_LIMIT))
    return _stack(df.sparkSession, rows,
                  "column_name string, n bigint, skewness double, skewed boolean")


def sigma_bounds_of(stats: dict, fold: float = SIGMA_FOLD) -> tuple:
    mean, sd = stats["mean"], stats["sd"]
    if mean is None or sd is None:
        return mean, sd, None, None
    return mean, sd, mean + fold * sd, mean - fold * sd


def sigma_bounds(df: DataFrame, columns: list[str], fold: float = SIGMA_FOLD) -> DataFrame:
    """Mean and mean +/- ``fold`` sample standard deviations per column."""
    stats = moments(df, columns)
    rows = [(c, *sigma_bounds_of(stats[c], fold)) for c in columns]
    return _stack(df.sparkSession, rows,
                  "column_name string, mean double, stddev double, upper double, lower double")


def tail_percentages(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """Share of all rows strictly above ``upper`` and strictly below ``lower`` per column."""
    total = F.count(F.lit(1))
    parts = []
    for c, (lower, upper) in bounds.items():
        x = F.col(c).cast(T.DoubleType())
        above = F.count_if(x > F.lit(upper)) if upper is not None else F.lit(0)
        below = F.count_if(x < F.lit(lower)) if lower is not None else F.lit(0)
        parts.append(F.struct(F.lit(c).alias("column_name"), above.alias("a"), below.alias("b")))
    return (
        df.agg(total.alias("_n"), F.array(*parts).alias("_p"))
        .select("_n", F.explode("_p").alias("_p"))
        .select("_p.column_name",
                F.when(F.col("_n") > 0, F.col("_p.a") * 100.0 / F.col("_n")).alias("pct_above"),
                F.when(F.col("_n") > 0, F.col("_p.b") * 100.0 / F.col("_n")).alias("pct_below"))
    )


def iqr_bounds_of(q1, q3, fold: float = BOUND_FOLD) -> tuple:
    if q1 is None or q3 is None:
        return None, None, None, None, None
    iqr = q3 - q1
    return q1, q3, iqr, q1 - fold * iqr, q3 + fold * iqr


def iqr_bounds(df: DataFrame, columns: list[str], fold: float = BOUND_FOLD,
               approximate: bool = False, relative_error: float = 0.001) -> DataFrame:
    """Quartiles widened by ``fold`` interquartile ranges, exact or approximate."""
    if approximate:
        qs = approx_quantiles(df, columns, [0.25, 0.75], relative_error)
    else:
        qs = exact_quantiles(df, columns, [0.25, 0.75])
    rows = [(c, *iqr_bounds_of(qs[c][0.25], qs[c][0.75], fold)) for c in columns]
    return _stack(df.sparkSession, rows,
                  "column_name string, q1 double, q3 double, iqr double, lower double, upper double")


def box_summary(df: DataFrame, columns: list[str], fold: float = BOUND_FOLD) -> DataFrame:
    """Quartiles, whiskers at the furthest values inside the fences, and the count beyond them."""
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    fences = {}
    for c in columns:
        _q1, _q3, _iqr, lo, hi = iqr_bounds_of(qs[c][0.25], qs[c][0.75], fold)
        fences[c] = (lo, hi)
    aggs = []
    for c in columns:
        lo, hi = fences[c]
        x = F.col(c).cast(T.DoubleType())
        if lo is None:
            aggs += [F.lit(None).cast("double").alias(f"lw_{c}"), F.lit(None).cast("double").alias(f"uw_{c}"),
                     F.lit(0).cast("bigint").alias(f"out_{c}")]
            continue
        aggs += [F.min(F.when(x >= F.lit(lo), x)).alias(f"lw_{c}"),
                 F.max(F.when(x <= F.lit(hi), x)).alias(f"uw_{c}"),
                 F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"out_{c}")]
    row = df.agg(*aggs).first()
    rows = []
    for c in columns:
        q1, med, q3 = qs[c][0.25], qs[c][0.5], qs[c][0.75]
        iqr = None if q1 is None else q3 - q1
        rows.append((c, q1, med, q3, iqr, row[f"lw_{c}"], row[f"uw_{c}"], int(row[f"out_{c}"] or 0)))
    return _stack(df.sparkSession, rows,
                  "column_name string, q1 double, median double, q3 double, iqr double, "
                  "lower_whisker double, upper_whisker double, outliers bigint")


def value_histograms(df: DataFrame, columns: list[str], bins: int = 20) -> DataFrame:
    """Equal-width bins between each column's min and max; the last bin holds the max.

    A constant column has one bin; a column without values has none. Empty bins
    are listed with a zero count.
    """
    stats = moments(df, columns)
    spark = df.sparkSession
    edges = []
    for c in columns:
        lo, hi = stats[c]["min"], stats[c]["max"]
        if lo is None:
            continue
        if hi == lo:
            edges.append((c, 0, lo, lo))
        else:
            w = (hi - lo) / bins
            edges += [(c, b, lo + b * w, lo + (b + 1) * w) for b in range(bins)]
    frame = spark.createDataFrame(edges, "column_name string, bin int, lower double, upper double")
    parts = []
    for c in columns:
        lo, hi = stats[c]["min"], stats[c]["max"]
        if lo is None:
            continue
        x = F.col(c).cast(T.DoubleType())
        if hi == lo:
            b = F.lit(0)
        else:
            w = (hi - lo) / bins
            b = F.least(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(bins - 1))
        parts.append(F.struct(F.lit(c).alias("column_name"),
                              F.when(x.isNotNull(), b).cast(T.IntegerType()).alias("bin")))
    if not parts:
        return frame.withColumn("count", F.lit(0).cast(T.LongType()))
    counts = (df.select(F.explode(F.array(*parts)).alias("_b")).select("_b.*")
              .filter(F.col("bin").isNotNull())
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    return (frame.join(F.broadcast(counts), ["column_name", "bin"], "left")
            .select("column_name", "bin", "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast(T.LongType()).alias("count")))


def outlier_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: skewness, the bound method it selects, the bounds and the outliers.

    ``sigma`` bounds (mean +/- 3 sd) when |skewness| <= 0.5, otherwise ``iqr``
    bounds; a column with fewer than 3 values uses ``iqr``. Shares are of all rows.
    """
    stats = moments(df, columns)
    qs = exact_quantiles(df, columns, [0.25, 0.75])
    chosen = {}
    for c in columns:
        skew = adjusted_skewness(stats[c])
        if skew is not None and abs(skew) <= SKEW_LIMIT:
            _m, _s, upper, lower = sigma_bounds_of(stats[c])
            chosen[c] = (skew, "sigma", lower, upper)
        else:
            _q1, _q3, _iqr, lower, upper = iqr_bounds_of(qs[c][0.25], qs[c][0.75])
            chosen[c] = (skew, "iqr", lower, upper)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        _skew, _method, lower, upper = chosen[c]
        x = F.col(c).cast(T.DoubleType())
        if lower is None or upper is None:
            aggs.append(F.lit(0).cast("bigint").alias(f"o_{c}"))
        else:
            aggs.append(F.count_if((x < F.lit(lower)) | (x > F.lit(upper))).alias(f"o_{c}"))
    row = df.agg(*aggs).first()
    rows = []
    for c in columns:
        skew, method, lower, upper = chosen[c]
        out = int(row[f"o_{c}"] or 0)
        pct = out * 100.0 / row["_n"] if row["_n"] else None
        rows.append((c, skew, method, lower, upper, out, pct))
    return _stack(df.sparkSession, rows,
                  "column_name string, skewness double, method string, lower double, upper double, "
                  "outliers bigint, outlier_pct double")


def split_by_bounds(df: DataFrame, column: str, lower: float, upper: float) -> tuple[DataFrame, DataFrame]:
    """(outliers, inliers): bounds count as inside; a NULL value is in neither."""
    x = F.col(column).cast(T.DoubleType())
    inside = x.between(F.lit(lower), F.lit(upper))
    return df.filter(x.isNotNull() & ~inside), df.filter(inside)


def winsorize(df: DataFrame, columns: list[str], fold: float = BOUND_FOLD,
              bounds: dict | None = None) -> DataFrame:
    """Caps each column (as double) at its interquartile fences; zero-IQR columns stay as they are."""
    if bounds is None:
        bounds = fitted_fences(df, columns, fold)
    out = {}
    for c in columns:
        x = F.col(c).cast(T.DoubleType())
        lo, hi = bounds.get(c, (None, None))
        if lo is None or hi is None:
            out[c] = x
        else:
            out[c] = F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)
    return df.withColumns(out)


def fitted_fences(df: DataFrame, columns: list[str], fold: float = BOUND_FOLD) -> dict:
    """Interquartile fences per column; None for a column with no spread or no values."""
    qs = exact_quantiles(df, columns, [0.25, 0.75])
    out = {}
    for c in columns:
        q1, q3 = qs[c][0.25], qs[c][0.75]
        if q1 is None or q3 - q1 == 0:
            out[c] = (None, None)
        else:
            _q1, _q3, _iqr, lo, hi = iqr_bounds_of(q1, q3, fold)
            out[c] = (lo, hi)
    return out
