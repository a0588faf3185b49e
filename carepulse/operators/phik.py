"""The phi-K correlation matrix (Baak, Koopman, Snoek and Klous, 2020).

For each pair of columns, interval columns are cut into equal-width bins and
Spark counts the pair's contingency table with one grouped aggregation over
all pairs at once. Each table (at most bins x bins cells, whatever the row
count) is then solved in a grouped pandas function: phi-K is the correlation
``rho`` of a bivariate normal whose binned table, with the observed margins,
has the observed Pearson chi-square after subtracting the chi-square expected
from noise alone (the degrees of freedom).
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BINS = 10
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(40)


def _phi(x: np.ndarray) -> np.ndarray:
    erf = np.vectorize(math.erf)
    return 0.5 * (1.0 + erf(x / math.sqrt(2.0)))


def _inverse_phi(p: np.ndarray) -> np.ndarray:
    """Standard normal quantiles by bisection (vectorised), clipped to +/- 8."""
    lo, hi = np.full_like(p, -8.0), np.full_like(p, 8.0)
    for _ in range(60):
        mid = (lo + hi) / 2.0
        below = _phi(mid) < p
        lo, hi = np.where(below, mid, lo), np.where(below, hi, mid)
    return (lo + hi) / 2.0


def _bvn_cdf(x: np.ndarray, y: np.ndarray, rho: float) -> np.ndarray:
    """P(X <= x, Y <= y) for standard normals with correlation rho (grid of x by y)."""
    xx, yy = np.meshgrid(x, y, indexing="ij")
    base = _phi(xx) * _phi(yy)
    if rho == 0.0:
        return base
    t = (_NODES + 1.0) * rho / 2.0
    w = _WEIGHTS * rho / 2.0
    total = np.zeros_like(xx)
    for ti, wi in zip(t, w):
        denom = 1.0 - ti * ti
        total += wi * np.exp(-(xx * xx - 2.0 * ti * xx * yy + yy * yy) / (2.0 * denom)) / math.sqrt(denom)
    return base + total / (2.0 * math.pi)


def _chi2(table: np.ndarray) -> float:
    n = table.sum()
    if n <= 0:
        return 0.0
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / n
    mask = expected > 0
    return float((((table - expected) ** 2)[mask] / expected[mask]).sum())


def _model_chi2(rho: float, row_p: np.ndarray, col_p: np.ndarray, n: float) -> float:
    edges_x = _inverse_phi(np.clip(np.cumsum(row_p)[:-1], 1e-12, 1 - 1e-12))
    edges_y = _inverse_phi(np.clip(np.cumsum(col_p)[:-1], 1e-12, 1 - 1e-12))
    ex = np.concatenate([[-8.0], edges_x, [8.0]])
    ey = np.concatenate([[-8.0], edges_y, [8.0]])
    cdf = _bvn_cdf(ex, ey, rho)
    cells = cdf[1:, 1:] - cdf[:-1, 1:] - cdf[1:, :-1] + cdf[:-1, :-1]
    return _chi2(np.clip(cells, 0.0, None) * n)


def phik_from_table(table: np.ndarray) -> float | None:
    """phi-K of one contingency table."""
    table = table[table.sum(axis=1) > 0][:, table.sum(axis=0) > 0]
    if table.shape[0] < 2 or table.shape[1] < 2:
        return None
    n = table.sum()
    row_p, col_p = table.sum(axis=1) / n, table.sum(axis=0) / n
    dof = (table.shape[0] - 1) * (table.shape[1] - 1)
    target = max(_chi2(table) - dof, 0.0)
    if target <= 0.0:
        return 0.0
    top = _model_chi2(0.9999, row_p, col_p, n)
    if target >= top:
        return 1.0
    lo, hi = 0.0, 0.9999
    for _ in range(40):
        mid = (lo + hi) / 2.0
        if _model_chi2(mid, row_p, col_p, n) < target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    a, b = pdf["column_a"].iloc[0], pdf["column_b"].iloc[0]
    rows = sorted(pdf["bin_a"].unique())
    cols = sorted(pdf["bin_b"].unique())
    table = np.zeros((len(rows), len(cols)))
    ri = {v: i for i, v in enumerate(rows)}
    ci = {v: i for i, v in enumerate(cols)}
    for ra, rb, c in zip(pdf["bin_a"], pdf["bin_b"], pdf["n"]):
        table[ri[ra], ci[rb]] += c
    return pd.DataFrame({"column_a": [a], "column_b": [b], "phik": [phik_from_table(table)]})


def phik_matrix(df: DataFrame, categorical: list[str], interval: list[str], bins: int = BINS) -> DataFrame:
    """Long-format phi-K matrix (column_a, column_b, phik) over every pair, diagonal 1."""
    stats = df.agg(*[F.min(F.col(c).cast(T.DoubleType())).alias(f"lo_{c}") for c in interval],
                   *[F.max(F.col(c).cast(T.DoubleType())).alias(f"hi_{c}") for c in interval]).first()
    coded = {}
    for c in categorical:
        coded[c] = F.col(c).cast(T.StringType())
    for c in interval:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        x = F.col(c).cast(T.DoubleType())
        if lo is None or hi == lo:
            coded[c] = F.when(x.isNotNull(), F.lit("0"))
        else:
            width = (hi - lo) / bins
            coded[c] = F.least(F.floor((x - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast(T.StringType())
    columns = categorical + interval
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    exploded = df.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                 coded[a].alias("bin_a"), coded[b].alias("bin_b")) for a, b in pairs
    ])).alias("_p")).select("_p.*").dropna()
    counts = exploded.groupBy("column_a", "column_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))
    # Ship the solver with the task, so workers need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    solved = counts.groupBy("column_a", "column_b").applyInPandas(
        _solve, "column_a string, column_b string, phik double")
    mirrored = solved.select(F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "phik")
    diagonal = df.sparkSession.createDataFrame([(c, c, 1.0) for c in columns],
                                               "column_a string, column_b string, phik double")
    return solved.unionByName(mirrored).unionByName(diagonal)
