"""Regressors, their error metrics and the univariate and multicollinearity screens.

Learners are Spark ML estimators working on a ``features`` vector column; the
screens are single aggregations (sums of products) whose small results are
solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The gradient-boosting candidates: trees, learning rate, depth and leaf limits.
# Spark's squared loss fits twice the residual, so its step size is half the
# usual learning rate.
BOOSTERS = {
    "gbr": {"trees": 100, "learning_rate": 0.1, "depth": 3, "min_leaf": 1},
    "deep": {"trees": 100, "learning_rate": 0.3, "depth": 6, "min_leaf": 1},
    "min_leaf": {"trees": 100, "learning_rate": 0.1, "depth": 4, "min_leaf": 20},
}
MAX_TREE_DEPTH = 30


def as_vector(df: DataFrame, array_col: str = "features", output: str = "features") -> DataFrame:
    return df.withColumn(output, array_to_vector(F.col(array_col)))


def linear_regression(label: str = "label", features: str = "features") -> LinearRegression:
    """Least squares with an intercept and no penalty, solved by the normal equations."""
    return LinearRegression(featuresCol=features, labelCol=label, solver="normal",
                            regParam=0.0, elasticNetParam=0.0, fitIntercept=True)


def tree_regression(distinct_values: int, label: str = "label", features: str = "features",
                    seed: int = 42) -> DecisionTreeRegressor:
    """A squared-error tree grown until leaves are pure or hold one feature vector.

    ``maxBins`` above the number of distinct values of any feature lets every
    midpoint be a split candidate.
    """
    return DecisionTreeRegressor(featuresCol=features, labelCol=label, maxDepth=MAX_TREE_DEPTH,
                                 maxBins=max(32, distinct_values + 1), minInstancesPerNode=1,
                                 minInfoGain=0.0, seed=seed)


def boosted_regression(preset: str | dict, label: str = "label", features: str = "features",
                       seed: int = 42, max_bins: int = 256) -> GBTRegressor:
    p = BOOSTERS[preset] if isinstance(preset, str) else preset
    return GBTRegressor(featuresCol=features, labelCol=label, lossType="squared",
                        maxIter=p["trees"], stepSize=p["learning_rate"] / 2.0,
                        maxDepth=p["depth"], minInstancesPerNode=p["min_leaf"],
                        subsamplingRate=p.get("subsample", 1.0), maxBins=max_bins, seed=seed)


def metric_columns(label: str = "label", prediction: str = "prediction") -> list:
    """Aggregates giving n, mse, rmse, mae and r2 of one group of predictions."""
    err = F.col(prediction) - F.col(label)
    n = F.count(F.lit(1))
    sse = F.sum(err * err)
    sst = F.var_pop(label) * n
    r2 = F.when(sst > 0, F.lit(1.0) - sse / sst).otherwise(
        F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return [
        (sse / n).alias("mse"),
        F.sqrt(sse / n).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        r2.alias("r2"),
        n.alias("n"),
    ]


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: list[str] | None = None) -> DataFrame:
    """MSE, RMSE, MAE and R-squared, over rows with a prediction, per group when ``by`` is given."""
    rows = df.filter(F.col(prediction).isNotNull() & F.col(label).isNotNull())
    if by:
        return rows.groupBy(*by).agg(*metric_columns(label, prediction))
    return rows.agg(*metric_columns(label, prediction))


def f_scores(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Univariate F = r2 / (1 - r2) x (n - 2) of each feature against the label, ranked."""
    rows = []
    aggs = []
    for c in features:
        x, y = F.col(c).cast(T.DoubleType()), F.col(label).cast(T.DoubleType())
        both = x.isNotNull() & y.isNotNull()
        xs, ys = F.when(both, x), F.when(both, y)
        aggs += [F.count(xs).alias(f"n_{c}"), F.stddev_pop(xs).alias(f"sx_{c}"),
                 F.stddev_pop(ys).alias(f"sy_{c}"), F.regr_r2(ys, xs).alias(f"r2_{c}")]
    row = df.agg(*aggs).first()
    for c in features:
        n = row[f"n_{c}"]
        r2 = row[f"r2_{c}"]
        if not row[f"sx_{c}"] or not row[f"sy_{c}"]:
            r2 = None
        f = None
        if r2 is not None and r2 < 1.0 and n >= 3:
            f = r2 / (1.0 - r2) * (n - 2)
        rows.append((c, int(n), r2, f))
    ordered = sorted(rows, key=lambda r: (r[3] is None, -(r[3] or 0.0), r[0]))
    ranked = [(c, n, r2, f, i + 1) for i, (c, n, r2, f) in enumerate(ordered)]
    return df.sparkSession.createDataFrame(
        ranked, "feature string, n bigint, r2 double, f_score double, rank int")


def gram_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    """Uncentred X'X of the columns (as double), from one aggregation."""
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            aggs.append(F.sum(F.col(a).cast(T.DoubleType()) * F.col(b).cast(T.DoubleType()))
                        .alias(f"{a}__{b}"))
    row = df.agg(*aggs).first()
    g = np.zeros((len(columns), len(columns)))
    for i, a in enumerate(columns):
        for j, b in enumerate(columns[i:], start=i):
            g[i, j] = g[j, i] = row[f"{a}__{b}"] or 0.0
    return g


def variance_inflation(g: np.ndarray, tolerance: float = 1e-10) -> list[float | None]:
    """VIF of each column from the Gram matrix: regressing it on the others with no constant.

    ``1 / (1 - R2)`` with the uncentred R2 = 1 - RSS / x'x; NULL when the other
    columns explain it exactly.
    """
    length = np.sqrt(np.where(np.diag(g) > 0, np.diag(g), 1.0))
    g = g / np.outer(length, length)
    out = []
    k = g.shape[0]
    for i in range(k):
        others = [j for j in range(k) if j != i]
        total = g[i, i]
        if total <= 0:
            out.append(None)
            continue
        if not others:
            out.append(1.0)
            continue
        g_oo = g[np.ix_(others, others)]
        g_oi = g[others, i]
        beta, *_ = np.linalg.lstsq(g_oo, g_oi, rcond=None)
        rss = total - g_oi @ beta
        if rss <= tolerance * total:
            out.append(None)
        else:
            out.append(float(total / rss))
    return out
