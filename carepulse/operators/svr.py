"""Support vector regression with a radial kernel, approximated with random Fourier features.

The exact kernel matrix grows with the square of the rows. Random Fourier
features (Rahimi and Recht, 2007) map each row to ``D`` cosines whose inner
products approximate ``exp(-gamma |x - y|^2)``; a linear epsilon-insensitive
regression on them approximates the kernel machine. The objective

    1/2 |w|^2 + C sum_i max(0, |y_i - w.z_i - b| - epsilon)

is minimised by reweighted least squares: a row outside the tube counts with
C / (its distance to the tube), a row inside not at all. Each step sums one small
matrix per model over all rows, so several models (for example the folds of a
cross-validation) train in the same pass. A step that would raise the objective is
halved. Fitting ends once a step lowers no objective by more than a thousandth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.lookups import sql_literal


def fourier_map(dims: int, components: int, gamma: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, dims))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    return w, b


def fourier_features(features: str, w: np.ndarray, b: np.ndarray) -> F.Column:
    """``sqrt(2/D) cos(W x + b)`` as an array column, one SQL expression."""
    scale = math.sqrt(2.0 / w.shape[0])
    terms = []
    for j in range(w.shape[0]):
        dot = " + ".join(f"{sql_literal(float(w[j, i]))} * `{features}`[{i}]" for i in range(w.shape[1]))
        terms.append(f"{scale!r} * cos({dot} + {float(b[j])!r})")
    return F.expr(f"array({', '.join(terms)})")


def default_gamma(df: DataFrame, features: str, dims: int) -> float:
    """1 / (d x variance of all feature values), the usual 'scale' setting."""
    vals = df.select(F.explode(features).alias("v"))
    var = vals.agg(F.var_pop("v")).first()[0] or 0.0
    return 1.0 / (dims * var) if var > 0 else 1.0


class FourierSVR:
    """A fitted approximate kernel SVR: the feature map and one weight vector per model."""

    def __init__(self, w: np.ndarray, b: np.ndarray, weights: dict, intercepts: dict):
        self.w, self.b, self.weights, self.intercepts = w, b, weights, intercepts

    def to_rows(self) -> tuple[list[tuple], str]:
        """The fitted values as rows and their schema: the feature map, then each model."""
        rows = [("map", at, [float(self.b[at])], [float(v) for v in w]) for at, w in enumerate(self.w)]
        rows += [(f"model {g}", 0, [self.intercepts[g]], [float(v) for v in w]) for g, w in self.weights.items()]
        return rows, "part string, place int, offset array<double>, weights array<double>"

    @classmethod
    def from_rows(cls, rows: list) -> FourierSVR:
        """The model whose ``to_rows`` these are, in any order."""
        mapped = sorted((r for r in rows if r["part"] == "map"), key=lambda r: r["place"])
        models = {r["part"].removeprefix("model "): r for r in rows if r["part"] != "map"}
        return cls(np.array([r["weights"] for r in mapped]), np.array([r["offset"][0] for r in mapped]),
                   {g: np.array(r["weights"]) for g, r in models.items()},
                   {g: r["offset"][0] for g, r in models.items()})

    def predict(self, df: DataFrame, features: str = "features", model: str | None = None,
                group_col: str | None = None, output: str = "prediction") -> DataFrame:
        z = fourier_features(features, self.w, self.b)
        if group_col is None:
            model = model if model in self.weights else next(iter(self.weights))
            coef = self.weights[model]
            dot = " + ".join(f"{float(c)!r} * _z[{j}]" for j, c in enumerate(coef))
            pred = F.expr(f"{dot} + {float(self.intercepts[model])!r}")
            return df.withColumn("_z", z).withColumn(output, pred).drop("_z")
        cases = []
        for g, coef in self.weights.items():
            dot = " + ".join(f"{float(c)!r} * _z[{j}]" for j, c in enumerate(coef))
            cases.append(f"WHEN CAST(`{group_col}` AS STRING) = {sql_literal(g)} "
                         f"THEN {dot} + {float(self.intercepts[g])!r}")
        pred = F.expr(f"CASE {' '.join(cases)} END")
        return df.withColumn("_z", z).withColumn(output, pred).drop("_z")


def _normal_sums(batches: Iterator[pa.RecordBatch], fits: dict, c: float,
                 epsilon: float) -> Iterator[pa.RecordBatch]:
    """Per model: the loss of its current fit, and the weighted sums that its next step solves."""
    size = len(next(iter(fits.values()))) if fits else 0
    sums = {g: np.zeros(1 + size * size + size) for g in fits}
    for batch in batches:
        groups = np.array(batch.column(0).to_pylist())
        z = np.array(batch.column(1).to_pylist(), dtype=float)
        y = batch.column(2).to_numpy()
        for g in set(groups.tolist()):
            rows = np.column_stack([z[groups == g], np.ones((groups == g).sum())])
            error = y[groups == g] - rows @ fits[g]
            beyond = np.maximum(np.abs(error) - epsilon, 0)
            out = beyond > 0
            weight = c / np.maximum(beyond[out], 1e-4)
            target = y[groups == g][out] - np.sign(error[out]) * epsilon
            weighted = rows[out] * weight[:, None]
            sums[g] += np.concatenate(
                [[c * beyond.sum()], (weighted.T @ rows[out]).ravel(), weighted.T @ target])
    for g, values in sums.items():
        yield pa.RecordBatch.from_pydict({"_g": [g] * len(values), "at": np.arange(len(values)), "value": values})


def fit_svr(train: DataFrame, features: str = "features", label: str = "label",
            group_col: str | None = None, c: float = 1.0, epsilon: float = 0.1,
            components: int = 32, tolerance: float = 1e-3, seed: int = 42,
            gamma: float | None = None) -> FourierSVR:
    """Fits one model per value of ``group_col`` (or a single model) on the training rows."""
    dims = train.select(F.size(features)).first()[0]
    gamma = default_gamma(train, features, dims) if gamma is None else gamma
    w_map, b_map = fourier_map(dims, components, gamma, seed)
    group = F.col(group_col).cast(T.StringType()) if group_col else F.lit("all")
    data = (train.select(group.alias("_g"), fourier_features(features, w_map, b_map).alias("_z"),
                         F.col(label).cast(T.DoubleType()).alias("_y"))
            .checkpoint(eager=True))
    size = components + 1
    start = {r["_g"]: r["m"] for r in data.groupBy("_g").agg(F.avg("_y").alias("m")).collect()}
    tried = {g: np.append(np.zeros(components), m) for g, m in start.items()}
    best: dict[str, tuple[float, np.ndarray, np.ndarray]] = {}
    ridge = np.diag(np.append(np.ones(components), 1e-9))
    open_models = set(tried)
    while open_models:
        fits = dict(tried)
        rows = data.mapInArrow(lambda batches: _normal_sums(batches, fits, c, epsilon),
                               "_g string, at long, value double")
        sums = {g: np.zeros(1 + size * size + size) for g in tried}
        for r in rows.groupBy("_g", "at").agg(F.sum("value").alias("value")).collect():
            sums[r["_g"]][r["at"]] = r["value"]
        for g in list(open_models):
            objective = sums[g][0] + (tried[g][:-1] ** 2).sum() / 2
            if g in best and objective > best[g][0] * (1 - tolerance):
                _, kept, step = best[g]
                step = step / 2
                if objective <= best[g][0] or np.abs(step).max() <= tolerance * (1e-3 + np.abs(kept).max()):
                    open_models.discard(g)
                    tried[g] = tried[g] if objective <= best[g][0] else kept
                    continue
                best[g] = best[g][0], kept, step
            else:
                matrix = sums[g][1:1 + size * size].reshape(size, size) + ridge
                step = np.linalg.solve(matrix, sums[g][1 + size * size:]) - tried[g]
                if not matrix[-1, -1] > 1e-6:
                    step = -tried[g] * np.append(np.ones(components), 0.0)
                best[g] = objective, tried[g], step
            tried[g] = best[g][1] + best[g][2]
    return FourierSVR(w_map, b_map, {g: fit[:-1] for g, fit in tried.items()},
                      {g: float(fit[-1]) for g, fit in tried.items()})
