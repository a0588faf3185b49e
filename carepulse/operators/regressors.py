"""Fitted regressors of any kind behind one interface, so that a comparison can keep its winner.

Rows have ``features`` (an array of doubles) and, for fitting, ``label``. ``predict``
adds ``prediction``; ``save`` writes to a new folder whose last part is the regressor's
name, from which ``load_regressor`` restores it.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import regression
from carepulse.operators.neighbours import knn_predict
from carepulse.operators.svr import FourierSVR, fit_svr

NEIGHBOURS = 5


def _vectors(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector("features"))


class SparkRegressor:
    """A model of Spark's own library."""

    def __init__(self, fitted: PipelineModel) -> None:
        self.fitted = fitted

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.fitted.transform(_vectors(rows)).withColumn("features", vector_to_array("features"))

    def write(self, folder: str) -> None:
        self.fitted.save(folder)


class NeighbourRegressor:
    """The mean label of the nearest training rows; ties go by the key columns."""

    def __init__(self, reference: DataFrame, keys: list[str]) -> None:
        self.reference, self.keys = reference, keys

    def predict(self, rows: DataFrame) -> DataFrame:
        found = knn_predict(self.reference, rows, self.keys, k=NEIGHBOURS, tie_columns=self.keys)
        return rows.join(found, self.keys)

    def write(self, folder: str) -> None:
        self.reference.select(*self.keys, "features", "label").write.parquet(folder)


class KernelRegressor:
    """A support vector machine on Fourier features."""

    def __init__(self, fitted: FourierSVR) -> None:
        self.fitted = fitted

    def predict(self, rows: DataFrame) -> DataFrame:
        return self.fitted.predict(rows, model="all")

    def write(self, folder: str) -> None:
        SparkSession.getActiveSession().createDataFrame(*self.fitted.to_rows()).write.parquet(folder)


def distinct_values(rows: DataFrame) -> int:
    """The most distinct values of any feature: with as many bins a tree sees every split point."""
    values = rows.select(F.posexplode("features").alias("at", "value")).groupBy("at")
    return values.agg(F.countDistinct("value").alias("n")).agg(F.max("n")).first()[0] or 2


def fit_regressor(name: str, train: DataFrame, keys: list[str]):
    """Fit ``linear``, ``svr``, ``knn``, ``tree`` or one of the boosting presets."""
    if name == "svr":
        return KernelRegressor(fit_svr(train))
    if name == "knn":
        return NeighbourRegressor(train, keys)
    if name == "linear":
        estimator = regression.linear_regression("label")
    elif name == "tree":
        estimator = regression.tree_regression(distinct_values(train), "label")
    else:
        estimator = regression.boosted_regression(name, "label")
    return SparkRegressor(PipelineModel(stages=[estimator.fit(_vectors(train))]))


def save_regressor(fitted, name: str, parent: str) -> str:
    """Write a fitted regressor to a new folder below ``parent`` and return that folder."""
    folder = f"{parent}/{uuid.uuid4().hex}/{name}"
    fitted.write(folder)
    return folder


def load_regressor(spark: SparkSession, folder: str):
    """The regressor that ``save_regressor`` wrote to ``folder``."""
    name = folder.rstrip("/").rsplit("/", 1)[1]
    if name == "svr":
        return KernelRegressor(FourierSVR.from_rows(spark.read.parquet(folder).collect()))
    if name == "knn":
        reference = spark.read.parquet(folder)
        return NeighbourRegressor(reference, [c for c in reference.columns if c not in ("features", "label")])
    return SparkRegressor(PipelineModel.load(folder))
