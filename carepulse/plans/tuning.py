"""Searching the boosting settings of the index model."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators import features, regression, splits
from carepulse.operators.boosting_search import (
    SETTINGS,
    best_setting,
    cross_validated_errors,
    fit_predict,
    settings_of,
)
from carepulse.operators.kpis import KPI_KEYS
from carepulse.plans.modeling import capped_index_features

FOLDS = 5
BOOSTING_GRID = {
    "n_estimators": [100, 200, 300],
    "learning_rate": [0.01, 0.05, 0.1],
    "max_depth": [3, 4, 5],
    "min_samples_split": [2, 5, 10],
    "min_samples_leaf": [1, 2, 4],
    "subsample": [0.8, 0.9, 1.0],
}
# The same grid for searches that leave the size of a split node alone.
LEAF_GRID = {**BOOSTING_GRID, "min_samples_split": [2]}
METRICS = ["rmse", "mae", "r2"]


def _search(spark: SparkSession, tables_dir: str, settings: list[dict]) -> tuple[DataFrame, dict, DataFrame]:
    """Every setting with its error, the best one, and that one's metrics per split."""
    rows = capped_index_features(spark, tables_dir, features.INDEX_FEATURES)
    train = splits.contiguous_folds(rows.filter(F.col("split") == "train"), KPI_KEYS, FOLDS)
    measured = cross_validated_errors(train, KPI_KEYS, settings, FOLDS).checkpoint()
    best = best_setting(measured)
    refitted = fit_predict(rows, KPI_KEYS, best)
    return measured, best, regression.regression_metrics(refitted, by=["split"])


def tune_boosting_on_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every setting of the grid with its cross-validated error; the best one also refitted and measured."""
    measured, best, metrics = _search(spark, tables_dir, settings_of(BOOSTING_GRID))
    found = {r["split"]: r for r in metrics.collect()}
    is_best = F.lit(True)
    for name in SETTINGS:
        is_best = is_best & (F.col(name) == F.lit(best[name]))
    figures = [F.when(F.col("best"), F.lit(found[split][m] if split in found else None)).cast("double")
               .alias(f"{split}_{m}") for split in ("train", "test") for m in METRICS]
    return measured.withColumn("best", is_best).select(*SETTINGS, "cv_mae", "best", *figures)


def _winner(spark: SparkSession, tables_dir: str, settings: list[dict]) -> DataFrame:
    """Training and test metrics of the best setting, with that setting."""
    _, best, metrics = _search(spark, tables_dir, settings)
    return metrics.select("split", "mse", *METRICS, *[F.lit(best[name]).alias(name) for name in SETTINGS])


def tune_boosting_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures all settings of trees, rate, depth, leaf size and subsampling; reports the best."""
    return _winner(spark, tables_dir, settings_of(LEAF_GRID))


def tune_boosting_random(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 0) -> DataFrame:
    """As ``tune_boosting_grid``, over ``n`` of its settings drawn without replacement."""
    options = settings_of(LEAF_GRID)
    return _winner(spark, tables_dir, random.Random(seed).sample(options, min(n, len(options))))
