"""The shared boosting fits against a plain recursive tree, and the search's laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.operators import boosting_search as search
from carepulse.plans import tuning

SETTING = {"n_estimators": 3, "learning_rate": 0.5, "max_depth": 3, "min_samples_split": 6,
           "min_samples_leaf": 2, "subsample": 1.0}


def _plain_tree(x, residual, rows, depth, setting):
    """Row number to leaf mean, by trying every cut of every feature."""
    best, parts = 1e-12, None
    if depth and len(rows) >= setting["min_samples_split"]:
        for feature in range(x.shape[1]):
            for value in np.unique(x[rows, feature])[:-1]:
                left = [r for r in rows if x[r, feature] <= value]
                right = [r for r in rows if x[r, feature] > value]
                if min(len(left), len(right)) >= setting["min_samples_leaf"]:
                    gain = sum(residual[p].sum() ** 2 / len(p) for p in (left, right))
                    gain -= residual[rows].sum() ** 2 / len(rows)
                    if gain > best:
                        best, parts = gain, (left, right)
    if parts is None:
        return {r: residual[rows].mean() for r in rows}
    return {k: v for part in parts for k, v in _plain_tree(x, residual, part, depth - 1, setting).items()}


def _rows(n=40):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(n, 3)).round(1)
    return x, x[:, 0] + np.abs(x[:, 1]) + rng.normal(scale=0.1, size=n)


def test_side_by_side_fits_match_a_plain_tree():
    x, y = _rows()
    settings = [SETTING, {**SETTING, "min_samples_leaf": 5}, {**SETTING, "min_samples_split": 20}]
    fitted = dict(search.boosted(x, y, np.ones(len(y), bool), settings, [1, 3]))
    for line, setting in enumerate(settings):
        prediction = np.full(len(y), y.mean())
        for tree in range(1, 4):
            leaves = _plain_tree(x, y - prediction, list(range(len(y))), 3, setting)
            prediction += 0.5 * np.array([leaves[r] for r in range(len(y))])
            if tree in fitted:
                assert fitted[tree][line] == pytest.approx(prediction)


def test_held_out_rows_teach_nothing():
    x, y = _rows()
    training = np.arange(len(y)) % 4 != 0
    (_, first), = search.boosted(x, y, training, [SETTING], [3])
    (_, second), = search.boosted(x, np.where(training, y, 99.0), training, [SETTING], [3])
    assert (first == second).all()


def test_search_measures_every_setting(spark):
    x, y = _rows()
    rows = [(i, list(map(float, x[i])), float(y[i]), i % 5) for i in range(len(y))]
    df = spark.createDataFrame(rows, "key int, features array<double>, label double, fold int")
    grid = {**tuning.BOOSTING_GRID, "n_estimators": [2, 4], "max_depth": [2], "subsample": [0.8, 1.0]}
    settings = search.settings_of(grid)
    got = {tuple(r[:-1]): r.cv_mae for r in search.cross_validated_errors(df, ["key"], settings, 5).collect()}
    assert set(got) == {tuple(s.values()) for s in settings}
    again = search.cross_validated_errors(df.repartition(7), ["key"], settings, 5).collect()
    assert got == {tuple(r[:-1]): r.cv_mae for r in again}
    for (trees, rate, depth, split, leaf, share), error in got.items():
        if leaf == 4 and split == 2:
            assert error == got[(trees, rate, depth, 5, leaf, share)]
    one = settings[-1]
    folds = []
    for fold in range(5):
        training = np.arange(len(y)) % 5 != fold
        (_, predicted), = search.boosted(x, y, training, [one], [one["n_estimators"]])
        folds.append(np.abs(predicted[0] - y)[~training].mean())
    assert got[tuple(one.values())] == pytest.approx(np.mean(folds))


def test_winner_is_refitted_and_measured(spark, small_dir, monkeypatch):
    monkeypatch.setattr(tuning, "BOOSTING_GRID", {**tuning.BOOSTING_GRID, "n_estimators": [20, 40], "max_depth": [3]})
    result = tuning.tune_boosting_on_budget(spark, small_dir).cache()
    assert result.count() == 162
    best = result.filter("best").collect()
    assert len(best) == 1 and best[0].cv_mae == result.agg(F.min("cv_mae")).first()[0]
    assert best[0].train_rmse < best[0].test_rmse and best[0].test_r2 > 0.8
    assert result.filter("NOT best AND test_rmse IS NOT NULL").isEmpty()
