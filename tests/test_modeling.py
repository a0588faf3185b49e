"""Laws of the modeling and approximate jobs, checked on built rows and the small tables."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from carepulse.operators import features, regression, regressors
from carepulse.operators.svr import fit_svr
from carepulse.plans import index, modeling, profiling


def test_approximate_patients_within_ten_percent(spark, small_dir):
    exact = {(r.branch_name, r.month, r.year): r.jumlah_pasien
             for r in index.monthly_kpis(spark, small_dir).collect()}
    approx = {(r.branch_name, r.month, r.year): r.jumlah_pasien_approx
              for r in index.approx_monthly_patients(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.1 * n


def test_approximate_quartiles_within_rank_error(spark, small_dir):
    billed = modeling.billed_visits(spark, small_dir)
    got = {r.column_name: r for r in profiling.approx_iqr_bounds(spark, small_dir).collect()}
    for column in profiling.VISIT_MEASURES:
        values = sorted(float(r[0]) for r in billed.select(column).dropna().collect())
        n = len(values)
        for p, q in ((0.25, got[column].q1), (0.75, got[column].q3)):
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values) - 1
            target = p * (n - 1)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_index_model_reproduces_score_and_reloads(spark, small_dir):
    kept = {r.feature for r in modeling.select_from_model(spark, small_dir).collect() if r.kept}
    predicted = modeling.train_index_model(spark, small_dir)
    scores = {(r.branch_name, r.month, r.year): r.score
              for r in modeling.labelled(spark, small_dir).collect()}
    rows = predicted.collect()
    assert {r.split for r in rows} == {"train", "test"}
    assert sum(r.split == "test" for r in rows) == math.ceil(0.2 * len(rows))
    if kept == {"jumlah_pasien", "avg_review", "total_profit"}:
        for r in rows:
            assert r.prediction == pytest.approx(scores[(r.branch_name, r.month, r.year)], abs=1e-6)
    model = PipelineModel.load(modeling.index_model_path(spark, small_dir))
    again = {(r.branch_name, r.month, r.year): r.prediction
             for r in model.transform(modeling.prepared(modeling.labelled(spark, small_dir))).collect()}
    for r in rows:
        assert again[(r.branch_name, r.month, r.year)] == r.prediction


def test_linear_regression_recovers_index(spark, small_dir):
    for r in modeling.linear_regression(spark, small_dir).collect():
        assert r.prediction == pytest.approx(r.score, abs=1e-6)


def _signal_rows(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x = [rng.uniform(-2, 2), rng.uniform(-2, 2)]
        rows.append((f"k{i}", x, math.sin(x[0]) + 0.5 * x[1] + rng.gauss(0, 0.05)))
    return rows


def test_learners_beat_the_mean_on_a_known_signal(spark):
    schema = "key string, features array<double>, label double"
    train = spark.createDataFrame(_signal_rows(300, 1), schema)
    test = spark.createDataFrame(_signal_rows(100, 2), schema)
    variance = test.agg(F.var_pop("label")).first()[0]
    svr = fit_svr(train)
    mse_svr = regression.regression_metrics(svr.predict(test, model="all"), "label").first()["mse"]
    assert mse_svr < 0.05 * variance
    for est in (regression.tree_regression(300), regression.boosted_regression("gbr")):
        model = est.fit(train.withColumn("features", array_to_vector("features")))
        pred = model.transform(test.withColumn("features", array_to_vector("features")))
        assert regression.regression_metrics(pred, "label").first()["mse"] < 0.5 * variance


@pytest.mark.parametrize("name", ["linear", "svr", "knn", "tree", "gbr"])
def test_saved_regressors_predict_as_before(spark, tmp_path, name):
    schema = "key string, features array<double>, label double"
    train, test = (spark.createDataFrame(_signal_rows(n, n), schema) for n in (120, 40))
    fitted = regressors.fit_regressor(name, train, ["key"])
    folder = regressors.save_regressor(fitted, name, str(tmp_path))
    again = regressors.load_regressor(spark, folder)
    before, after = ({r["key"]: r["prediction"] for r in m.predict(test).collect()} for m in (fitted, again))
    assert len(before) == 40 and before == pytest.approx(after)


def test_kernel_machine_reaches_the_least_objective(spark):
    """No small change of the fitted weights lowers the objective by much."""
    rows = _signal_rows(150, 4)
    fitted = fit_svr(spark.createDataFrame(rows, "key string, features array<double>, label double"), components=8)
    x, y = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    z = np.column_stack([math.sqrt(2 / 8) * np.cos(x @ fitted.w.T + fitted.b), np.ones(len(x))])

    def objective(w):
        return (w[:-1] ** 2).sum() / 2 + np.maximum(np.abs(y - z @ w) - 0.1, 0).sum()

    best = np.append(fitted.weights["all"], fitted.intercepts["all"])
    draw = np.random.default_rng(1)
    for size in (0.5, 0.1, 0.02):
        for _ in range(300):
            assert objective(best + draw.normal(0, size, len(best))) > 0.98 * objective(best)


def test_kept_winner_has_the_reported_error(spark, small_dir):
    for job, name in ((modeling.holdout_compare, modeling.HOLDOUT_WINNER),
                      (modeling.booster_holdout_compare, modeling.BOOSTER_WINNER)):
        reported = job(spark, small_dir).filter("best").collect()
        assert len(reported) == 1
        test = modeling._split_features(spark, small_dir).filter("split = 'test'")
        again = modeling.kept_winner(spark, name).predict(test)
        assert regression.regression_metrics(again, "label").first()["rmse"] == pytest.approx(reported[0]["rmse"])


def test_every_month_gets_a_prediction(spark, small_dir):
    months = modeling.labelled(spark, small_dir).count()
    near = modeling.approx_knn_lsh(spark, small_dir).collect()
    assert len(near) == months and all(r["prediction"] is not None for r in near)
    uploaded = modeling.score_visits_batch_minmax(spark, small_dir).collect()
    assert len(uploaded) == index.monthly_visit_kpis(spark, small_dir).count()
    assert all(r["prediction"] is not None for r in uploaded)


def test_feature_steps_follow_their_formulas(spark):
    rows = spark.createDataFrame([(1.0, None), (3.0, 4.0), (None, 8.0)], "a double, b double")
    filled = features.impute_mean(rows, ["a", "b"]).collect()
    assert [tuple(r) for r in filled] == [(1, 6), (3, 4), (2, 8)]
    terms = rows.na.drop().select(features.degree_two_terms(["a", "b"]).alias("t")).first()["t"]
    assert terms == [1, 3, 4, 9, 12, 16]
    scaled = features.standard_scale(rows, ["a"]).collect()
    assert [r["z_a"] for r in scaled] == [-1, 1, None]
