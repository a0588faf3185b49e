"""Distributed operators checked against plain-Python versions on rows built here."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.operators.neighbours import knn_predict
from carepulse.operators.patients import dense_ids
from carepulse.operators.regression import f_scores, gram_matrix, variance_inflation
from carepulse.operators.splits import contiguous_folds, seeded_split
from carepulse.operators.versions import current_versions, key_violations, set_aside_versions


def _knn_bruteforce(rows, k):
    out = {}
    for key, f, _label in rows:
        cands = sorted(((sum((a - b) ** 2 for a, b in zip(f, g)), other, lab)
                        for other, g, lab in rows if other != key))
        best = cands[:k]
        out[key] = sum(c[2] for c in best) / len(best) if best else None
    return out


def test_knn_matches_bruteforce_with_ties_and_clusters(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        centre = (0.0, 0.0) if i % 3 else (50.0, 50.0)
        f = [round(centre[0] + rng.gauss(0, 1), 1), round(centre[1] + rng.gauss(0, 1), 1), 0.0]
        rows.append((f"k{i:04d}", f, float(i % 11)))
    rows.append(("lonely", [500.0, -500.0, 3.0], 2.0))
    df = spark.createDataFrame(rows, "key string, features array<double>, label double")
    got = {r.key: r.prediction for r in knn_predict(df, df, ["key"], k=5, tie_columns=["key"],
                                                    exclude_self=True).collect()}
    want = _knn_bruteforce(rows, 5)
    assert set(got) == set(want)
    for key in want:
        assert got[key] == pytest.approx(want[key])


def test_seeded_split_sizes_and_stability(spark):
    df = spark.createDataFrame([(i, f"b{i % 5}") for i in range(1001)], "id long, b string")
    first = {r.id: r.split for r in seeded_split(df, ["id"]).collect()}
    again = {r.id: r.split for r in seeded_split(df.repartition(7), ["id"]).collect()}
    assert first == again
    assert sum(v == "test" for v in first.values()) == math.ceil(0.2 * 1001)
    other = {r.id: r.split for r in seeded_split(df, ["id"], seed=1).collect()}
    assert other != first


def test_contiguous_folds_near_equal(spark):
    df = spark.createDataFrame([(i,) for i in range(23)], "id long")
    sizes = sorted(r["count"] for r in contiguous_folds(df, ["id"], 5).groupBy("fold").count().collect())
    assert sizes == [4, 4, 5, 5, 5]


def test_dense_ids_in_key_order(spark):
    names = ["b", None, "a", "é", "B", "a "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = sorted((r.pid, r.n) for r in dense_ids(df, [F.col("n").asc_nulls_first()], "pid").collect())
    expected = [None] + sorted(n for n in names if n is not None)
    assert [n for _pid, n in got] == expected and [pid for pid, _n in got] == list(range(1, 7))


def test_versions_latest_wins_and_set_aside(spark):
    rows = [(1, "a", 10), (1, "a", 10), (1, "b", 20), (2, "c", 5), (3, "d", 7), (3, "d", 7), (3, "d", 7)]
    df = spark.createDataFrame(rows, "id long, v string, recorded_at long")
    current = sorted(tuple(r) for r in current_versions(df).collect())
    assert current == [(1, "b", 20), (2, "c", 5), (3, "d", 7)]
    aside = sorted((r.id, r.reason, r.copies) for r in set_aside_versions(df).collect())
    assert aside == [(1, "superseded", 2), (3, "repeated", 2)]
    kv = sorted(tuple(r) for r in key_violations(df).collect())
    assert kv == [(1, 3, 2), (3, 3, 1)]


def test_vif_and_f_scores_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    x[:, 2] = x[:, 0] * 0.5 + rng.normal(scale=0.1, size=200)
    y = x @ np.array([1.0, -2.0, 0.5]) + rng.normal(scale=0.3, size=200)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, y double")
    g = gram_matrix(df, ["a", "b", "c"])
    assert np.allclose(g, x.T @ x)
    vifs = variance_inflation(g)
    for i in range(3):
        others = np.delete(x, i, axis=1)
        beta, *_ = np.linalg.lstsq(others, x[:, i], rcond=None)
        rss = ((x[:, i] - others @ beta) ** 2).sum()
        assert vifs[i] == pytest.approx((x[:, i] ** 2).sum() / rss)
    scores = {r.feature: r for r in f_scores(df, ["a", "b", "c"], "y").collect()}
    for i, name in enumerate("abc"):
        r2 = np.corrcoef(x[:, i], y)[0, 1] ** 2
        assert scores[name].r2 == pytest.approx(r2)
        assert scores[name].f_score == pytest.approx(r2 / (1 - r2) * 198)
    assert scores["b"].rank == 1
