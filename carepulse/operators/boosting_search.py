"""Measuring many gradient-boosting settings at once by cross-validation.

A search fits hundreds of ensembles to the same rows. Ensembles that share fold,
depth and learning rate grow side by side in one Spark task: for each tree level,
one pass over a feature yields the sums on both sides of every possible split, for
every leaf of every ensemble. The first trees of a long ensemble are the shorter ensemble, so all
tree counts of a setting come from one fit.

Each task receives all training rows. They are branch-months, an aggregate that
does not grow with the visits: ten thousand branches over twenty years are
2.4 million rows, or some 100 MB.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SETTING_TYPES = {"n_estimators": "int", "learning_rate": "double", "max_depth": "int",
                 "min_samples_split": "int", "min_samples_leaf": "int", "subsample": "double"}
SETTINGS = list(SETTING_TYPES)
# A tie in error goes to the smallest setting, compared in this order.
TIE_ORDER = ["learning_rate", "max_depth", "min_samples_leaf", "min_samples_split", "n_estimators", "subsample"]
LEAST_GAIN = 1e-12


def settings_of(grid: dict[str, list]) -> list[dict]:
    """Every combination of a grid, as one dict per setting."""
    return [dict(zip(grid, values)) for values in itertools.product(*grid.values())]


def _ranked(features: np.ndarray, training: np.ndarray) -> np.ndarray:
    """Each value as the number of midpoints between distinct training values below it."""
    ranks = np.empty(features.T.shape, dtype=np.int64)
    for i, column in enumerate(features.T):
        values = np.unique(column[training])
        ranks[i] = np.searchsorted((values[1:] + values[:-1]) / 2, column, side="left")
    return ranks


def _best_splits(ranks: np.ndarray, order: np.ndarray, leaf: np.ndarray, weighted: np.ndarray,
                 drawn: np.ndarray, min_split: np.ndarray, min_leaf: np.ndarray):
    """The best cut of one feature in every leaf: the leaves, their gains and their cuts.

    ``leaf`` numbers the leaves of all ensembles together. Sorted by leaf and then
    by value, running sums give both sides of every possible cut in one pass.
    """
    moved = np.argsort(leaf[:, order].ravel(), kind="stable")
    leaves, values = leaf[:, order].ravel()[moved], np.tile(ranks[order], len(leaf))[moved]
    sums, counts = weighted[:, order].ravel()[moved], drawn[:, order].ravel()[moved]
    starts = np.flatnonzero(np.r_[True, leaves[1:] != leaves[:-1]])
    sizes = np.diff(np.r_[starts, len(leaves)])

    def sides(amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        running, total = np.cumsum(amounts), np.add.reduceat(amounts, starts)
        left = running - np.repeat(running[starts] - amounts[starts], sizes)
        return left, np.repeat(total, sizes)

    (left, total), (n_left, count) = sides(sums), sides(counts)
    fit = moved // leaf.shape[1]
    smallest, n_right = min_leaf[fit], count - n_left
    is_cut = np.r_[(values[1:] != values[:-1]) & (leaves[1:] == leaves[:-1]), False]
    allowed = is_cut & (n_left >= smallest) & (n_right >= smallest) & (count >= min_split[fit])
    gain = left ** 2 / np.maximum(n_left, 1) + (total - left) ** 2 / np.maximum(n_right, 1)
    gain = np.where(allowed, gain - total ** 2 / np.maximum(count, 1), 0.0)
    highest = np.maximum.reduceat(gain, starts)
    at = np.flatnonzero(gain == np.repeat(highest, sizes))
    first = at[np.searchsorted(at, starts)]
    return leaves[starts], highest, values[first]


def _tree(ranks: np.ndarray, orders: np.ndarray, residual: np.ndarray, drawn: np.ndarray, depth: int,
          min_split: np.ndarray, min_leaf: np.ndarray) -> np.ndarray:
    """Grows one tree per ensemble; returns each row's leaf value, one line per ensemble."""
    fits, rows = residual.shape
    # 16-bit leaf numbers sort fastest.
    small = fits << depth < 1 << 15
    leaf = np.repeat(np.arange(fits, dtype=np.int16 if small else np.int64)[:, None], rows, axis=1)
    weighted = residual * drawn
    for level in range(depth):
        leaves = fits << level
        best, feature = np.full(leaves, LEAST_GAIN), np.zeros(leaves, dtype=np.int64)
        cut = np.full(leaves, ranks.max(initial=0))
        for i, order in enumerate(orders):
            found, gain, at = _best_splits(ranks[i], order, leaf, weighted, drawn, min_split, min_leaf)
            better = found[gain > best[found]]
            best[found], cut[better] = np.maximum(gain, best[found]), at[np.isin(found, better)]
            feature[better] = i
        leaf = 2 * leaf + (ranks[feature[leaf], np.arange(rows)] > cut[leaf])

    def totals(amounts: np.ndarray) -> np.ndarray:
        return np.bincount(leaf.ravel(), weights=amounts.ravel(), minlength=fits << depth)

    return (totals(weighted) / np.maximum(totals(drawn), 1))[leaf]


def boosted(features: np.ndarray, label: np.ndarray, training: np.ndarray, settings: list[dict],
            stops: Iterable[int], seed: int = 42) -> Iterator[tuple[int, np.ndarray]]:
    """Predictions for all rows after each number of trees in ``stops``, one line per setting.

    The settings share ``max_depth`` and ``learning_rate``. Only ``training`` rows
    are learnt from; a ``subsample`` draws its share of them anew for every tree.
    """
    ranks = _ranked(features, training)
    orders = np.argsort(ranks, axis=1, kind="stable")
    depth, rate = settings[0]["max_depth"], settings[0]["learning_rate"]
    min_split = np.array([s["min_samples_split"] for s in settings])
    min_leaf = np.array([s["min_samples_leaf"] for s in settings])
    members = np.flatnonzero(training)
    sizes = [max(1, int(s["subsample"] * len(members))) for s in settings]
    prediction = np.full((len(settings), len(label)), label[training].mean())
    stops = set(stops)
    for tree in range(1, max(stops) + 1):
        order = np.random.default_rng([seed, tree]).permutation(members)
        drawn = np.zeros(prediction.shape)
        for line, size in enumerate(sizes):
            drawn[line, order[:size]] = 1.0
        prediction += rate * _tree(ranks, orders, label - prediction, drawn, depth, min_split, min_leaf)
        if tree in stops:
            yield tree, prediction.copy()


def _shared_fits(settings: list[dict]) -> dict[tuple, dict[tuple, list[dict]]]:
    """Settings by (depth, rate), and in there by what else tells their fits apart.

    A node is only split when both sides can hold a whole leaf, so a smaller
    ``min_samples_split`` than two leaves changes nothing.
    """
    groups: dict[tuple, dict[tuple, list[dict]]] = {}
    for s in settings:
        least = max(s["min_samples_split"], 2 * s["min_samples_leaf"])
        same_fit = (least, s["min_samples_leaf"], s["subsample"])
        groups.setdefault((s["max_depth"], s["learning_rate"]), {}).setdefault(same_fit, []).append(s)
    return groups


def cross_validated_errors(train: DataFrame, keys: list[str], settings: list[dict], folds: int) -> DataFrame:
    """The mean absolute error of every setting, averaged over the folds, as ``cv_mae``.

    ``train`` has ``keys``, ``features`` (array), ``label`` and ``fold`` (from 0).
    """
    groups = list(_shared_fits(settings).values())

    def measure(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(keys)
        features, label = np.stack(rows["features"]), rows["label"].to_numpy()
        held_out = (rows["fold"] == key[1]).to_numpy()
        fits = groups[key[0]]
        stops = {s["n_estimators"] for same in fits.values() for s in same}
        out = []
        for trees, predicted in boosted(features, label, ~held_out, [same[0] for same in fits.values()], stops):
            errors = np.abs(predicted - label)[:, held_out].mean(axis=1)
            out += [[*s.values(), error] for same, error in zip(fits.values(), errors)
                    for s in same if s["n_estimators"] == trees]
        return pd.DataFrame(out, columns=[*settings[0], "mae"])[[*SETTINGS, "mae"]]

    def numbered(name: str, n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    dealt = train.select("*", numbered("_group", len(groups))).select("*", numbered("_held_out", folds))
    schema = ", ".join(f"{name} {kind}" for name, kind in SETTING_TYPES.items()) + ", mae double"
    measured = dealt.repartition(len(groups) * folds, "_group", "_held_out").groupBy(
        "_group", "_held_out").applyInPandas(measure, schema)
    # Added up in a fixed order, so that equal settings get equal errors.
    errors = F.array_sort(F.collect_list("mae"))
    total = F.aggregate("_errors", F.lit(0.0), lambda a, b: a + b)
    return (measured.groupBy(*SETTINGS).agg(errors.alias("_errors"))
            .select(*SETTINGS, (total / F.size("_errors")).alias("cv_mae")))


def best_setting(measured: DataFrame) -> dict:
    """The setting with the lowest ``cv_mae``; a tie goes to the smallest one."""
    row = measured.orderBy("cv_mae", *TIE_ORDER).first()
    return {name: row[name] for name in SETTINGS}


def fit_predict(rows: DataFrame, keys: list[str], setting: dict) -> DataFrame:
    """All ``rows`` with a ``prediction`` by one setting, learnt from those whose split is ``train``."""
    def fit(data: pd.DataFrame) -> pd.DataFrame:
        data = data.sort_values(keys)
        features, label = np.stack(data["features"]), data["label"].to_numpy()
        training = (data["split"] == "train").to_numpy()
        (_, predicted), = boosted(features, label, training, [setting], [setting["n_estimators"]])
        return data[[*keys, "split", "label"]].assign(prediction=predicted[0])

    wanted = rows.select(*keys, "split", "label", "features")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wanted.schema.fields[:-1])
    return wanted.groupBy().applyInPandas(fit, f"{kinds}, prediction double")
