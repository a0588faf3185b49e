import math
import random

import numpy as np
import pytest

from carepulse.llm import lattice_dedup, shingle_join
from plain_versions import similar_groups, vector_groups

DOCUMENTS = "doc_id long, text string"


def _copies(draw, words, count, changes):
    for _ in range(count):
        copy = list(words)
        for _ in range(changes):
            copy[draw.randrange(len(copy))] = f"w{draw.randrange(10**6)}"
        yield " ".join(copy)


def _documents():
    draw = random.Random(3)
    texts = [None, "", " \t\n", "one two", "One TWO", "one two three four five", "a b c d e f g", "x " * 5000]
    passage = [f"p{k}" for k in range(60)]
    for changes in (0, 1, 2, 3, 5):
        texts += _copies(draw, [f"w{draw.randrange(3000)}" for _ in range(120)], 12, changes)
    texts += [" ".join([*passage, *(f"u{k}-{j}" for j in range(k % 40))]) for k in range(60)]
    texts += ["same text for all of these rows, again and again"] * 40
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("pivots", [2, 8])
def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch, pivots):
    monkeypatch.setattr(shingle_join, "PIVOTS", pivots)
    rows = _documents()
    found = shingle_join.similar_documents(spark.createDataFrame(rows, DOCUMENTS).repartition(4))
    assert sorted(map(tuple, found.collect())) == similar_groups(rows)


def test_near_duplicates_leave_the_first_and_all_other_columns(spark):
    text = " ".join(f"w{k}" for k in range(100))
    rows = [(1, text, 5, "a"), (2, text + " more", 6, "b"), (3, None, 7, "c"), (None, text, 8, "d"), (4, "", 9, "e")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int, component_id string")
    kept = shingle_join.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[2], rows[4]}


def test_near_duplicates_with_repeated_shared_and_null_keys(spark):
    first, second, third = (" ".join(f"{name}{k}" for k in range(100)) for name in "abc")
    once = [(1, first), (5, second), (None, third), (7, None), (8, "")]
    copies = [(5, first + " more"), (None, first), (None, second + " more"), (9, second)]
    rows = spark.createDataFrame(once * 3 + copies * 2, DOCUMENTS).repartition(4)
    kept = [tuple(r) for r in shingle_join.drop_near_duplicates(rows).collect()]
    assert sorted(kept, key=str) == sorted(once, key=str)


def test_empty_tables(spark):
    assert shingle_join.similar_documents(spark.createDataFrame([], DOCUMENTS)).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert lattice_dedup.near_duplicates(vectors).isEmpty()


def test_vector_groups_equal_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    rows = [
        (0, None, 1), (1, [], 1), (2, [0.0] * 32, 1), (3, [float("nan")] * 32, 1), (4, [1.0] * 32, None),
        (5, [None] + [1.0] * 31, 1), (6, [float("inf")] + [1.0] * 31, 1),
    ]
    for centre in range(30):
        base = [draw.gauss(0, 1) for _ in range(32)]
        for _ in range(12):
            noisy = [x + draw.gauss(0, 0.08) for x in base]
            rows.append((len(rows), noisy, centre % 3))
    rows += [(len(rows) + k, [1.0] * 32, 1) for k in range(700)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: tuple(r) for r in lattice_dedup.near_duplicates(vectors).collect()}
    plain = vector_groups(rows)
    assert len(found) == len(plain)
    assert all(found[i][1] <= links for i, links, _ in plain)
    assert sum(r[1] for r in found.values()) >= 0.9 * sum(links for _, links, _ in plain)
    assert sum(found[i][2] == component for i, _, component in plain) >= 0.9 * len(plain)
    assert all(kept == (i == component) for i, _, component, kept in found.values())


@pytest.mark.parametrize("size", [4, 8, 64])
def test_borderline_links_are_found_at_every_length(spark, size):
    draw = np.random.default_rng(size)
    rows = []
    for k in range(1500):
        unit = draw.normal(size=size)
        unit /= np.linalg.norm(unit)
        aside = draw.normal(size=size)
        aside -= (aside @ unit) * unit
        aside /= np.linalg.norm(aside)
        near = 0.9801 * unit + math.sqrt(1 - 0.9801**2) * aside
        rows += [(2 * k, unit.tolist(), k), (2 * k + 1, near.tolist(), k)]
    found = lattice_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long"))
    assert found.where("n_links = 1").count() >= 0.95 * len(rows)
