"""Exact k-nearest-neighbour regression without comparing every pair of rows.

Points are placed in a grid of cell size ``s`` over at most three of their
dimensions (the ones with the largest spread). A projection never increases a
distance, so every reference point within distance ``s`` of a query lies in
one of the 27 cells around the query's cell: an equi-join on the cell finds
them. A query with at least ``k`` candidates within ``s`` has its exact
neighbours among them; the others are retried with ``s`` doubled, until ``s``
covers the whole data set. Candidates per query are bounded by the local
density around it, not by the table size.

Distances are Euclidean over the full feature array; ties are broken by the
given columns of the neighbour.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRID_DIMS = 3


def _spans(df: DataFrame, features: str, dims: int):
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(dims):
        x = F.col(features)[i]
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"), F.stddev_pop(x).alias(f"sd{i}")]
    row = df.agg(*aggs).first()
    return row["n"], [(row[f"lo{i}"], row[f"hi{i}"], row[f"sd{i}"] or 0.0) for i in range(dims)]


def knn_predict(reference: DataFrame, queries: DataFrame, query_keys: list[str],
                features: str = "features", label: str = "label", k: int = 5,
                tie_columns: list[str] | None = None, exclude_self: bool = False,
                output: str = "prediction") -> DataFrame:
    """Mean label of each query's ``k`` nearest reference rows (all of them if fewer).

    With ``exclude_self`` a reference row with the same ``query_keys`` as the
    query is not its neighbour. Returns the query keys and ``output``; NULL
    when a query has no neighbour at all.
    """
    tie_columns = tie_columns or []
    first = reference.select(F.size(features).alias("d")).first()
    if first is None:
        return queries.select(*query_keys, F.lit(None).cast(T.DoubleType()).alias(output))
    dims = first["d"]
    n_ref, spans = _spans(reference, features, dims)
    order = sorted(range(dims), key=lambda i: -spans[i][2])[:min(GRID_DIMS, dims)]
    active = [i for i in order if spans[i][1] is not None and spans[i][1] > spans[i][0]]
    full_reach = max([spans[i][1] - spans[i][0] for i in range(dims)] + [0.0])
    m = max(len(active), 1)
    widest = max([spans[i][1] - spans[i][0] for i in active] + [1e-12])
    cell = widest / max(1.0, (n_ref / max(k, 1)) ** (1.0 / m))

    ref = reference.select(
        *[F.col(c).alias(f"_r_{c}") for c in query_keys if exclude_self],
        *[F.col(c).alias(f"_t_{c}") for c in tie_columns],
        F.col(features).alias("_rf"), F.col(label).cast(T.DoubleType()).alias("_rl"),
    )
    pending = queries.select(*query_keys, F.col(features).alias("_qf"))
    results = None
    offsets = list(itertools.product((-1, 0, 1), repeat=len(active)))
    while True:
        size = cell
        cell_of = lambda arr: F.array(*[F.floor(F.col(arr)[i] / F.lit(size)).cast(T.LongType())
                                        for i in active]) if active else F.array(F.lit(0).cast("long"))
        ref_cells = ref.withColumn("_cell", cell_of("_rf"))
        shifts = F.array(*[F.array(*[F.lit(o).cast("long") for o in off]) for off in offsets]) \
            if active else F.array(F.array(F.lit(0).cast("long")))
        probe = (pending.withColumn("_home", cell_of("_qf"))
                 .withColumn("_shift", F.explode(shifts))
                 .withColumn("_cell", F.zip_with("_home", "_shift", lambda a, b: a + b))
                 .drop("_home", "_shift"))
        pairs = probe.join(ref_cells, "_cell")
        if exclude_self:
            same = None
            for c in query_keys:
                cond = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
                same = cond if same is None else same & cond
            pairs = pairs.filter(~same)
        dist = F.aggregate(F.zip_with("_qf", "_rf", lambda a, b: (a - b) * (a - b)),
                           F.lit(0.0), lambda acc, x: acc + x)
        covers_all = size >= full_reach
        pairs = pairs.withColumn("_d2", dist)
        if not covers_all:
            pairs = pairs.filter(F.col("_d2") <= F.lit(size * size))
        w = Window.partitionBy(*query_keys).orderBy("_d2", *[f"_t_{c}" for c in tie_columns])
        ranked = pairs.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
        found = ranked.groupBy(*query_keys).agg(F.count(F.lit(1)).alias("_found"),
                                                F.avg("_rl").alias(output))
        if covers_all:
            done = pending.join(found, query_keys, "left").select(*query_keys, output)
            results = done if results is None else results.unionByName(done)
            break
        done = found.filter(F.col("_found") >= k).select(*query_keys, output)
        done = done.checkpoint(eager=True)
        results = done if results is None else results.unionByName(done)
        pending = pending.join(done.select(*query_keys), query_keys, "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        cell = size * 2.0
    return results
