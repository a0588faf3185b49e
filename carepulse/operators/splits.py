"""Seeded train/test splits and contiguous cross-validation folds.

A row's place in the shuffle is ``xxhash64(seed, key...)``, ties broken by the
key itself, so membership depends only on the seed and the row's key: a rerun,
another row order or another partitioning gives the same split.

The test set is exactly the ``ceil(fraction x n)`` rows first in that order.
Finding the cut needs no global sort: rows are counted in 65,536 hash buckets
(the top 16 bits of the hash, which keep the order), the bucket holding the cut
is found from those counts, and only inside that one bucket (about n / 65,536
rows) are the leading rows picked with a top-k.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.operators.lookups import sql_literal
from carepulse.operators.patients import dense_ids

DEFAULT_SEED = 42
TEST_FRACTION = 0.2
HASH_BITS_DROPPED = 48


def shuffle_key(keys: list[str], seed: int = DEFAULT_SEED) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def seeded_split(df: DataFrame, keys: list[str], test_fraction: float = TEST_FRACTION,
                 seed: int = DEFAULT_SEED, output: str = "split") -> DataFrame:
    """Adds ``output`` = ``test`` for exactly ceil(fraction x n) rows, else ``train``."""
    hashed = df.withColumn("_h", shuffle_key(keys, seed)).withColumn(
        "_b", F.shiftright("_h", HASH_BITS_DROPPED).cast(T.IntegerType())
    )
    counts = sorted((r["_b"], r["n"]) for r in
                    hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(c for _b, c in counts)
    k = math.ceil(test_fraction * n - 1e-9)
    if k <= 0:
        return hashed.withColumn(output, F.lit("train")).drop("_h", "_b")
    if k >= n:
        return hashed.withColumn(output, F.lit("test")).drop("_h", "_b")
    before, boundary, need = 0, None, 0
    for b, c in counts:
        if before + c >= k:
            boundary, need = b, k - before
            break
        before += c
    order = ["_h", *keys]
    last = (hashed.filter(F.col("_b") == boundary).select(*order)
            .orderBy(*order).limit(need).tail(1)[0])
    literal = F.expr("named_struct(" + ", ".join(
        f"'{c}', {sql_literal(last[c], hashed.schema[c].dataType)}" for c in order) + ")")
    position = F.struct(*[F.col(c) for c in order])
    in_test = (F.col("_b") < boundary) | ((F.col("_b") == boundary) & (position <= literal))
    return hashed.withColumn(output, F.when(in_test, "test").otherwise("train")).drop("_h", "_b")


def contiguous_folds(df: DataFrame, keys: list[str], k: int = 5, seed: int = DEFAULT_SEED,
                     output: str = "fold") -> DataFrame:
    """Cuts the rows, in their seeded shuffle order, into ``k`` contiguous folds.

    The first ``n mod k`` folds hold one row more, like an unshuffled k-fold
    over an already shuffled table.
    """
    ranked = dense_ids(df.withColumn("_h", shuffle_key(keys, seed)),
                       [F.col("_h"), *[F.col(c) for c in keys]], "_rank")
    n = ranked.count()
    q, rem = divmod(n, k)
    r = F.col("_rank") - 1
    boundary = rem * (q + 1)
    if q == 0:
        fold = r
    else:
        fold = F.when(r < boundary, F.floor(r / (q + 1))).otherwise(
            F.lit(rem) + F.floor((r - boundary) / q))
    return ranked.withColumn(output, fold.cast(T.IntegerType())).drop("_h", "_rank")
