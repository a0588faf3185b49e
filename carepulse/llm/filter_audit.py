"""How a chain of quality filters interacts: what each order of them removes, and where.

Every document is reduced to the set of filters that it fails, as a bit mask, and
documents with the same mask are counted together. From then on only those counts
matter, at most one cell for each mask.

What a set of active filters lets through is needed for all sets. A Gray code
visits them so that neighbours differ in one filter. Toggling it changes how many
active filters each cell fails; cells that come to fail none join the running
survivors, cells that stop doing so leave them. The survivors of every set are
kept, and any step of any order of filters is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILTERS = "ABCDE"
LEAST_WORDS = 200

_REPEATED = 1 << FILTERS.index("E")
_COUNTS = ["documents", "good", "toxic"]
_STEP = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed_filters(text: F.Column) -> F.Column:
    """Bits 0 to 3: the filters A to D that a text fails; null counts as empty.

    A: fewer than ``LEAST_WORDS`` words. B: under half of the words are distinct.
    C: over 3 % of the characters are A-Z. D: it has one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")
    count, capitals = F.size(words), F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = [
        count < LEAST_WORDS,
        F.size(F.array_distinct(words)) * 100 < count * 50,
        capitals * 100 > F.length(text) * 3,
        text.rlike("[#$%&*|]"),
    ]
    mask = F.lit(0)
    for place, condition in enumerate(failed):
        mask = mask + condition.cast("int") * (1 << place)
    return mask


def _survivors(masks: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For every set of active filters, the summed counts of the cells that fail none of them."""
    states = np.zeros((1 << len(FILTERS), counts.shape[1]), dtype=np.int64)
    failures = np.zeros(len(masks), dtype=np.int64)
    running = counts.sum(axis=0)
    active = 0
    states[active] = running
    for step in range(1, len(states)):
        toggled = step & -step
        active ^= toggled
        touched = (masks & toggled) > 0
        if active & toggled:
            running = running - counts[touched & (failures == 0)].sum(axis=0)
            failures += touched
        else:
            failures -= touched
            running = running + counts[touched & (failures == 0)].sum(axis=0)
        states[active] = running
    return states


def _steps(cells: pd.DataFrame) -> pd.DataFrame:
    """All orders of the filters, step by step, for the cells of one part."""
    kept = _survivors(cells["mask"].to_numpy(), cells[_COUNTS].to_numpy())
    everything = len(kept) - 1
    part = cells["part"].iloc[0]

    def rows() -> Iterator[tuple]:
        for order in permutations(range(len(FILTERS))):
            before = 0
            for step, place in enumerate(order, 1):
                after = before | 1 << place
                removed, good, toxic = kept[before] - kept[after]
                failing = kept[0, 0] - kept[1 << place, 0]
                alone = kept[everything ^ 1 << place, 0] - kept[everything, 0]
                name = "".join(FILTERS[k] for k in order)
                yield part, name, step, kept[after, 0], removed, failing - removed, alone, good, toxic, FILTERS[place]
                before = after

    columns = [field.split()[0] for field in _STEP.split(", ")]
    steps = pd.DataFrame(list(rows()), columns=columns)
    steps["shapley"] = steps.groupby("shapley")["removed"].transform("sum")
    return steps


def audit_filters(
    documents: DataFrame, labels: DataFrame, part: str = "lang", key: str = "doc_id"
) -> DataFrame:
    """What each filter removes at each step of all 120 orders, for each value of ``part``.

    Filter E drops a text that a smaller key has as well, in any part and whether or
    not other filters drop that one; of rows that also share the key, one passes. A null
    key comes after all others. Null texts are empty, null parts are the empty string.

    ``labels(key, quality, toxic)`` says which documents are good and which toxic.
    A document without label is neither; of several labels the highest counts.

    Returns one row for each part, ``filter_order`` and ``step`` with counts of documents:
    ``kept`` after the step and ``removed`` by it, ``redundant`` (it fails this filter
    but an earlier one removed it), ``unique_fails`` (it fails no other filter), ``good_lost``
    and ``toxic_lost`` among the removed, and ``shapley``, what the step's filter removes
    over all orders. An empty table has no parts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        F.col(key).alias("id"),
        F.coalesce(F.col(part), F.lit("")).alias("part"),
        failed_filters(F.col("text")).alias("mask"),
        F.unhex(F.sha2(text, 256)).alias("text_key"),
    )
    judged = labels.groupBy(F.col(key).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"),
    )
    rows = rows.join(judged, "id", "left").fillna(0, ["good", "toxic"])

    cell = ["part", "mask", "good", "toxic"]
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id")).alias("first")
    alike = rows.groupBy("text_key", *cell).agg(F.count(F.lit(1)).alias("n"), first).checkpoint()
    # One row of each text passes E: take all copies as failing, then move that one over.
    passing = (
        alike.groupBy("text_key")
        .agg(F.min(F.struct("first", *cell)).alias("one"))
        .groupBy(*(F.col(f"one.{name}").alias(name) for name in cell))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    failing = alike.select(*cell, "n").union(passing.select(*cell, -F.col("n")))
    counted = failing.withColumn("mask", F.col("mask") + _REPEATED).union(passing)
    cells = counted.groupBy("part", "mask").agg(
        F.sum("n").alias("documents"),
        F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
    )
    return cells.groupBy("part").applyInPandas(_steps, _STEP)


def filter_steps(spark: SparkSession, tables: str) -> DataFrame:
    """The filter audit of all documents by language."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    return audit_filters(documents, spark.read.parquet(f"{tables}/labels.parquet"))
