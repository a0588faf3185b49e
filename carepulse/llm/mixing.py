"""Mix sources to target weights with balanced (cube method) sampling.

Each source has a target of words. Every document is taken the whole number of
times that its source's ratio of target to size allows, and once more with the
remaining chance. Which documents get that extra turn is drawn by the cube method:
three documents at a time exchange chance in the one direction that changes
neither the expected number of documents nor of words, until one of them is
decided. A source is worked on in blocks of bounded size; the two or so documents
that a block cannot decide go on to the next level. The last block of a source also
has half a block of documents that waited for it. What it cannot decide is rounded,
and exchanges of documents bring the words back to the target.
"""

from __future__ import annotations

import math
import random
from bisect import bisect
from collections.abc import Mapping
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
BLOCK_ROWS = 4096

WAITING = -1
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(
    sizes: Mapping[str | None, int],
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, get ``weights`` in turn. A source
    stops at ``most_repeats`` times its size and the others share what is left.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    left = total_share * sum(sizes.values())
    targets, open_names = {}, names
    while open_names:
        unit = left / sum(weight[n] for n in open_names)
        full = [n for n in open_names if unit * weight[n] > most_repeats * sizes[n]]
        if not full:
            targets.update({n: unit * weight[n] for n in open_names})
            break
        targets.update({n: float(most_repeats * sizes[n]) for n in full})
        left -= sum(targets[n] for n in full)
        open_names = [n for n in open_names if n not in full]
    return targets


def balance(sizes: list[float], chances: list[float], seed: int) -> list[float]:
    """Decide chances between 0 and 1, keeping their sum and the sum of size times chance.

    All but about two come back as 0 or 1.
    """
    draw = random.Random(seed)
    chances = list(chances)
    active: list[int] = []
    for unit in range(len(chances)):
        active.append(unit)
        while len(active) == 3:
            a, b, c = active
            step = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
            if not any(step):
                step = (1.0, -1.0, 0.0)
            up = down = math.inf
            for k, u in zip(active, step):
                if u:
                    rise, fall = (1 - chances[k]) / abs(u), chances[k] / abs(u)
                    up = min(up, rise if u > 0 else fall)
                    down = min(down, fall if u > 0 else rise)
            move = up if draw.random() * (up + down) < down else -down
            for k, u in zip(active, step):
                chances[k] += move * u
                if chances[k] < 1e-9 or chances[k] > 1 - 1e-9:
                    chances[k] = float(round(chances[k]))
            undecided = [k for k in active if 0 < chances[k] < 1]
            if len(undecided) == 3:
                nearest = min(active, key=lambda k: min(chances[k], 1 - chances[k]))
                chances[nearest] = float(round(chances[nearest]))
                undecided.remove(nearest)
            active = undecided
    return chances


def land(sizes: list[float], chances: list[float], wanted: float) -> list[float]:
    """Round the undecided chances, then exchange documents while that comes nearer to ``wanted``."""
    undecided = [k for k, p in enumerate(chances) if 0 < p < 1]
    settled = sum(size for size, p in zip(sizes, chances) if p == 1)
    best = min(
        product((0.0, 1.0), repeat=len(undecided)),
        key=lambda picks: abs(
            settled + sum(sizes[k] * p for k, p in zip(undecided, picks)) - wanted
        ),
    )
    chances = list(chances)
    for k, pick in zip(undecided, best):
        chances[k] = pick
    while True:
        short = wanted - sum(size for size, p in zip(sizes, chances) if p)
        exchange = _best_exchange(sizes, chances, short)
        if not exchange:
            return chances
        for k in exchange:
            chances[k] = 1.0 - chances[k]


def _best_exchange(sizes: list[float], chances: list[float], short: float) -> tuple[int, ...]:
    """Which document to add, drop or swap to bring in ``short`` more words; none if nothing helps."""
    spare = sorted((sizes[k], k) for k, p in enumerate(chances) if not p)
    options = [(abs(short - size), (k,)) for size, k in spare]
    for k in (k for k, p in enumerate(chances) if p):
        options.append((abs(short + sizes[k]), (k,)))
        at = bisect(spare, (sizes[k] + short, -1))
        for size, other in spare[max(0, at - 1) : at + 1]:
            options.append((abs(short - size + sizes[k]), (k, other)))
    error, exchange = min(options, default=(abs(short), ()))
    return exchange if error < abs(short) - 1e-6 else ()


def _fly(block: pd.DataFrame) -> pd.DataFrame:
    if block["block"].iloc[0] == WAITING:
        return block
    block = block.sort_values(["draw", "doc_id", "size"]).reset_index(drop=True)
    sizes = (block["size"] * block["rows"]).astype(float).tolist()
    wanted = float((block["chance"] * sizes).sum())
    chances = balance(sizes, block["chance"].tolist(), int(block["draw"].iloc[0]))
    if block["blocks"].iloc[0] == 1:
        chances = land(sizes, chances, wanted)
    return block.assign(chance=chances)


def choose_copies(sizes: DataFrame, ratios: Mapping[str | None, float]) -> DataFrame:
    """How often to take each document of ``sizes(doc_id, source, size)``.

    Returns ``doc_id, source, size, rows, copies``, one row for all equal input
    rows (``rows`` of them), which are taken equally often. Nulls are ordinary values.
    """
    spark = sizes.sparkSession
    table = [(name, int(r + 1e-9), max(0.0, r - int(r + 1e-9))) for name, r in ratios.items()]
    shares = spark.createDataFrame(table, "name string, whole int, chance double")
    units = sizes.groupBy("doc_id", "source", "size").agg(F.count(F.lit(1)).alias("rows"))
    units = units.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    units = units.withColumn("draw", F.xxhash64("doc_id", "source", "size")).checkpoint()
    columns = [*units.columns, "late", "blocks"]
    between = (F.col("chance") > 1e-9) & (F.col("chance") < 1 - 1e-9)
    decided = units.where(~between)
    totals = units.where(between).groupBy(F.col("source").alias("name"))
    totals = totals.agg((2 * F.ceil(F.count(F.lit(1)) / BLOCK_ROWS)).alias("halves"))
    late = F.pmod(F.xxhash64("draw", F.lit(0)), F.col("halves")) == 0
    open_units = (
        units.where(between)
        .join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("name")))
        .select(*units.columns, late.alias("late"))
    )
    level = 0
    while True:
        level += 1
        counts = open_units.groupBy("source").agg(
            F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")
        )
        named = counts.withColumnRenamed("source", "name")
        block = F.pmod(F.xxhash64("draw", F.lit(level)), F.col("blocks"))
        block = F.when(F.col("late") & (F.col("blocks") > 1), WAITING).otherwise(block)
        flown = (
            open_units.join(F.broadcast(named), F.col("source").eqNullSafe(F.col("name")))
            .select(*columns, block.alias("block"))
            .groupBy("source", "block")
            .applyInPandas(
                lambda rows: _fly(rows).drop(columns="block"),
                ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in units.schema)
                + ", late boolean, blocks long",
            )
            .drop("blocks")
            .checkpoint()
        )
        decided = decided.union(flown.where(~between).drop("late"))
        open_units = flown.where(between)
        if open_units.isEmpty():
            break
    copies = F.col("whole") + F.round("chance").cast("int")
    return decided.select("doc_id", "source", "size", "rows", copies.alias("copies"))


def _word_counts(documents: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return documents.select("doc_id", "source", words.alias("size"))


def plan_mix(sizes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The copies of each document, and each source's size and target."""
    sums = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals = {r["source"]: r["size"] for r in sums}
    targets = source_targets(totals)
    ratios = {name: targets[name] / size if size else 0.0 for name, size in totals.items()}
    table = [(name, totals[name], float(targets[name])) for name in totals]
    sources = sizes.sparkSession.createDataFrame(
        table, "name string, source_size long, target double"
    )
    return choose_copies(sizes, ratios), sources


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes from every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    copies, sources = plan_mix(_word_counts(documents).checkpoint())
    return (
        copies.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
        .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.col("copies")).alias("taken"),
        )
    )


def mix(documents: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, 0 to 2 times.

    Documents without words have nothing to balance and follow their source's ratio.
    """
    copies, _ = plan_mix(_word_counts(documents).checkpoint())
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    taken = copies.where("copies > 0").select(
        F.col("doc_id").alias("__id"),
        F.col("source").alias("__source"),
        F.col("size").alias("__words"),
        F.sequence(F.lit(1), F.col("copies")).alias("__turns"),
    )
    same = (
        F.col("doc_id").eqNullSafe(F.col("__id"))
        & F.col("source").eqNullSafe(F.col("__source"))
        & (words == F.col("__words"))
    )
    return (
        documents.join(taken, same)
        .withColumn("__turn", F.explode("__turns"))
        .select(*(F.col(f"`{c}`") for c in documents.columns))
    )
