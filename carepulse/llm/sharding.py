"""Split a corpus into shards of nearly equal bytes by sampled key ranges.

A record's key is the hash of its text, then of its id. Keys drawn with a chance
in proportion to record size give quantile boundaries, so ranges hold about equal
bytes however uneven the records are. Equal texts stay in one range, and so in one
shard, unless they alone hold more than a shard has room for; then the range is
subdivided by id. Ranges are measured exactly and dealt to shards largest first, each
to the shard that holds least.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 8
RANGES_PER_SHARD = 256
NUMBERED_TOGETHER = 1_000_000
DRAWS_PER_RANGE = 16

_UNIT = float(1 << 52)


def _boundaries(rows: DataFrame, ranges: int, shards: int, total: int) -> np.ndarray:
    """Lower bounds of all ranges but the first, as rows of text hash and id hash.

    The expected number of keys drawn is at most ``ranges * DRAWS_PER_RANGE``.
    """
    chance = F.col("size") * (ranges * DRAWS_PER_RANGE / max(total, 1))
    draw = F.shiftrightunsigned(F.xxhash64("__text_key", "__id_key", F.lit(7)), 12) / F.lit(_UNIT)
    drawn = rows.where(draw < chance).select("__text_key", "__id_key", chance.alias("draws")).collect()
    lowest = np.iinfo(np.int64).min
    bounds: list[tuple[int, int]] = []
    by_text: dict[int, float] = defaultdict(float)
    for text_key, _, draws in drawn:
        by_text[text_key] += max(1.0, draws)
    overfull = ranges * DRAWS_PER_RANGE / shards
    held = 0.0
    for text_key, id_key, draws in sorted(map(tuple, drawn)):
        if held >= DRAWS_PER_RANGE or held and draws >= DRAWS_PER_RANGE:
            new_text = not bounds or bounds[-1][0] != text_key
            bound = (text_key, lowest if new_text else id_key)
            if new_text or by_text[text_key] > overfull and bound > bounds[-1]:
                bounds.append(bound)
                held = 0.0
        held += max(1.0, draws)
    return np.array(bounds, dtype=np.int64).reshape(-1, 2)


def _range_of(bounds: np.ndarray):
    """A column function giving the range that a key falls into."""

    @F.pandas_udf("int")
    def find(text_key: pd.Series, id_key: pd.Series) -> pd.Series:
        texts, ids = text_key.to_numpy(), id_key.to_numpy()
        low = np.searchsorted(bounds[:, 0], texts, side="left")
        high = np.searchsorted(bounds[:, 0], texts, side="right")
        for start in np.unique(low[high > low]):
            here = (low == start) & (high > low)
            inside = bounds[start : high[here][0], 1]
            high[here] = start + np.searchsorted(inside, ids[here], side="right")
        return pd.Series(high.astype(np.int32))

    return find("__text_key", "__id_key")


def assign_shards(
    documents: DataFrame, shards: int = SHARDS, key: str = "doc_id", slots: bool = False
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``text`` plus 1) and ``shard``, 0 to ``shards - 1``.

    With ``slots``, also number the records of each shard from 0 without gaps in
    ``slot``. Null texts count as empty. Records may repeat; equal ones get
    different slots. An empty table stays empty. Columns of these names are replaced.
    """
    new = ("size", "shard", "slot")
    rows = documents.drop(*new).select(
        "*",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("__text_key"),
        F.xxhash64(key).alias("__id_key"),
    )
    sizes = rows.select("size", "__text_key", "__id_key").checkpoint()
    count, total = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(shards * RANGES_PER_SHARD, count // NUMBERED_TOGETHER)
    number = _range_of(_boundaries(sizes, ranges, shards, total))

    # Very short texts can fill a range with any number of records: number those in parts.
    ranged = sizes.select("size", "__id_key", number.alias("__range")).checkpoint()
    crowds = ranged.groupBy("__range").agg(
        F.ceil(F.count(F.lit(1)) / NUMBERED_TOGETHER).alias("__parts")
    )
    part = F.pmod("__id_key", "__parts").alias("__part")
    held = ranged.join(crowds, "__range").groupBy("__range", "__parts", part).agg(
        F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")
    )
    ranges_held: dict[int, list] = defaultdict(list)
    for row in held.collect():
        ranges_held[row["__range"]].append(row)
    loads = [(0, shard) for shard in range(shards)]
    placed, filled = [], [0] * shards
    size_of = {index: sum(row["bytes"] for row in rows_held) for index, rows_held in ranges_held.items()}
    for index in sorted(size_of, key=lambda index: (-size_of[index], index)):
        load, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + size_of[index], shard))
        for row in sorted(ranges_held[index], key=lambda row: row["__part"]):
            placed.append((index, row["__parts"], row["__part"], shard, filled[shard]))
            filled[shard] += row["rows"]
    places = documents.sparkSession.createDataFrame(
        placed, "__range int, __parts long, __part long, shard int, __before long"
    )
    parts = places.select("__range", "__parts").distinct()
    found = rows.withColumn("__range", number).join(F.broadcast(parts), "__range")
    found = found.withColumn("__part", part).join(
        F.broadcast(places.drop("__parts")), ["__range", "__part"]
    )
    if slots:
        order = Window.partitionBy("__range", "__part").orderBy("__text_key", "__id_key")
        found = found.withColumn("slot", F.col("__before") + F.row_number().over(order) - 1)
    return found.drop("__range", "__parts", "__part", "__before", "__text_key", "__id_key")


def shard_table(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    rows = documents.select("doc_id", "text")
    rows = rows.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return assign_shards(rows, slots=True).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
