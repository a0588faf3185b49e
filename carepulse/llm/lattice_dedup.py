"""Near-duplicate embeddings by lattice hashing.

Unit vectors are projected to eight random dimensions and rounded to the nearest
point of the E8 lattice, whose cells are close to round, so vectors at a small
angle mostly share a cell. Each of several tables uses its own projection, and the
nearest cell of the lattice's other half is probed too. Vectors that share a cell
are compared by cosine in double precision.

Equal vectors are handled once. Small cells are compared many at a time and large
ones in pairs of blocks, so no task ever holds a whole popular cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import textbytes
from carepulse.llm.components import connected_components
from carepulse.llm.prefilter import possible_matches

LEAST_COSINE = 0.98
TABLES = 8
BLOCK_ROWS = 512

_LATTICE = 8
_CELL_WIDTH = 2.8
_MULTIPLIERS = textbytes.mix(np.arange(31, 31 + _LATTICE, dtype=np.uint64)) | np.uint64(1)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """Nearest points with whole coordinates of even sum."""
    rounded = np.rint(points)
    odd = np.flatnonzero(rounded.sum(axis=1) % 2)
    error = points[odd] - rounded[odd]
    worst = np.abs(error).argmax(axis=1)
    rows = np.arange(len(odd))
    rounded[odd, worst] += np.where(error[rows, worst] >= 0, 1.0, -1.0)
    return rounded


def _cells(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Two cell hashes per table for each unit vector; ``radius`` is the largest linked distance."""
    size = vectors.shape[1]
    draw = np.random.default_rng(size)
    cells = []
    for table in range(TABLES):
        axes = np.linalg.qr(draw.normal(size=(max(size, _LATTICE), _LATTICE)))[0][:size]
        scale = np.sqrt(max(size, _LATTICE) / _LATTICE) / (radius * _CELL_WIDTH)
        points = vectors @ axes * scale
        for half in (0.0, 0.5):
            whole = (_nearest_even(points - half) * 2 + 2 * half).astype(np.int64).view(np.uint64)
            hashed = (whole * _MULTIPLIERS).sum(axis=1, dtype=np.uint64)
            cells.append(textbytes.mix(hashed + np.uint64(2 * table) + np.uint64(half * 2)))
    return np.stack(cells, axis=1).view(np.int64)


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    radius = float(np.sqrt(2 - 2 * LEAST_COSINE))
    for batch in batches:
        values = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        ends = np.concatenate([[0], np.cumsum(batch.column(2).value_lengths().to_numpy())])
        lengths = np.diff(ends)
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            vectors = values[ends[rows][:, None] + np.arange(size)]
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            cells = _cells(vectors, radius)
            salt = batch.column(1).take(pa.array(rows)).to_numpy().astype(np.int64).view(np.uint64)
            cells = textbytes.mix(cells.view(np.uint64) ^ textbytes.mix(salt)[:, None]).view(np.int64)
            offsets = pa.array(np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(rows)),
                    batch.column(1).take(pa.array(rows)),
                    pa.array([v.tobytes() for v in vectors], type=pa.binary()),
                    pa.ListArray.from_arrays(offsets, pa.array(cells.ravel())),
                ],
                names=["id", "family", "unit", "cells"],
            )


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between rows that came by the same cell.

    A pair that shares several cells is reported by the smallest of them only.
    """
    rows = rows.sort_values(["family", "id", "cell"]).reset_index(drop=True)
    found = []
    for _, group in rows.groupby(rows["unit"].str.len(), sort=False):
        vectors = np.frombuffer(b"".join(group["unit"]), dtype=np.float64).reshape(len(group), -1)
        ids, cell = group["id"].to_numpy(), group["cell"].to_numpy()
        family, part = group["family"].to_numpy(), group["part"].to_numpy()
        near = np.triu(vectors @ vectors.T >= LEAST_COSINE, 1)
        near &= (cell[:, None] == cell) & (family[:, None] == family)
        if group["low"].iloc[0] != group["high"].iloc[0]:
            near &= part[:, None] != part
        left, right = np.nonzero(near)
        cells = np.stack(group["cells"].to_list())
        for start in range(0, len(left), 1 << 14):
            a, b = left[start : start + (1 << 14)], right[start : start + (1 << 14)]
            shared = cells[a] == cells[b]
            first = np.where(shared, cells[a], np.iinfo(np.int64).max).min(axis=1)
            once = first == cell[a]
            found.append(pd.DataFrame({"a": ids[a[once]], "b": ids[b[once]]}))
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")


def vector_links(vectors: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of rows of ``vectors(id, family, embedding)`` that link, each once.

    Ids are distinct whole numbers; only vectors of one family and length are compared.
    """
    hashed = vectors.mapInArrow(
        _hash_vectors, "id long, family long, unit binary, cells array<long>"
    ).checkpoint()
    members = hashed.select(F.explode("cells").alias("cell")).groupBy("cell")
    cells = members.agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").checkpoint()
    total = cells.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    groups = total // (BLOCK_ROWS // 2) + 1
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    part = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = (
        possible_matches(hashed.withColumn("cell", F.explode("cells")), "cell", cells.select("cell"))
        .join(cells.withColumn("blocks", blocks), "cell")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    )
    small = F.col("blocks") == 1
    return (
        placed.withColumns(
            {
                "bucket": F.when(small, F.pmod("cell", F.lit(groups))).otherwise(F.col("cell")),
                "low": F.least("part", "other"),
                "high": F.greatest("part", "other"),
                "large": ~small,
            }
        )
        .select("id", "family", "unit", "cells", "cell", "part", "bucket", "low", "high", "large")
        .groupBy("large", "bucket", "low", "high")
        .applyInPandas(_compare, "a long, b long")
    )


def near_duplicates(embeddings: DataFrame) -> DataFrame:
    """Link vectors of equal label whose cosine is 0.98 or more.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per
    input row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id that links lead to) and ``kept`` (whether that is
    the vector itself). Vectors without a label, null, empty or zero ones and ones
    with a null or non-finite component link with nothing. Ids are expected to be distinct.
    """
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    usable = (
        F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != F.lit(0.0))
    )
    rows = embeddings.select(
        F.col("vec_id"),
        F.when(usable, F.xxhash64("label")).alias("family"),
        F.when(usable, F.col("embedding")).alias("embedding"),
    ).withColumns(
        {"key_a": F.xxhash64("family", "embedding"), "key_b": F.xxhash64("embedding", "family")}
    )
    same = ["key_a", "key_b"]
    usable_rows = rows.where("embedding IS NOT NULL AND vec_id IS NOT NULL")
    distinct = usable_rows.groupBy(*same).agg(
        F.min("vec_id").alias("id"),
        F.count(F.lit(1)).alias("copies"),
        F.any_value("family").alias("family"),
        F.any_value("embedding").alias("embedding"),
    ).checkpoint()
    links = vector_links(distinct.select("id", "family", "embedding")).checkpoint()
    both = links.union(links.select("b", "a"))
    copies = distinct.select(F.col("id").alias("b"), "copies")
    degree = both.join(copies, "b").groupBy("a").agg(F.sum("copies").alias("others"))
    labels = connected_components(links)
    classes = (
        distinct.select(*same, "id", "copies")
        .join(degree, F.col("id") == F.col("a"), "left")
        .join(labels, F.col("id") == F.col("node"), "left")
        .select(
            *same,
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    found = F.col("embedding").isNotNull()
    return (
        rows.select("vec_id", *same, found.alias("found"))
        .join(classes, same, "left")
        .select(
            "vec_id",
            F.when(F.col("found"), F.col("links")).otherwise(0).cast("long").alias("n_links"),
            F.when(F.col("found"), F.col("component")).otherwise(F.col("vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def embedding_components(spark: SparkSession, tables: str) -> DataFrame:
    """The links and near-duplicate group of every embedding."""
    return near_duplicates(spark.read.parquet(f"{tables}/embeddings.parquet"))
