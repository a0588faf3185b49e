"""Ranked search: the best documents for each item of a query set, over all documents.

A document's term impacts are folded into a sketch: each term has a place by its hash,
and a place holds the largest impact of its terms. Looking up an item's terms there and
adding the weighted maxima gives a bound that the true score cannot exceed. One matrix
product gives the bounds of many documents for all items.

Documents are then scored exactly, for each item in the order of falling bounds, until
the next bound is below the score that the item's best list already demands. Most
documents are never scored. Each task hands on its best documents of each item, and
the best of those are the result.

Scores are whole numbers. Impacts, weights and their sums stay below 2**53, so that the
matrix product is exact as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepulse.llm import textbytes

BEST = 10
BLOCK_ITEMS = 1024

_PLACES = 1024
_SKETCHED_TOGETHER = 512
_SCORED_AT_ONCE = 4
_NO_KEY = np.iinfo(np.int64).max
_SEPARATOR = textbytes.separators("alphanumeric")


@dataclass
class QueryBlock:
    """Items and their distinct terms: item ``owners[k]`` has the term ``terms[places[k]]``."""

    items: list[str | None]
    owners: np.ndarray
    places: np.ndarray
    terms: np.ndarray


def _term_counts(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms of each text, then every distinct term's text, hash and occurrences."""
    begin, end, first = textbytes.words(buffer, offsets, _SEPARATOR)
    hashes = textbytes.SpanHash(buffer)(begin, end)
    lengths = np.diff(first)
    owners = np.repeat(np.arange(len(lengths)), lengths)
    hashes = hashes[np.lexsort((hashes, owners))]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    start = np.flatnonzero(new)
    return lengths, owners[start], hashes[start], np.diff(np.append(start, len(hashes)))


def _blocks(items: DataFrame, item: str, text: str) -> Iterator[QueryBlock]:
    """The query set in blocks of bounded size; only one is held at a time."""
    rows = items.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).where("text IS NOT NULL")
    count = -(-rows.select("item").distinct().count() // BLOCK_ITEMS)
    block = F.pmod(F.xxhash64("item"), F.lit(max(count, 1)))
    for k in range(count):
        found = rows.where(block == k).distinct().toArrow().combine_chunks()
        names = sorted(set(found["item"].to_pylist()), key=lambda name: (name is None, name or ""))
        number = {name: at for at, name in enumerate(names)}
        owner = np.array([number[name] for name in found["item"].to_pylist()], dtype=np.int64)
        pairs = []
        for chunk in found["text"].chunks:
            for row, buffer, offsets in textbytes.chunks(chunk):
                _, owners, hashes, _ = _term_counts(buffer, offsets)
                pairs.append(np.stack([owner[row + owners].astype(np.uint64), hashes], axis=1))
        distinct = np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), dtype=np.uint64)
        terms, places = np.unique(distinct[:, 1], return_inverse=True)
        yield QueryBlock(names, distinct[:, 0].astype(np.int64), places, terms)


def _collection(documents: DataFrame, text: str, block: QueryBlock) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each queried term."""
    shared = documents.sparkSession.sparkContext.broadcast(block.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        holders, filled, total = np.zeros(len(terms) + 1, dtype=np.int64), 0, 0
        for batch in batches:
            for _, buffer, offsets in textbytes.chunks(batch.column(0)):
                lengths, _, hashes, _ = _term_counts(buffer, offsets)
                filled, total = filled + int((lengths > 0).sum()), total + int(lengths.sum())
                place = np.searchsorted(terms, hashes)
                place[np.append(terms, 0)[place] != hashes] = len(terms)
                holders += np.bincount(place, minlength=len(holders))
        numbers = np.append(np.flatnonzero(holders[:-1]), [-1, -2])
        counts = np.append(holders[numbers[:-2]], [filled, total])
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(counts)], names=["term", "n"])

    counted = documents.select(text).mapInArrow(count, "term long, n long")
    found = {r["term"]: r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    holders = np.zeros(len(block.terms), dtype=np.int64)
    for term, n in found.items():
        if term >= 0:
            holders[term] = n
    return found.get(-1, 0), found.get(-2, 0), holders


class _Searcher:
    """Keeps the best documents of every item among those shown to it."""

    def __init__(self, block: QueryBlock, weights: np.ndarray, filled: int, total: int, best: int) -> None:
        self.filled, self.total, self.best = filled, total, best
        self.terms, self.places, count = block.terms, block.places, len(block.items)
        self.weights = weights[block.places]
        self.first = np.searchsorted(block.owners, np.arange(count + 1))
        self.lookup = np.zeros((_PLACES, count))
        np.add.at(self.lookup, (self._place(self.terms[self.places]), block.owners), self.weights)
        self.demanded = np.ones(count, dtype=np.int64)
        self.found = np.zeros((3, 0), dtype=np.int64)

    @staticmethod
    def _place(hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(_PLACES)).astype(np.int64)

    def show(self, ids: np.ndarray, buffer: np.ndarray, offsets: np.ndarray) -> None:
        lengths, owners, hashes, times = _term_counts(buffer, offsets)
        length_norm = 10 + (90 * lengths * self.filled) // max(self.total, 1)
        impacts = (1_000_000_000 * times) // (1000 * times + 8 * length_norm[owners])
        for low in range(0, len(ids), _SKETCHED_TOGETHER):
            part = slice(*np.searchsorted(owners, [low, low + _SKETCHED_TOGETHER]))
            self._search(ids[low : low + _SKETCHED_TOGETHER], owners[part] - low, hashes[part], impacts[part])

    def _search(self, ids: np.ndarray, owners: np.ndarray, hashes: np.ndarray, impacts: np.ndarray) -> None:
        sketches = np.zeros((len(ids), _PLACES))
        np.maximum.at(sketches, (owners, self._place(hashes)), impacts.astype(np.float64))
        bounds = sketches @ self.lookup

        place = np.searchsorted(self.terms, hashes)
        queried = np.append(self.terms, 0)[place] == hashes
        queried &= place < len(self.terms)
        keys, impacts = owners[queried] * len(self.terms) + place[queried], impacts[queried]
        while True:
            items = np.flatnonzero((bounds >= self.demanded).any(axis=0))
            if not len(items):
                return
            size = min(_SCORED_AT_ONCE, len(ids))
            rows = np.argpartition(-bounds[:, items], size - 1, axis=0)[:size].ravel()
            items = np.tile(items, size)
            promising = bounds[rows, items] >= self.demanded[items]
            rows, items = rows[promising], items[promising]
            bounds[rows, items] = -1
            self._keep(items, self._score(rows, items, keys, impacts), ids[rows])

    def _score(self, rows: np.ndarray, items: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Exact scores of pairs of a document and an item; ``keys`` tell where a term occurs."""
        sizes = self.first[items + 1] - self.first[items]
        pair = np.repeat(np.arange(len(items)), sizes)
        term = np.arange(len(pair)) + np.repeat(self.first[items] - np.cumsum(sizes) + sizes, sizes)
        wanted = rows[pair] * len(self.terms) + self.places[term]
        at = np.searchsorted(keys, wanted)
        there = np.append(keys, -1)[at] == wanted
        scores = np.zeros(len(items), dtype=np.int64)
        np.add.at(scores, pair[there], self.weights[term[there]] * impacts[at[there]])
        return scores

    def _keep(self, items: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge scored documents into the best lists and raise what the full ones demand."""
        found = np.concatenate([self.found, np.stack([items, scores, ids])[:, scores > 0]], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, rank < self.best]
        last = found[:, rank == self.best - 1]
        self.demanded[last[0]] = last[1]


def search(
    documents: DataFrame,
    items: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    best: int = BEST,
) -> DataFrame:
    """The ``best`` documents for each item as ``item, rank, key, score``, all documents searched.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, A-Z as a-z.
    A term's weight falls with the documents that hold it; its impact on a document
    rises with its occurrences and falls with the document's length. Only scores above
    0 count. Equal scores are ranked by key, which is a whole number, null last; rows
    with equal keys each have a rank. Null and empty texts are never found. Rows
    with the same item are one item with the terms of all; null is an item as well.
    """
    spark: SparkSession = documents.sparkSession
    schema = f"{item} string, {key} long, score long"
    found = spark.createDataFrame([], schema)
    for block in _blocks(items, item, item_text):
        filled, total, holders = _collection(documents, text, block)
        weights = [math.floor(1000 * math.log((2 * filled + 2) / (2 * int(n) + 1))) for n in holders]
        shared = spark.sparkContext.broadcast((block, np.array(weights, dtype=np.int64), filled, total, best))
        rows = documents.select(F.col(key).cast("long"), F.col(text))
        found = found.union(rows.mapInArrow(_finder(shared), schema))
    order = Window.partitionBy(item).orderBy(F.desc("score"), F.asc_nulls_last(key))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select(item, "rank", key, "score")


def _finder(shared):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, *statistics = shared.value
        searcher = _Searcher(block, *statistics)
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_KEY).to_numpy()
            for row, buffer, offsets in textbytes.chunks(batch.column(1)):
                searcher.show(ids[row : row + len(offsets) - 1], buffer, offsets)
        items, scores, ids = searcher.found
        names = pa.array([block.items[k] for k in items], type=pa.string())
        keys = pa.array(ids, mask=ids == _NO_KEY)
        yield pa.RecordBatch.from_arrays([names, keys, pa.array(scores)], names=["item", "key", "score"])

    return find


def best_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return search(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))
