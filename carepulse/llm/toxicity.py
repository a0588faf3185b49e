"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and their beginnings, hashed into buckets.
The machine gives each term a weight and each pair of terms an interaction (the
product of two short vectors), so words that only hurt together are recognised.

It is fitted on a bounded sample of labelled documents. Only terms that tell the
two labels apart in that sample take part; most of a long text is neutral.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import textbytes
from carepulse.llm.prefilter import possible_matches

TRAINING_ROWS = 20_000
TERMS = 4096
LEAST_DOCUMENTS = 4
LEAST_EVIDENCE = 35.0

_BUCKET_BITS = 22
_BEGINNINGS = (4, 5, 6, 7, 8)
_SEPARATOR = textbytes.separators("alphanumeric")
_FACTORS = 4
_EPOCHS = 60


@dataclass
class Machine:
    """Fitted parameters: row k of ``weights`` and ``vectors`` belongs to bucket ``terms[k]``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, owners: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
        """Probabilities of ``count`` texts; text ``owners[i]`` has the term in row ``rows[i]``."""
        linear = np.bincount(owners, self.weights[rows], count) + self.bias
        for column in self.vectors.T:
            values = column[rows]
            total = np.bincount(owners, values, count)
            linear += (total**2 - np.bincount(owners, values**2, count)) / 2
        return 1 / (1 + np.exp(-np.clip(linear, -30, 30)))


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """By chunks of texts: first row, number of texts, and each term's text and bucket."""
    for row, buffer, offsets in textbytes.chunks(texts):
        begin, end, first = textbytes.words(buffer, offsets, _SEPARATOR)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        spans = textbytes.SpanHash(textbytes.fold_latin(buffer))
        owners, hashes = [owner], [spans(begin, end)]
        for length in _BEGINNINGS:
            longer = end - begin > length
            start = begin[longer]
            owners.append(owner[longer])
            hashes.append(spans(start, start + length) + np.uint64(length))
        buckets = np.concatenate(hashes) >> np.uint64(64 - _BUCKET_BITS)
        yield row, len(offsets) - 1, np.concatenate(owners), buckets.astype(np.int64)


def _distinct(owners: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((owners << 32) | terms)
    return pairs >> 32, pairs & 0xFFFFFFFF


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, count, owners, buckets in _terms(batch.column(1)):
            owners, buckets = _distinct(owners, buckets)
            ends = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.astype(np.int32)))
            labels = batch.column(0).slice(row, count)
            yield pa.RecordBatch.from_arrays([labels, lists], names=["toxic", "terms"])


def _fit(examples: list[tuple[int, list[int]]], terms: np.ndarray) -> Machine:
    """Fit by gradient steps over all examples, each parameter with its own step size."""
    label = np.array([toxic for toxic, _ in examples], dtype=float)
    owners = np.repeat(np.arange(len(examples)), [len(found) for _, found in examples])
    found = np.array([t for _, each in examples for t in each], dtype=np.int64)
    rows = np.searchsorted(terms, found)
    draw = np.random.default_rng(11)
    count = len(terms)
    parameters = np.zeros((count, 1 + _FACTORS))
    parameters[:, 1:] = draw.normal(0, 0.05, (count, _FACTORS))
    share = min(max(label.mean() if len(label) else 0.0, 1e-4), 1 - 1e-4)
    bias, seen, bias_seen = float(np.log(share / (1 - share))), np.full(parameters.shape, 1e-8), 1e-8
    for _ in range(_EPOCHS if count else 0):
        machine = Machine(terms, bias, parameters[:, 0], parameters[:, 1:])
        error = machine.score(owners, rows, len(label)) - label
        slope = np.zeros_like(parameters)
        slope[:, 0] = np.bincount(rows, error[owners], count)
        for k in range(1, 1 + _FACTORS):
            values = parameters[rows, k]
            total = np.bincount(owners, values, len(label))
            slope[:, k] = np.bincount(rows, error[owners] * (total[owners] - values), count)
        slope += 0.05 * parameters
        seen += slope**2
        parameters -= 0.5 * slope / np.sqrt(seen)
        bias_seen += error.sum() ** 2
        bias -= 0.2 * error.sum() / np.sqrt(bias_seen)
    return Machine(terms, bias, parameters[:, 0].copy(), parameters[:, 1:].copy())


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id") -> Machine:
    """Fit on documents with a label in ``labels(key, toxic)``.

    At most about ``TRAINING_ROWS`` labelled rows are used, drawn by a hash of
    their key. Rows without key, text or label are left out. With no usable row
    the machine gives every text the same low score.
    """
    labels = labels.select(F.col(key).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    labels = labels.where("id IS NOT NULL AND toxic IS NOT NULL").dropDuplicates(["id"])
    count = labels.count()
    if count > TRAINING_ROWS:
        spread = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
        labels = labels.where(spread < TRAINING_ROWS * 1_000_000 // count)
    labels = labels.checkpoint()
    texts = possible_matches(documents.select(key, "text"), key, labels.select("id"))
    examples = (
        texts.where("text IS NOT NULL")
        .join(labels, F.col(key) == F.col("id"))
        .select("toxic", "text")
        .mapInArrow(_term_lists, "toxic int, terms array<int>")
        .checkpoint()
    )
    n, positive = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = positive / n if n else 0.0
    hits = F.col("hits") - F.col("n") * share
    evidence = hits * hits / (F.col("n") * max(share * (1 - share), 1e-9))
    terms = (
        examples.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("hits"))
        .where((F.col("n") >= LEAST_DOCUMENTS) & (evidence >= LEAST_EVIDENCE))
        .orderBy(evidence.desc(), "term")
        .limit(TERMS)
        .collect()
    )
    chosen = np.array(sorted(r["term"] for r in terms), dtype=np.int64)
    wanted = F.array_intersect("terms", F.lit(chosen.tolist()).cast("array<int>"))
    rows = examples.select("toxic", wanted.alias("terms")).collect()
    rows = sorted((r["toxic"], sorted(r["terms"])) for r in rows)
    return _fit(rows, chosen)


def add_score(documents: DataFrame, machine: Machine, name: str = "toxicity") -> DataFrame:
    """Add a score from 0 to 1 for each whole ``text``; null texts count as empty.

    The score depends on nothing but the text. A column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        fitted = shared.value
        slot = np.full(1 << _BUCKET_BITS, -1, dtype=np.int16)
        slot[fitted.terms] = np.arange(len(fitted.terms))
        scores = np.zeros(len(texts))
        for row, count, owners, buckets in _terms(texts):
            rows = slot[buckets]
            known = rows >= 0
            owners, rows = _distinct(owners[known], rows[known].astype(np.int64))
            scores[row : row + count] = fitted.score(owners, rows, count)
        return pa.array(scores)

    return documents.withColumn(name, score("text"))


def _held_out(key: str) -> F.Column:
    """A fifth of all documents, never learnt from, so that scores can be checked."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; those held out were not learnt from."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~_held_out("doc_id"))
    scored = add_score(documents, train(documents, labels), "score")
    return scored.select(
        "doc_id",
        _held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, learnt from all labels."""
    name = "__toxicity"
    scored = add_score(documents, train(documents, labels), name)
    return scored.where(F.col(name) < threshold).drop(name)
