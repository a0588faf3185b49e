"""Language-model scores from logistic mixing of hashed-context bit predictors.

A text is predicted bit by bit, A-Z as a-z, with an end mark after its last byte.
Six predictors look at the last zero to four bytes or at the current word so far, and
at the bits already known of the current byte. Each holds, in a hashed table, how often
either bit followed. Their predictions are added in the logistic domain with weights that a gate selects: the
place of the bit and how often the word so far was seen. A calibration table refines
the sum. The cost of a text is the total of its bits, however long it is.

What the predictors know comes from every training document: Spark counts how often
each byte follows what the predictors see, and the tables, whose size is fixed, are
folded from those counts. The weights are learnt online over the same counts, each
byte being predicted as if it had been seen once less.

Beside it stands a plain word model with add-one smoothing. Its vocabulary grows
with the corpus, so only the most frequent words go to every task; the others are
looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import textbytes

FREQUENT_WORDS = 1 << 18

_LAST_BYTES = 4
_WORD_BITS = 24
_TABLE_BITS = (8, 16, 20, 20, 20, 22)
_PREDICTORS = len(_TABLE_BITS)
_TABLE_STARTS = np.concatenate([[0], np.cumsum(np.left_shift(1, _TABLE_BITS))])
_END = 0xFF
_SEPARATOR = textbytes.separators("visible")
_END_OF_TEXT = -1
_COUNTED_TOGETHER = 1 << 22
_BLOCK_SLOTS = 1 << 16
_LEARNT_TOGETHER = 1 << 10
_STEPS = 24
_TRUST_LEVELS = 10
_MEMO_BITS = 22
_U = np.uint64


def _sights(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and end mark, all that is seen of it as one number.

    From the lowest bits on: the byte, the four before it and a hash of the word
    so far. Also returns where each text starts among them. A text starts after end
    marks, so nothing depends on the text before it.
    """
    count, lengths = len(offsets) - 1, np.diff(offsets)
    stream = np.full(len(buffer) + _LAST_BYTES * (count + 1), _END, dtype=np.uint8)
    stream[np.arange(len(buffer)) + np.repeat(np.arange(1, count + 1) * _LAST_BYTES, lengths)] = buffer
    upper = (stream >= ord("A")) & (stream <= ord("Z"))
    stream = stream + upper * np.uint8(0x20)

    place = np.arange(len(stream))
    word = np.zeros(len(stream), dtype=np.int64)
    word[1:] = np.maximum.accumulate((place + 1) * (_SEPARATOR[stream] | (stream == _END)))[:-1]
    prefix = textbytes.SpanHash(stream)(word, place) >> _U(64 - _WORD_BITS)
    sights = prefix[_LAST_BYTES:] << _U(64 - _WORD_BITS)
    for k in range(_LAST_BYTES + 1):
        sights |= stream[_LAST_BYTES - k : len(stream) - k].astype(np.uint64) << _U(8 * k)

    starts = offsets[:-1] + np.arange(count) * _LAST_BYTES
    kept = np.ones(len(sights), dtype=bool)
    for k in range(1, _LAST_BYTES):
        kept[starts + lengths + k] = False
    return sights[kept], offsets[:-1] + np.arange(count)


def _bit(sights: np.ndarray, place: int) -> np.ndarray:
    return (sights >> _U(7 - place)) & _U(1)


def _slots(sights: np.ndarray, place: int) -> np.ndarray:
    """Table rows, predictors by sights, that speak about the bit at ``place`` of the seen byte."""
    known = (sights & _U(0xFF) | _U(0x100)) >> _U(8 - place)
    slots = np.empty((_PREDICTORS, len(sights)), dtype=np.int64)
    before = sights >> _U(8)
    for k, bits in enumerate(_TABLE_BITS):
        if k > _LAST_BYTES:
            context = before >> _U(8 * _LAST_BYTES)
        else:
            context = before & _U((1 << 8 * k) - 1)
        row = (context << _U(8)) | known
        if k > 1:
            row = textbytes.mix(row) >> _U(64 - bits)
        slots[k] = row.astype(np.int64) + _TABLE_STARTS[k]
    return slots


@dataclass
class MixedContexts:
    """Fitted parameters; ``seen[bit]`` holds how often a bit followed in each slot."""

    seen: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray

    def __getstate__(self) -> dict:
        """Compressed tables: those of a small corpus are mostly empty."""
        return self.__dict__ | {"seen": pa.compress(self.seen.tobytes(), "zstd", asbytes=True)}

    def __setstate__(self, state: dict) -> None:
        shape = 2, int(_TABLE_STARTS[-1])
        size = 2 * shape[0] * shape[1]
        seen = pa.decompress(state["seen"], decompressed_size=size, codec="zstd", asbytes=True)
        self.__dict__.update(state | {"seen": np.frombuffer(seen, dtype=np.uint16).reshape(shape)})

    def mixed(self, sights: np.ndarray, place: int, spare: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Predictors' inputs, gates and mixed logits that the bit at ``place`` is 1.

        ``spare`` is how many times of each sight itself to leave out.
        """
        slots = _slots(sights, place)
        zeros, ones = (table[slots].astype(np.float32) for table in self.seen)
        if spare:
            bit = _bit(sights, place).astype(bool)
            ones = np.maximum(ones - spare * bit, 0)
            zeros = np.maximum(zeros - spare * ~bit, 0)
        inputs = np.log((ones + 0.05) / (zeros + 0.05))
        trust = np.log2(1 + zeros[-1] + ones[-1]).astype(np.int64)
        gates = np.minimum(trust, _TRUST_LEVELS - 1) * 8 + place
        return inputs, gates, (self.weights[gates] * inputs.T).sum(axis=1)

    @staticmethod
    def steps(gates: np.ndarray, logits: np.ndarray) -> np.ndarray:
        """Rows of the calibration table: one for each gate and step of the logit."""
        step = np.clip(np.rint(logits * 2 + _STEPS // 2), 0, _STEPS).astype(np.int64)
        return gates * (_STEPS + 1) + step

    def bits(self, sights: np.ndarray) -> np.ndarray:
        """The cost in bits of each seen byte, given what came before it."""
        cost = np.zeros(len(sights))
        for place in range(8):
            _, gates, logits = self.mixed(sights, place)
            one = 1 / (1 + np.exp(-np.clip(logits, -12, 12)))
            one = (one + self.calibration[self.steps(gates, logits)]) / 2
            cost -= np.log2(np.where(_bit(sights, place) == 1, one, 1 - one))
        return cost


class _TextCosts:
    """Costs of whole texts; those of recently met sights are remembered."""

    def __init__(self, model: MixedContexts) -> None:
        self._model = model
        self._known = np.full(1 << _MEMO_BITS, np.iinfo(np.uint64).max, dtype=np.uint64)
        self._costs = np.zeros(1 << _MEMO_BITS)

    def __call__(self, buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sights, starts = _sights(buffer, offsets)
        places = (textbytes.mix(sights) >> _U(64 - _MEMO_BITS)).astype(np.int64)
        costs = self._costs[places]
        new = np.flatnonzero(self._known[places] != sights)
        if len(new):
            distinct, first, inverse = np.unique(sights[new], return_index=True, return_inverse=True)
            found = self._model.bits(distinct)
            costs[new] = found[inverse]
            # Several sights may want one place; one of them gets it, with its cost.
            at = places[new[first]]
            _, kept = np.unique(at, return_index=True)
            self._known[at[kept]], self._costs[at[kept]] = distinct[kept], found[kept]
        return np.add.reduceat(costs, starts)


def _word_hashes(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's text and hash."""
    begin, end, first = textbytes.words(buffer, offsets, _SEPARATOR)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return owner, textbytes.SpanHash(buffer)(begin, end).view(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and sights with their counts, folded over a few million at a time."""

    def folded() -> Iterator[pa.RecordBatch]:
        for is_word, values in ((True, words), (False, sights)):
            keys, counts = np.unique(np.concatenate(values), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), is_word)), pa.array(keys.view(np.int64)), pa.array(counts)],
                names=["is_word", "key", "n"],
            )

    words, sights, size = [], [], 0
    for batch in batches:
        for _, buffer, offsets in textbytes.chunks(batch.column(0)):
            _, hashes = _word_hashes(buffer, offsets)
            words += [hashes, np.full(len(offsets) - 1, _END_OF_TEXT)]
            sights.append(_sights(buffer, offsets)[0])
            size += len(sights[-1])
            if size >= _COUNTED_TOGETHER:
                yield from folded()
                words, sights, size = [], [], 0
    if size:
        yield from folded()


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counted sights as counts of either bit in the predictors' slots."""
    seen = np.zeros((2, _TABLE_STARTS[-1]), dtype=np.int64)
    for batch in batches:
        sights, counts = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
        for place in range(8):
            bits = _bit(sights, place).astype(np.int64)
            for slots in _slots(sights, place):
                np.add.at(seen, (bits, slots), counts)
    for start in range(0, seen.shape[1], _BLOCK_SLOTS):
        block = seen[:, start : start + _BLOCK_SLOTS]
        if block.any():
            packed = pa.compress(block.tobytes(), "zstd", asbytes=True)
            yield pa.RecordBatch.from_pydict({"start": pa.array([start]), "seen": [packed]})


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum blocks of slots with the same start; counts past 16 bits shrink in proportion."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for start, packed in zip(*(column.to_pylist() for column in batch.columns)):
            slots = min(_BLOCK_SLOTS, int(_TABLE_STARTS[-1]) - start)
            block = pa.decompress(packed, decompressed_size=16 * slots, codec="zstd", asbytes=True)
            sums[start] = sums.get(start, 0) + np.frombuffer(block, dtype=np.int64).reshape(2, slots)
    for start, block in sums.items():
        scale = np.maximum(1, block.max(axis=0) / np.iinfo(np.uint16).max)
        seen = np.rint(block / scale).astype(np.uint16)
        yield pa.RecordBatch.from_pydict({"start": pa.array([start]), "seen": [seen.tobytes()]})


def _slot_counts(sights: DataFrame) -> np.ndarray:
    """How often 0 and 1 followed in every slot.

    Each task folds its sights into a whole table and sends it in compressed blocks.
    """
    schema = "start long, seen binary"
    blocks = sights.mapInArrow(_fold, schema).repartition("start").mapInArrow(_add_up, schema)
    seen = np.zeros((2, _TABLE_STARTS[-1]), dtype=np.uint16)
    for row in blocks.collect():
        block = np.frombuffer(row["seen"], dtype=np.uint16).reshape(2, -1)
        seen[:, row["start"] : row["start"] + block.shape[1]] = block
    return seen


def _learn_weights(sights: DataFrame, start: MixedContexts) -> np.ndarray:
    """The mean of the weights that each task learns online from its sights.

    They are met in the order of a hash: frequent ones first would leave the last steps to rare ones.
    """
    shared = sights.sparkSession.sparkContext.broadcast(start)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        model = MixedContexts(model.seen, model.weights.copy(), model.calibration)
        slopes, met = np.full(model.weights.shape, 1e-3), np.zeros(len(model.weights))
        for batch in batches:
            for low in range(0, len(batch), _LEARNT_TOGETHER):
                part, counts = (batch.column(k).to_numpy()[low : low + _LEARNT_TOGETHER] for k in (0, 1))
                part = part.view(np.uint64)
                for place in range(8):
                    inputs, gates, logits = model.mixed(part, place, spare=1)
                    wrong = _bit(part, place) - 1 / (1 + np.exp(-np.clip(logits, -12, 12)))
                    total = np.bincount(gates, counts, len(met))
                    slope = np.stack(
                        [np.bincount(gates, counts * wrong * x, len(met)) for x in inputs], axis=1
                    ) / np.maximum(total, 1)[:, None]
                    slopes += slope**2
                    model.weights += 0.05 * slope / np.sqrt(slopes)
                    met += total
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(met)), _PREDICTORS)),
                pa.array(np.tile(np.arange(_PREDICTORS), len(met))),
                pa.array(np.repeat(met, _PREDICTORS)),
                pa.array(model.weights.ravel()),
            ],
            names=["gate", "input", "met", "weight"],
        )

    drawn = sights.sortWithinPartitions(F.xxhash64("key"))
    learnt = drawn.mapInArrow(learn, "gate long, input long, met double, weight double").where("met > 0")
    mean = F.sum(F.col("met") * F.col("weight")) / F.sum("met")
    weights = start.weights.copy()
    for row in learnt.groupBy("gate", "input").agg(mean.alias("weight")).collect():
        weights[row["gate"], row["input"]] = row["weight"]
    shared.destroy()
    return weights


def _calibrate(sights: DataFrame, model: MixedContexts) -> np.ndarray:
    """How often the bit was 1 for every gate and step of the mixed logit."""
    shared = sights.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        total, ones = np.zeros((2, len(fitted.calibration)))
        for batch in batches:
            part, counts = (batch.column(k).to_numpy() for k in (0, 1))
            part = part.view(np.uint64)
            for place in range(8):
                _, gates, logits = fitted.mixed(part, place, spare=1)
                step = fitted.steps(gates, logits)
                total += np.bincount(step, counts, len(total))
                ones += np.bincount(step, counts * _bit(part, place), len(total))
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(met), pa.array(total[met]), pa.array(ones[met])], names=["step", "total", "ones"]
        )

    measured = sights.mapInArrow(measure, "step long, total double, ones double")
    calibration = model.calibration.copy()
    for row in measured.groupBy("step").agg(F.sum("total").alias("total"), F.sum("ones").alias("ones")).collect():
        prior = calibration[row["step"]]
        calibration[row["step"]] = (row["ones"] + 8 * prior) / (row["total"] + 8)
    shared.destroy()
    return calibration


@dataclass
class LanguageModel:
    """A fitted model: ``words(key, n)`` are its word counts, of ``tokens`` words in all."""

    mixed: MixedContexts
    words: DataFrame
    tokens: int
    distinct: int


def train(documents: DataFrame) -> LanguageModel:
    """Learn from the whole ``text`` of every document; null texts count as empty.

    Each row counts, repeated ones too. Without any row, every byte costs about the
    same and no word is known.
    """
    counted = (
        documents.select("text")
        .mapInArrow(_count, "is_word boolean, key long, n long")
        .groupBy("is_word", "key")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    words = counted.where("is_word").select("key", "n")
    sights = counted.where("NOT is_word").select("key", "n")
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()

    gates = _TRUST_LEVELS * 8
    logits = (np.arange(_STEPS + 1) - _STEPS // 2) / 2
    model = MixedContexts(
        _slot_counts(sights), np.full((gates, _PREDICTORS), 0.25), np.tile(1 / (1 + np.exp(-logits)), gates)
    )
    model.weights = _learn_weights(sights, model)
    model.calibration = _calibrate(sights, model)
    return LanguageModel(model, words, tokens, distinct)


def _frequent(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words by hash, and their counts."""
    table = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow()
    keys, counts = (table.column(k).to_numpy() for k in (0, 1))
    order = np.argsort(keys)
    return keys[order], counts[order]


def _scorer(shared: Broadcast):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixed, known, counts = shared.value
        costs = _TextCosts(mixed)
        logs = np.log10(counts + 1.0)
        for batch in batches:
            for row, buffer, offsets in textbytes.chunks(batch.column(1)):
                size = len(offsets) - 1
                owner, hashes = _word_hashes(buffer, offsets)
                place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                often = known[place] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
                rare = owner[~often]
                ends = np.searchsorted(rare, np.arange(size + 1)).astype(np.int32)
                columns = [
                    np.bincount(owner, minlength=size) + 1,
                    np.bincount(owner[often], minlength=size),
                    np.bincount(owner[often], logs[place[often]], size).astype(np.float64),
                    costs(buffer, offsets),
                    np.diff(offsets),
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, size),
                        *map(pa.array, columns),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes[~often])),
                    ],
                    names=["id", "n_tokens", "n_known", "logs", "bits", "n_bytes", "rare"],
                )

    return score


def score_texts(documents: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """One row per document with what its whole ``text`` costs; null texts count as empty.

    Columns: the key, ``n_tokens`` (its words and one end), ``n_known`` (those in the training
    text), ``base_score`` and ``score`` (base-10 logarithms of the text's probability
    by the word model and by the mixed contexts), and ``bits_per_byte``, null for empty texts.
    Rows with equal or null keys each keep their row.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((model.mixed, *_frequent(model.words)))
    schema = (
        f"id {documents.schema[key].dataType.simpleString()}, n_tokens long, n_known long, "
        "logs double, bits double, n_bytes long, rare array<long>"
    )
    rows = documents.select(F.col(key).alias("id"), "text").mapInArrow(_scorer(shared), schema).checkpoint()
    rows = rows.withColumn("row", F.monotonically_increasing_id())

    found = (
        rows.select("row", F.explode("rare").alias("key"))
        .join(model.words, "key")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    )
    ends = model.words.where(F.col("key") == _END_OF_TEXT).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    each = float(np.log10(model.tokens + model.distinct + 1))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + float(np.log10(ends + 1))
    return rows.join(found, "row", "left").select(
        F.col("id").alias(key),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0)) + int(ends > 0)).alias("n_known"),
        (logs - F.col("n_tokens") * each).alias("base_score"),
        (F.col("bits") * -float(np.log10(2))).alias("score"),
        F.when(F.col("n_bytes") > 0, F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _held_out(key: str) -> F.Column:
    """A seventh of all documents, never learnt from, so that scores can be checked."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How probable every document's text is; those held out were not learnt from."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = train(documents.where(~_held_out("doc_id")))
    return score_texts(documents, model).select(
        "doc_id",
        _held_out("doc_id").alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )
