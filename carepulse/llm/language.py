"""Language identification with bit-sliced Bloom filters of character n-grams.

Every language has a Bloom filter of the n-grams that are typical of it. The
filters lie side by side: a slot holds one bit per language, so the bits common to
an n-gram's slots name all languages that contain it, in one lookup. A text's
language is the one with most of its n-grams, after subtracting the matches that
the filter's fill would give to any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import textbytes

TRAINING_ROWS = 20_000
LEAST_RATE = 2e-5
TYPICAL_SHARE = 0.4
UNDETERMINED = "und"

_SLOT_BITS = 20
_HASHES = 3
_COUNTED_TOGETHER = 1 << 21


@dataclass
class LanguageFilters:
    """``masks[slot, word]`` has one bit per language; ``chance`` is each false match rate."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray


def _grams(buffer: np.ndarray) -> np.ndarray:
    """Four consecutive bytes from each position on, as one number."""
    wide = buffer.astype(np.uint32)
    grams = np.zeros(max(len(buffer) - 3, 0), dtype=np.uint32)
    for k in range(4):
        grams |= wide[k : k + len(grams)] << np.uint32(8 * k)
    return grams


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    hashed = textbytes.mix(grams.astype(np.uint64) + np.uint64(1))
    low = np.uint64((1 << _SLOT_BITS) - 1)
    return [((hashed >> np.uint64(_SLOT_BITS * k)) & low).astype(np.int64) for k in range(_HASHES)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0)
        for language in languages.unique().to_pylist():
            texts = batch.column(1).filter(pa.compute.equal(languages, language))
            held, size = [], 0
            for _, buffer, offsets in textbytes.chunks(texts):
                folded = textbytes.fold_latin(buffer)
                held.append(_grams(textbytes.spaced_words(folded, offsets[:-1])[0]))
                size += len(held[-1])
                if size >= _COUNTED_TOGETHER:
                    yield _counted(language, held)
                    held, size = [], 0
            if held:
                yield _counted(language, held)


def _counted(language: str, held: list[np.ndarray]) -> pa.RecordBatch:
    grams, counts = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([language] * len(grams), type=pa.string()),
            pa.array(grams.astype(np.int64)),
            pa.array(counts.astype(np.int64)),
        ],
        names=["lang", "gram", "n"],
    )


def train(documents: DataFrame) -> LanguageFilters:
    """Learn from ``text`` and ``lang`` of about ``TRAINING_ROWS`` documents at most.

    Every language has an equal share of them, so a rare one is learnt from all its texts.

    An n-gram belongs to a language if it makes up at least ``LEAST_RATE`` of its
    text and is there at least ``TYPICAL_SHARE`` times as frequent as in the language
    that uses it most. Rows with a null or empty text or language are left out.
    """
    rows = documents.where("lang IS NOT NULL AND text <> ''").select("lang", "text")
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    share = TRAINING_ROWS / max(sizes.count(), 1)
    spread = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    rows = rows.join(F.broadcast(sizes), "lang").where(spread * F.col("rows") < share).drop("rows")
    counts = (
        rows.mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .checkpoint()
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counts.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    rates = rates.where(F.col("rate") >= LEAST_RATE)
    highest = rates.groupBy("gram").agg(F.max("rate").alias("highest"))
    typical = rates.join(highest, "gram").where(F.col("rate") >= TYPICAL_SHARE * F.col("highest"))

    sizes = sorted(((r["total"], r["lang"]) for r in totals.collect()), reverse=True)
    languages = [name for _, name in sizes]
    masks = np.zeros((1 << _SLOT_BITS, max(1, -(-len(languages) // 64))), dtype=np.uint64)
    place = {name: divmod(k, 64) for k, name in enumerate(languages)}
    for row in typical.groupBy("lang").agg(F.collect_list("gram").alias("grams")).toLocalIterator():
        word, bit = place[row["lang"]]
        for slot in _slots(np.array(row["grams"], dtype=np.uint32)):
            masks[slot, word] |= np.uint64(1 << bit)
    fill = [
        float(((masks[:, word] >> np.uint64(bit)) & np.uint64(1)).mean())
        for word, bit in place.values()
    ]
    return LanguageFilters(languages, masks, np.array(fill) ** _HASHES)


def _identify(filters: LanguageFilters, buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Corrected share of each text's n-grams found per language, texts by languages."""
    spaced, starts = textbytes.spaced_words(textbytes.fold_latin(buffer), offsets[:-1])
    grams = _grams(spaced)
    bounds = np.append(starts, len(spaced))
    bounds = np.minimum(bounds, len(grams))
    slots = _slots(grams)
    shares = np.zeros((len(starts), len(filters.languages)))
    counts = np.maximum(np.diff(bounds), 1)
    for word in range(filters.masks.shape[1]):
        column = np.ascontiguousarray(filters.masks[:, word])
        common = column[slots[0]]
        for slot in slots[1:]:
            common &= column[slot]
        for bit, language in enumerate(range(64 * word, min(64 * word + 64, shares.shape[1]))):
            hits = (common >> np.uint64(bit)) & np.uint64(1)
            before = np.concatenate([[0], np.cumsum(hits, dtype=np.int64)])
            found = (before[bounds[1:]] - before[bounds[:-1]]) / counts
            chance = filters.chance[language]
            shares[:, language] = np.maximum(found - chance, 0) / max(1 - chance, 1e-9)
    return shares


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def add_language(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from each whole ``text``.

    Null texts and texts without a letter are undetermined, with score 0. A text
    that matches no language gets the one with most training text, also with score
    0; ties go to the language with more training text. Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], dtype=object)
        best = np.full(len(texts), len(known.languages))
        score = np.zeros(len(texts))
        if known.languages:
            for row, buffer, offsets in textbytes.chunks(texts):
                shares = _identify(known, buffer, offsets)
                here = slice(row, row + len(shares))
                best[here] = shares.argmax(axis=1)
                score[here] = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12)
        letters = np.array([_has_letter(text.as_py()) for text in texts], dtype=bool)
        best[~letters], score[~letters] = len(known.languages), 0.0
        columns = [pa.array(names[best], type=pa.string()), pa.array(score)]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score"])

    found = documents.withColumn("__language", identify("text"))
    return found.withColumns(
        {"lang_pred": F.col("__language.lang_pred"), "score": F.col("__language.score")}
    ).drop("__language")


def _held_out(key: str) -> F.Column:
    """A third of all documents, never learnt from, so that predictions can be checked."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document; those held out were not learnt from."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang")
    filters = train(documents.where(~_held_out("doc_id")))
    predicted = add_language(documents.select("doc_id", "text"), filters)
    return predicted.select("doc_id", _held_out("doc_id").alias("held_out"), "lang_pred", "score")
