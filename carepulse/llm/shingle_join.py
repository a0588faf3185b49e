"""Similarity join of documents on word shingles, as a sparse matrix product.

Rows of the matrix are documents and columns are five-word shingles. The product
of the matrix with itself holds the overlap of every pair; only pairs whose
overlap can reach the threshold are worked out:

* documents with equal shingle sets become one row;
* a document of n shingles keeps only its first ``n - ceil(0.8 n) + 1`` columns,
  rarest first. Two documents that share none of these cannot be similar enough;
* a pair is dropped if one set is too small for the other, or if too few columns
  follow the one that they share;
* shared leading columns are counted, and a pair is dropped if its remaining
  columns could not make up for what is missing;
* the remaining pairs get their full overlap counted.

A column that many documents share is not multiplied out. One of its documents
is compared with the others first; what turns out linked is one component. After
that only pairs across components are compared: with a few documents of each
column, then with more, and with all as soon as few pairs are left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import textbytes
from carepulse.llm.components import connected_components
from carepulse.llm.prefilter import possible_matches, without_matches, without_repeats

SHINGLE_WORDS = 5
PERCENT = 80
COMMON_SHINGLES = 1 << 18
PIVOTS = 8

_SEPARATOR = textbytes.separators("visible")
_COUNTED_TOGETHER = 1 << 21
_FACTORS = textbytes.mix(np.arange(101, 101 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)
_SAME_SET = ["n_shingles", "key_a", "key_b"]


def _word_runs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By chunks of texts: word hashes, hashes of five words from each on, words before each text."""
    for _, buffer, offsets in textbytes.chunks(texts):
        begin, end, first = textbytes.words(buffer, offsets, _SEPARATOR)
        word = textbytes.SpanHash(buffer)(begin, end)
        sums = np.zeros(max(len(word) - SHINGLE_WORDS + 1, 0), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            sums += word[k : k + len(sums)] * _FACTORS[k]
        yield word, textbytes.mix(sums), first


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, sorted; empty for a text without words."""
    for word, shingles, first in _word_runs(texts):
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            count = high - low
            if count >= SHINGLE_WORDS:
                yield np.unique(shingles[low : high - SHINGLE_WORDS + 1])
            elif count:
                short = (word[low:high] * _FACTORS[:count]).sum(dtype=np.uint64)
                yield textbytes.mix(np.array([short + np.uint64(count)]))
            else:
                yield word[:0]


def common_shingles(documents: DataFrame, limit: int = COMMON_SHINGLES) -> np.ndarray:
    """The most frequent shingles with the most frequent last, as sorted-by-hash ranks.

    Only the order of columns follows from this table, never which pairs link, so
    its size is fixed, shingles that are rare in every task are left out and runs
    of words across two texts do no harm.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, shingles, _ in _word_runs(batch.column(0)):
                held.append(shingles)
                size += len(shingles)
                if size >= _COUNTED_TOGETHER:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)

    def repeated(held: list[np.ndarray]) -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts > 2
        return pa.RecordBatch.from_arrays(
            [pa.array(shingles[often].view(np.int64)), pa.array(counts[often].astype(np.int64))],
            names=["shingle", "n"],
        )

    counted = documents.select("text").mapInArrow(count, "shingle long, n long")
    most = counted.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle")
    found = most.limit(limit).select("shingle").toArrow().column(0).to_numpy()
    return found[::-1].view(np.uint64)


def _leading_columns(documents: DataFrame, common: np.ndarray, key: str) -> DataFrame:
    """Per document: set size, a 128-bit key of the set and its leading shingles."""
    order = np.argsort(common)
    shared = documents.sparkSession.sparkContext.broadcast((common[order], order))

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = shared.value
        for batch in batches:
            sizes, keys, heads = [], [], []
            for shingles in _shingle_sets(batch.column(1)):
                size = len(shingles)
                sizes.append(size)
                keys.append(
                    (
                        shingles.sum(dtype=np.uint64),
                        textbytes.mix(shingles ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64),
                    )
                )
                length = size - -(-PERCENT * size // 100) + 1 if size else 0
                if len(known) and size:
                    place = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                    often = known[place] == shingles
                    late = shingles[often][np.argsort(rank[place[often]])]
                    shingles = np.concatenate([shingles[~often], late])
                heads.append(shingles[:length].view(np.int64))
            pairs = np.array(keys, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            ends = np.concatenate([[0], np.cumsum([len(h) for h in heads])]).astype(np.int32)
            values = np.concatenate(heads) if heads else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.array(sizes, dtype=np.int64)),
                    pa.array(pairs[:, 0]),
                    pa.array(pairs[:, 1]),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                ],
                names=["id", "n_shingles", "key_a", "key_b", "head"],
            )

    rows = documents.select(F.col(key).cast("long").alias("id"), "text")
    return rows.mapInArrow(lead, "id long, n_shingles long, key_a long, key_b long, head array<long>")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of pairs ``a, b`` with both texts, those whose full overlap reaches the threshold."""
    for batch in batches:
        linked = []
        for left, right in zip(_shingle_sets(batch.column(2)), _shingle_sets(batch.column(3))):
            overlap = len(np.intersect1d(left, right, assume_unique=True))
            union = len(left) + len(right) - overlap
            linked.append(overlap * 100 >= union * PERCENT)
        yield batch.select(["a", "b"]).filter(pa.array(linked, type=pa.bool_()))


def _promising(pairs: DataFrame, leading: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose shared leading columns leave room for enough overlap.

    Of two sets, the one whose leading columns end first has all other shared
    columns behind them.
    """
    left = leading.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("head").alias("left"))
    right = leading.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("head").alias("right"))
    behind = F.greatest("n_a", "n_b") * PERCENT / 100
    most = F.size(F.array_intersect("left", "right")) + behind
    enough = most * (100 + PERCENT) >= (F.col("n_a") + F.col("n_b")) * PERCENT
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")


def _linked(pairs: DataFrame, leading: DataFrame, documents: DataFrame, key: str) -> DataFrame:
    """The pairs ``a, b`` that are similar enough.

    Texts travel to the pairs rather than shingles: compressed, they are smaller.
    """
    pairs = _promising(pairs, leading).checkpoint()
    members = pairs.select(F.explode(F.array("a", "b")).alias("member")).distinct()
    texts = possible_matches(documents.select(key, "text"), key, members)
    left = texts.select(F.col(key).alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col(key).alias("b"), F.col("text").alias("right"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return joined.mapInArrow(_compare, "a long, b long").checkpoint()


def _can_reach(n_a: str, at_a: str, n_b: str, at_b: str) -> F.Column:
    """Whether sets of these sizes, sharing these columns first, can be similar enough."""
    sizes = F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * PERCENT
    left = F.least(F.col(n_a) - F.col(at_a), F.col(n_b) - F.col(at_b))
    return sizes & (left * (100 + PERCENT) >= (F.col(n_a) + F.col(n_b)) * PERCENT)


def _shared_columns(sets: DataFrame) -> DataFrame:
    """``shingle, id, n, at``: leading columns that at least two rows of ``sets`` share."""
    columns = sets.select("id", F.col("n_shingles").alias("n"), F.posexplode("head").alias("at", "shingle"))
    counts = columns.groupBy("shingle").agg(F.count(F.lit(1)).alias("rows"))
    shared = counts.where("rows > 1").select("shingle").checkpoint()
    return possible_matches(columns, "shingle", shared).join(shared, "shingle").checkpoint()


def _pivots(columns: DataFrame, count: int) -> DataFrame:
    """Up to ``count`` rows of each column, drawn by hash, with their values named ``other_*``."""
    draw = F.xxhash64("id")
    drawn = columns.groupBy("shingle", F.pmod(draw, F.lit(count))).agg(
        F.min(F.struct(draw, "id", "n", "at", "component")).alias("one")
    )
    return _as_others(drawn.select("shingle", "one.*"))


def _as_others(columns: DataFrame) -> DataFrame:
    return columns.select(
        "shingle", *(F.col(name).alias(f"other_{name}") for name in ("id", "n", "at", "component"))
    )


def _component_links(columns: DataFrame, documents: DataFrame, key: str) -> DataFrame:
    """Links between documents that connect all their components.

    ``columns`` has ``shingle, id, n, at`` for every leading column that at least two
    different sets share.
    """
    leading = columns.groupBy("id", "n").agg(F.collect_list("shingle").alias("head")).checkpoint()
    first = columns.groupBy("shingle").agg(
        F.min(F.struct("id", "n", "at")).alias("first"), F.count(F.lit(1)).alias("rows")
    )
    columns = columns.join(first, "shingle")
    pairs = (
        columns.where((F.col("id") > F.col("first.id")) & _can_reach("n", "at", "first.n", "first.at"))
        .select(F.col("id").alias("a"), F.col("first.id").alias("b"))
        .distinct()
    )
    links = _linked(pairs, leading, documents, key)
    columns = columns.where("rows > 2").select("shingle", "id", "n", "at").checkpoint()
    pivots = PIVOTS
    while True:
        labels = connected_components(links)
        labelled = columns.join(labels, F.col("id") == F.col("node"), "left").select(
            "shingle", "id", "n", "at", F.coalesce("component", "id").alias("component")
        )
        groups = labelled.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("members"))
        mixed = (
            groups.groupBy("shingle")
            .agg(
                F.max(F.struct("members", "component")).alias("main"),
                F.sum("members").alias("all"),
            )
            .where(F.col("all") > F.col("main.members"))
            .select("shingle", "all", "main.*")
            .withColumnRenamed("component", "main")
        ).checkpoint()
        across, rows = mixed.agg(F.sum((F.col("all") - F.col("members")) * F.col("all")), F.sum("all")).first()
        if not across:
            return links
        columns = labelled.join(mixed.select("shingle", "main"), "shingle").checkpoint()
        last = across <= pivots * rows
        others = _as_others(columns.where("component <> main")) if last else _pivots(columns, pivots)
        pairs = (
            columns.join(others, "shingle")
            .where("component <> other_component")
            .where(_can_reach("n", "at", "other_n", "other_at"))
            .select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b"))
            .distinct()
        )
        links = links.union(_linked(pairs, leading, documents, key))
        if last:
            return links
        columns = columns.select("shingle", "id", "n", "at")
        pivots *= PIVOTS


def similar_documents(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of 0.8 or more.

    Returns one row per document: the key (a whole number), ``n_shingles`` (size of its set) and
    ``component_id``, the smallest key that links lead to. A document shorter than
    five words is one shingle. Null texts and texts without words have no shingle
    and stand alone. Rows with the same key are the same document to the links;
    each keeps its row. A row with a null key stands alone with a null component.
    """
    common = common_shingles(documents)
    rows = _leading_columns(documents, common, key).checkpoint()
    filled = rows.where("n_shingles > 0 AND id IS NOT NULL").withColumn("row", F.xxhash64("id", *_SAME_SET))
    classes = filled.groupBy(*_SAME_SET).agg(F.min("id").alias("id")).checkpoint()
    copies = filled.select("id", "row", *_SAME_SET).join(classes.withColumnRenamed("id", "one"), _SAME_SET)
    copies = copies.where("id <> one").select("row").checkpoint()
    columns = _shared_columns(without_matches(filled, "row", copies))

    labels = connected_components(_component_links(columns, documents, key))
    classes = classes.join(labels, F.col("id") == F.col("node"), "left").select(
        *_SAME_SET, F.coalesce("component", "id").alias("component_id")
    )
    return rows.join(classes, _SAME_SET, "left").select(
        F.col("id").alias(key),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
    )


def shingle_components(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return similar_documents(documents)


def drop_near_duplicates(documents: DataFrame, key: str = "doc_id") -> DataFrame:
    """Keep one row, the one with the smallest key, of each similar group.

    Keys may repeat or be null: rows are told apart by key and text, and rows that
    agree in both are one document. A null key comes after all others.
    """
    rows = without_repeats(documents.withColumn("__row", F.xxhash64(key, "text")), "__row")
    groups = similar_documents(rows.select("__row", "text"), "__row")
    linked = groups.where("__row <> component_id").select("__row", "component_id").checkpoint()
    heads = linked.select(F.col("component_id").alias("__row"), "component_id").distinct()
    members = linked.union(heads)
    keys = possible_matches(rows.select("__row", F.col(key).alias("key")), "__row", members.select("__row"))
    members = members.join(keys, "__row").checkpoint()
    first = F.min(F.struct(F.col("key").isNull().alias("last"), "key", "__row")).getField("__row")
    kept = members.groupBy("component_id").agg(first.alias("kept")).select("kept")
    spare = without_matches(members.select("__row"), "__row", kept).checkpoint()
    return without_matches(rows, "__row", spare).drop("__row")
