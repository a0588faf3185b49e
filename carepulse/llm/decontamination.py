"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

Every run of ``window`` consecutive words of a benchmark item is a pattern (an
item with fewer words is one pattern). A search looks at a block of bytes at a
time: the shift table says how far the next possible occurrence is, positions
in between are never looked at, a block that may end a pattern's head leads to
the bucket of patterns with that suffix, and their bytes are compared with the
text. Many stretches of the text are searched side by side, so each step is one
array operation.

Documents are read once and never shuffled. The patterns of one slice of the
benchmark (``slice_bytes`` of item text at most) go to every task; a larger
benchmark is searched slice after slice in the same way, each slice adding to
the spans that earlier ones found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.llm import textbytes

WINDOW = 10
SLICE_BYTES = 16 << 20

_TABLE_BITS = 20
_LANES = 4096


class PatternSet:
    """Patterns of similar length with their shift table and suffix buckets."""

    def __init__(self, patterns: list[bytes]) -> None:
        self.patterns = patterns
        self.head = min(map(len, patterns))
        self.block = max(1, min(8, self.head // 2))
        self.reach = self.head - self.block + 1
        heads = np.frombuffer(b"".join(p[: self.head] for p in patterns), dtype=np.uint8)
        heads = heads.reshape(len(patterns), self.head)
        self.shift = np.full(1 << _TABLE_BITS, self.reach, dtype=np.int32)
        for at in range(self.reach):
            keys = self._keys(heads, np.full(len(patterns), at), rows=np.arange(len(patterns)))
            np.minimum.at(self.shift, keys, self.reach - 1 - at)
        self.buckets: dict[int, list[int]] = defaultdict(list)
        for number, key in enumerate(keys.tolist()):
            self.buckets[key].append(number)

    def _keys(self, data: np.ndarray, at: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        key = np.zeros(len(at), dtype=np.uint64)
        for k in range(self.block):
            byte = data[at + k] if rows is None else data[rows, at + k]
            key = (key << np.uint64(8)) | byte
        return (textbytes.mix(key) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def find(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (position, pattern number) of every occurrence in ``text``."""
        last = len(text) - self.head
        if last < 0:
            return
        lanes = min(_LANES, last // 64 + 1)
        bounds = np.linspace(0, last + 1, lanes + 1).astype(np.int64)
        at, stop = bounds[:-1].copy(), bounds[1:]
        found: list[np.ndarray] = []
        while len(at):
            shift = self.shift[self._keys(text, at + self.reach - 1)]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            if not going.all():
                at, stop = at[going], stop[going]
        places = np.concatenate(found)
        keys = self._keys(text, places + self.reach - 1)
        raw = text.tobytes()
        for place, key in zip(places.tolist(), keys.tolist()):
            for number in self.buckets.get(key, ()):
                if raw.startswith(self.patterns[number], place):
                    yield place, number


class PassageIndex:
    """All patterns of a benchmark slice, grouped by length, and their items."""

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        owners: dict[bytes, set[str]] = defaultdict(set)
        for item, text in items:
            spaced, _ = textbytes.spaced_words(np.frombuffer(text.encode(), dtype=np.uint8), np.array([0]))
            tokens = spaced.tobytes().split()
            for first in range(max(1, len(tokens) - window + 1) if tokens else 0):
                owners[b" " + b" ".join(tokens[first : first + window]) + b" "].add(item)
        by_length = defaultdict(list)
        for pattern in sorted(owners):
            by_length[len(pattern).bit_length()].append(pattern)
        self.sets = [PatternSet(patterns) for patterns in by_length.values()]
        self.owners = {pattern: sorted(names) for pattern, names in owners.items()}


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def _search(index: PassageIndex, texts: pa.Array) -> tuple[np.ndarray, dict, dict]:
    """Word counts of all texts; word spans and items of those with an occurrence."""
    n_words = np.zeros(len(texts), dtype=np.int64)
    spans: dict[int, set] = defaultdict(set)
    items: dict[int, set] = defaultdict(set)
    for row, buffer, offsets in textbytes.chunks(texts):
        spaced, starts = textbytes.spaced_words(buffer, offsets[:-1])
        is_space = np.concatenate([[0], np.cumsum(spaced == textbytes.SPACE)])
        bounds = np.append(starts, len(spaced))
        n_words[row : row + len(starts)] = is_space[bounds[1:]] - is_space[starts] - 1
        for patterns in index.sets:
            for place, number in patterns.find(spaced):
                text = int(np.searchsorted(starts, place, side="right")) - 1
                begin = int(is_space[place] - is_space[starts[text]])
                pattern = patterns.patterns[number]
                spans[row + text].add((begin, begin + pattern.count(b" ") - 1))
                items[row + text].update(index.owners[pattern])
    return n_words, spans, items


_SPANS = T.ArrayType(
    T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())])
)


def _slices(benchmark: DataFrame, item: str, text: str, slice_bytes: int) -> Iterator[list]:
    """Items by portions of bounded size; one portion at a time reaches the driver."""
    rows = benchmark.where(F.col(text).isNotNull()).select(
        F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text")
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-int(total) // slice_bytes) or 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(count))
    for k in range(count):
        found = rows.where(part == k).distinct().collect()
        yield [(r["item"], r["text"]) for r in found]


def mark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add what each document shares with the benchmark.

    New columns (they replace columns of the same name): ``n_words``;
    ``passage_spans``, the merged word ranges inside occurring windows;
    ``passage_items``, the ids of items with an occurring window, sorted as text.
    Null and empty texts have no words and no spans. Null and wordless items
    match nothing; a null item id counts as the empty string. Equal items and
    equal documents each keep their own row.
    """
    spark: SparkSession = documents.sparkSession
    kept = [c for c in documents.columns if c not in ("n_words", "passage_spans", "passage_items")]
    marked = documents.select(
        *(F.col(f"`{c}`") for c in kept),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(_SPANS).alias("passage_spans"),
        F.array().cast("array<string>").alias("passage_items"),
    )
    for items in _slices(benchmark, item, item_text, slice_bytes):
        shared = spark.sparkContext.broadcast((items, window))
        marked = marked.mapInArrow(_adder(shared, text), marked.schema)
    return marked


def _adder(shared, text: str):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(*shared.value)
        for batch in batches:
            table = {name: batch.column(k) for k, name in enumerate(batch.schema.names)}
            n_words, spans, items = _search(index, table[text])
            old_spans = table["passage_spans"].to_pylist()
            old_items = table["passage_items"].to_pylist()
            for row, found in spans.items():
                known = [(s["begin"], s["end"]) for s in old_spans[row]]
                old_spans[row] = [{"begin": b, "end": e} for b, e in _merge([*known, *found])]
                old_items[row] = sorted({*old_items[row], *items[row]})
            table["n_words"] = pa.array(n_words)
            table["passage_spans"] = pa.array(old_spans, type=table["passage_spans"].type)
            table["passage_items"] = pa.array(old_items, type=table["passage_items"].type)
            yield pa.RecordBatch.from_arrays(list(table.values()), names=list(table))

    return add


def passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document lies inside passages of the benchmark."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    marked = mark_passages(documents, benchmark)
    hit = F.aggregate(
        "passage_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["begin"]
    )
    return marked.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("passage_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "passage_items"), 256).alias("items_sha256"),
        (F.size("passage_spans") > 0).alias("contaminated"),
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with their own columns."""
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(F.lit(0).alias("__row"), *others).alias("others"), "text")
    clean = mark_passages(rows, benchmark).where(F.size("passage_spans") == 0)
    return clean.select(
        *(F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in documents.columns)
    )
