"""Find licence statements in documents with a positional index of rare words.

Every licence statement is a short word sequence. Of its words, the two that fewest
documents contain are its anchors. Only where both anchors stand at the distance
that the statement gives them can the statement begin; there its key phrase must
stand word for word. Other words are read for those documents only that have an
anchor at all, and everything runs as column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Statement:
    """A licence wording. ``key`` must be present in full; it is part of ``wording``."""

    label: str
    key: str
    wording: str
    base: bool = False


STATEMENTS = (
    Statement("mit", "mit license", "mit license", base=True),
    Statement("apache", "apache license", "apache license", base=True),
    Statement("gpl", "general public license", "general public license", base=True),
    Statement(
        "mit",
        "permission is hereby granted free of charge",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    Statement(
        "bsd",
        "redistribution and use in source and binary forms",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    Statement(
        "isc",
        "permission to use copy modify and or distribute this software",
        "permission to use copy modify and or distribute this software for any purpose",
    ),
    Statement("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    Statement("lgpl", "lesser general public license", "gnu lesser general public license"),
    Statement("agpl", "affero general public license", "gnu affero general public license"),
    Statement("cc-by", "cc by 4 0", "licensed under cc by 4 0"),
    Statement("cc-by-nc", "cc by nc 4 0", "licensed under cc by nc 4 0"),
    Statement("cc-by-sa", "cc by sa 4 0", "licensed under cc by sa 4 0"),
    Statement("creative-commons", "creative commons attribution", "creative commons attribution"),
)


def _lowered(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(_lowered(text), BREAK), "")


def word_frequencies(documents: DataFrame) -> dict[str, int]:
    """How many documents contain each word of the statements, and the number of documents."""
    known = sorted({word for s in STATEMENTS for word in s.key.split()})
    vocabulary = F.array(*map(F.lit, known))
    found = documents.select(F.explode(F.array_intersect(_words(F.col("text")), vocabulary)).alias("w"))
    counts = {r["w"]: r["n"] for r in found.groupBy("w").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {word: counts.get(word, 0) for word in known}


def _index(frequencies: Mapping[str, int], documents: int) -> tuple[Column, list[str]]:
    """The statements with their anchors as an array column, and all first anchors.

    Statements with a word that no document contains are left out.
    """
    rows, anchors = [], set()
    for statement in STATEMENTS:
        wording, key = statement.wording.split(), statement.key.split()
        if not all(frequencies[word] for word in key):
            continue
        starts = range(len(wording) - len(key) + 1)
        skipped = next(k for k in starts if wording[k : k + len(key)] == key)
        rarest = sorted(set(key), key=lambda w: (frequencies[w], w))[:2]
        anchors.add(rarest[0])
        weights = [math.log1p(documents / (1 + frequencies.get(w, 0))) for w in wording]
        rows.append(
            F.struct(
                F.lit(statement.label).alias("label"),
                F.lit(statement.base).alias("base"),
                F.lit(rarest[0]).alias("rare"),
                F.lit(key.index(rarest[0])).alias("rare_at"),
                F.lit(rarest[-1]).alias("next"),
                F.lit(key.index(rarest[-1])).alias("next_at"),
                F.array(*map(F.lit, key)).alias("key"),
                F.array(*map(F.lit, wording)).alias("wording"),
                F.lit(skipped).alias("skipped"),
                F.array(*map(F.lit, weights)).alias("weights"),
            )
        )
    return F.array(*rows), sorted(anchors)


def _places(statement: Column, words: Column, anchors: Column) -> Column:
    """Where a statement's key phrase stands, with the share of the full wording around it."""

    def starts(word: str, at: str) -> Column:
        here = F.filter(anchors, lambda a: a["word"] == statement[word])
        return F.transform(here, lambda a: a["at"] - statement[at])

    both = F.array_intersect(starts("rare", "rare_at"), starts("next", "next_at"))
    length = F.size(statement["key"])
    right = F.filter(both, lambda p: p >= 0)
    right = F.filter(right, lambda p: F.slice(words, p + 1, length) == statement["key"])

    def agreement(place: Column) -> Column:
        first = place - statement["skipped"]
        matched = F.transform(
            statement["wording"],
            lambda word, k: F.when(
                F.coalesce(F.get(words, first + k) == word, F.lit(False)),
                F.get(statement["weights"], k),
            ).otherwise(0.0),
        )
        total = F.aggregate(statement["weights"], F.lit(0.0), lambda s, w: s + w)
        return F.aggregate(matched, F.lit(0.0), lambda s, w: s + w) / total

    return F.transform(
        right,
        lambda p: F.struct(
            statement["label"].alias("label"),
            statement["base"].alias("base"),
            p.alias("at"),
            agreement(p).alias("share"),
        ),
    )


def find_licenses(documents: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``licenses`` to documents with a ``text``.

    ``licenses`` lists each place of a licence statement: ``label``, ``base`` (one of
    the plain licence names), ``at`` (its first word, from 0) and ``share``, how much
    of the full wording stands there, weighted by rarity. Null and empty texts have
    no words and no place. Columns of these names are replaced.
    """
    frequencies = word_frequencies(documents)
    index, anchors = _index(frequencies, max(frequencies.values(), default=0))
    may_have = F.lit(False)
    for word in anchors:
        may_have = may_have | F.contains("__lowered", F.lit(word))
    wanted = F.array(*map(F.lit, sorted({w for s in STATEMENTS for w in s.key.split()})))
    places = "array<struct<label:string,base:boolean,at:int,share:double>>"
    rows = documents.withColumn("__lowered", F.lower("text")).withColumns(
        {
            "n_words": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
            "__words": F.when(may_have, _words(F.col("text"))),
        }
    )
    if not anchors:
        return rows.withColumn("licenses", F.array().cast(places)).drop("__lowered", "__words")
    numbered = F.transform("__words", lambda w, k: F.struct(w.alias("word"), k.alias("at")))
    rows = rows.withColumn(
        "__anchors", F.filter(numbered, lambda a: F.array_contains(wanted, a["word"]))
    )
    found = F.flatten(
        F.transform(index, lambda s: _places(s, F.col("__words"), F.col("__anchors")))
    )
    found = F.when(F.size("__anchors") > 1, found).otherwise(F.array())
    return rows.withColumn("licenses", F.coalesce(found, F.array()).cast(places)).drop(
        "__lowered", "__words", "__anchors"
    )


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document names."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    base = F.filter("licenses", lambda p: p["base"])
    starts = F.transform("base", lambda p: p["at"])

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{places}.label")), ",")

    score = F.coalesce(F.array_max("licenses.share"), F.lit(0.0))
    return (
        find_licenses(documents)
        .withColumn("base", base)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min(starts).cast("long").alias("first_word"),
            F.array_max(starts).cast("long").alias("last_word"),
            labels("base").alias("base_labels"),
            labels("licenses").alias("labels"),
            F.least(score, F.lit(1.0)).alias("score"),
        )
    )
