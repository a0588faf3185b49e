import random

from carepulse.llm import decontamination, licenses
from plain_versions import base_licenses, passages


def _documents(items):
    draw = random.Random(9)
    texts = [None, "", "...", "short item", "SHORT-item, twice: short item"]
    for k in range(60):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(1, 300))]
        source = draw.choice(items)[1] or "x"
        start = draw.randrange(len(source.split()))
        words[draw.randrange(len(words)) :] = source.split()[start : start + draw.randrange(5, 30)]
        texts.append((" " if k % 2 else ", ").join(words).upper() if k % 3 else " ".join(words))
    texts.append("é " * 50_000 + "short item")
    return list(enumerate(texts))


def test_passages_equal_search_of_every_window(spark):
    draw = random.Random(2)
    items = [(f"i{k}", " ".join(f"w{draw.randrange(400)}" for _ in range(40))) for k in range(20)]
    items += [("short", "short item"), ("copy", items[0][1]), ("none", None), ("empty", " - ")]
    rows = _documents(items)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    expected = {r[0]: r for r in passages(rows, items)}
    for slice_bytes in (500, 1 << 20):
        marked = decontamination.mark_passages(documents, benchmark, slice_bytes=slice_bytes).collect()
        assert len(marked) == len(rows)
        for row in marked:
            _, n_words, n_hit, n_items, _, _ = expected[row["doc_id"]]
            assert row["n_words"] == n_words
            assert sum(s["end"] - s["begin"] for s in row["passage_spans"]) == n_hit
            assert len(row["passage_items"]) == n_items
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in expected.items() if not r[5]}
    assert decontamination.mark_passages(documents.limit(0), benchmark).isEmpty()
    assert decontamination.drop_contaminated(documents, benchmark.limit(0)).count() == len(rows)


def test_licence_places_equal_plain_search(spark):
    texts = [
        None, "", "MIT License", "the mit-license; mit license", "commit license", "GNU General Public License v3",
        "Apache License, Version 2.0 or MIT license", "lesser general public license", "mit " * 3000 + "license",
        "Permission is hereby granted, free of charge, to any person", "license mit", "é" * 100 + " apache license",
    ]
    rows = [(k, text, "clash") for k, text in enumerate(texts)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, licenses string"))
    by_id = {r["doc_id"]: r for r in found.collect()}
    for k, text in enumerate(texts):
        places = [p for p in by_id[k]["licenses"] if p["base"]]
        starts = [p["at"] for p in places]
        labels = ",".join(sorted({p["label"] for p in places}))
        got = by_id[k]["n_words"], len(starts), min(starts, default=None), max(starts, default=None), labels
        assert got == base_licenses(text), text
    assert {p["label"] for p in by_id[9]["licenses"]} == {"mit"}
    assert {p["label"] for p in by_id[7]["licenses"]} == {"gpl", "lgpl"}
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
