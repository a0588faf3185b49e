import os
import random

from carepulse.llm import ranked_search
from conftest import scale_dir
from plain_versions import ranked_documents


def _found(documents, items, **options):
    return sorted(map(tuple, ranked_search.search(documents, items, **options).collect()), key=str)


def test_search_equals_scoring_every_document(spark):
    draw = random.Random(5)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(3000)]
    texts = [None, "", "--", "W1 w1", "é " * 40_000 + "w2"]
    texts += [" ".join(draw.choices(words, k=draw.choice([3, 40, 900]))) for _ in range(900)]
    texts += texts[10:40]
    rows = list(enumerate(texts))
    items = [(f"i{k}", " ".join(draw.choices(words, k=draw.choice([1, 5, 60])))) for k in range(40)]
    items += [("none", "zz"), ("empty", ""), ("accent", "É é")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    queries = spark.createDataFrame(items + [("null", None), items[0]], "item_id string, text string")
    expected = sorted(ranked_documents(rows, items), key=str)
    assert _found(documents, queries) == expected
    assert _found(documents.limit(0), queries) == [] == _found(documents, queries.limit(0))


def test_query_sets_are_searched_in_blocks(spark, monkeypatch):
    folder = scale_dir("odd")
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    at_once = _found(documents, items)
    monkeypatch.setattr(ranked_search, "BLOCK_ITEMS", 15)
    assert _found(documents, items) == at_once
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    assert at_once == sorted(ranked_documents(rows, [(str(r["item_id"]), r["text"]) for r in items.collect()]), key=str)


def test_null_and_repeated_keys_keep_their_rank(spark):
    documents = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (4, "b b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    found = ranked_search.search(documents, items).orderBy("rank").collect()
    assert [r["doc_id"] for r in found] == [3, 3, None]
