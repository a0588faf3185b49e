import math
import random
from collections import Counter

import numpy as np
import pytest

from carepulse.llm import context_mixing
from plain_versions import visible_words


def _texts(count, seed):
    draw = random.Random(seed)
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi") for b in ("ra", "tu", "") for c in ("s", "n", "ng")]
    return [" ".join(draw.choices(words, k=draw.randrange(1, 80))).capitalize() + "." for _ in range(count)]


@pytest.fixture(scope="module")
def fitted(spark):
    known = [*_texts(300, 1), None, "", "ka ka"]
    return known, context_mixing.train(spark.createDataFrame([(text,) for text in known], "text string"))


def test_word_model_equals_plain_counts(spark, fitted, monkeypatch):
    known, model = fitted
    monkeypatch.setattr(context_mixing, "FREQUENT_WORDS", 12)
    counts = Counter(word for text in known for word in [*visible_words(text), "\n"])
    size, distinct = counts.total(), len(counts)
    assert (model.tokens, model.distinct) == (size, distinct)
    new = [*_texts(50, 2), None, "", "unknown ka unknown", "é" * 200_000, "ka ka"]
    rows = spark.createDataFrame([(k, text, 0) for k, text in enumerate(new)], "doc_id long, text string, row int")
    found = context_mixing.score_texts(rows, model).collect()
    assert len(found) == len(new)
    for row in found:
        tokens = [*visible_words(new[row["doc_id"]]), "\n"]
        expected = sum(math.log10((counts[t] + 1) / (size + distinct + 1)) for t in tokens)
        assert (row["n_tokens"], row["n_known"]) == (len(tokens), sum(t in counts for t in tokens))
        assert row["base_score"] == pytest.approx(expected)


def test_new_text_of_the_same_kind_is_cheap(spark, fitted):
    _, model = fitted
    draw = random.Random(3)
    like = _texts(40, 4)
    unlike = ["".join(draw.sample(text, len(text))) for text in like]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate([*like, *unlike])], "doc_id long, text string")
    cost = {r["doc_id"]: r["bits_per_byte"] for r in context_mixing.score_texts(rows, model).collect()}
    assert all(cost[k] < cost[k + 40] for k in range(40))
    assert np.mean([cost[k] for k in range(40)]) < 1.6


def test_probabilities_of_the_next_byte_add_up(fitted):
    _, model = fitted
    for before in (b"", b"k", b"lo", b"Ka tu", b"\xc3"):
        costs = []
        for byte in range(256):
            if not ord("A") <= byte <= ord("Z"):
                buffer = np.frombuffer(before + bytes([byte]), dtype=np.uint8)
                sights, _ = context_mixing._sights(buffer, np.array([0, len(buffer)]))
                costs.append(model.mixed.bits(sights[-2:-1])[0])
        assert sum(2.0**-cost for cost in costs) <= 1.0001
        assert sum(2.0**-cost for cost in costs) > 0.99


def test_without_training_text(spark):
    model = context_mixing.train(spark.createDataFrame([], "text string"))
    rows = spark.createDataFrame([(None, "ka"), (1, ""), (1, "")], "doc_id long, text string")
    found = context_mixing.score_texts(rows, model).collect()
    assert len(found) == 3
    assert all(r["n_known"] == 0 and r["base_score"] == 0 and r["score"] < 0 for r in found)
