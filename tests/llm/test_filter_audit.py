import random
import re
from itertools import permutations

import numpy as np

from carepulse.llm import filter_audit
from plain_versions import VISIBLE


def _failed(text):
    """The filters A to D that a text fails, by their definition."""
    words = VISIBLE.findall(text or "")
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text or "")) > 3 * len(text or ""),
        "D": bool(re.search("[#$%&*|]", text or "")),
    }
    return {name for name, fails in checks.items() if fails}


def _plain_audit(documents, labels):
    """Apply every order of the filters to every document, one after the other."""
    first = {}
    for i, text, _ in documents:
        first[text or ""] = min(i, first.get(text or "", i))
    failed = {i: _failed(text) | ({"E"} if first[text or ""] < i else set()) for i, text, _ in documents}
    rows = {}
    for part in {lang or "" for _, _, lang in documents}:
        members = [i for i, _, lang in documents if (lang or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = list(members)
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                total[name] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(name in failed[i] for i in members) - len(gone),
                    sum(failed[i] == {name} for i in members),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in gone),
                ]
        for key in rows:
            if key[0] == part:
                rows[key].append(total[key[1][key[2] - 1]])
    return rows


def test_audit_equals_applying_every_order(spark):
    draw = random.Random(4)
    texts = [None, "", "  ", "A B", "a\x0bb\x85c", "$", "x " * 30_000]
    for _ in range(120):
        vocabulary = [f"w{k}" for k in range(draw.choice([60, 400]))]
        words = draw.choices(vocabulary, k=draw.choice([150, 250, 300]))
        if draw.random() < 0.3:
            words = [word.upper() for word in words]
        texts.append(" ".join(words) + draw.choice(["", "", " 5 %"]))
    texts += draw.choices(texts, k=60)
    documents = [(i, text, draw.choice(["en", "de", None, ""])) for i, text in enumerate(texts)]
    draw.shuffle(documents)
    labels = {i: (draw.randrange(2), draw.choice([0, 1, None])) for i in range(0, len(texts), 2)}
    found = filter_audit.audit_filters(
        spark.createDataFrame(documents, "doc_id long, text string, lang string").withColumnRenamed("lang", "mask"),
        spark.createDataFrame([(i, *both) for i, both in labels.items()], "doc_id long, quality int, toxic int"),
        part="mask",
    ).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in found} == _plain_audit(documents, labels)
    assert len(found) == 600 * 3


def test_audit_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b", "en"), (1, "a b", "en"), (None, "a b", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(documents.limit(0), labels).isEmpty()
    first = filter_audit.audit_filters(documents, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first["kept"], first["removed"]) == (1, 2)


def test_every_set_of_filters_is_visited():
    masks = np.arange(32)
    counts = np.random.default_rng(1).integers(0, 9, (32, 3))
    for active, found in enumerate(filter_audit._survivors(masks, counts)):
        assert (found == counts[masks & active == 0].sum(axis=0)).all()
