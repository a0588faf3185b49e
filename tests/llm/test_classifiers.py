import random

from carepulse.llm import language, toxicity

# Made up for the tests: neutral stand-ins for insults and names of groups.
INSULTS, GROUPS = ["grubbish", "snorkly"], ["lowlanders", "harpists"]


def _toxicity_rows(count, seed):
    """An insult and a group are each harmless; a text with both is toxic."""
    draw = random.Random(seed)
    for k in range(count):
        words = [f"word{draw.randrange(50)}" for _ in range(20)]
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        words += [draw.choice(INSULTS)] * insult + [draw.choice(GROUPS)] * group
        draw.shuffle(words)
        yield k, " ".join(words), int(insult and group)


def test_machine_learns_pairs_of_terms(spark):
    rows = list(_toxicity_rows(600, 1))
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = [(i, toxic) for i, _, toxic in rows] + [(None, 1), (5, None), (10**9, 1)]
    machine = toxicity.train(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
    new = list(_toxicity_rows(300, 2))
    scored = toxicity.add_score(spark.createDataFrame(new, "doc_id long, text string, toxic int"), machine)
    right = sum((r["toxicity"] >= 0.5) == bool(r["toxic"]) for r in scored.collect())
    assert right >= 285


def test_scores_of_odd_texts_and_without_labels(spark):
    texts = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "a" * 3_000_000, "x")]
    documents = spark.createDataFrame(texts, "doc_id long, text string, toxicity string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = toxicity.add_score(documents, toxicity.train(documents, labels)).collect()
    assert len(scores) == 4 and all(0 <= r["toxicity"] <= 0.5 for r in scores)
    assert toxicity.drop_toxic(documents, labels).columns == documents.columns
    assert toxicity.drop_toxic(documents.limit(0), labels).isEmpty()


def _language_rows(count, seed):
    draw = random.Random(seed)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ter"], "cc": ["ção", "nh", "ei", "ra"]}
    for k in range(count):
        name = draw.choice(sorted(syllables))
        words = ("".join(draw.choices(syllables[name], k=3)) for _ in range(draw.randrange(3, 60)))
        yield k, " ".join(words), name


def test_language_of_held_out_texts(spark):
    schema = "doc_id long, text string, lang string"
    known = [*_language_rows(300, 1), (900, None, "aa"), (901, "kalo", None), (902, "", "bb")]
    filters = language.train(spark.createDataFrame(known, schema))
    new = [*_language_rows(200, 2), (997, None, "und"), (998, "", "und"), (999, "12 + 3 = 15!", "und")]
    found = language.add_language(spark.createDataFrame(new, schema), filters).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 200
    assert [r["lang_pred"] for r in found if r["doc_id"] >= 997] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = language.train(spark.createDataFrame([], schema))
    assert {r["lang_pred"] for r in language.add_language(spark.createDataFrame(new, schema), nothing).collect()} == {"und"}


def test_rare_language_is_learnt_from_all_its_texts(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_ROWS", 60)
    rows = [r for r in _language_rows(3000, 5) if r[2] != "cc" or r[0] % 60 == 0]
    filters = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(filters.languages) == ["aa", "bb", "cc"]
    new = spark.createDataFrame(list(_language_rows(150, 6)), "doc_id long, text string, lang string")
    assert language.add_language(new, filters).where("lang = lang_pred").count() >= 145
