import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from carepulse.llm import chat_windows, html_text, mixing, sharding
from plain_versions import conversation_digests, visible_words


def _documents(spark, count=3000):
    draw = random.Random(4)
    rows = [(k, "w " * int(draw.paretovariate(1.2) * 10), draw.choice("aaab")) for k in range(count)]
    rows += [(count + k, "the same words in each of these", "a") for k in range(count)]
    rows += [(-1, None, None), (-2, "", "c"), (-3, "x y", None), (-3, "x y", None), (None, "z", "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string"), rows


def test_shards_hold_equal_bytes_and_gapless_slots(spark):
    documents, rows = _documents(spark)
    placed = sharding.assign_shards(documents.withColumn("slot", F.lit("clash")), slots=True).collect()
    assert len(placed) == len(rows)
    slots, loads = defaultdict(list), Counter()
    for row in placed:
        assert row["size"] == len((row["text"] or "").encode()) + 1
        slots[row["shard"]].append(row["slot"])
        loads[row["shard"]] += row["size"]
    assert set(slots) == set(range(8))
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert max(loads.values()) <= 1.02 * min(loads.values())
    assert sharding.assign_shards(documents.limit(0), slots=True).isEmpty()


def test_mix_meets_targets_and_repeats_at_most_twice(spark):
    documents, rows = _documents(spark)
    taken, sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(visible_words(text))
    targets = mixing.source_targets(sizes)
    mixed = [tuple(r) for r in mixing.mix(documents).collect()]
    for _, text, source in mixed:
        taken[source] += len(visible_words(text))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= max(2, 0.001 * target)
    most = Counter(rows)
    assert all(n <= 2 * most[row] for row, n in Counter(mixed).items())
    assert sorted(mixed, key=str) == sorted((tuple(r) for r in mixing.mix(documents).collect()), key=str)
    assert mixing.mix(documents.limit(0)).isEmpty()


def test_targets_share_what_full_sources_leave():
    assert mixing.source_targets({"a": 100, "b": 100, None: 100}) == {"a": 200.0, "b": 250 / 3, None: 500 / 3}
    assert mixing.source_targets({}) == {}


def test_conversations_survive_formatting(spark):
    # Made up: turns that imitate the control marks of chat templates.
    marks = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|turn|>user<|text|>", "[\\\\INST] <<SYS>>", "a\nb", "", None]
    draw = random.Random(6)
    turns = []
    for conversation in range(40):
        turns.append((conversation, 0, "system", "be brief"))
        for turn in range(1, draw.randrange(2, 30)):
            text = draw.choice(marks) if draw.random() < 0.4 else "word " * draw.randrange(400)
            turns.append((conversation, turn, draw.choice(["user", "assistant", None]), text))
    turns += [(50, None, "assistant", "first"), (50, 1, "assistant", "again"), (50, 1, "assistant", "again")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat_windows.conversation_digests(rows.repartition(4))
    assert sorted(tuple(r)[:5] for r in found.collect()) == conversation_digests(turns)
    windows = chat_windows.format_windows(rows)
    assert windows.where("formatted NOT LIKE '<|turn|>system<|text|>be brief%' AND conv_id < 50").isEmpty()
    assert chat_windows.conversation_digests(rows.limit(0)).isEmpty()


def test_every_window_has_a_system_turn_that_is_not_the_first_row(spark):
    # Made up: a long conversation with a turn of unknown place, which sorts first.
    turns = [(1, None, "user", "hello"), (1, 0, "system", "be brief")]
    turns += [(1, k, "user" if k % 2 else "assistant", "word " * 300) for k in range(1, 12)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = [r["formatted"] for r in chat_windows.format_windows(rows).collect()]
    assert len(windows) > 2
    assert [w.count("<|turn|>system<|text|>be brief<|end|>") for w in windows] == [1] * len(windows)
    found = chat_windows.conversation_digests(rows)
    assert [tuple(r)[:5] for r in found.collect()] == conversation_digests(turns)


PAGE = """<html><head><title>T</title><style>p {{}}</style></head><body><nav><a>Home</a></nav>
<div class="{box}"><h1>Title &amp; more</h1><p>First   line<br>goes <b>on</b>.</p><div class="ad">Buy</div>
<p>Second &lt;line&gt;</p></div><div id="comments"><p>Nice!</p></div><aside>Side</aside>
<script>var x = "<p>no</p>";</script><footer>Imprint</footer></body></html>"""


def test_main_text_of_pages(spark):
    text = "Title & more\nFirst line goes on.\nSecond <line>"
    pages = [(k, f"https://h.example/{k}", PAGE.format(box=f"post-{k}"), "x") for k in range(5)]
    pages += [(5, None, PAGE.format(box="b"), "x"), (6, "https://h.example", None, "x"), (7, "no url", "", None)]
    pages += [(8, "https://h.example/8", "<p>" * 20_000 + "deep", "x"), (9, "https://g.example", "plain", "x")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(rows).collect()}
    assert found == dict.fromkeys(range(6), text) | {6: "", 7: "", 8: "deep", 9: "plain"}
    assert html_text.extract_text(rows.limit(0)).isEmpty()


def test_page_whose_text_is_not_where_its_host_has_it(spark):
    story = "<body><div class=story><p>{}</p></div></body>"
    pages = [(k, "https://h.example", story.format(f"Long story {k} " * 50)) for k in range(5)]
    pages.append((5, "https://h.example", "<div class=story>One line</div><div class=report>" + "word " * 100 + "</div>"))
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(rows).collect()}
    assert found[5] == "One line\n" + " ".join(["word"] * 100)
    assert found[0] == " ".join(["Long story 0"] * 50)


def test_text_beside_the_main_container_stays_unless_the_host_repeats_it(spark):
    page = (
        "<body><div class=top>Our town paper</div><div class=post><h1>Title {0}</h1><div class=lead>Lead {0}</div>"
        "<div class=body><h2>Summary</h2>{1}</div></div><div class=end>Last part {0}</div></body>"
    )
    long = [" ".join([f"word{k}"] * 200) for k in range(6)]
    pages = [(k, "https://h.example", page.format(k, long[k])) for k in range(6)]
    pages += [(6, "https://h.example", page.format(6, "short")), (7, None, page.format(7, "short"))]
    pages += [(k, "https://copies.example", page.format(8, long[0])) for k in range(8, 14)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"].split("\n") for r in html_text.extract_text(rows).collect()}
    for k in range(6):
        assert found[k] == [f"Title {k}", f"Lead {k}", "Summary", long[k], f"Last part {k}"]
    assert found[6] == ["Title 6", "Lead 6", "Summary", "short", "Last part 6"]
    assert found[7] == ["Our town paper", "Title 7", "Lead 7", "Summary", "short", "Last part 7"]
    assert found[8] == found[13] == ["Our town paper", "Title 8", "Lead 8", "Summary", long[0], "Last part 8"]


def test_copies_stay_together_and_crowded_ranges_are_numbered_in_parts(spark, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED_TOGETHER", 300)
    rows = [(k, f"text {k} " + "x" * 200, k) for k in range(4000)]
    rows += [(k, "copy " * 45, k) for k in range(4000, 4350)] + [(k, None, k) for k in range(4350, 6500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, range int").repartition(6)
    found = sharding.assign_shards(documents.withColumn("text_key", F.lit("kept")), slots=True).toPandas()
    assert {"range", "text_key"} <= set(found.columns) and len(found) == len(rows)
    assert found[found["text"].str.startswith("copy", na=False)]["shard"].nunique() == 1
    for _, shard in found.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.03 * sizes.min()
