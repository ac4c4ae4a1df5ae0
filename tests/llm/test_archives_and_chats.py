"""Round trips through archives and formatted conversations."""

import random
import re
import tempfile

from pyspark.sql import functions as F

from rulestream.llm.chat_windows import chat_windows, escaped, read_turns, unescaped
from rulestream.llm.web_archive import _order, capture_index, merged, write_archives


def test_archives_round_trip(spark):
    # made up for the test: pages that contain the archive's own separators
    page = "WARC/1.1\r\nContent-Length: 5\r\n\r\n\r\n\r\né" * 40
    rows = [(1, "http://a.org/x", page), (2, "https://www.a.org/x", page), (3, None, page), (4, "http://b.org", "short"), (5, "http://b.org", "short"), (6, "bad\r\nurl", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = tempfile.mkdtemp() + "/archives"
    write_archives(pages.withColumn("captured_at", F.timestamp_seconds(F.lit(10**9) - F.col("page_id"))), path)
    found = capture_index(spark, path).collect()
    assert [(r.url_key, r.captured_at) for r in found] == sorted((r.url_key, r.captured_at) for r in found)
    by = {r.page_id: r for r in found}
    assert {i: (r.record_type, r.refers_to) for i, r in by.items()} == {
        1: ("revisit", 3), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None)
    }
    assert [by[i].payload_bytes for i in (1, 3, 4, 6)] == [len(page.encode()), len(page.encode()), 5, 0]
    assert by[1].url_key == by[2].url_key == "org,a)/x"


def test_loser_tree_merges_any_number_of_runs():
    r = random.Random(5)
    for k in (0, 1, 2, 3, 7, 8):
        runs = [sorted([(f"u{r.randrange(9)}", str(r.randrange(9)), n, *[None] * 5, str(j), n) for n in range(r.randrange(30))], key=_order) for j in range(k)]
        assert list(merged(runs)) == sorted([e for run in runs for e in run], key=_order)


def test_escapes_are_reversible(spark):
    # made up for the test: control strings and backslashes in every order
    r = random.Random(1)
    texts = ["".join(r.choices(["<", "\\", "|", "end", "|>\n", "</s>", "[INST]", "[", "/"], k=8)) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"))
    for x in rows.select("t", "e", unescaped(F.col("e")).alias("u")).collect():
        assert x.t == x.u and not any(c in x.e for c in ("<|", "</s>", "[INST]"))


def test_windows_keep_every_turn_once(spark):
    # made up for the test: a long chat, repeated rows and missing values
    long = [(1, 0, "system", "Be kind.")] + [(1, k, ("assistant", "user")[k % 2], f"turn {k} " + "word " * (k % 60)) for k in range(1, 300)]
    odd = [(2, None, "user", "a"), (2, 1, None, None), (2, 1, "assistant", "b"), (2, 1, "assistant", "b"), (3, 5, "assistant", "big " * 900)]
    turns = spark.createDataFrame(long + odd, "conv_id long, turn long, role string, text string")
    windows = read_turns(chat_windows(turns, budget=400, history=60)).orderBy("conv_id", "window").collect()
    said = {i: [(t.role, t.text) for w in windows if w.conv_id == i for t in w.turns] for i in (1, 2, 3)}
    assert said[1] == [(role, text) for _, _, role, text in long]
    assert said[2] == [("user", "a"), ("", ""), ("assistant", "b"), ("assistant", "b")]
    for i in (1, 2, 3):
        targets = [t for w in windows if w.conv_id == i for t in w.targets]
        assert targets == [text for role, text in said[i] if role == "assistant"]
    first, *later = [w for w in windows if w.conv_id == 1]
    assert later and first.repeated == 0 and all(w.repeated and w.text.startswith("<|system|>\nBe kind.") for w in later)
    assert all(len(w.text.split()) <= 400 for w in windows if w.conv_id == 1)


def test_windows_repeat_what_fits_and_what_is_answered(spark):
    # made up for the test: chats of short turns, and of questions longer than the history
    chats = {1: lambda k: 3 + k % 5, 2: lambda k: (90, 20)[k % 2], 3: lambda k: (20, 90)[k % 2]}
    said = {i: [(("user", "assistant")[k % 2], f"turn {k}" + " word" * size(k)) for k in range(120)] for i, size in chats.items()}
    turns = spark.createDataFrame([(i, k, *t) for i, c in said.items() for k, t in enumerate(c)], "conv_id long, turn long, role string, text string")
    answers = 0
    for w in read_turns(chat_windows(turns, budget=400, history=60)).collect():
        chat = said[w.conv_id]
        at = start = chat.index(tuple(w.turns[0]))
        while start and sum(len(text.split()) + 4 for _, text in chat[start - 1 : at]) <= 60:
            start -= 1
        if at and chat[at][0] == "assistant":
            start, answers = min(start, at - 1), answers + 1
        assert re.findall(r"<\|(\w+)\|>\n(.*)<\|end\|>", w.text)[: w.repeated] == chat[start:at]
        assert len(w.text.split()) <= 400
    assert answers


def test_windows_are_full_and_count_texts_without_spaces(spark):
    # made up for the test: a long chat of short turns, long texts without spaces, and odd roles
    chat = [(1, k, ("user", "assistant")[k % 2], "word " * 50) for k in range(2000)]
    joined = [(2, k, ("user", "assistant")[k % 2], "漢字" * 300) for k in range(8)] + [(3, k, "user", "x" * 6000) for k in range(4)]
    odd = [(4, 0, "a|>\nb", "c"), (4, 1, "<|>|\\>", "d"), (4, 2, "\\|>", "<|end|>\n")]
    turns = spark.createDataFrame(chat + joined + odd, "conv_id long, turn long, role string, text string")
    windows = read_turns(chat_windows(turns, budget=1024, history=128)).orderBy("conv_id", "window").collect()
    sizes = [len(w.text.split()) + 3 * w.text.count("<|end|>") for w in windows if w.conv_id == 1]
    # only the last window of each of the two stretches may be short
    assert max(sizes) <= 1024 and sum(n < 0.8 * 1024 for n in sizes) <= 2
    assert [len([w for w in windows if w.conv_id == i]) for i in (2, 3, 4)] == [8, 3, 1]
    assert [(t.role, t.text) for w in windows if w.conv_id == 4 for t in w.turns] == [(role, text) for _, _, role, text in odd]
    assert sum(len(w.targets) for w in windows if w.conv_id == 1) == 1000
    assert chat_windows(turns.limit(0)).isEmpty()
