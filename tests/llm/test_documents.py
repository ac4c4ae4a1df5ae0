"""Operators on single documents: round trips, brute force and held-out accuracy."""

import hashlib
import os
import random
import re
import zlib
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulestream.llm import jobs, line_templates
from rulestream.llm.contamination import contaminated, without_contamination
from rulestream.llm.languages import fit_languages, identify_languages
from rulestream.llm.line_templates import _line_counts, drop_recurring_lines
from rulestream.llm.main_text import extract_main_text, main_text
from rulestream.llm.order_fingerprints import add_fingerprint, likeness
from rulestream.llm.packing import pack, sequences, token_pieces
from rulestream.llm.pseudonyms import pseudonymise

TEXT = "doc_id long, text string"


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=5)) for _ in range(n))


def test_recurring_lines_go_and_copies_stay(spark):
    own = [(i, f"{words(i, 30)}\nUpdated on {i} May by admin{i}\n{words(-i - 1, 30)}\nAll rights reserved.") for i in range(5)]
    copy = words(99, 40) + "\n" + words(98, 40)
    rows = [*own, *[(i, copy) for i in range(10, 15)], (20, None), (21, ""), (22, "All rights reserved.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], f"{TEXT}, lines_dropped string")
    found = {r.doc_id: (r.text, r.lines_dropped) for r in drop_recurring_lines(docs).collect()}
    for i, text in own:
        lines = text.split("\n")
        assert found[i] == (f"{lines[0]}\n{lines[2]}", 2)
    assert all(found[i] == (text, 0) for i, text in rows[5:])


def test_boilerplate_goes_from_short_documents_and_copies(spark):
    notice, copy = words(1, 40), f"{words(2, 30)}\n{words(3, 30)}\n{words(4, 30)}"
    rows = [(i, f"{words(50 + i, 10)}\n{notice}") for i in range(12)] + [(i, f"{copy}\n{notice}") for i in range(20, 24)]
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, TEXT)).collect()}
    assert found == {i: text.removesuffix(f"\n{notice}") for i, text in rows}


def test_long_lines_stay_in_the_first_document_and_its_copies(spark):
    passage, own = words(1, 60), [f"{words(10 + i, 40)}\n{words(20 + i, 40)}" for i in range(4)]
    rows = [(7, f"{own[0]}\n{passage}"), (3, f"{passage}\n{own[1]}"), (8, f"{passage}\n{own[1]}")]
    # long lines that differ in a number are different texts
    rows += [(20 + i, f"{words(5, 60)} {i}00 {words(6, 5)}\n{own[i]}") for i in (2, 3)]
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, TEXT)).collect()}
    assert found == dict(rows) | {7: own[0]}


def test_template_with_a_changing_word(spark):
    names = ["ann", "ben", "cleo", "dan"]
    rows = [(i, f"{words(i, 60)}\nThis page was last edited in the spring by {n}") for i, n in enumerate(names)]
    found = drop_recurring_lines(spark.createDataFrame(rows, TEXT)).collect()
    assert [r.lines_dropped for r in found] == [1] * 4


def test_rare_forms_of_a_frequent_line_go(spark):
    names = ["admin"] * 5 + ["ann"]
    rows = [(i, f"{words(i, 60)}\nThis page was last edited in the spring by {n}") for i, n in enumerate(names)]
    found = drop_recurring_lines(spark.createDataFrame(rows, TEXT)).collect()
    assert [r.lines_dropped for r in found] == [1] * 6


def test_an_edited_copy_keeps_its_paragraphs(spark):
    parts = [words(i, 30) for i in range(4)]
    edited = "\n".join(" ".join([*p.split()[:20], "corrected", *p.split()[21:]]) for p in parts)
    rows = [(i, "\n".join(parts)) for i in range(6)] + [(9, f"{edited}\n{words(9, 40)}")]
    found = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows, TEXT)).collect()}
    assert found == dict(rows)


def test_template_with_two_fields_whose_values_recur(spark):
    fields = [(n, s) for n in ["ann", "ben", "cleo", "dan"] for s in ["news", "sport", "travel", "science"]]
    rows = [(i, f"{words(i, 60)}\nThis page was last edited by {n} for the {s} desk of our paper") for i, (n, s) in enumerate(fields)]
    found = drop_recurring_lines(spark.createDataFrame(rows, TEXT)).collect()
    assert [r.lines_dropped for r in found] == [1] * 16


def test_repeated_rows_count_as_one_document(spark):
    rows = [(i, f"text {'abcd'[i]} of its own\nall rights reserved") for i in (0, 0, 0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["lines_dropped"] for r in drop_recurring_lines(docs).collect()} == {0}
    more = docs.union(spark.createDataFrame([(2, "text c of its own\nall rights reserved")], docs.schema))
    assert [r["lines_dropped"] for r in drop_recurring_lines(more).collect()] == [1] * 5


def test_lines_are_counted_in_one_shuffle(spark, capsys):
    lines = spark.range(9).selectExpr("id % 2 leaf", "id % 3 line", "id key_a", "1 key_b", "id doc_id", "9 size", "false long")
    _line_counts(lines).explain()
    assert len(re.findall(r"Exchange hashpartitioning", capsys.readouterr().out)) == 1


def test_copied_lines_are_compared_in_one_row_each(spark, monkeypatch):
    rows, write = {}, line_templates.written

    def counted(df, name):
        table = write(df, name)
        rows[name] = table.count()
        return table

    monkeypatch.setattr(line_templates, "written", counted)
    shared = [words(i, 60) for i in range(6)]
    texts = ["\n".join([*shared, words(100 + i, 20)]) for i in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXT)
    assert [(r.text, r.lines_dropped) for r in drop_recurring_lines(docs).orderBy("doc_id").collect()] == [(t, 0) for t in texts]
    assert rows["line_company"] == 4 * len(shared)


def test_languages_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = jobs.document_languages(spark, folder)
    labels = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = found.join(labels, "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_language(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "12 !?", "en"), (4, "the word", "en")], f"{TEXT}, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "en"}
    assert identify_languages(docs, fit_languages(docs.limit(0))).where("lang_pred != 'und'").isEmpty()


def test_packed_ids_are_the_tokenizer_s(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " ", "a  b", "a   b \n\n c ", "it's <|endoftext|> é　ß", "a <|endoftext|> b", "tab\t \tend  ", "x" * 3000, *[words(i, 9 * i) for i in range(40)]]
    docs = spark.createDataFrame(list(enumerate(texts)), TEXT)
    packed = pack(token_pieces(docs, path, 64, with_ids=True), 64, task_pieces=50).cache()
    tokenizer = Tokenizer.from_file(path)
    pieces = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(pieces.setdefault(r.doc_id, [])) and len(r.ids) == r.length
        assert r.piece == 0 or r.length == 64
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id] += r.ids
    assert pieces == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    made = sequences(packed).collect()
    assert sum(len(r.ids) for r in made) == sum(map(len, pieces.values())) and max(len(r.ids) for r in made) <= 64
    assert len(made) <= 1.1 * sum(map(len, pieces.values())) / 64 + 2


@pytest.mark.parametrize("article", ["div", "article"])
def test_main_text(article):
    long = "A sentence of the story that is long enough to count. " * 3
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><ul class="nav-menu"><li>Home</ul>
    <{article}><h1>Fish &amp; chips</h1><p>{long}<br>More</p><div class="ad">Buy</div><p>So.</p><p>{long}</p></{article}>
    <div id="comments"><p>{long}</p></div><form>Name</form><script>if (a < b) x("</p>")</script><footer>(c)</footer></body>"""
    plain = " ".join(long.split())
    assert main_text(page) == f"Fish & chips\n{plain} More\nSo.\n{plain}"


@pytest.mark.parametrize("article", ["div", "article"])
def test_names_that_only_contain_a_marked_word(article):
    long = " ".join(["A sentence of the story that is long enough to count."] * 3)
    page = f"""<body><form id="search"><div class="content has-sidebar"><div class="right-sidebar"><{article}><h1>Fish</h1><p>{long}</p>
    <h2 id="related-work">Related work</h2><p>Cod.</p><h2 id="search">Search</h2><section id="search-methods"><p>Nets.</p></section>
    <div class="ad-slot top">Buy</div></{article}></div></div></form><div class="main-nav">Home</div></body>"""
    assert main_text(page) == f"Fish\n{long}\nRelated work\nCod.\nSearch\nNets."


def test_adverts_do_not_end_the_main_text():
    long, ad = " ".join(["A sentence of the story that is long enough to count."] * 3), '<div class="ad">Buy</div>'
    page = f"<body><h1>Fish</h1>{ad}<p>{long}</p>{ad}<p>So.</p>{ad}<p>{long}</p>{ad}<p>The end.</p></body>"
    assert main_text(page) == f"Fish\n{long}\nSo.\n{long}\nThe end."


def test_inline_parts_do_not_split_a_paragraph():
    long = " ".join(["A sentence of the story that is long enough to count."] * 3)
    page = f"""<article><p>One <button>b</button> two <a class="share" href="#">Share</a>three</p><p>{long}</p>
    <p>As <math><mi>x</mi><mo>=</mo><mn>2</mn></math>, we <span class="search">search</span>.</p><p><span class="ad">Buy</p><p>End.</p></article>"""
    assert main_text(page) == f"One two three\n{long}\nAs x=2, we search.\nEnd."


def test_windows_choose_among_articles_and_leave_out_links():
    long = " ".join(["A sentence of the story that is long enough to count."] * 3)
    teaser = "<article><a href='/x'>Another story that has a long headline of its own, and a summary to read on</a></article>"
    page = f"<body>{teaser}<article><h1>Fish</h1><p>{long}</p></article><article><p>{long}</p><p>So.</p></article>{teaser}{teaser}</body>"
    assert main_text(page) == f"Fish\n{long}\n{long}\nSo."
    links = "".join(f"<div><a href='/{i}'>A section of this site with number {i}</a></div>" for i in range(9))
    assert main_text(f"<body>{links}<h1><a href='/'>Fish</a></h1><p>{long}</p><p>So.</p>{links}</body>") == f"Fish\n{long}\nSo."


def test_very_long_page():
    blocks = [f"Block {i} says something." for i in range(50_000)]
    page = f"<article>{''.join(f'<p>{b}</p><div class=ad>Buy</div>' for b in blocks)}</article>"
    assert main_text(page) == "\n".join(blocks)


def test_pages_without_text(spark):
    pages = spark.createDataFrame([(1, None, 5), (2, "", 6), (3, "<p", 7), (3, "<p", 7)], "page_id long, html string, n_chars int")
    assert [(r.page_id, r.text, r.n_chars) for r in extract_main_text(pages).collect()][:2] == [(1, "", 0), (2, "", 0)]


def test_order_fingerprints(spark):
    a = words(1, 300).split()
    texts = [a, a, a[:150] + words(2, 150).split(), sorted(a), words(3, 300).split(), ["same"] * 300, [""], None]
    rows = [(i, t and " ".join(t)) for i, t in enumerate(texts)]
    marked = add_fingerprint(spark.createDataFrame(rows, TEXT), "text", "f").cache()
    both = marked.join(marked.selectExpr("doc_id as other", "f as g"), F.col("doc_id") <= F.col("other"))
    like = {(r.doc_id, r.other): r.l for r in both.select("doc_id", "other", likeness("f", "g").alias("l")).collect()}
    assert all(like[i, i] == 1 for i in range(8)) and like[0, 1] == 1 and like[6, 7] == 1
    assert 0.1 < like[0, 2] < 0.8 and like[0, 3] < 0.2 and like[0, 4] < 0.2 and like[0, 5] < 0.2


def test_order_in_short_texts_and_texts_without_spaces(spark):
    short = [words(k, 40).split() for k in range(40)]
    joined = [words(k, 60).replace(" ", "") for k in range(40)]
    pairs = [(0, " ".join(t), " ".join(t[20:] + t[:20])) for t in short] + [(1, t, t[:150] + "z" + t[151:]) for t in joined]
    marked = add_fingerprint(add_fingerprint(spark.createDataFrame(pairs, "kind int, a string, b string"), "a", "f"), "b", "g")
    like = {r.kind: r.l for r in marked.groupBy("kind").agg(F.avg(likeness("f", "g")).alias("l")).collect()}
    assert 0.5 < like[0] < 0.75 and like[1] > 0.9


def one_key(spark, key="secret"):
    return spark.createDataFrame([(key,)], "key string")


def test_pseudonyms_do_not_depend_on_spelling(spark):
    # made up for the test: numbers from public examples, no real person's data
    same = [
        ["+1 212 555 0101", "+1-212-555-0101", "+12125550101", "+1 (212) 555-0101"],
        ["Jane.Doe@Example.com", "jane.doe@example.com"],
        ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000"],
        ["GB82 WEST 1234 5698 7654 32", "GB82WEST12345698765432"],
        ["2001:db8::1", "2001:0DB8:0:0:0:0:0:1"],
        ["5 March 1980", "March 5, 1980", "5 Mar 1980"],
    ]
    rows = [(k, f"So {v} it is") for k, values in enumerate(same) for v in values]
    docs = spark.createDataFrame([*rows, (9, "at 12:30:45, std::dec and DE89 3704 0044 0532 0130 01")], TEXT)
    out = pseudonymise(docs, one_key(spark))
    found = {}
    for r in out.collect():
        found.setdefault(r.doc_id, []).append(r.text.removeprefix("So ").removesuffix(" it is"))
    assert found.pop(9) == ["at 12:30:45, std::dec and DE89 3704 0044 0532 0130 01"]
    for k, new in found.items():
        assert not set(new) & set(same[k])
    assert all(len({re.sub(r"[\W_]", "", v) for v in found[k]}) == 1 for k in range(5))
    for new in (found[2][1], found[3][1]):
        assert int("".join(str(int(c, 36)) for c in new[4:] + new[:4])) % 97 == 1
    days = {datetime.strptime(v, f) for v, f in zip(found[5], ("%d %B %Y", "%B %d, %Y", "%d %b %Y"))}
    assert len(days) == 1


def test_pseudonyms_need_a_key_and_do_not_show_it(spark):
    docs = spark.createDataFrame([(1, "born 1980-02-29")], TEXT)
    for keys in (one_key(spark).limit(0), one_key(spark, None), one_key(spark, ""), one_key(spark).union(one_key(spark))):
        with pytest.raises(Exception, match="one key"):
            pseudonymise(docs, keys).collect()
    plan = pseudonymise(docs, one_key(spark, "plainly"))._jdf.queryExecution().toString()
    assert "plainly" not in plan and hashlib.sha256(b"plainly").hexdigest() not in plan


def test_pseudonyms_keep_formats_and_links(spark):
    # made up for the test: no real person's data
    rows = [
        (1, "Card 4111 1111 1111 1111, born 1980-02-29, call +1 (212) 555-0101."),
        (2, "4111111111111111 again; 10.0.0.1 wrote to jane.doe7@mail.example.com"),
        (3, "Not a card 4111111111111112, not a date 2001-02-29, not an address 300.1.1.1"),
        (4, None),
        (5, ""),
    ]
    found = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, TEXT), one_key(spark)).collect()}
    first = re.fullmatch(r"Card (\d{4} \d{4} \d{4} \d{4}), born (\d{4}-\d\d-\d\d), call \+1 \(\d{3}\) \d{3}-\d{4}\.", found[1].text)
    second = re.fullmatch(r"(\d{16}) again; \d+\.\d+\.\d+\.\d+ wrote to [a-z]{4}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com", found[2].text)
    assert first and second and first[1].replace(" ", "") == second[1] != "4111111111111111"
    digits = [int(c) for c in reversed(second[1])]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert [found[i].n_replaced for i in range(1, 6)] == [3, 3, 0, 0, 0]
    assert all(found[i].text == text for i, text in rows[2:])


def test_long_credentials_are_replaced_to_their_end(spark):
    # made up for the test: random letters, no real credentials
    secrets = [words(k, n // 5).replace(" ", "") for k, n in enumerate((10, 200, 1000, 100_000))]
    docs = spark.createDataFrame([(i, f'token={s}, "next" word') for i, s in enumerate(secrets)], TEXT)
    found = {r.doc_id: r for r in pseudonymise(docs, one_key(spark)).collect()}
    for i, s in enumerate(secrets):
        new = re.fullmatch(r'token=([a-z]+), "next" word', found[i].text)[1]
        assert found[i].n_replaced == 1 and len(new) == len(s)
        assert all(new[k : k + 10] != s[k : k + 10] for k in range(0, len(s), 10))


def test_dates_are_permuted_without_collisions(spark):
    days = spark.range(20_000).selectExpr("id as doc_id", "cast(date_add(date'1950-01-01', cast(id as int)) as string) as text")
    assert pseudonymise(days, one_key(spark)).select("text").distinct().count() == 20_000


def test_contamination_equals_brute_force(spark):
    items = [(i, words(i, 20 + i)) for i in range(12)] + [(50, None), (51, "three short words")]
    docs = [(i, f"{words(500 + i, 3000)} {t.upper()}, {words(600 + i, 50)}") for i, t in items[:12]]
    half = [(100 + i, f"{words(700 + i, 80)} {' '.join(t.split()[: len(t.split()) // 2])}") for i, t in items[:12]]
    rows = [*docs, *half, (200, None), (201, "Three short, words!"), (202, "")]
    table, bench = spark.createDataFrame(rows, TEXT), spark.createDataFrame(items, "item_id long, text string")
    found = contaminated(table, bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, i) for i in range(12)} | {(201, 51)}
    assert without_contamination(table, bench).count() == len(rows) - 13


def test_long_lines_that_differ_in_a_number_stay(spark):
    """Only exact wording counts for text of more than fifty words."""
    passage = " ".join(f"word{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(60))
    rows = [(i, f"Own text of document {i}\n{passage} in the year {1900 + i} ended.") for i in range(6)]
    found = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(f"year {1900 + r.doc_id}" in r.text for r in found)
