"""Quality, URL, page text, licence and personal-data operators on small and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from wordcensus.llm import disclosure, licences, main_text, quality, url_filter
from wordcensus.plans.tables import read_table

DOCS = "doc_id long, text string, accepted string"


def test_quality_on_held_out_ratings(spark, data_root):
    root = f"{data_root}/sf0.1"
    docs, ratings = read_table(spark, root, "documents"), quality.rated_documents(read_table(spark, root, "labels"))
    model = quality.fit_quality(docs, ratings.where("doc_id % 3 <> 0"), 3)
    rows = quality.score_quality(docs, model, quality.SOUND).join(ratings.where("doc_id % 3 = 0"), "doc_id").select("accepted", "grade").collect()
    sound, rest = [r.accepted for r in rows if r.grade == quality.SOUND], [r.accepted for r in rows if r.grade != quality.SOUND]
    assert sum(sound) >= 0.98 * len(sound) and sum(rest) <= 0.1 * len(rest), (sum(sound), len(sound), sum(rest), len(rest))
    assert list(model.thresholds) == sorted(model.thresholds)


def test_quality_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", None), (2, "good " * 50_000, "x"), (2, "good " * 50_000, "x")], DOCS)
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert quality.fit_quality(docs, none, 3) is None
    free = quality.score_quality(docs, None, 2)
    assert free.columns == [*docs.columns, "expected_grade", "tail_probability", "accepted_2"] and free.where("accepted_2").count() == 4
    model = quality.fit_quality(docs, spark.createDataFrame([(1, 0), (2, 2), (3, None)], none.schema), 3)
    scored = quality.score_quality(docs, model, 2)
    assert scored.count() == 4 and scored.where("doc_id = 2").distinct().count() == 1
    assert quality.score_quality(docs.limit(0), model, 2).count() == 0


def test_url_rules_and_words(spark):
    cases = {
        "http://a.Example.NET/en/x?free=casino": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://notexample.net": ("notexample.net", "", None, "allow"),
        "https://x.org/fr/casino": ("x.org", "/fr/casino", "org/fr/", "allow"),
        "https://x.org/casino": ("x.org", "/casino", None, "block"),
        "https://sussex.org/adults": ("sussex.org", "/adults", None, "allow"),
        "https://x.org/free": ("x.org", "/free", None, "allow"),
        "https://x.org/free-free": ("x.org", "/free-free", None, "allow"),
        "https://x.org/free-b%65ts": ("x.org", "/free-b%65ts", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = url_filter.judge_urls(spark.createDataFrame([(u, 1) for u in cases], "url string, host int")).collect()
    assert {r.url: (r.host_2, r.path, r.rule, r.verdict) for r in rows} == cases


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>'</p>'</script></head><body><nav><a href=/>Home</a></nav><!-- <p>no</p> -->"
        "<article class=post><h1>A &amp; B</h1><p>One<br>two <b>th</b>ree.&nbsp;<p>x<div class='comments'><p>I agree with all of this text</p></div></article>"
        "<div class=\"ad\">Buy this now</div><footer>F</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<p", 0)], "page_id int, url string, html string, text int")
    rows = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    assert rows[1] == ("A & B\nOne two three.\nx", 22)
    assert rows[2] == rows[3] == ("", 0)


def test_article_in_marked_containers(spark):
    tree = main_text.train_tree(spark)
    article = f"<p>{main_text._LONG}</p><p>It was calm.</p>"
    text = f"{main_text._LONG}\nIt was calm."
    for page in (
        f"<main class='has-sidebar'>{article}</main>", f"<div class='content-sidebar-wrap'><article>{article}</article></div>",
        f"<div id=menu-open><article class='post share'>{article}</article><div class='sidebar'>{main_text._LONG}</div></div>",
        f"<form id='page'><main>{article}</main></form>", f"<svg class='x'/><article><math/>{article}<svg><text>no</text></svg></article>",
        f"<article>{article}<section class='comments'><article>{main_text._LONG}</article></section></article>",
        f"<article>{article}</article><aside><article>{main_text._LONG}</article></aside>",
    ):
        assert main_text.main_text(page, tree) == text, page
    assert main_text.main_text(f"<div class='page has-sidebar'><p>{main_text._LONG}</p></div>", tree) == main_text._LONG


@pytest.mark.parametrize("wrapper", [
    "<div class='header-fixed'>", "<div class='sticky-header'>", "<div class='layout-sidebar-right'>", "<form id='main-form'>", "<div>", "<object data=x><div>", "<button><div>",
])
def test_page_without_article(spark, wrapper):
    # A page made up for the test; an object or button without an end tag holds nothing.
    long = "At noon the market was full of people who had come from the hills to sell wool, and the inns had no bed left for the night."
    page = (
        "<nav><a href='/'>Home</a></nav>" + wrapper + f"<h1>Market day</h1><p>{long}</p><p>It rained.</p><ul><li>Wool</li><li>Two goats</li></ul>"
        f"<p>{long}</p><div class='cookie-notice'>We use cookies on this page to count our readers</div>" + ("</form>" if "form" in wrapper else "</div>") + "<div>Imprint</div>"
    )
    want = f"Market day\n{long}\nIt rained.\nWool\nTwo goats\n{long}"
    assert main_text.main_text(page, main_text.train_tree(spark)) == want


def test_headline_in_the_header_of_an_article(spark):
    page = (
        "<header class='site-header'>The Daily</header><article><header class='entry-header'><h1>Wool</h1></header><p>Dear.</p><button>Like<p>Also this.</p>"
        "<button>Share</button><form><p>Your name</p></form></article>"
    )
    assert main_text.main_text(page, main_text.train_tree(spark)) == "Wool\nDear.\nLike\nAlso this."


def test_pages_empty_repeated_and_very_long(spark):
    tree_page = "<article>" + "<p>one two</p>" * 100_000 + "</article>"
    pages = spark.createDataFrame([(1, None, tree_page), (2, "u", "<article>x</article>"), (2, "u", "<article>x</article>")], "page_id int, url string, html string")
    found = sorted((r.page_id, r.n_chars) for r in main_text.extract_main_text(pages).collect())
    assert found == [(1, 799_999), (2, 1), (2, 1)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_licences_own_and_inherited(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.txt", "text"), (3, "a/b/d.txt", "By me.\nLicensed under the Apache License, Version 2.0.\nEnd"),
        (4, "ab/c.txt", None), (5, None, "text"), (6, "a/b/COPYING", "Licensed under CC BY-NC 4.0."), (7, "a/e/f/g.txt", ""),
    ]
    found = licences.scan_licences(spark.createDataFrame(files, "doc_id int, path string, text string"))
    assert "Python" not in found._jdf.queryExecution().toString()
    assert {r.doc_id: (r.licence, r.basis, r.licence_folder) for r in found.collect()} == {
        1: ("MIT", "own", None), 2: ("CC-BY-NC", "inherited", "a/b"), 3: ("Apache-2.0", "own", None), 4: (None, "none", None),
        5: (None, "none", None), 6: ("CC-BY-NC", "own", None), 7: ("MIT", "inherited", "a"),
    }
    zlib = "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software."
    files = [(1, "LICENSE", "Released under the MIT License."), (2, "vendor/z/LICENSE", zlib), (3, "vendor/z/a.c", "int a;"), (4, "vendor/y/COPYING", "Ask Quendrix."),
             (5, "vendor/y/b.c", ""), (6, "vendor/x/NOTICE", "Thanks to all."), (7, "vendor/x/c.c", ""), (8, "vendor/w/LICENSE", None)]
    found = licences.scan_licences(spark.createDataFrame(files, "doc_id int, path string, text string")).collect()
    assert {r.doc_id: r.licence for r in found} == {1: "MIT", 2: "Zlib", 3: "Zlib", 4: "unknown", 5: "unknown", 6: "MIT", 7: "MIT", 8: "MIT"}
    assert licences.scan_licences(spark.createDataFrame([], "doc_id int, path string, text string")).count() == 0


def plain_search(text: str) -> list[tuple[int, int, int]]:
    """The patterns as they are stated, without the means against slow texts."""
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) < 256 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0:
            out.append((m.start(), 2, m.end()))
    out += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "B", ".", "@", "-", "1", "25", "4111111111111111", " ", "+", "(", "_", "é", "+1 555", "%", "9.8", "x@y.z"]), max_size=16).map("".join))
def test_personal_data_patterns(text):
    assert disclosure.personal_data(text) == plain_search(text)


def test_telling_words_are_found_and_hidden(spark):
    # Invented people and addresses: "Zorblax" stands only near one address, in different wordings.
    told = [(i, f"word{i} Zorblax wrote from zz@mail.example on day{i} the") for i in range(5)]
    rest = [(100 + i, f"the word{i} text the{i}") for i in range(40)] + [(None, None), (200, ""), (201, "7" * 100_000), (201, "7" * 100_000)]
    docs = spark.createDataFrame(told + rest, "doc_id int, text string").withColumn("text_key", F.lit("mine"))
    rows = {r.doc_id: r for r in disclosure.disclosures(docs).collect()}
    assert rows[0].n_email == 1 and rows[0].spans.split(",")[0] == "term:6:13" and "email:25:40" in rows[0].spans
    assert rows[0].base_sha256 == sha256(b"email:25:40").hexdigest()
    assert rows[100].spans == "" and rows[201].n_card == 0
    clean = disclosure.sanitised(docs)
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert "Zorblax" not in texts[3] and "[EMAIL]" in texts[3] and texts[100] == rest[0][1] and texts[None] is None
    assert disclosure.disclosures(docs.limit(0)).count() == 0


@pytest.mark.parametrize("others", [40, 1500])
def test_telling_words_need_evidence_and_are_hidden_anywhere(spark, others):
    # Invented people and addresses. "Quendrix" signs far from the address in 12 texts and "Vossil" in 3; "Mirabelt" occurs in one
    # text, and in copies of it, and half of the letters of "Ostrand" hold an address. All other words are common.
    far = " and the text goes on" * 10
    told = [(i, f"Quendrix{far} qq@mail.example item{i}") for i in range(12)]
    told += [(20 + i, f"Vossil{far} vv@mail.example item{i}") for i in range(3)]
    told += [(30 + i, f"Mirabelt{far} mm@mail.example") for i in range(5)]
    told += [(40 + i, f"Ostrand{far} item{i} " + "oo@mail.example" * (i % 2)) for i in range(8)]
    rest = [(100 + i, f"the text{far} item{i} plain{i} word{i % 7}") for i in range(others)]
    docs = spark.createDataFrame([*told, (50, "the letter of Quendrix"), (51, "the letter of Quendrix"), *rest], "doc_id int, text string")
    terms = {r.doc_id: r.spans for r in disclosure.disclosures(docs).collect()}
    texts = {r.doc_id: r.text for r in disclosure.sanitised(docs).collect()}
    assert terms[50] == terms[51] == "term:14:22" and texts[50] == texts[51] == "the letter of [REMOVED]"
    assert texts[0] == f"[REMOVED]{far} [EMAIL] item0" and texts[20] == f"[NAME]{far} [EMAIL] item0"
    assert texts[30] == f"Mirabelt{far} [EMAIL]" and texts[41] == f"Ostrand{far} item1 [EMAIL]"
    assert all(texts[i] == text for i, text in rest)


def test_disclosure_equals_counting_pairs(spark):
    # Random texts of few words with invented addresses, so that all kinds of overlaps occur.
    rng = random.Random(5)
    bodies = [" ".join(rng.choice("abcdefghijklmnop") * 2 for _ in range(rng.randint(1, 6))) for _ in range(300)]
    texts = [body + "".join(f" {v}@mail.example" for v, w in zip("xyz", ("aa", "bb", "cc")) if rng.random() < (0.6 if w in body else 0.03))
             for body in bodies]
    split = {t: ({w for w in t.split() if "@" not in w}, {w for w in t.split() if "@" in w}) for t in texts}
    want = set()
    for word in {w for words, _ in split.values() for w in words}:
        having = [values for words, values in split.values() if word in words]
        for value in ("x@mail.example", "y@mail.example", "z@mail.example"):
            share = sum(value in values for values in having) / (len(having) + 2)
            mentions = sum(value in values for _, values in split.values())
            if share >= 0.5 and share >= 2 * mentions / len(split):
                want.add(word)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    bound = disclosure.GENERALISE
    try:
        disclosure.GENERALISE = 0.5
        found = disclosure.disclosures(docs).collect()
    finally:
        disclosure.GENERALISE = bound
    assert {texts[r.doc_id][t.start:t.end] for r in found for t in r.terms or []} == want and want


def test_pipeline_hides_names_without_the_value(spark):
    # An invented person and address; the second text has the name alone.
    rows = [(i, f"Quendrix sent item{i} from qq@mail.example") for i in range(12)] + [(50, "a letter to Quendrix")]
    docs = spark.createDataFrame(rows + [(100 + i, f"a letter to item{i} sent from plain{i}") for i in range(300)], "doc_id int, text string")
    texts = {r.doc_id: r.text for r in corpus_pipeline.hide_personal_data(spark, docs, "").collect()}
    assert texts[50] == "a letter to [REMOVED]" and not any("Quendrix" in t for t in texts.values())
