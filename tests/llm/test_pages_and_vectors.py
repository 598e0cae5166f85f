"""Operators on web pages and vectors, against brute force, a round trip and held-out labels."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from creditlake.llm import html_text, url_filter, vector_search, warc

PAGES = "page_id long, url string, html string, rule string, text string"


def pages_of(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], PAGES)


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    rng = np.random.default_rng(2)
    vectors = {i: np.round(rng.normal(size=8), 1).tolist() for i in range(400)} | {500: [0.5] * 8, 501: [0.5] * 8}
    odd = [(600, None), (601, [1.0, None] * 4), (602, [float("nan")] * 8), (603, [float("inf")] * 8), (604, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    table = table.select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    got = vector_search.top_k(table, table.where("vec_id % 25 = 0")).collect()
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors.items()}
    expected = set()
    for q in (i for i in whole if i % 25 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected


def test_top_k_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vector_search.top_k(table, table.where("vec_id = 0")).collect()] == [(0, 1, 1, 2)]
    assert vector_search.top_k(table.limit(0), table.limit(0)).count() == 0


RULES = [url_filter.UrlRule("block", "net"), url_filter.UrlRule("allow", "example.net", "/en/")]


def test_url_parts_and_rules(spark):
    urls = ["http://A.example.NET/en/x?q#f", "x://example.net/EN/", "http://notnet/", "http://net?a/b", "mailto:a", None, "http://b.net/://c", ""]
    rows = url_filter.judge_urls(pages_of(spark, [(i, u, "") for i, u in enumerate(urls)]), RULES, None).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"),
        ("example.net", "/EN/", "net/", "block"),
        ("notnet", "/", None, "allow"),
        ("net", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("b.net", "/://c", "net/", "block"),
        ("", "", None, "allow"),
    ]


def test_url_model_on_held_out_urls(spark):
    rng = random.Random(4)
    rows = [(f"http://{rng.choice(['casino', 'news'])}{i}.test/{rng.randrange(999)}", i) for i in range(200)]
    table = spark.createDataFrame([(i, u, int("casino" in u)) for u, i in rows], "page_id long, url string, blocked int")
    model = url_filter.fit_url_model(table.where("page_id < 120"))
    judged = url_filter.judge_urls(table, [], model).where("page_id >= 120").join(table, "page_id")
    assert judged.where((F.col("verdict") == "block") == (F.col("blocked") == 1)).count() >= 76
    assert url_filter.fit_url_model(table.limit(0)) is None


def test_warc_round_trip(spark, scratch_dir):
    long = "".join(random.Random(0).choices("<p>é\r\n\0 ", k=200_000))
    rows = [(5, "http://a/ b\r\nX: y%20", "<p>one"), (2, None, "<p>one"), (3, "http://ü", None), (4, "", ""), (9, "u", long), (9, "u", long), (None, "n", "<p>one")]
    path = f"{scratch_dir}/archive"
    warc.write_warc(pages_of(spark, rows), path)
    got = {(r.page_id, r.url): r for r in warc.read_warc(spark, path).collect()}
    first = {"<p>one": 2, "": 3, long: 9}
    for page_id, url, html in rows:
        r, html = got[page_id, url], html or ""
        assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), warc.payload_digest(html.encode()))
        if page_id == first[html]:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, html.encode())
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", first[html], None)
    warc.write_warc(pages_of(spark, rows).limit(0), f"{path}-empty")
    assert warc.read_warc(spark, f"{path}-empty").count() == 0


def test_article_text(spark):
    html = (
        "<html><head><title>T</title><style>a</style></head><body><nav>menu<nav>x</nav></nav><div class='ad'>buy</div><article>"
        "<h1>A &amp; B</h1><p>one\n  <b>two</b>&nbsp;three<!-- no --><br>four<p>five<section id=comments>me</section></article><footer>f</footer>"
    )
    rows = html_text.main_text(pages_of(spark, [(1, "http://h/1", html), (2, None, None), (3, "http://h/3", "")])).collect()
    assert {r.page_id: (r.text, r.n_chars) for r in rows} == {1: ("A & B\none two three four\nfive", 29), 2: ("", 0), 3: ("", 0)}


def test_dropped_elements_end_where_html_implies_it():
    pages = {
        "<article><p class=notice>x<p>Real <b>text</b><p>more</article><div>after</div>": ["Real text", "more"],
        "<article><p class=notice>x</article><article><p>Real</article>": ["Real"],
        "<article><div><section class=ad>x<div>y</div></div><p>Real</article>": ["Real"],
        "<article><p>One <span class=ad>x<p>Real</article>": ["One", "Real"],
        "<article><p>One <span class=ad>x <span>y</span> z</span>two</article>": ["One two"],
        "<article><ul><li class=ad>x<ul><li>y</ul>z<li>Real</ul></article>": ["Real"],
        "<article><dl><dt class=ad>x<dd>Real<dd class=ad>y<dt>more</dl></article>": ["Real", "more"],
        "<article><table><tr><td class=ad>x<td>Real<tr class=ad><td>y<td>z<tr><td>more</table></article>": ["Real", "more"],
        "<article><table><tr><td class=ad>x</table>Real</article>": ["Real"],
        "<head><title>T</title><meta a=b><body><article>Real <svg/>text</article>": ["Real text"],
    }
    assert {html: html_text.page_blocks(html)[0] for html in pages} == pages


def test_wrappers_and_sections_with_marked_words_keep_the_article():
    pages = {
        "<div class='layout has-sidebar'><article>Real text</article></div>": ["Real text"],
        "<article>Real<section id='social-policy'>text</section><p class=related-work data-role=menu>more</article>": ["Real", "text", "more"],
        "<article>Real<div class='box AD'>x</div><div id=sidebar>y</div></article>": ["Real"],
        "<div>Site</div><div class=sidebar><form><article>Real text<p class=ad>x</article></form></div>": ["Real text"],
        "<form><main>Real</main></form><div>a longer text outside</div>": ["Real"],
        "<main>Hi<form><article>Real text</article></form></main>": ["Hi", "Real text"],
        "<article>Real</article><aside><article>a longer text about another page</article></aside>": ["Real"],
        "<div>Real text</div><div id=comments><article>a longer comment on it</article></div>": [],
    }
    assert {html: html_text.page_blocks(html)[0] for html in pages} == pages


def test_what_lies_within_a_line_does_not_split_it():
    pages = {
        "<article><p>Press <button>OK</button> to go on</p></article>": ["Press to go on"],
        "<article><p>One<script>x</script>, two <svg><path/></svg>and <select><option>x</select>three</article>": ["One, two and three"],
        "<article>One<nav>x</nav>two<form>y</form>three</article>": ["One", "two", "three"],
    }
    assert {html: html_text.page_blocks(html)[0] for html in pages} == pages


def test_marks_count_under_compound_names():
    names = "comments-section user-comments cookie-bar advert-box site-notice ad_slot comment-list share-buttons nav-menu newsletter-signup"
    for name in names.split():
        assert html_text.page_blocks(f"<article>Real<div class='{name}'>x</div></article>")[0] == ["Real"], name
    for name in ("related", "related-work", "main", "content", "social", "no-footer", "notice-period", "site-content", "header"):
        assert html_text.page_blocks(f"<article>Real<div class='{name}'>text</div></article>")[0] == ["Real", "text"], name
    for name in ("header", "site-header", "masthead"):
        assert html_text.page_blocks(f"<div class='{name}'>x</div><div>Real</div>")[1] == ["Real"], name


def test_runs_that_a_host_repeats_are_cut(spark):
    shared = "welcome to the site of all things great and small"
    rows = [(i, f"http://h.test/{i}", f"<div>{shared}</div><div>{i} is a page with its own words</div>") for i in range(3)]
    rows.append((9, "http://other.test/", f"<div>{shared}</div>"))
    got = {r.page_id: r.text for r in html_text.main_text(pages_of(spark, rows)).collect()}
    assert got == {i: f"{i} is a page with its own words" for i in range(3)} | {9: shared}


def test_copies_of_a_page_keep_their_text(spark):
    shared, own = "welcome to the site of all things great and small", "one page with its own words under two ids of the host"
    rows = [(i, f"http://h.test/{i}", f"<div>{own}</div>") for i in range(2)]
    rows += [(i, f"http://k.test/{i}", f"<div>{shared}</div><div>{own if i < 4 else 'another page'}</div>") for i in range(2, 5)]
    got = {r.page_id: r.text for r in html_text.main_text(pages_of(spark, rows)).collect()}
    assert got == dict.fromkeys(range(4), own) | {4: "another page"}
