"""Operators that learn or estimate, on small made-up tables."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import line_spread, page_text, quality_rules, quality_vote, set_join, toxicity, url_filter
from ledgerline.llm.labelled_sample import fold


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose, half of it spoilt with symbols; a third holds an invented insult."""
    rng = random.Random(3)
    words = [a + b for a in ("ba", "ke", "lo", "mi") for b in ("ran", "sol", "tur", "vex", "dim")]
    rows = []
    for k in range(240):
        text = [rng.choice(words) for _ in range(rng.randint(15, 60))]
        if k % 3 == 0:
            text[5] = text[9] = "zogfump"
        rows.append((k, " ".join(w + "###" if k % 2 else w for w in text), 1 - k % 2, int(k % 3 == 0)))
    rows += [(1000, None, None, None), (1001, "", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")


def test_scores_on_held_out_rows(labelled):
    usable = fold("doc_id", 3) != 1
    quality = quality_vote.quality_score(labelled, F.col("text"), labelled, usable)
    toxic = toxicity.toxicity_score(labelled, F.col("text"), labelled, usable)
    rows = labelled.select("quality", "toxic", quality.alias("q"), toxic.alias("t"), (~usable).alias("held_out")).collect()
    assert all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in rows)
    judged = [r for r in rows if r.held_out and r.quality is not None]
    assert sum((r.q >= 0.5) == r.quality for r in judged) >= 0.95 * len(judged)
    assert sum((r.t >= 0.3) == r.toxic for r in judged) >= 0.9 * len(judged)


def test_rules_reject_what_labels_reject(labelled):
    kept = quality_rules.keep_good_documents(labelled, labelled.select("doc_id", "quality"))
    assert kept.columns == labelled.columns
    assert {r.quality for r in kept.collect()} == {1}


def test_line_on_many_sites_stays_in_the_first_document(spark):
    rows = [(k, f"own {k}\n shared line \n\nlast", f"site{k % 9}") for k in range(1, 19)]
    rows += [(20, "few\nown", "site1"), (21, "few\nother", "site2"), (None, "shared line", None), (22, None, "site3")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_spread.remove_boilerplate(documents).collect()}
    assert got[1] == "own 1\n shared line \n\nlast" and got[2] == "own 2\n"
    assert got[21] == "few\nother" and got[None] == "shared line" and got[22] is None


@pytest.mark.parametrize("size", [150, 1500])
def test_short_lines_of_clean_documents_stay(spark, size):
    """Made-up pages with a header and a two-line notice; the short lines between return by chance."""
    rng = random.Random(size)
    header, notice = "The paper of our little town", "Printed on recycled paper\nYes."
    bodies = [f"opening {k} of a text\n{rng.choice(['Yes.', 'No.', 'And so.'])}\nclosing {k} of the text" for k in range(size)]
    rows = [(k, f"{header}\n{body}\n{notice}", f"site{k % 20}") for k, body in enumerate(bodies)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in line_spread.remove_boilerplate(documents).collect()}
    assert got == {0: rows[0][1]} | dict(enumerate(bodies[1:], 1))


def test_copies_on_many_sites_leave_one_document(spark):
    """Made-up copies and near copies: line removal leaves them whole, so the similarity join finds them."""
    rng = random.Random(4)
    lines = [" ".join(f"w{rng.randrange(900)}" for _ in range(30)) for _ in range(20)]
    copies = ["\n".join(lines[:8])] * 30
    near = ["\n".join(x + f" changed{k}" if j == k % 12 else x for j, x in enumerate(lines[8:])) for k in range(30)]
    rows = [(k, text, f"site{k % 15}") for k, text in enumerate(copies + near)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cleaned = line_spread.remove_boilerplate(documents)
    assert {r.doc_id: r.text for r in cleaned.collect()} == {k: text for k, text, _ in rows}
    assert {r.doc_id for r in set_join.keep_one_of_each_group(cleaned).collect()} == {0, 30}


def test_url_rules_and_classifier(spark):
    urls = ["https://WWW.Example.com/en/1?x=/", "http://a.example.com/en/2", "http://b.net/es/#top", "https://example.com",
            "http://online-casino.example.org/en/1", "http://harbour.example.org/en/1", None, "no scheme/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).orderBy("page_id").collect()]
    assert got == [
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("a.example.com", "/en/2", "example.com/en/", "block"),
        ("b.net", "/es/", "net/es/", "block"), ("example.com", "", None, "allow"),
        ("online-casino.example.org", "/en/1", None, "block"), ("harbour.example.org", "/en/1", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow")]


def test_page_text(spark):
    frame = "<nav><a href=/>Home</a></nav><div>Our town paper</div>{}<div>All rights reserved</div>"
    pages = [(1, "http://a.example/x/1", frame.format("<p>First &amp; <b>only</b>\n text<p>More")),
             (2, "http://a.example/x/2", frame.format("<p>Second</p><div class='comments'>Nice!</div>")),
             (3, "http://b.example/", "<header>Menu</header><article><h1>Title</h1><p>Body<script>x()</script></p></article>Foot"),
             (4, None, None)]
    got = page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    assert {r.page_id: r.text for r in got.collect()} == {
        1: "First & only text\nMore", 2: "Second", 3: "Title\nBody", 4: ""}


@pytest.mark.parametrize("page, text", [
    # Made-up pages: articles that are comments or teasers, a title in the head of an article, an article in a wrapper.
    ("<article><p>Body</p><section class=comments><article><p>Nice!</p></article></section></article>", "Body"),
    ("<article><p>Body</p><article class='comment'><p>Nice!</p></article><p>End</p></article>", "Body\nEnd"),
    ("<article><p>Body</p></article><aside><article><h3>Read this too</h3></article></aside>", "Body"),
    ("<article><p>Body</p></article><article id=comment-7><p>Nice!</p></article>", "Body"),
    ("<article><div class='post-header'><h1>Title</h1></div><p>Body</p></article>", "Title\nBody"),
    ("<div class='has-sidebar'><article><h1>Title</h1><p>Body</p></article><p>Menu</p></div>", "Title\nBody"),
    ("<div class='has-sidebar'><main><p>Body</p></main></div><p>Terms</p>", "Body"),
])
def test_articles_and_frames(page, text):
    assert page_text.main_text(page_text.page_lines(page), None) == text


def test_pages_with_an_article_are_compared_too():
    # Made-up pages: the headline stands before the article element, and both carry the same paragraph.
    page = "<div>Our town paper</div><h1>{}</h1><article><p>From the agency</p><p>{}</p></article><div>All rights reserved</div>"
    first, second = (page_text.page_lines(page.format(*x)) for x in (("Flood", "It rained."), ("Fair", "It shone.")))
    assert page_text.main_text(first, second) == "Flood\nFrom the agency\nIt rained."
    assert page_text.main_text(second, first) == "Fair\nFrom the agency\nIt shone."


def test_longest_common_lines():
    assert page_text.shared_lines(list("abcbdab"), list("bdcaba")).__len__() == 4
    assert page_text.shared_lines([], ["a"]) == set()
