"""Main text of made-up pages, and the cut against all labellings."""

from __future__ import annotations

import itertools
import random
import time

import pytest
from pyspark.sql import functions as F

from pitwall.llm.html_extraction import extract_text, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no";</script></head>
<body class="with-sidebar"><header class="site-header"><a href="/">Home of the site</a></header>
<nav><ul><li><a href="/a">A</a><li><a href="/b">B</a></ul></nav><div id="cookie-notice">We use cookies on this site to serve you.</div>
<article class="post"><h1>Head &amp; line</h1><p>First   paragraph with <b>bold</b> and a <a href="x">link</a>&nbsp;here.<p>Second<br>one &#233;&eacute;.
<!-- <p>hidden</p> --><div class="ad">Buy many things today for less money than ever.</div><ul><li>Item one<li>Item two</ul>
<form><label>Your mail</label><button>Go</button></form><section class="comments"><p>I disagree with all of this text, said a reader.</p></section>
<p>Ok.</p></article><aside>Other stories that you may want to read as well today.</aside><footer>&copy; all rights</footer></body></html>"""


def test_keeps_the_article_and_drops_the_rest():
    assert main_text(PAGE) == "Head & line\nFirst paragraph with bold and a link here.\nSecond one éé.\nItem one\nItem two\nOk."


def test_page_without_article_element_keeps_its_prose():
    prose = " ".join(["words"] * 50)
    page = f"<div class='menu'><a href=a>x</a></div><div><p>{prose}</p><p>Short.</p><p>{prose}</p></div><div class=footer>{prose}</div>"
    assert main_text(page) == f"{prose}\nShort.\n{prose}"


def test_names_of_a_wrapper_do_not_cost_the_article():
    prose = " ".join(["words"] * 50)
    around = "<nav><a href=a>Home</a></nav>{}<div class='site-footer'>All rights reserved by the owner of this site.</div>"
    comments = f"<section class='comments'><article class='comment-body'><p>{prose} {prose} {prose}</p></article></section>"
    for wrapper in ("<div class='content has-sidebar'>{}</div>", "<article class='post tag-social'>{}</article>", "<div class='sidebar'>{}</div>",
                    "<form id='form'><div class='widget'>{}</div></form>", "<div class='content-sidebar'><article>{}</article></div>"):
        assert main_text(around.format(wrapper.format(f"<p>{prose}</p><p>Short.</p><p>{prose}</p>"))) == f"{prose}\nShort.\n{prose}"
    assert main_text(around.format(f"<div class='widget'><article><p>{prose}</p></article>{comments}</div>")) == prose
    assert main_text(around.format(f"<article><p>{prose}</p>{comments}</article>")) == prose
    assert main_text(around.format(f"<p>{prose}</p><div class='related'><article>Another story.</article></div>")) == prose


def test_nothing_of_an_article_is_lost():
    """Widgets full of text, short pages, titles above articles and lists of links inside them."""
    prose = " ".join(["words"] * 60)
    widgets = f"<div class='widget'><p>{prose}</p></div>" * 3
    assert main_text(widgets) == main_text(f"<article>{widgets}</article>") == "\n".join([prose] * 3)
    assert main_text("<nav><a href=x>Home</a></nav><h1>A title</h1><p>One sentence with a few words.</p>"
                     "<footer>All rights reserved</footer>") == "A title\nOne sentence with a few words."
    links = "<ul><li><a href=x>First link</a><li><a href=y>Second link</a></ul>"
    comments = f"<div class='comment'><p>{prose} {prose}</p></div>" * 4
    assert main_text(f"<h1>A title</h1><article><p>{prose}</p>{links}</article>{comments}") == f"A title\n{prose}\nFirst link\nSecond link"
    assert main_text(f"<div class='story'><p>{prose}</p></div>{comments}") == prose


@pytest.mark.parametrize("part", ["<div>x", "<a ", "<a b='", "<p>x</p></div>", "<b>x<p>y", "<!--", "<!", "<nav>x</nav><p>one two three</p>"])
def test_time_grows_with_the_page_and_not_with_its_square(part):
    def seconds(n):
        start = time.process_time()
        main_text(part * n + ">")
        return time.process_time() - start

    seconds(10)
    assert seconds(32_000) < 0.5 + 20 * seconds(4_000)


def test_odd_pages():
    for page in (None, "", "<", "<p", "</p></p>", "<script>x", "<!-- x", "&#0;&bogus;", "<a 'b>c", "<p>" * 5000):
        assert isinstance(main_text(page), str)
    assert main_text("<article>" + "<p>one two</p>" * 4000 + "</article>").count("\n") == 3999


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(2)
    for _ in range(200):
        n = rng.randint(1, 8)
        evidence = [rng.randint(-9, 9) for _ in range(n)]
        edges = [(a, b, rng.randint(0, 6)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(content):
            wrong = sum(abs(e) for e, c in zip(evidence, content) if (e > 0) != c and e)
            return wrong + sum(w for a, b, w in edges if content[a] != content[b])

        assert cost(minimum_cut(evidence, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_as_a_column(spark):
    df = spark.createDataFrame([(1, PAGE), (2, None)], "page_id int, html string")
    assert [r[0] for r in df.orderBy("page_id").select(extract_text(F.col("html"))).collect()] == [main_text(PAGE), ""]
    assert df.limit(0).select(extract_text(F.col("html"))).count() == 0
