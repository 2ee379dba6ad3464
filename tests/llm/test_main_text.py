"""Main text of pages that the tests build; all texts are made up."""

from __future__ import annotations

import time

import pytest

from churnlens.llm.main_text import main_text, page_text

LONG = ("The house on the hill was built in the year of the great storm, and it has been there for all of us ever since "
        "that day, as my father said to me.")
LATER = ("It is the way that this was done in the town, and they have not changed it at all since then, or so it is said "
         "by those who live there.")


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("  \n ", ""), ("<html></html>", ""), ("just text", "just text"), ("a < b &amp; c", "a < b & c"),
    ("<article><h1>T</h1><p>a&nbsp;b\n c<br>d<p>e&#x41;&eacute;</article><p>f", "T\na b c d\neAé"),
    ("<article>a<br><br>b<b>c</b>d <i> e </i></article>", "a\nbcd e"),
    ("<article>a<script>var x='</p>';</script><!-- c > --><style>p{}</style><p>b</article>", "a\nb"),
    ("<article>a<form><p>mail<input></form><div class='ad'>buy</div><aside>c</aside><nav>d</nav>b</article>", "a\nb"),
    ("<article><header><h1>T</h1></header>a<footer>f</footer></article><header>h</header>", "T\na"),
    ("<article><p>a <a href=x>b</a></p><ul><li><a>x</a><li><a>y</a></ul><p>d<p><a>c</a></p></article>", "a b\nd\nc"),
    ("<main>a</main><section id=comments><article>b</article></section>", "a"),
    ("<article>a<!-- no end <p>b", "a"), ("<article>a<p title='x>b</p>c</article>", "a\nb\nc"),
])
def test_text_of_small_pages(html, text):
    assert page_text(html) == text


def test_blocks_without_an_article_are_told_by_their_words():
    page = (f"<body class='home nav'><div>Menu</div><div><a>Home</a> <a>About us</a></div><div class='with-sidebar'>"
            f"<h1>A short title</h1><div>{LONG}</div><div>He was right.</div><div>{LATER}</div></div>"
            f"<div class=comments><p>{LONG}</p></div><ul><li><a>x</a><li><a>y</a></ul><div>Copyright</div></body>")
    assert page_text(page).split("\n") == ["A short title", LONG, "He was right.", LATER]


@pytest.mark.parametrize("part", ["<div ", "<!--", "<p>", "<b>", "</p>", "<a title='", "<", "<![", "&", "<script>", "<br>"])
def test_time_grows_with_the_page_only(part):
    start = time.process_time()
    page_text(part * 200_000)
    assert time.process_time() - start < 10


def test_rows_keep_their_other_columns(spark):
    pages = spark.createDataFrame(
        [(1, "u", "<article>é 1</article>", "old", "k"), (1, "u", "<article>é 1</article>", "old", "k"), (2, None, None, None, None)],
        "page_id long, url string, html string, text string, `a.b` string")
    found = main_text(pages)
    assert found.columns == ["page_id", "url", "a.b", "text", "n_chars"]
    assert sorted(map(tuple, found.collect())) == [(1, "u", "k", "é 1", 3)] * 2 + [(2, None, None, "", 0)]
    assert main_text(pages.limit(0)).count() == 0
