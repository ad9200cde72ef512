import time

import pytest

from eventlake.llm.labelled_pages import sample_pages
from eventlake.llm.page_blocks import page_blocks
from eventlake.llm.page_text import extract_text, train

SCHEMA = "page_id long, url string, html string, text string"


@pytest.fixture(scope="module")
def model():
    return train()


def test_held_out_pages(model):
    blocks = [page_blocks(page) for page in sample_pages(300, seed=99)]
    right = [m == b.main for page in blocks for m, b in zip(model.main_blocks(page), page)]
    assert sum(right) / len(right) > 0.99


# Pages written for this test, in ways the training pages don't have.
NEWS = """<!doctype html><HTML><head><title>No text</title><style>p > a {}</style></head><body class="home">
<div id="cookie-banner"><p>We value your privacy. Please accept our terms.</p><button>OK</button></div>
<header class="site-header"><a href="/">The Gazette</a><form action="/find"><label>Find</label><input></form></header>
<div class="wrapper"><main id="main-content"><h1>Storm &amp; flood</h1><p class="byline">By Jo Doe</p>
<p>Rain fell for   three<br>days.<P>Roads are <a href="/closed">closed</a>; trains aren&#39;t.</p><div class="advert-box">Buy boats!</div>
<blockquote>We wait.</blockquote><script>document.write("<p>x</p>")</script><p>Ok</p>
<section id="comments"><h3>2 comments</h3><p>I saw it from my window, and it was a terrible sight to see.</p></section></main>
<aside class="right-sidebar"><h4>Most read</h4><ul><li><a href="/1">One</a><li><a href="/2">Two</a></ul></aside></div>
<footer><p>&copy; The Gazette. All rights reserved.</p></footer></body></HTML>"""
BLOG = """<div class="top-nav"><a href="/">home</a> | <a href="/about">about</a></div><!-- <p>old</p> -->
<div class="blog-post"><h2>A walk</h2><p>Hills.</p><p>The path was steep, and the view was worth it.</div>
<div class="share-buttons"><a href="#">Like</a></div><ol class="post-comments"><li>Nice walk, thank you for writing about it.</ol>
<div id="page-footer">Written with joy"""


def test_pages_of_other_designs(model):
    assert model.main_text(NEWS).split("\n\n") == [
        "Storm & flood", "By Jo Doe", "Rain fell for three days.", "Roads are closed; trains aren't.", "We wait.", "Ok",
    ]
    assert model.main_text(BLOG).split("\n\n") == ["A walk", "Hills.", "The path was steep, and the view was worth it."]


def test_markup_is_read_leniently():
    def texts(page):
        return [b.text for b in page_blocks(page)]

    assert texts('<p title="a > b">one<p>t<b>w</b>o</i></div><p>1 < 2 &lt;b&gt; &amp &am') == ["one", "two", "1 < 2 <b> & &am"]
    assert texts("a<script>if (1</2) '</p>'</script >b<!-- > <p> -->c<?x?>d</ >e") == ["abcde"]
    assert texts("<p>kept<p>also<div class='cut off") == ["kept", "also"]
    assert texts("<ul><li>a<li>b</ul>c<hr>d  e") == ["a", "b", "c", "d e"]
    assert texts("<SCRIPT>never closed <p>x") == texts("") == texts("<!-- x") == []


def test_long_pages_take_no_quadratic_time(model):
    started = time.monotonic()
    for part in ("<", "<p>x", "<div class='a b'>x", "</p>x", '<a href="', "<!--", "<b x=", "<title>", "&amp", "x ", "<li>" * 5 + "</ul>"):
        model.main_text("<article>" + part * 200_000)
    assert time.monotonic() - started < 60


def test_every_page_has_a_row(spark, model):
    html = "<article><h1>Title</h1><p>Some  text.</p></article><footer>Legal notes</footer>"
    rows = [(1, "u", html, "x"), (1, "u", html, "x"), (2, None, None, None), (None, "v", "", ""), (3, "w", "<nav><a>Menu</a></nav>", "")]
    got = extract_text(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(1, "u", "Title\n\nSome text.")] * 2 + [(2, None, ""), (None, "v", ""), (3, "w", "")], key=str
    )
    assert extract_text(spark.createDataFrame([], SCHEMA), model).collect() == []
