import os
import re
import time
from html import unescape

import pytest
from pyspark.sql import functions as F

from spanload.llm import jobs, pages

TREE = pages.train()

# Pages made up for the tests.
CASES = {
    "marked parts": (
        "<html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body><header><h1>Site</h1></header>"
        "<nav><ul><li><a href=x>Home</a></li></ul></nav><div class='ad'>Buy this now.</div><article><header><h1>Title</h1></header>"
        "<p><b>One &amp; two<br>three.<p>Th<i>e</i> end.</p><div class='share-buttons'>Share</div><section id=comments><p>I like this long "
        "article, thank you for writing it.</p></section></article><aside>More</aside><form><p>Your mail</p></form><footer>&copy; Site</footer></body></html>",
        "Title One & two three. The end.",
    ),
    "cut off": ("<html><body><nav><a>x</a></nav><article><h1>A</h1><p>Text that goes on &am", "A Text that goes on &am"),
    "no marks": (
        "<body><a href=1>Home</a><div><a href=2>News</a></div><h2>A heading here</h2><p>" + "word " * 40 + "</p><p>Short.</p><p>" + "more " * 40
        + "</p><ul><li><a>Next page</a></li><li><a>Last</a></li></ul>",
        "A heading here " + ("word " * 40).strip() + " Short. " + ("more " * 40).strip(),
    ),
    "names that only contain a listed word": (
        "<div class='content has-sidebar'><article><header class='entry-header'><h1>Title</h1></header><p>The text.</p></article></div>"
        "<div class='site-footer'>Imprint</div>", "Title The text.",
    ),
    "article in a marked part": ("<form><div class='widget'><nav>Menu</nav><article><h1>Title</h1><p>The text.</p><div class=ad>Buy</div></article></div></form>", "Title The text."),
    "teaser beside the text": ("<aside><article><p>Read this too.</p></article></aside><article><p>" + "word " * 40 + "</p></article>", ("word " * 40).strip()),
    "comments as articles": (
        "<article class='post'><h1>Title</h1><p>The text.</p><section><article class='comment'><p>" + "I disagree with this. " * 30 + "</p></article></section></article>"
        "<div id='comments'><article><p>" + "Nice one. " * 60 + "</p></article></div>", "Title The text.",
    ),
    "names that mislead": (
        "<div class=sidebar><a href=1>Home</a><p>" + "word " * 40 + "</p><div><a href=1>One link</a> <a href=2>and another</a></div><p>" + "more " * 50 + "</p></div>",
        ("word " * 40 + "more " * 50).strip(),
    ),
    "end tags left out": (
        "<nav><ul><li><a href=1>One<li><a href=2>Two</ul></nav><article><h1>Title</h1><p>First <b>bold</b><p>second<ul><li>a<li>b</ul><table><tr><td>1<td>2<tr><td>3</table></article><footer>End",
        "Title First bold second a b 1 2 3",
    ),
    "blanks": ("<article><p>\n a\t b&nbsp;c \n</p>\n<p> </p></article>", "a b c"),
    "comments and references": ("<article><!-- no --><p>&lt;p&gt; &#233; &eacute; &euro;5</p></article>", "<p> é é €5"),
    "null": (None, ""), "empty": ("", ""), "only a menu": ("<nav><a>x</a></nav>", ""), "no markup": ("just text", ""),
}


@pytest.mark.parametrize("name", CASES)
def test_main_text(name):
    html, text = CASES[name]
    assert pages.main_text(html, TREE) == text


def test_tree_knows_its_labels():
    assert all(pages.is_main(TREE, row[:-1]) == row[-1] for row in pages.LABELLED)


def splits(tree):
    return [] if tree.feature is None else [tree.feature, *splits(tree.left), *splits(tree.right)]


def test_words_and_links_come_before_marks():
    assert pages.FEATURES[TREE.feature] not in ("beside", "article")
    assert {"words", "links"} < {pages.FEATURES[f] for f in splits(TREE)} - {"beside", "article", "heading"}


def test_time_grows_with_the_length_of_a_page():
    """Two megabytes with nothing closed, in a few seconds."""
    start = time.monotonic()
    page = "<article>" + "<p>some words <b>of<i> text <li><a href=x>and</a> </div></span>" * 32_000
    assert pages.main_text(page, TREE).startswith("some words of text and")
    assert time.monotonic() - start < 30


def test_pages_of_a_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    html = {r.page_id: r.html for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    for r in jobs.page_texts(spark, root).collect():
        body = re.sub(r"(?s)^.*?<article>|</article>.*$", "", html[r.page_id])
        body = re.sub(r"<(?!/?(b|i|em|strong)>)[^>]*>", " ", body)
        assert r.text == " ".join(pages.BLANKS.sub(" ", unescape(re.sub(r"</?b>", "", body))).split())
        assert r.n_chars == len(r.text)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "<p>" * 5000 + "x " * 50, "t"), (1, None, "t"), (None, "", None)], "page_id long, html string, text string")
    assert [r[0] for r in docs.select(pages.extract(F.col("html"))).collect()] == [("x " * 50).strip(), "", ""]
    assert docs.limit(0).select(pages.extract(F.col("html"))).collect() == []
