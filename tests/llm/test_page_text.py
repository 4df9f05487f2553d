"""Main texts of made-up pages, with and without a marked article."""

import re
from html import unescape

import pytest

from carveout.llm import page_text

TEXT = "The mill stood by the river for two hundred years, and nobody in the village could say who had built it or why."
MORE = "In the spring of that year a surveyor came to measure its walls, and he was the first to find the date above the door."
SHORT = "It read 1702."

AROUND = """<!DOCTYPE html><html class="has-sidebar"><head><title>Mill</title><style>p {{}}</style></head><body class="cookie-shown">
<script>if (1 < 2) document.write("</p><p>The script that is of no use to you and to me and to anybody in the world.</p>")</script>
<header><p>The news site for all who live by the river and in the hills around the old town of the mill.</p></header>
<nav><ul><li><a href="/">Home</a></li><li><a href="/a">All articles</a></li></ul></nav>
<div id="cookieNotice"><p>We use cookies so that you can read the site in the way that you and all of us like it.</p></div>
{}
<aside><p>In the same edition you will find the story of the bridge, and of the man who would not cross it.</p></aside>
<form><label>Your address</label><input name=a><p>Subscribe to the letter that we send to all of our readers.</p></form>
<footer>&copy; The river and mill company, which is the owner of all that you see on this site and of its name.</footer></body></html>"""

ARTICLE = f"""<h1>The   old&nbsp;mill</h1><p>{TEXT}<br>{SHORT}</p><div class="ad">Buy the flour of the mill, now at half of the price that it was in the last year.</div>
<p>{MORE}<p>xx | yy | zz<ul><li>1 &lt; 2 &amp;amp; so on<li><b>last</b></ul><!-- <p>no</p> -->"""
COMMENTS = f"""<section class="comments"><p>{MORE} I was there and it is all true, as are the other things that you say.</p></section>"""
WANT = ["The old mill", f"{TEXT} {SHORT}", MORE, "xx | yy | zz", "1 < 2 &amp; so on", "last"]


def text(html):
    return [b.text for b in page_text.text_blocks(page_text.page_blocks(html))]


@pytest.mark.parametrize("inner", [
    f"<article>{ARTICLE}{COMMENTS}</article>",
    f"<main class='page with-comment'><article>{ARTICLE}</article>{COMMENTS}</main>",
    f"<div class='post-content'>{ARTICLE}</div>{COMMENTS}",
    f"<article>{ARTICLE}<div><h2>3 Comments</h2><p>{TEXT}</p></div></article>",
])
def test_marked_articles_are_kept_whole(inner):
    assert text(AROUND.format(inner)) == WANT


def test_unmarked_text_is_told_by_its_words():
    links = "".join(f"<div><a href='/{i}'>The story of the river and the town, part {i} of the series that we print</a></div>" for i in range(4))
    inner = f"<div>{links}</div><div>Login</div><h1>The old mill</h1><div>{TEXT}</div><div>{SHORT}</div><div>{MORE}</div><div>{links}</div><div>Top</div>"
    assert text(AROUND.format(inner)) == ["The old mill", TEXT, SHORT, MORE]


def test_broken_and_odd_pages():
    assert text(f"<p>{TEXT}") == [TEXT]
    assert text(f"<article><p>{TEXT}<script>x</article>") == [TEXT]
    assert text(f"<article><p>a &am") == ["a &am"]
    assert text(f"<article><p>{TEXT}</div></p></p></article><!-- <p>{TEXT}") == [TEXT]
    assert text("<nav><p>menu</nav>") == text("   ") == text("<") == []
    for odd in ("<!--", "<", "<div>", "<p>", "&", "<a href='", "</", "<script>"):
        page_text.page_blocks(odd * 30_000)


def test_pages_of_a_table(spark, sf001, tmp_path):
    """Articles of the given pages, cut out by their tags alone."""
    got = page_text.page_texts(spark, sf001).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    assert len(got) == len(pages)
    for row in got:
        inner = (pages[row.page_id] or "").partition("<article>")[2].partition("</article>")[0]
        blocks = [" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", inner)]
        assert row.text == "\n".join(b for b in blocks if b) and row.n_chars == len(row.text)
    rows = [(1, None, None, "x"), (2, "u", "", "y"), (2, "u", "<p>" + TEXT * 20_000, "z")]
    spark.createDataFrame(rows, "page_id long, url string, html string, text string").write.parquet(str(tmp_path / "pages.parquet"))
    assert sorted((r.page_id, r.n_chars) for r in page_text.page_texts(spark, str(tmp_path)).collect()) == [(1, 0), (2, 0), (2, len(TEXT) * 20_000)]
