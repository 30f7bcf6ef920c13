import time

import pytest

from martcraft.llm import html_text
from martcraft.llm.html_text import extract_text, main_text

LONG = "A long sentence of the article that tells the reader something worth knowing. " * 3


def page(body):
    return f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{body}</body></html>"


def test_article_without_its_surroundings():
    body = (f'<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy now</div><article><h1>Title</h1>'
            f'<p>{LONG}</p><p>Second &amp; last.<br>Line two</p><div class="comments"><p>{LONG}</p></div></article>'
            f'<aside>{LONG}</aside><footer>&copy; x</footer><script>var t="</p>";</script>')
    assert main_text(page(body)) == f"Title {LONG.strip()} Second & last. Line two"


def test_missing_end_tags_and_comments():
    assert main_text(page(f"<article><h1>T</h1><p><b>{LONG}<br><p>Next<!-- no --> part</article>")) == f"T {LONG.strip()} Next part"


def test_plain_divisions_without_article_element():
    body = (f'<div id="menu"><a href="a">One</a> <a href="b">Two</a></div><div><div class="body"><p>{LONG}</p><p>{LONG}</p>'
            f'<ul><li>{LONG}<li>{LONG}</ul></div></div><form>Name <input></form>')
    assert main_text(page(body)) == " ".join([LONG.strip()] * 4)


def test_divided_article_without_article_element():
    long, short = "word " * 150, "text " * 50
    links = '<div><a href="a">First other page</a> <a href="b">Second other page</a></div>'
    body = (f'{links}<div><h1><a href="/post">Title</a></h1><div>Subheading</div><div>{f"<p>{long}</p>" * 4}</div>'
            f'<div>{f"<p>{short}</p>" * 2}</div>{links}</div>')
    assert main_text(page(body)) == " ".join(f"Title Subheading {long * 4}{short * 2}".split())


def test_densities_tell_the_article_from_boxes_beside_it(monkeypatch):
    """No element name or class marks the boxes; only their few characters per tag do."""
    box = "<div><div><span>Call</span> <span>us</span></div><div><span>any</span> <span>day</span></div></div>"
    body = f"{box}<h1>Title</h1><div><h2>Part</h2><p>{LONG}</p><div>Short.</div><p>{LONG}</p></div><p>End.</p>{box}"
    assert main_text(page(body)) == f"Title Part {LONG}Short. {LONG}End."
    monkeypatch.setattr(html_text, "_measure", lambda nodes, body: [setattr(n, "chars", 1) or setattr(n, "link_chars", 0) for n in nodes])
    assert "Call us" in main_text(page(body))


def test_densities_choose_among_article_elements():
    teaser = '<article><h3><a href="x">Other post</a></h3><p>Its first words</p></article>'
    assert main_text(page(f"{teaser}<article><h1>T</h1><p>{LONG}</p><p>Short.</p></article>{teaser}")) == f"T {LONG}Short."


def test_names_inside_an_article_drop_nothing():
    body = (f'<article><h2 id="related-work">Related work</h2><section id="search">How we search</section><p title="a hidden gem">{LONG}'
            f'<code class="language-search">x</code> <math><mi>a</mi><mo>+</mo><mn>1</mn></math></p><div hidden>no</div></article>')
    assert main_text(page(body)) == f"Related work How we search {LONG}x a+1"


@pytest.mark.parametrize("piece", ['<p class="x>text ', "<div>", "<b>", "<a b='\"", "<!x", "<p><b>", "<li><ul>", "</q>&amp;", "="])
def test_time_grows_with_the_length(piece):
    def seconds(count):
        start = time.process_time()
        main_text(piece * count + "end")
        return time.process_time() - start
    assert seconds(80_000) < 3 * seconds(40_000) + 0.5


def test_odd_pages(spark):
    assert [main_text(p) for p in (None, "", "<", "<p", page(""), "just text", "<<p>a</q>")] == ["", "", "<", "<p", "", "just text", "< a"]
    assert main_text("<div>" * 30_000 + "deep") == "deep"
    rows = [(1, None, None), (2, "u", "<p>é &lt;b&gt;</p>"), (2, "u", "<p>é &lt;b&gt;</p>")]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(tuple(r) for r in got if r["url"]) == [(2, "u", "é <b>", 5)] * 2
    assert [tuple(r) for r in got if not r["url"]] == [(1, None, "", 0)]
