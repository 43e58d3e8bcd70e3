"""Main texts of pages built by the test, and of the sample pages."""

import html
import re

from lastleg.llm import page_text
from tests.conftest import tables

SHELL = """<!DOCTYPE html><HTML><head><title>No</title><style>p{{}}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<div class="topMenu"><a href=/>Home</a></div><script>var a="</p><p>no";</script><!-- <p>no</p> -->{0}<div id="comments"><p>First! What a long comment this is, really.</p></div>
<aside><p>Beside</p></aside><form>Mail <input></form><footer><p>&copy; us</p></footer>"""


def texts(spark, bodies, hosts=None):
    rows = [(k, f"http://{hosts[k] if hosts else 'a.org'}/{k}", None if b is None else SHELL.format(b)) for k, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in page_text.main_text(df).orderBy("page_id").collect()]


def test_pages(spark):
    article = '<div class="post-12 body"><h2>A &amp; B</h2><p>One <b>t</b>wo\n\n three<br>four<p>five &lt;p&gt; 1 < 2<ul><li>six<li>seven</ul><div class=ad>Buy</div></div>'
    want = "A & B One two three four five <p> 1 < 2 six seven"
    short = '<div class="post-9 body">Tiny</div><div class="other"><p>Elsewhere is a longer text than that.</p></div>'
    assert texts(spark, [article, article, short, None, ""]) == [want, want, "Tiny", "", ""]
    # A host of its own has no other pages to go by.
    assert texts(spark, [short], ["b.org"]) == ["Elsewhere is a longer text than that."]


def alone(source):
    return page_text.text_at(page_text.parse(source), None)


def test_wrappers_named_like_things_beside():
    text = "<p>The first of two paragraphs.</p><p>And here is the second one.</p>"
    want = "The first of two paragraphs. And here is the second one."
    beside = '<div class="sidebar"><p>Beside</p></div><aside><article><p>Another story</p></article></aside>'
    for wrapper in ['class="site has-sidebar"', "class=no-sidebar", 'id="searchPage"', 'class="header-fixed share"', 'class="related-layout"',
                    'style="overflow: hidden"', 'class="row hidden-print"', 'data-state="is hidden"', 'data-id="sidebar"']:
        for tag in ("article", "main", "div"):
            if tag != "div" or "related" not in wrapper:
                page = f"<body><nav>Home</nav><div {wrapper}><section {wrapper}><{tag}>{text}</{tag}>{beside}</section></div><footer>us</footer>"
                assert alone(page) == want, (wrapper, tag)
    assert alone(f"<form id=aspnetForm>{text}{beside}</form>") == want


def test_things_beside_stay_out():
    text = "<article><p>A short article.</p></article>"
    long = "<p>Text that is much longer than the article, as it often is on such pages.</p>"
    for beside in ["div hidden", "div class=x hidden", "div id=comments", "section class=related", "div class=cookie-consent", "aside", "footer"]:
        tag = beside.split()[0]
        assert alone(f"{text}<{beside}>{long}<article>{long}</article></{tag}>") == "A short article.", beside
    assert alone("<div>Lines without<br>paragraphs, and many of them</div><div class=sidebar><p>Beside</p></div>") == "Lines without paragraphs, and many of them"


def test_whole_articles():
    rest = "<p>" + "The rest of it is longer. " * 20 + "</p>"
    want = "Title Introduction. " + ("The rest of it is longer. " * 20).strip()
    for tag in ("article", "main", "div class=post"):
        for inner in ("section", "div class=text", "article"):
            source = f"<body><nav>Home</nav><{tag}><h1>Title</h1><p>Introduction.</p><{inner}>{rest}</{inner.split()[0]}></{tag.split()[0]}>"
            if inner != "article" or tag == "article":  # elsewhere the inner one is the whole article
                assert alone(source) == want, (tag, inner)
    # Other pages of the host have no introduction, so they agree on the inner container.
    plain, full = (page_text.parse(f"<div class=post>{intro}<div class=text>{rest}</div></div>") for intro in ("", "<h1>Title</h1><p>Introduction.</p>"))
    assert page_text.text_at(full, plain.path[page_text.best_container(plain)[0]]) == want


def test_sample_pages(spark):
    source = {r.page_id: r.html or "" for r in spark.read.parquet(tables("odd") + "/pages.parquet").collect()}
    got = page_text.page_texts(spark, tables("odd")).collect()
    for r in got:
        inner = re.search("<article>(.*?)</article>", source[r.page_id], re.S)
        plain = re.sub("</?(?:p|h1|br)>", "\n", inner[1]) if inner else ""
        assert r.text == " ".join(html.unescape(re.sub("<[^>]+>", "", plain)).split())
        assert r.n_chars == len(r.text)


def test_odd_marks():
    for source in ["<", "<p", "<div", "</div></div>x", "<script>x", "<!-- x", "<p class='x>y</p>", "a" * 100_000, "<div>" * 3000 + "x"]:
        page_text.text_at(page_text.parse(source), None)
    assert page_text.text_at(page_text.parse("</div>x<b>y"), None) == "xy"


def test_long_broken_pages_end_soon():
    # Pages made up for the test, of up to 1 MB; a parser that goes back over them takes hours.
    for source, want in [("<p>x</p>" + "<div " * 200_000, 1_000_001), ("<div>" * 100_000 + "x", 1), ("<div class=sidebar><article>" * 30_000 + "<p>x", 1),
                         ("<div>" * 20_000 + "</nav>" * 50_000 + "x", 1), ("<p>x</p>" + "<!--" * 100_000 + ">", 1), ("x<script> " * 100_000 + "</b>", 1)]:
        assert len(alone(source)) == want, source[:40]
    assert alone("<p>x</p><!-- y") == "x"
