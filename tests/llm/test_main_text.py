import html
import os
import re

from kestrel.llm.main_text import extract_main_text, main_text, page_texts

#: A made-up page with most kinds of clutter around two paragraphs.
PAGE = """<!DOCTYPE html><html><head><title>Ignore me</title><style>p{}</style><script>var a = "<p>no</p>";</script></head>
<body class="has-sidebar"><header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, as you know, on this site, to help you.</p></div>
<div class="layout"><div class="content"><h2>Fish &amp; chips</h2><p>First, a <b>bold</b>  paragraph,
with a <a href="/x">link</a>, and commas.<p>Second&nbsp;one, unclosed, with more words in it, and more.
<ul><li>one</li><li>two</li></ul><form><label>Name</label><input name="q"></form></div>
<aside><p>An aside, with commas, and a few words, to tempt the scorer, again and again.</p></aside></div>
<section id="comments"><p>Reader: great, great, great, great, great, great article, really great.</p></section>
<footer>&copy; us</footer></body></html>"""


def test_clutter_is_left_out():
    assert main_text(PAGE) == (
        "Fish & chips\nFirst, a bold paragraph, with a link, and commas.\nSecond one, unclosed, with more words in it, and more.\none\ntwo"
    )


def test_articles_in_inline_and_unknown_elements():
    for around in ("<app-root>{}</app-root>", "<b>{}", "<font><span>{}", "<x-a><x-b>{}</x-b></x-a>"):
        page = "<body>" + around.format("<article><p>long text, with commas</p><p>and more, of it</p></article>") + "</body>"
        assert main_text(page) == "long text, with commas\nand more, of it", around
    assert main_text("<div><x-a><p>one, two, three</p><p>four, five, six</p></x-a></div>") == "one, two, three\nfour, five, six"


def test_names_of_clutter_around_or_in_the_article():
    article = "<article><p>long text, with commas</p><p>and more, of it</p></article>"
    text = "long text, with commas\nand more, of it"
    for name in ("layout has-sidebar", "row with-sidebar", "sidebar-layout", "page widget"):
        assert main_text(f'<div class="{name}">{article}<div class="related"><article>Another, one</article></div></div>') == text, name
        assert main_text(f'<div class="{name}"><p>long text, with commas</p><p>and more, of it</p></div><p>x</p>').startswith(text), name
        assert main_text(f'<x-page class="{name}">{article}</x-page><div id="comments"><article>{"great, " * 90}</article></div>') == text, name
    assert main_text(f'<span class="share">Share{article}') == text
    for head in ('<div class="entry-header"><h1>Title</h1></div>', "<header><h1>Title</h1></header>", '<div class="header"><h1>Title</h1></div>'):
        assert main_text(article.replace("<article>", "<article>" + head)) == "Title\n" + text, head


def test_short_parts_of_an_article_are_kept():
    long = "<p>" + "some words, " * 8 + "more " * 100 + "</p>"
    parts = f"<h1>Title</h1>Bare text<section>{long * 5}</section><section><p>Short, second part</p></section><p>End</p>"
    want = ["Title", "Bare text", *[long[3:-4].strip()] * 5, "Short, second part", "End"]
    links = '<ul><li><a href="/a">Some page</a></li><li><a href="/b">Other page</a></li></ul>'
    for tag in ("article", "main", "div"):
        assert main_text(f"<body>{links}<{tag}>{parts}</{tag}>{links}</body>").split("\n") == want, tag
    assert main_text(f"<body><main><h1>Title</h1><article>{long}</article></main></body>").split("\n") == ["Title", want[2]]
    wrapped = f"<div><h2>Title</h2><div><div>{long * 5}</div></div>{links}<p>End</p></div>"
    assert main_text(f"<body>{wrapped}</body>").split("\n") == ["Title", *want[2:7], "End"]


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain, text"), (3, "u", "plain, text"), (4, "u", "<p>cut <b>off &amp; here</p><p class="),
            (5, "u", "<nav>only a menu</nav>"), (None, "u", "<div>" * 20_000 + "deep" + "</div>" * 20_000), (6, "u", "<p>" + "a, b " * 200_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS text", "2 AS n_chars")
    got = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert {k: r.text for k, r in got.items() if k != 6} == {1: "", 2: "", 3: "plain, text", 4: "cut off & here", 5: "", None: "deep"}
    assert got[6].n_chars == 999_999 and extract_main_text(pages).count() == 8
    assert extract_main_text(pages.limit(0)).count() == 0


def test_articles_of_the_tables_are_whole(spark, tables):
    root = os.path.join(tables, "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    for row in page_texts(spark, root).collect():
        article = re.search(r"<article>(.*?)(?:</article>|$)", pages[row.page_id], re.DOTALL)[1]
        article = re.sub(r"<[^>]*$", "", article)
        blocks = [" ".join(html.unescape(re.sub("<[^>]+>", "", b)).split()) for b in re.split(r"</?(?:p|h1|br)\b[^>]*>", article)]
        assert row.text == "\n".join(filter(None, blocks)), row.page_id


def test_pages_inside_a_form_and_names_in_one_word():
    body = "This long paragraph of an article has commas, and words, that go on for quite a while. " * 5
    wrapped = f"<body><form id='page'><div class='menu'>Home</div><div><p>{body}</p><p>{body}</p></div><input value='1'></form></body>"
    assert main_text(wrapped) == "\n".join([body.strip()] * 2)
    beside = "<div class='adBox'>Buy now</div><form><label>Your mail</label><p>Sign up here</p></form>"
    comments = "<div class='commentList'><p>Nice one</p></div><div class='replies'><p>No, it is not</p></div>"
    page = f"<article><p>{body}</p><p class='share-price'>It fell by 3 percent.</p>{beside}{comments}</article>"
    assert main_text(page) == f"{body.strip()}\nIt fell by 3 percent."
