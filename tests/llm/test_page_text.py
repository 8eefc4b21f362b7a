import time

import pytest

from shopflow.llm.page_text import extract_articles, main_text

WORDS = "Some words of the article, long enough to count, that tell what happened and why it did."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<div></div>", ""), ("plain &amp; short", "plain & short"),
    (f"<p>{WORDS}<p>{WORDS}", f"{WORDS} {WORDS}"),
    (f"<nav><a href=x>Home</a></nav><article><h1>A&nbsp; title</h1><p>{WORDS}<b>b</b>c<br>d</p><form>Mail <input></form>"
     f"<div class='comments'><p>{WORDS}</p></div></article><footer>{WORDS}</footer>", f"A title {WORDS}bc d"),
    (f"<body><div class=sidebar><p>{WORDS}</div><div id=content><p>{WORDS}</p><script>if (a<b) '</p>'</script><p>{WORDS}</p>"
     f"<!-- <p>no</p> --></div><div class='cookie-notice'>We use cookies, as all do, to count you.</div>", f"{WORDS} {WORDS}"),
    (f"<div><ul><li><a href=1>{WORDS}</a><li><a href=2>{WORDS}</a></ul></div><div><p>{WORDS}</p></div>", WORDS),
    (f"<article><p><b>Head<br><p>{WORDS}</p></article>", f"Head {WORDS}"),
    ("<" * 50_000, "<" * 50_000),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("around", [
    "<body><div class=col-right>Win a car, call now!</div>{}<div><p>We are closed on Monday.</p></div></body>",
    "<body><p>Skip to content</p><div><div>Win a car, call now!</div><div>{}</div><table><tr><td>Hot line: 123</table></div></body>",
])
@pytest.mark.parametrize("core", ["<article>{}</article>", "<div>{}</div>", "<div><div>{}</div></div>"])
def test_unnamed_columns_and_notices_are_dropped(around, core):
    body = f"<h1>Title</h1><p>{WORDS}</p><p>{WORDS}</p><p>The end.</p>"
    assert main_text(around.format(core.format(body))) == f"Title {WORDS} {WORDS} The end."


def test_parts_that_score_well_are_kept_beside_the_core():
    part = f"<div><p>{WORDS}</p><p>{WORDS}</p></div>"
    assert main_text(f"<body><div><h1>Title</h1></div><h2>One</h2>{part}<h2>Two</h2>{part}<div>Call now!</div></body>") == (
        f"Title One {WORDS} {WORDS} Two {WORDS} {WORDS}")


def test_an_articles_own_header_is_kept():
    page = f"<body><header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>{WORDS}</p></article></body>"
    assert main_text(page) == f"Title {WORDS}"


@pytest.mark.parametrize("piece", ["<a ", "<!", "<a '", '<a "<b" ', "<div>a", "<p", "</", "<script", "<!--", "<div class='a"])
def test_long_pages_of_unclosed_tags(piece):
    start = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 10


def test_repeated_rows_and_further_columns(spark):
    rows = [(1, "u", f"<p>{WORDS}</p>", "x")] * 2 + [(None, None, None, None)]
    found = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert sorted(map(str, (r["text"] for r in found.collect()))) == ["", WORDS, WORDS]


@pytest.mark.parametrize("attributes, kept", [
    ('style="overflow:hidden"', True), ("data-hidden=false", True), ("title='the hidden id=menu'", True), ('aria-hidden="false"', True),
    ('class="page has-sidebar"', True), ("class='with-ads no-comments'", True), ("id=content-sidebar-wrap", True),
    ("hidden", False), ("data-x='1'hidden=''", False), ('aria-hidden = "true"', False), ('class="wide sidebar"', False),
    ("CLASS=Site-Footer", False), ("class='ad-300x250'", False), ("id=comment-12", False), ("role=navigation", False),
])
def test_only_whole_names_mark_a_wrapper_as_noise(attributes, kept):
    assert main_text(f"<body><div {attributes}><p>{WORDS}</p></div></body>") == (WORDS if kept else "")


@pytest.mark.parametrize("paragraphs", [1, 60])
@pytest.mark.parametrize("outer", ["article", "div"])
def test_long_nested_articles_keep_their_short_parts(outer, paragraphs):
    body = f"<p>{WORDS}</p>" * paragraphs
    links = f"<ul><li><a href=1>{WORDS}</a><li><a href=2>{WORDS}</a></ul>"
    page = (f"<body>{links}<{outer}><h1><a href=x>Title</a></h1><p>Short lead.</p><div><div>{body}</div><h2>More</h2>"
            f"<section><p>A short section.</p></section></div>The end.</{outer}>{links}<footer>{WORDS}</footer></body>")
    assert main_text(page) == " ".join(["Title Short lead.", *[WORDS] * paragraphs, "More A short section. The end."])


def test_pages_keep_all_of_their_article(spark, sf001):
    import re
    from html import unescape

    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    rows = {r["page_id"]: r["text"] for r in extract_articles(pages).collect()}
    for page in pages.collect():
        inner = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        inner = re.sub("</?b>", "", inner)
        assert rows[page["page_id"]] == " ".join(unescape(re.sub("<[^>]+>", " ", inner)).split())
    assert extract_articles(pages.limit(0)).count() == 0
