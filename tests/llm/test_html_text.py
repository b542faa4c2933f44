"""Visible text of small pages made up for the test, and of the test tables."""

import html
import re
import time

import pytest

from posrisk.llm.html_text import extract_text, page_texts, render

CASES = {
    "": "",
    "plain &amp; simple": "plain & simple",
    "<p>one<p>two<br>three": "one\n\ntwo\nthree",
    "<p><b>bold<p>next</b> line": "bold\n\nnext line",
    "<title>t</title><style>p{}</style><script>var t='</p>';</script>seen<!-- not -->": "seen",
    "<div>a</div><div>b</div>": "a\nb",
    "a<div hidden>b</div><span style='color:red; display: none'>c</span>d": "ad",
    '<div title="A hidden gem">a</div><p data-x="style=\'display:none\'" class=hidden>b': "a\n\nb",
    '<a href=/x?type=hidden title="type=hidden">a</a><b aria-hidden="true">b</b><i data-hidden>c</i>': "abc",
    "<b HIDDEN=''>a</b><b id=x hidden>b</b><b title='>' hidden/>c</b><b STYLE=display:none>d</b>e": "e",
    '<b style="color:red;visibility : hidden !important">a</b><b style="--x-display:none">b</b>': "b",
    "<ul><li>x<li>y<ol><li>1st<li>2nd</ol><li>z</ul>": "- x\n- y\n  1. 1st\n  2. 2nd\n- z",
    "<table><tr><th>name<th>n<tr><td>long name<td>1<tr><td>b</table>after": "name       n\nlong name  1\nb\n\nafter",
    "<table><tr><td>out<table><tr><td>in</table><td>side</table>": "out  side\n\nin",
    "<pre>a  b\n   c</pre>": "a  b\n   c",
    "a < b and <unclosed": "a < b and <unclosed",
    "</p></div>x</table>y": "xy",
    "<td>a</td><td>b</td>": "a b",
    "<table>loose<tr><td>a<td>b</table>": "loose\n\na  b",
    "<div style=visibility:hidden>a<b style='visibility: visible'>b</b>c</div>d": "b\nd",
    "<b style='display:none;display:block'>a</b><b style='display:none!important;display:block'>b</b>": "a",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c</table>": "a  b\n   c",
    "<table><tr><td colspan=2>wide one<td>b<tr><td>1<td>2<td>3</table>": "wide one  b\n1  2  3",
    "<table><tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d</table>": "a  b\n   c\n   d",
    "<ul><li></ul>after": "after",
    "<p don't>it</p><p title='>'>isn't</p>": "it\n\nisn't",
    "a<!-->b<!-- c": "ab",
    "a <b title='x>b</b> c": "a b c",
    "<h1>Head</h1>\n  <p> some\n  text </p>": "Head\n\nsome text",
}


@pytest.mark.parametrize("page", CASES)
def test_layout(page):
    assert render(page) == CASES[page]


@pytest.mark.parametrize(
    "unit",
    ["<a ", "<!x", "<a x='>'", "<a '>'", "</b", "<div>x", "<table><td>x", "<ul><li>x", "<td rowspan=9999>x", "<tr><td>x<td rowspan=0>",
     "<td colspan=1000>x", "<p><table><div>", "&", "<b x=\""],
)
def test_time_and_output_grow_with_the_page(unit):
    """Broken markup made up for the test, repeated to 300 KB."""
    page = unit * (300_000 // len(unit))
    started = time.process_time()
    text = render(f"<table><p>{page}")
    assert time.process_time() - started < 60
    assert len(text) < 100 * len(page) and text.count("x") >= page.count(">x")


def test_deep_pages_and_odd_rows(spark):
    assert render("<div>" * 50_000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, None, "u"), (None, "<p>x", None)], "page_id long, html string, url string")
    assert sorted(r.text for r in extract_text(pages).collect()) == ["", "x"]
    assert extract_text(pages.limit(0)).count() == 0


def test_every_visible_word_is_kept_in_order(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = page_texts(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        seen = re.sub(r"(?s)<head>.*?</head>|<!--.*?-->|<(script|style)\b.*?</\1>", " ", pages[r.page_id])
        words = html.unescape(re.sub(r"(?s)</?b>|</?a\b[^>]*>", "", seen))
        words = re.sub(r"(?s)<[^>]+>", " ", words).split()
        assert [w for w in r.text.split() if w != "-"] == [w for w in words if w != "-"]
