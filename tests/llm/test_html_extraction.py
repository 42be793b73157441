"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pytest

from tallyflow.llm import queries
from tallyflow.llm.html_extraction import extract_main_text, extract_page_text
from tallyflow.llm.tables import SCHEMAS, load
from tallyflow.operators.frames import create_literal_df
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_sorted_rows

FIRST_PARAGRAPH = "The harbour opened in spring, after years of work, and the first ships came in at dawn."
LAST_PARAGRAPH = "Nobody had expected such crowds; by noon, the quays were full, and the band played on."
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Later</h2><ul><li>Tea<li>Cake</ul><p>Yes.</p><p>{LAST_PARAGRAPH}</p>"
ARTICLE = ["Harbour", FIRST_PARAGRAPH, "Later", "Tea", "Cake", "Yes.", LAST_PARAGRAPH]
LINKS = (
    "<ul>" + "<li><a href=/more>Another story, with a tempting title.</a>" * 9 + "</ul>"
)
BOILERPLATE_TEXT = (
    "I was there, too, and I must say that it was, all in all, a rather fine day out."
)

LAYOUTS = {
    "semantic": f"""
        <header><h1>The Daily</h1><p>{BOILERPLATE_TEXT}</p></header><nav>{LINKS}</nav>
        <main><article><header><h1>Harbour</h1></header>{BODY}<aside>{BOILERPLATE_TEXT}</aside>
        <div class="adSlot">{BOILERPLATE_TEXT}</div><footer>{BOILERPLATE_TEXT}</footer></article>
        <section id=comments>{f"<article><p>{BOILERPLATE_TEXT}</p></article>" * 20}</section></main>
        <form><p>{BOILERPLATE_TEXT}</p><textarea>{BOILERPLATE_TEXT}</textarea></form><footer>{BOILERPLATE_TEXT}</footer>""",
    "named divisions": f"""
        <div class="page has-sidebar"><div id=header>{BOILERPLATE_TEXT}</div>
        <div class=cookie-notice><p>{BOILERPLATE_TEXT}</p></div>
        <div class=post><h1>Harbour</h1><div class=entry>{BODY}</div></div>
        <div class=sidebar><p>{BOILERPLATE_TEXT * 5}</p></div></div>""",
    "nameless divisions": f"""
        <div class=x>{LINKS}</div><div class=y>We use cookies. Accept?</div>
        <div class=z><h1>Harbour</h1>{BODY}<div>{LINKS}</div></div>
        <div class=u>{f"<div><b>Ann</b><p>{BOILERPLATE_TEXT}</p></div>" * 6}</div>
        <div class=v>© 2026</div>""",
    "no attributes": f"""
        <div>{LINKS}</div><div><p>We use cookies. Accept?</p></div>
        <div><h1>Harbour</h1>{BODY}</div><div><h3>About</h3><p>{BOILERPLATE_TEXT}</p></div>""",
    "sections": f"""
        <main><h1>Harbour</h1><section><p>{FIRST_PARAGRAPH}</section><section><h2>Later</h2>
        <ul><li>Tea<li>Cake</ul></section><section><p>Yes.<p>{LAST_PARAGRAPH}</section></main>{BOILERPLATE_TEXT}""",
    "numbered classes": f"""
        <div class=c1><p>{BOILERPLATE_TEXT}</p></div><div class=c2><h1>Harbour</h1>{BODY}</div>""",
    "table": f"""
        <table><tr><td class=a>{LINKS}<td class=b><h1>Harbour</h1>{BODY}
        <tr><td class=c>All rights reserved.</table>""",
    "page in a form": f"<form><div>{LINKS}</div><div class=c><h1>Harbour</h1>{BODY}</div></form>",
    "bare": f"<title>Site</title>{LINKS}<div><h1>Harbour</h1>{BODY}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]).split("\n") == ARTICLE


def test_separates_article_from_boilerplate_using_only_ratios():
    page = f"""
        <div class=a><div>Home</div><div>News</div><div>Sport</div><div>Weather</div></div>
        <div class=b><div>{FIRST_PARAGRAPH}</div><div>Yes.</div><div>{LAST_PARAGRAPH}</div></div>
        <div class=c>Buy now and save</div><div class=d>{LINKS}</div>
        <div class=e>{"<div><p>Well said, and thanks.</p></div>" * 40}</div>"""
    assert extract_page_text(page).split("\n") == [
        FIRST_PARAGRAPH,
        "Yes.",
        LAST_PARAGRAPH,
    ]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;lt; b\n\t&#233;&#xE9;&eacute;&nbsp;&lt;p&gt; </p>",
            "a &lt; b ééé <p>",
        ),
        ("<p>un<b>bro</b>ken <a href=x>link</a>, 1 < 2", "unbroken link, 1 < 2"),
        ("<p><b>first<br>next<p>last", "first\nnext\nlast"),
        (
            "<P title='a > b'>Text<!-- <p>no</p> --><SCRIPT>'</p>no'</SCRIPT>.</P>",
            "Text.",
        ),
        ("<p>Seen<span hidden>no</span><i style='display: none'>no</i>.", "Seen."),
        ("<p>Cut off <a href='", "Cut off"),
        ("<p>Open.<style>p {}", "Open."),
        ("<nav>Home</nav><article></article><footer>Bye.</footer>", ""),
        ("</div></p>Plain text", "Plain text"),
        pytest.param("&#" + "9" * 5_000 + ";", "\ufffd", id="endless reference"),
        pytest.param("<div><b>" * 20_000 + "Deep.", "Deep.", id="deep nesting"),
    ],
)
def test_handles_malformed_and_edge_case_markup(page, text):
    assert extract_page_text(page) == text


def test_handles_edge_case_rows(spark):
    long_page = f"<p>{FIRST_PARAGRAPH}" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(None, "u", "<p>Hi.")] * 2,
        (3, "", long_page),
    ]
    pages_df = with_clashing_columns(create_literal_df(spark, rows, SCHEMAS["pages"]))
    extracted_df = extract_main_text(pages_df.selectExpr("0 AS text", "*"))
    assert collect_sorted_rows(extracted_df, "page_id", "url", "text", "path") == [
        *[(None, "u", "Hi.", "clash")] * 2,
        (1, None, "", "clash"),
        (2, "u", "", "clash"),
        (3, "", "\n".join([FIRST_PARAGRAPH] * 20_000), "clash"),
    ]
    assert collect_sorted_rows(extract_main_text(pages_df.filter("page_id < 0"))) == []


def test_extracts_articles_from_recorded_pages(spark, small_tables):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = collect_sorted_rows(load(spark, small_tables, "pages"))
    assert collect_sorted_rows(queries.page_texts(spark, small_tables)) == [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
