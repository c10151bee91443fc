"""HTML extraction tests. All pages are synthetic, and some are intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterfold.llm import queries
from meterfold.llm.html_extraction import ScoringConfig, extract_main_text
from tests.llm.corpora import with_conflicting_columns

main_text = ScoringConfig().main_text

FIRST_PARAGRAPH = "The meter was read at noon, as it is on every day, and it showed more than anyone expected."
SECOND_PARAGRAPH = "Later, after a second look, the engineer found a leak, closed the valve, and went home."
ASIDE_TEXT = "Words beside the article, with commas, clauses, and enough length to look like prose."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
MENU_HTML = (
    "<ul>"
    + '<li><a href="/a">A section of this site, with a long name</a>' * 9
    + "</ul>"
)
MARKUP_FRAGMENTS = [
    " ",
    *'< > </ <! <![ <? -- & &# ; " = / p a h1 h2 li td div title é'.split(),
]


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="c3ad9f">{ARTICLE_HTML}</div><div class="ad2">{ASIDE_TEXT * 3}</div>',
        f"<header>{ASIDE_TEXT}</header><article>{ARTICLE_HTML}</article><aside><p>{ASIDE_TEXT}</aside>",
        f"<div>{MENU_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>All rights reserved</div>",
        f'<div class="post">{ARTICLE_HTML}<div id="userComments">{f"<p>{ASIDE_TEXT}</p>" * 9}</div></div>',
        f'<main><p>{FIRST_PARAGRAPH}</p><div class="ad-slot">{ASIDE_TEXT}</div>{MENU_HTML}<p>{SECOND_PARAGRAPH}</p></main>',
        f'<div class="a"><p>{FIRST_PARAGRAPH}</p></div><div class="b">Sale</div><div class="a"><p>{SECOND_PARAGRAPH}</div>',
        f"<table><tr><td>{MENU_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        f'<form><div class="content has-sidebar">{ARTICLE_HTML}</div><p>{ASIDE_TEXT}<input></form>',
        f'<article>{ARTICLE_HTML}<form>{ASIDE_TEXT}</form><p hidden>x<p style="display: none">y</article>',
        f"<article><p>{FIRST_PARAGRAPH}</p><section><p>{SECOND_PARAGRAPH}</p></section></article><div>{ASIDE_TEXT}</div>",
        f'<title><p>{ASIDE_TEXT}</title><script>"<p>{ASIDE_TEXT}"</script><!-- <p>{ASIDE_TEXT} -->{ARTICLE_HTML}',
        f'<nav>{MENU_HTML}<main><![odd]><p><b>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</i></div><a href="/cut',
    ],
)
def test_extracts_article_from_various_layouts(page):
    assert main_text(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "box",
    [
        f"<section><h2>12 Comments</h2>{f'<p>{ASIDE_TEXT}</p>' * 12}</section>",
        f"<div><h3><b>Kommentare</b> (2)</h3>{f'<article><p>{ASIDE_TEXT}</p></article>' * 2}</div>",
        f'<div><h3>What readers say</h3><p class="comment">{ASIDE_TEXT}</p></div>',
        f"<div><h3>Read on</h3>{MENU_HTML}</div>",
        f"<div><h3>Write to us</h3><form>{ASIDE_TEXT}<input></form></div>",
    ],
)
def test_removes_unlabeled_boilerplate_with_its_heading(box):
    assert (
        main_text(
            f"<article><p>{FIRST_PARAGRAPH}</p>{box}<p>{SECOND_PARAGRAPH}</p></article>"
        )
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )
    assert (
        main_text(f"<div>{ARTICLE_HTML}</div>{box}")
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "markup, title",
    [
        ("<h2>{}</h2>", "Comments"),
        ("<div><h2>{}</h2></div>", "Comments by the engineer"),
        ('<div><h2>{}</h2><a href="/edit">edit</a></div>', "The repair"),
        (f"<h2>{{}}</h2><aside>{ASIDE_TEXT}</aside>", "The repair"),
    ],
)
def test_preserves_article_subheadings(markup, title):
    page = f"<div><p>{FIRST_PARAGRAPH}</p>{markup.format(title)}<p>{SECOND_PARAGRAPH}</p></div>"
    assert main_text(page) == f"{FIRST_PARAGRAPH} {title} {SECOND_PARAGRAPH}"


def test_prefers_article_with_headline_over_longer_unlabeled_comments():
    comments = f"<div><b>A reader</b><p>{ASIDE_TEXT}</p></div>" * 8
    page = f"<div><p>{ASIDE_TEXT}</p></div><div><h1>Leak</h1>{ARTICLE_HTML}</div><div>{comments}</div>"
    assert main_text(page) == f"Leak {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "wrapper", ["<form>", '<div class="page sidebar-left">', "<header>"]
)
def test_extracts_article_inside_boilerplate_like_wrapper(wrapper):
    page = f'{wrapper}{MENU_HTML}<div><h1>Leak</h1>{ARTICLE_HTML}</div><div class="sidebar">{ASIDE_TEXT}</div>'
    assert main_text(page) == f"Leak {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


def test_extracts_unlabeled_article_split_across_containers():
    page = f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML * 3}</div><div><p>{FIRST_PARAGRAPH}</p></div><div>Imprint</div>"
    assert main_text(f"{page}{MENU_HTML}") == " ".join(
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 3 + [FIRST_PARAGRAPH]
    )


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<article><header><h1>A  title</h1><p>By someone</p></header>
        <p> Fish &amp;amp; <b>ch</b>ips,\n\t&#8364;3&nbsp;or <a href="/x">more</a> </p>
        <ul><li>one<li>two</ul>loose</article>"""
    assert main_text(page) == "A title Fish &amp; chips, €3 or more one two loose"


def test_large_and_deeply_nested_pages_are_not_truncated():
    assert (
        main_text("<div>" * 20_000 + ARTICLE_HTML)
        == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )
    assert main_text(f"<article>{ARTICLE_HTML * 10_000}</article>") == " ".join(
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000
    )
    assert main_text(f"<p>&#{'9' * 5000};</p>") == "\ufffd"


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_handles_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_case_rows(spark):
    htmls = [None, "", f"<nav>{MENU_HTML}</nav>{MENU_HTML}", "plain", "plain"]
    pages = spark.createDataFrame(
        [(page, "old") for page in htmls], "html string, text string"
    )
    results = extract_main_text(with_conflicting_columns(pages)).collect()
    assert [row.text for row in results] == ["", "", "", "plain", "plain"]
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_extracts_each_sample_article(spark, corpus):
    rows_by_id = {
        row.page_id: row for row in queries.page_texts(spark, corpus).collect()
    }
    for page in queries.read_table(spark, corpus, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert tuple(rows_by_id[page.page_id]) == (
            page.page_id,
            page.url,
            text,
            len(text),
        )
