"""Test main text extraction on synthetic HTML pages with various layouts."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import with_conflicting_columns
from towerlake.llm.main_text import extract_main_text, main_text

FIRST_PARAGRAPH = (
    "The river rose through the night, and by morning the lower town was under water. "
    * 2
)
SECOND_PARAGRAPH = (
    "Boats took the people to the school on the hill, where they waited for three days. "
    * 2
)
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Then?</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE = f"Flood\n{FIRST_PARAGRAPH.strip()}\nThen?\n{SECOND_PARAGRAPH.strip()}\nEnd."
MENU = "<ul>" + '<li><a href="/x">Another section of the site</a>' * 12 + "</ul>"
COMMENT = "<p>" + "I was there and it was much worse than they say. " * 20 + "</p>"

TAGS = (
    "a href=x",
    "article",
    "body",
    "div",
    "div class=post",
    "h1",
    "main",
    "nav",
    "p",
    "script",
)
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "text",
    " ",
    "<",
    "<!--",
]

LAYOUTS = {
    "no hints": f"""<div>Town Post</div><div>{MENU}</div><div><div>Buy boots today</div></div>
        <div>{BODY}</div><div>{MENU}</div><div>All rights reserved</div>""",
    "no hints or nesting": f"<div>Buy boots today</div><div>{BODY}</div><div>Imprint</div>",
    "a table": f"<table><tr><td>Town Post<td>{MENU}<td>{BODY}<td>{MENU}<td>Imprint</table>",
    "semantic": f"""<header><h1>Town Post</h1></header><nav>{MENU}</nav><main><article>{BODY}
        </article><section id=comments><article>{COMMENT}</article></section><div>More news</div>
        </main><aside>{COMMENT}</aside><footer>{COMMENT}</footer>""",
    "named": f"""<body class="sidebar-left"><div class="cookie-notice">{COMMENT}</div>
        <div class="page has-sidebar"><div class=post>{BODY}</div>
        <div class="userComments">{COMMENT}</div></div>""",
    "furniture inside": BODY.join(["<article>", "</article>"]).replace(
        "<p>Then?",
        f"<div class='ad-slot'><div>{COMMENT}</div></div><form><label>Mail</label></form>"
        "<p hidden>No</p><p style='display: none'>No</p><p>Then?",
    ),
    "sections": f"""<div>Town Post</div><div class="entry"><div><h1><a href=/>Flood</a></h1></div>
        <section><p>{FIRST_PARAGRAPH}<p>Then?<p>{SECOND_PARAGRAPH}</section>{MENU}<section><p>End.</section></div>""",
    "teasers": f"<article>{BODY}{MENU}</article>"
    + "<article><p>Drought ends</p></article>" * 3,
    "headline apart": BODY.replace("</h1>", "</h1></div><div>").join(
        ["<div>", "</div>"]
    ),
    "scripts": f"""<!DOCTYPE html><title>Flood</title><style>p {{}}</style><!-- <p>{COMMENT} -->
        <SCRIPT>if (a<b) write("</p>{COMMENT}")</SCRIPT >{BODY}<script>cut off""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_extraction_resumes_after_boilerplate_block():
    page = f"<div><p>{FIRST_PARAGRAPH}</p></div><div>{MENU}</div><div><p>{SECOND_PARAGRAPH}</p></div>"
    assert main_text(page) == f"{FIRST_PARAGRAPH.strip()}\n{SECOND_PARAGRAPH.strip()}"


def test_treats_divs_as_paragraphs():
    page = f"<div>{MENU}</div><div>{BODY.replace('p>', 'div>')}</div>"
    assert main_text(page) == ARTICLE


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;lt; b &lt;i&gt; &#233;&#x1F600;</p>", "a &lt; b <i> é😀"),
        ("<p> one\n\t two <b>th</b>ree<br>four", "one two three\nfour"),
        ('<p title="a > b">1 < 2, as <a href=x>this</a> shows', "1 < 2, as this shows"),
        ("<article>Hi</article><div>Far more text than the article has</div>", "Hi"),
        ("<p>cut <a hre", "cut"),
        ("plain text", "plain text"),
        (f"<p>&#{'9' * 5_000};", "\ufffd"),
        (f"<nav>{MENU}</nav><footer>Imprint</footer>", ""),
    ],
    ids=range(8),
)
def test_decodes_and_normalizes_text(page, text):
    assert main_text(page) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25))
def test_arbitrary_markup_yields_normalized_nonempty_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_handles_null_duplicate_and_large_pages_and_empty_input(spark):
    large_page = (
        "<div>" * 30_000 + "</b>" * 30_000 + f"<p><b>{FIRST_PARAGRAPH}" * 20_000
    )
    cases = [(None, ""), ("", ""), (BODY, ARTICLE), (BODY, ARTICLE)]
    cases.append((large_page, "\n".join([FIRST_PARAGRAPH.strip()] * 20_000)))
    pages_df = with_conflicting_columns(
        spark.createDataFrame(cases, "html string, text string")
    )
    assert [
        (row.html, row.text) for row in extract_main_text(pages_df).collect()
    ] == cases
    assert extract_main_text(pages_df.limit(0)).collect() == []
