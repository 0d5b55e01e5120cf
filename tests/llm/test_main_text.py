import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import jobs
from tallyloom.llm.main_text import extract_main_text, main_text
from tests.builders import collect_by_key, values
from tests.llm.samples import generate_text, add_conflicting_columns

# Synthetic test data: an article body and a longer block of non-article text.
FIRST, SECOND = (f"{generate_text(20, n)}, {generate_text(15, -n)}." for n in (1, 2))
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
OTHER = f"<p>{'other, words, ' * 60}</p>"
LINKS = "".join(
    f'<li><a href="/{n}">{generate_text(9, n)}, more</a>' for n in range(20)
)

BOILERPLATE_HTML = f"""<head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head>
<header>{OTHER}</header><nav><ul>{LINKS}</ul></nav><!-- <p>note</p> -->
<div id="cookieNotice">{OTHER}</div><aside>{OTHER}</aside><form>{OTHER}<input name=q></form>
<div class="sidebar-content">{OTHER}</div><div style="display: none">{OTHER}</div>
<section class="comments"><article>{OTHER}</article></section><footer>{OTHER}</footer>"""


@pytest.mark.parametrize(
    "page",
    [
        f"{BOILERPLATE_HTML}<article>{BODY}</article>",
        f"<div><div>{BODY}</div><div><ul>{LINKS}</ul></div><div>Call us</div></div>{BOILERPLATE_HTML}",
        f'<div class=post><p>{FIRST}<div class="ad-slot">{OTHER}</div><p>{SECOND}<ul>{LINKS}</ul>',
        f"<div><div class=x><p>{FIRST}</div><div>Sale</div><div class=x><p>{SECOND}</div></div>",
        f"<div><section><div><p>{FIRST}</div></section><section><div><p>{SECOND}</div></section>",
        f"<div><p>{FIRST}</p></div><p>{SECOND}</p><p><a href=/>Home</a></p>",
        f"<table><tr><td><ul>{LINKS}</ul><td>{FIRST}<br> <br>{SECOND}<tr><td>Imprint</table>",
        f"<form id=page><div class=menu>{OTHER}</div><div>{BODY}</div></form>",
        f'<div class="content-sidebar-wrap has-comments"><main>{BODY}</main></div><p>Imprint',
        f"<div><div class=a>{BODY}</div><div class=b>{f'<div><p>{FIRST}</div>' * 3}</div></div>",
        f"<div class=nav-open><div class=menu>{OTHER}</div><article>{BODY}</article></div>Imprint",
        f'<article class="post comments-open">{BODY}</article><div class=comments>{OTHER}',
        f'<div class="page ad-skin"><main>{BODY}</main>{OTHER}</div>',
        f"<header><nav><ul>{LINKS}</ul><div role=main>{BODY}</div><main hidden>{OTHER}</main>",
        f"<main>{BODY}</main><section>{OTHER * 4}</section>",
        f"<article>{BODY}<div><h2>2 Comments</h2><article>{OTHER}</article></div></article>",
        f"<div>{BODY}</div><div><h3>Comments (9)</h3>{OTHER * 9}<p>Reply",
        "<div>" * 20_000 + BODY,
    ],
    ids=lambda page: page[-30:],
)
def test_extracts_article_across_layouts(page):
    assert main_text(page) == f"{FIRST}\n\n{SECOND}"


def test_preserves_block_order_and_strips_markup():
    page = """<article><h1>A &amp; B</h1><p> one\n <b>t</b>wo<br>&#x1F642;&nbsp;&lt;p&gt;
    <a href=/>link</a><ul><li>x<li>y</ul>loose<blockquote><p>said</blockquote>
    <table><tr><td>1<td>2</table></article>"""
    blocks = ["A & B", "one two 🙂 <p> link", "x", "y", "loose", "said", "1", "2"]
    assert main_text(page) == "\n\n".join(blocks)


def test_keeps_short_article_blocks_and_drops_standalone_form():
    page = f"<div class=post><p>Lead.</p><div>{BODY * 9}</div><ul><li>End</ul></div>"
    assert main_text(page).split("\n\n") == ["Lead.", *[FIRST, SECOND] * 9, "End"]
    assert (
        main_text("<nav>Home</nav><form><p>Sign in to read on, or register.</form>")
        == ""
    )


def test_prefers_short_article_over_long_generic_container():
    page = f"<article><h1>Brief</h1><p>Note.</article><div>{f'<div>{OTHER}</div>' * 30}</div>"
    assert main_text(page) == "Brief\n\nNote."


def test_keeps_comments_heading_inside_article():
    page = f"<div><p>{FIRST}<h2>Comments</h2><p>{SECOND}</div>"
    assert main_text(page).split("\n\n") == [FIRST, "Comments", SECOND]


def test_selects_first_container_on_tie():
    assert (
        main_text("<article><p>first</article><article class=b><p>later</article>")
        == "first"
    )


MARKUP = "<p> </p> <div> </div> <a> </a> <li> <td> <table> <b> <br> <h1> </h2> <form> <![x <!-- < x"


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(MARKUP.split()) | st.text(max_size=3)).map("".join))
def test_normalizes_block_whitespace_for_arbitrary_markup(page):
    assert all(
        block == " ".join(block.split()) for block in main_text(page).split("\n\n")
    )


@pytest.mark.parametrize(
    "rest",
    [
        "<a " * 30_000,
        "<!--" * 100_000,
        "<?" * 100_000,
        "<li><ul>" + "<div>" * 20_000 + "<li></li>" * 20_000,
    ],
    ids=lambda rest: rest[:8],
)
def test_parses_unclosed_markup_within_time_limit(rest):
    start_time = time.process_time()
    assert main_text(f"<div>{BODY}</div>{rest}") == f"{FIRST}\n\n{SECOND}"
    assert time.process_time() - start_time < 5


def test_keeps_trailing_text():
    endings = ["<p>R&D", "<p>a &amp", "<p>1 <", "<p>cut <a href='/"]
    assert list(map(main_text, endings)) == ["R&D", "a &", "1 <", "cut"]


def test_handles_edge_case_and_long_pages(documents):
    pages = [
        None,
        "",
        f"<nav>{LINKS}</nav>",
        "plain",
        "plain",
        BODY * 5000,
        "&#" + "9" * 5000,
    ]
    pages_df = add_conflicting_columns(
        documents(pages).withColumnRenamed("text", "html"), "text"
    )
    actual = values(extract_main_text(pages_df), "text", "doc_id")
    assert actual == [
        "",
        "",
        "",
        "plain",
        "plain",
        "\n\n".join([FIRST, SECOND] * 5000),
        "\ufffd",
    ]
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_job_extracts_full_text_of_each_article(spark, corpus):
    expected = {}
    for page in spark.read.parquet(f"{corpus}/pages.parquet").collect():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>.*</article>", page.html)[0]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        expected[page.page_id] = (page.url, text, len(text))
    assert (
        collect_by_key(
            jobs.page_texts(spark, corpus), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
