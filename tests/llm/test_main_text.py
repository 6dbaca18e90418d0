"""Tests for main-text extraction on synthetic HTML pages."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings, strategies

from tallyroad.llm import queries
from tallyroad.llm.html_blocks import parse_page
from tallyroad.llm.main_text import extract_main_text, extract_page_text
from tests.llm.support import generate_prose
from tests.support import to_multiset, get_physical_plan

FIRST, SECOND, THIRD, NOISE = (
    generate_prose(random.Random(seed), 60) for seed in range(4)
)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "Sport")
)
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><h2>Part</h2><p>{SECOND}</p><p>End.</p>"
)
ARTICLE_TEXT = f"Title\n{FIRST}\nShort.\nPart\n{SECOND}\nEnd."


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{NOISE}</footer>",
        f"<main>{ARTICLE_HTML}<aside>{NOISE}</aside><form><label>Mail</label><input><button>Go</button></form></main>",
        f'<div class="cookieNotice">{NOISE}</div><div class="x has-sidebar">{ARTICLE_HTML}</div><div id=side_ad>{NOISE}</div>',
        f'<article>{ARTICLE_HTML}<section id="comments"><h3>Talk</h3><article><p>{NOISE * 9}</article></section></article>',
        f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div><div><p>{NOISE}</p></div><div><p>{THIRD}</p></div></div>",
        f'<body class="sidebar"><form><div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Imprint</div></form>',
        f"<div><div>{ARTICLE_HTML}</div><div>{f'<div><b>Kim</b><p>{NOISE}</p></div>' * 20}</div></div>",
        f"<main>{ARTICLE_HTML}<div><h3>2 Kommentare</h3><p>{NOISE}</p><p>{THIRD}</p></div></main>",
        f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<td>Buy now</table>",
        f"<article>{ARTICLE_HTML}<h3>Read on</h3><ul>{NAV_LINKS_HTML}</ul></article>",
        f"<ul>{NAV_LINKS_HTML}</ul>{ARTICLE_HTML}<ul>{NAV_LINKS_HTML}</ul><div>Imprint</div>",
        f'<article>{ARTICLE_HTML.replace("<p>Short", "<div class=ad>Buy</div><p>Short")}<p hidden>{NOISE}</p></article>',
    ],
)
def test_extracts_article_across_page_layouts(page):
    assert extract_page_text(page) == ARTICLE_TEXT


def test_falls_back_to_text_heuristics_without_markup_hints():
    keywords = "tofu noodles dumplings kimchi sprouts seaweed barley sesame radish cabbage garlic ginger"
    link_html = f'<a href="/">{NOISE}</a>'
    blocks = [
        "Menu",
        keywords,
        "Between bad ones",
        link_html,
        FIRST,
        "Between good ones",
        SECOND,
        keywords,
        "Imprint",
    ]
    assert (
        extract_page_text("".join(f"<p>{block}</p>" for block in blocks))
        == f"{FIRST}\nBetween good ones\n{SECOND}"
    )


def test_extracts_full_article_split_by_ad():
    page = f'<div class="part"><h1>Title</h1><p>{FIRST}</div><div>Buy</div><div class="part"><p>{SECOND}</div>'
    assert extract_page_text(page) == f"Title\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt; &#233;&#x1F381; &bogus;",
            ["a &amp; <b> é🎁 &bogus;"],
        ),
        ("<p> a\n\t b&nbsp;c<b>d</b><br>e<br><br>f", ["a b cd e", "f"]),
        (
            '<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no --><P title="a>b">yes',
            ["yes"],
        ),
        ("<p><b>open<p>next</i></p>tail", ["open", "next", "tail"]),
        (
            '1 < 2 <span style="display: none">no</span><svg><text>no</text></svg> <3',
            ["1 < 2 <3"],
        ),
        ("<p>cut<a href='", ["cut"]),
        ("<![if x]>a &#" + "9" * 5000 + ";<!-- never closed", ["a \ufffd"]),
    ],
)
def test_parsing_matches_browser_behavior(markup, blocks):
    assert [block.text for block in parse_page(markup)[0]] == blocks


_HTML_FRAGMENTS = "<p> </p> <div> </div> <article> </article> <h1> </h1> <b> </b> <nav> <li> <td> <br> <svg> </svg> </a> x < &"


@given(
    strategies.lists(
        strategies.sampled_from(
            [
                *_HTML_FRAGMENTS.split(),
                "<a href=x>",
                "<i hidden>",
                "<b class=ad>",
                FIRST,
            ]
        )
    )
)
@settings(database=None, deadline=None, max_examples=500)
def test_malformed_html_yields_subsequence_of_blocks(fragments):
    blocks = iter(block.text for block in parse_page("".join(fragments))[0])
    assert all(
        line in blocks for line in extract_page_text("".join(fragments)).splitlines()
    )


@pytest.mark.parametrize(
    "shred", ["<div>x", "<b>x", "<a href='", "<", "</i>", "<!--", '<p a="', "<p>x<b>"]
)
def test_pathological_pages_take_linear_time(shred):
    start_time = time.process_time()
    extract_page_text(shred * 50_000)
    assert time.process_time() - start_time < 30


def test_preserves_rows_and_other_columns_without_shuffle(spark):
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, f"<nav>{NAV_LINKS_HTML}</nav>", "old"),
        *[(3, ARTICLE_HTML, "old")] * 2,
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string")
    extracted = extract_main_text(pages)
    assert to_multiset(extracted) == to_multiset(
        [(1, ""), (None, ""), (2, ""), (3, ARTICLE_TEXT), (3, ARTICLE_TEXT)]
    )
    assert "Exchange" not in get_physical_plan(extracted)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_sample_page_text_matches_article_element(spark, data_root):
    def get_article_text(page):
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = queries.read_table(spark, f"{data_root}/sf0.1", "pages").collect()
    actual = queries.extract_page_texts(spark, f"{data_root}/sf0.1")
    assert to_multiset(actual) == to_multiset(
        (row.page_id, row.url, text := get_article_text(row.html), len(text))
        for row in pages
    )
