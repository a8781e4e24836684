"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pytest

from coverbook.llm.decision_tree import fit_tree, predict
from coverbook.llm.html_blocks import extract_blocks
from coverbook.llm.html_extraction import example_pages, fit_block_tree, with_main_text
from coverbook.llm.queries import page_main_text
from coverbook.operators.frames import small_table
from coverbook.sources.inputs import read_input
from tests.llm.corpora import assert_columns_preserved, prose, with_conflicting_columns

FIRST, SECOND, THIRD = (" ".join(prose(seed, 60).split()) for seed in range(3))
BOILERPLATE_TEXT = " ".join(prose(9, 25).split())
MENU = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><h2>Part two</h2><p>{SECOND}<p>{THIRD}</p>"
MAIN_TEXT = "\n\n".join(["Title", FIRST, "Short.", "Part two", SECOND, THIRD])

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav><ul>{MENU}</ul></nav><article>{BODY}</article>"
    f"<aside><p>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}</footer>",
    "named": f'<div id="cookie-notice">{BOILERPLATE_TEXT}</div><ul class="menu">{MENU}</ul>'
    f'<div class="postBody">{BODY}</div><div class="comments"><p>{BOILERPLATE_TEXT} {FIRST}</div>',
    "unnamed": f"<div><ul>{MENU}</ul></div><div><p>{BOILERPLATE_TEXT}</div><div>{BODY}</div>"
    f"<div><div><p>{BOILERPLATE_TEXT}</div></div><div><p>All rights reserved</div>",
    "comments as articles": f'<main><article>{BODY}</article><section id="comments">'
    f"<article><p>{BOILERPLATE_TEXT}</article></section><div><p>{BOILERPLATE_TEXT}</div></main>",
    "furniture inside": f'<article>{BODY}<div class="ad">{BOILERPLATE_TEXT}</div><ul>{MENU}</ul>'
    f"<form><label>{BOILERPLATE_TEXT}</label><button>Send</button></form></article>",
    "wrapped": f'<form><div class="has-sidebar"><article>{BODY}</article><p>{BOILERPLATE_TEXT}</div></form>',
    "headline in a header": f'<article><header>{BODY.replace("</h1>", "</h1><p>By us</header>")}',
    "named wrapper": f'<div class="with-sidebar"><div>{BODY}</div><div class="sidebar">{FIRST}',
    "nested comments": f"<article>{BODY}<article><p>{BOILERPLATE_TEXT}</article></article>",
    "anchored heading": BODY.replace("<h2>", '<h2 id="related-work">'),
    "bare": BODY,
    "flat": f"<p>Good morning<ul>{MENU}</ul><p>Our topics<ul>{MENU}</ul>{BODY}<ul>{MENU}</ul>"
    f"<p>You may also like<ul>{MENU}</ul><p>Printed in town",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(example_pages(spark))


def extract_page_text(page: str, tree) -> str:
    return "\n\n".join(
        text for text, features in extract_blocks(page) if predict(tree, features)
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(tree, layout):
    assert (
        extract_page_text(
            f"<html><head><title>T</title></head><body>{LAYOUTS[layout]}", tree
        )
        == MAIN_TEXT
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;amp; b&nbsp;&#233;&lt;i&gt;\n\t c", ["a &amp; b é<i> c"]),
        ("<p>un<b>broken</b><br>line<p>next", ["unbroken line", "next"]),
        ('<script>var t="</p>x";</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        ('<P title="a > b">1 < 2</P></div></b>', ["1 < 2"]),
        (
            "<p hidden>no</p><p style='display: none'>no</p><svg><text>no</text></svg>yes",
            ["yes"],
        ),
        ('<pre>x <span class="comment"># why</span></pre>', ["x # why"]),
        pytest.param("a&#" + "9" * 5_000 + ";b", ["a\ufffdb"], id="endless reference"),
        ("<p>cut<a href='", ["cut"]),
        ("<p>cut<script>var", ["cut"]),
    ],
)
def test_parses_markup_into_plain_text_blocks(markup, blocks):
    assert [text for text, _ in extract_blocks(markup)] == blocks


@pytest.mark.parametrize(
    "unit", ["<", "<a x='", "<div>", "<!--", "<b>x", "</i>", "<p><i>"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert len(extract_blocks(unit * 50_000)) <= 1


def test_block_features_include_adjacent_blocks():
    _, (_, features), _ = extract_blocks(
        "<p><a href=x>ab</a> cd<p>one two three<p>last"
    )
    assert (features.previous_words, features.words, features.next_words) == (2, 3, 1)
    assert (features.previous_link_density, features.link_density) == (0.5, 0)


def test_classifies_identical_blocks_by_context(tree):
    page = f"{BODY}<ul>{MENU}</ul><p>Short.</p><ul>{MENU}</ul>"
    assert extract_page_text(page, tree) == MAIN_TEXT


def random_page(seed: int, opening_tag: str, closing_tag: str) -> tuple[str, str]:
    """Return a random page and its article text. The surrounding boilerplate has no id or class."""
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(prose(rng.random(), rng.randint(min_words, max_words)).split())

    def make_links() -> str:
        return "".join(
            f'<p><a href="/">{make_text(1, 6)}</a></p>'
            for _ in range(rng.randint(1, 4))
        )

    def make_boilerplate() -> str:
        return rng.choice(
            ["", make_links(), f"{make_links()}<p>{make_text(1, 5)}</p>{make_links()}"]
        )

    title = [make_text(1, 8)][: rng.randrange(2)]
    middle = (make_text(1, rng.choice([5, 80])) for _ in range(rng.randrange(6)))
    paragraphs = [make_text(25, 90), *middle, make_text(25, 90)]
    body = "".join(
        [
            *(f"<h1>{heading}</h1>" for heading in title),
            *(f"<p>{p}</p>" for p in paragraphs),
        ]
    )
    return (
        f"{make_boilerplate()}{opening_tag}{body}{closing_tag}{make_boilerplate()}",
        "\n\n".join(title + paragraphs),
    )


@pytest.mark.parametrize(
    "around", [("<article>", "</article>"), ("<div>", "</div>"), ("", "")]
)
def test_accuracy_on_random_pages(tree, around):
    pages = [random_page(seed, *around) for seed in range(300)]
    assert (
        np.mean([extract_page_text(page, tree) == text for page, text in pages]) >= 0.97
    )


def test_decision_tree_learns_two_feature_rule():
    samples = np.random.default_rng(0).random((600, 3))
    labels = (samples[:, 0] > 0.4) & (samples[:, 2] < 0.7)
    model = fit_tree(samples[:400], labels[:400], depth=3)
    assert (
        np.mean([predict(model, sample) for sample in samples[400:]] == labels[400:])
        > 0.97
    )


def test_extraction_handles_edge_cases(spark, tree):
    long_page = "<article>" + f"<p>{FIRST}" * 3_000
    rows = [(None,), ("",), ("<nav>menu",), (BODY,), (BODY,), (long_page,)]
    pages_df = with_conflicting_columns(small_table(spark, rows, "html string"))
    result_rows = with_main_text(pages_df, tree).collect()
    long_text = "\n\n".join([FIRST] * 3_000)
    assert [row.text for row in result_rows] == [
        "",
        "",
        "",
        MAIN_TEXT,
        MAIN_TEXT,
        long_text,
    ]
    assert_columns_preserved(result_rows)
    assert with_main_text(pages_df.limit(0), tree).collect() == []


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in read_input(spark, sample_dir, "pages").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected[page.page_id] = page.url, text, len(text)
    assert {
        row[0]: row[1:] for row in page_main_text(spark, sample_dir).collect()
    } == expected
