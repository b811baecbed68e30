"""Tests for block extraction from malformed HTML and article extraction from unseen pages.

All pages are synthetic.
"""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from embergrid.llm import example_pages
from embergrid.llm.decision_tree import Split, fit_tree
from embergrid.llm.html_blocks import extract_blocks
from embergrid.llm.html_extraction import (
    default_block_classifier,
    extract_main_text,
    fit_block_classifier,
)
from embergrid.sources.scratch import create_local_dataframe
from tests.llm.support import (
    are_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import create_texts_df

LONG_PARAGRAPH = " ".join(
    ["The cabs wait in a row at the rank by the old station."] * 4
)
BOILERPLATE_TEXT = " ".join(["This has nothing to do with the article at all."] * 4)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/n">Local news</a><li><a href="/s">Sport</a></ul>'
ARTICLE_HTML = f'<h1>Night shift</h1><p>{LONG_PARAGRAPH}<h2>Dawn</h2><p>See <a href="/m">the map</a> now.<p>{LONG_PARAGRAPH}'
ARTICLE_TEXT = (
    f"Night shift\n{LONG_PARAGRAPH}\nDawn\nSee the map now.\n{LONG_PARAGRAPH}"
)
COMMENT_HTML = f"<div><div>Reader</div><p>{BOILERPLATE_TEXT}</p></div>"

LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><div>{BOILERPLATE_TEXT}</div><main><article>{ARTICLE_HTML}"
        f"<aside>{BOILERPLATE_TEXT}</aside><footer>Filed under cabs</footer></article>"
        f"<section><article><p>{BOILERPLATE_TEXT * 5}</article></section></main><footer>{BOILERPLATE_TEXT}</footer>"
    ),
    "named": (
        f'<body class="has-sidebar"><div id="cookieBanner">{BOILERPLATE_TEXT}</div><div class="menu">{MENU_HTML}'
        f'</div><div class="content-sidebar-wrap"><div class="entry">{ARTICLE_HTML}'
        '<div class="ad-slot">Buy now</div></div></div><div id="comments"><p>First!</div>'
    ),
    "nameless": (
        f"<div>{MENU_HTML}</div><div><p>{BOILERPLATE_TEXT}</div><div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 6}</div>"
        f"</div><div>{MENU_HTML} All rights reserved</div>"
    ),
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td><p>{BOILERPLATE_TEXT}<tr><td>Imprint</table>",
    "flat": f"<p>Welcome</p>{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}<p>All rights reserved",
    "within a form": f"<form><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>Imprint</div></form>",
    "site name as title": (
        f"<div><h1>Site</h1>{MENU_HTML}</div><div>{ARTICLE_HTML.replace('h1', 'h2')}</div><div>{COMMENT_HTML}</div>"
    ),
    "divisions as paragraphs": (
        f"<div>{MENU_HTML}</div><div><div>{ARTICLE_TEXT.replace('\n', '</div><div>')}</div></div>{COMMENT_HTML}"
    ),
    "outweighed": f"<div><h1>About</h1>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 60}</div>",
    "comments within": f"{MENU_HTML}<div>{ARTICLE_HTML}<div><h3>2 Comments</h3>{COMMENT_HTML * 2}</div></div>",
    "alone": f"<article>{ARTICLE_HTML}</article>",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return default_block_classifier(spark)


def extract_texts(spark, classifier, pages):
    rows = extract_main_text(
        create_texts_df(spark, "html", pages), classifier
    ).collect()
    return [row.text for row in rows]


@pytest.mark.parametrize(
    "html, texts",
    [
        ("<p> a\n\t b&nbsp;</p>c", ["a b", "c"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; &x; 1 < 2",
            ["<b> &amp; ééé &x; 1 < 2"],
        ),
        (
            "<P>un<B>bro</B>ken<p><b>open<br><p>next</b> one",
            ["unbroken", "open", "next one"],
        ),
        ("a<br>b<br/> <br>c<hr>d", ["a b", "c", "d"]),
        (
            '<title>t</title><script>"</p><p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            '<div hidden><p>a</div><p style="display: none">b<p>c<button>d</button>e',
            ["ce"],
        ),
        ("<p>a<svg><title>b</title><path/></svg>c<noscript><p>d</noscript>e", ["ace"]),
        ("<ul><li>a<ul><li>b</ul>c<li>d</ul></div></span>", ["a", "b", "c", "d"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ("cut off" + "<a " * 50_000, ["cut off"]),
        ("&#" + "1" * 5_000 + ";<![odd[ x ]]>", ["�"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_blocks_from_edge_case_markup(html, texts):
    assert [block.text for block in extract_blocks(html)] == texts


TAGS = "p a li div b br h1 article svg td script form".split()
FRAGMENTS = [
    template.format(tag)
    for tag in TAGS
    for template in ("<{} href>", "</{}>", "<{} hidden/>")
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "word ", " ", "<", "<!", "&#", "\x00"]),
        max_size=30,
    )
)
def test_arbitrary_markup_yields_normalised_whitespace_and_valid_link_density(
    fragments,
):
    for block in extract_blocks("".join(fragments)):
        assert (
            block.text.split(" ") == block.text.split() and 0 <= block.link_density <= 1
        )


def test_extracts_article_from_every_layout(spark, classifier):
    actual = dict(zip(LAYOUTS, extract_texts(spark, classifier, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_extraction_is_accurate_on_held_out_example_pages(spark, classifier):
    pages, expected = zip(*example_pages.generate_example_pages(200, seed=1))
    actual = extract_texts(spark, classifier, pages)
    actual_lines, expected_lines = (
        set("\n".join(texts).split("\n")) for texts in (actual, expected)
    )
    assert len(actual_lines & expected_lines) >= 0.97 * len(
        actual_lines | expected_lines
    )


def test_handles_edge_case_pages_and_preserves_other_columns(spark, classifier):
    paragraphs = ["😀", *[LONG_PARAGRAPH] * 20_000, "end"]
    pages = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav>",
        f"<article><p>{'<p>'.join(paragraphs)}",
    ]
    pages += [LAYOUTS["alone"]] * 2
    pages_df = with_conflicting_columns(
        create_texts_df(spark, "html", pages)
    ).withColumn("text", lit(0))
    rows = extract_main_text(pages_df, classifier).collect()
    assert [row.text for row in rows] == [
        "",
        "",
        "",
        "\n".join(paragraphs),
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]
    assert all(
        row.n_chars == len(row.text) for row in rows
    ) and are_conflicting_columns_preserved(rows)


def test_classifier_learns_neighbouring_block_rule_from_custom_labels(spark):
    labelled_pages = [("<p>x<p>y<p><a href>link</a><p>z<p>w<p>v", "z")] * 20 + [
        (None, None)
    ]
    tree = fit_block_classifier(
        create_local_dataframe(spark, labelled_pages, example_pages.SCHEMA)
    )
    assert extract_texts(spark, tree, ["<p>a<p>b<p>c<p><a href>d</a><p>e<p>f"]) == ["e"]


def test_tree_splits_at_class_boundary_and_ignores_label_noise():
    features = np.column_stack([np.arange(100) % 7, np.arange(100)])
    labels = (features[:, 1] >= 60) | (features[:, 1] == 3)
    assert fit_tree(features, labels) == Split(1, 59.5, False, True)
