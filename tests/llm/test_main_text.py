"""Tests for article extraction, using synthetic HTML pages."""

from __future__ import annotations

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postflow.llm import queries
from postflow.llm.main_text import extract_article, extract_main_text
from tests.compare import assert_rows
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    generate_text,
    append_conflicting_values,
    with_conflicting_columns,
)

ONE, TWO, THREE, NOISE = (
    f"{generate_text(seed, 15)}, {generate_text(-seed, 15)}." for seed in range(1, 5)
)
LINKS = "".join(
    f'<li><a href="/{i}">{generate_text(i, 12)}, and, more</a>' for i in range(12)
)
FRAGMENTS = "<p> </p> <a> </a> <li> <td> <div </div> <nav> <![ <!-- > & &#0; &#999999999; x".split()

PAGES = {
    "semantic_tags": (
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><header><h1>Title</h1></header><p>{ONE}</p>"
        f"<aside>{NOISE}</aside><form><label>{NOISE}</label></form><p>{TWO}</p></article><footer>{NOISE}</footer>",
        ["Title", ONE, TWO],
    ),
    "no_hints_at_all": (
        f"<div><ul>{LINKS}</ul></div><div><div><p>{ONE}<p>{TWO}<p>{THREE}</div><div>Imprint</div></div>",
        [ONE, TWO, THREE],
    ),
    "comments_longer_than_the_article": (
        f'<div class="post"><p>{ONE}</p></div><div id="readerComments">{f"<article><p>{NOISE}</article>" * 9}</div>',
        [ONE],
    ),
    "article_in_sibling_containers": (
        f"<div><h2>Title</h2><div><p>{ONE}<p>{TWO}</div><div class='ad'>{NOISE}</div><div><div><p>{THREE}</div></div>"
        f"<div><ul>{LINKS}</ul></div></div>",
        ["Title", ONE, TWO, THREE],
    ),
    "sections_of_an_article": (
        f"<article><h1>Title</h1><section><div><p>{ONE * 9}<p>{TWO * 9}</div></section>"
        "<section>End</section></article>",
        ["Title", ONE * 9, TWO * 9, "End"],
    ),
    "wrapper_named_like_furniture": (
        f"<body class='has-sidebar'><form><div><h1>Title</h1><p>{ONE}</div><div class=sidebar>{NOISE}</div></form>",
        ["Title", ONE],
    ),
    "form_around_the_whole_page": (
        f"<form><div id=menu>{LINKS}</div><div><h2>Title</h2><p>{ONE}<p>{TWO}</div></form>",
        ["Title", ONE, TWO],
    ),
    "wrapper_of_article_and_sidebar": (
        f"<div class=content-sidebar-wrap><article><p>{ONE}<p>{TWO}</article><aside>{NOISE}</aside></div>",
        [ONE, TWO],
    ),
    "wrapper_shorter_than_the_comments": (
        f"<div class='layout has-sidebar'><main><p>{ONE}</main></div><div id=comments>{f'<p>{NOISE}' * 9}</div>",
        [ONE],
    ),
    "article_about_furniture": (
        f"<article class='post tag-social category-ads'><p>{ONE}</article>",
        [ONE],
    ),
    "site_header_longer_than_the_article": (
        f"<header><h1>Site</h1><p>{NOISE}<p>{NOISE}</header><article><p>{ONE}</article>",
        [ONE],
    ),
    "header_left_open": (
        f"<header><nav>{LINKS}</nav><article><h1>Title</h1><p>{ONE}</article>",
        ["Title", ONE],
    ),
    "compound_names": (
        f"<div class=commentary><p>{ONE}</div><ol class=commentlist><li>{NOISE}</ol><div id=rightsidebar>{NOISE}</div>",
        [ONE],
    ),
    "discussion_by_author_and_by_readers": (
        f"<article><p>{ONE}<section id=discussion><p>{TWO}</section></article><div class=discussion><p>{NOISE}</div>",
        [ONE, TWO],
    ),
    "named_anchor_left_open": (f"<div><a name=top><p>{ONE}<p>{TWO}</div>", [ONE, TWO]),
    "links_within_the_article": (
        f"<article><p>{ONE} <a href=x>see this</a><ul>{LINKS}</ul><p><a href=y>Source</a></article>",
        [f"{ONE} see this", "Source"],
    ),
    "lists_tables_and_bare_text": (
        f"<main>{ONE}<ul><li>a<ul><li>b</ul><li>c</ul>after<table><tr><td>d<td>e<tr><td>f</table></main>",
        [ONE, "a", "b", "c", "after", "d", "e", "f"],
    ),
    "markup_and_references": (
        "<p>\n A&amp;B &lt;i&gt; &#x1F600; &eacute;t<b>é<br>next\t line<!-- x --><span class=ad>buy</span><p>&amp;lt;",
        ["A&B <i> 😀 été next line", "&lt;"],
    ),
    "scripts_styles_and_hidden_text": (
        f"<title>Tab</title><style>p{{}}</style><p>{ONE}<script>var a = '</p><p>{NOISE}';</script></p>"
        f"<p hidden>{NOISE}<p style='display: none'>{NOISE}</p><noscript><p>{NOISE}</noscript><p>{TWO}",
        [ONE, TWO],
    ),
    "stray_end_tags": (
        f"</div></p><div><b><p>{ONE}</b> more</span></p><p>{TWO}",
        [f"{ONE} more", TWO],
    ),
    "furniture_only": (
        f"<nav>{LINKS}</nav><div class='cookie-notice'>{NOISE}</div><footer>{NOISE}</footer>",
        [],
    ),
    "plain_text": ("just  text", ["just text"]),
    "very_deep": ("<div>" * 50_000 + ONE, [ONE]),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(name):
    page, expected_blocks = PAGES[name]
    assert extract_article(page) == "\n".join(expected_blocks)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_handles_malformed_markup(fragments):
    assert all(
        block == " ".join(block.split()) != ""
        for block in extract_article(" ".join(fragments)).splitlines()
    )


def test_returns_one_row_per_edge_case_page(spark, explained):
    pages = [
        (1, None),
        (2, ""),
        (None, "<p>😀"),
        (3, f"<p>{LONG_TEXT}"),
        (4, "<p>twice"),
        (4, "<p>twice"),
    ]
    pages += [(5, f"<p>&#{'0' * 5000}65; &#{'9' * 5000};")]
    texts = ["", "", "😀", LONG_TEXT, "twice", "twice", "A �"]
    pages_df = with_conflicting_columns(
        documents(spark, pages).selectExpr("doc_id", "text AS html", "'old' AS text")
    )
    result_df = extract_main_text(pages_df)
    assert "Exchange" not in explained(result_df)
    assert_rows(
        result_df,
        [
            (*row, text, len(text))
            for row, text in zip(
                append_conflicting_values(page[:1] for page in pages), texts
            )
        ],
    )


def test_query_extracts_article_element_from_every_sample_page(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.extract_articles(spark, sample_dir), expected)
