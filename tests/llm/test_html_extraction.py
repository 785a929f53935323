"""Test main text extraction on synthetic HTML pages, both well-formed and malformed."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feeproof.llm import html_extraction
from feeproof.llm.html_blocks import parse_blocks
from feeproof.llm.html_examples import generate_labelled_pages
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.rows import collect_sorted_tuples

TREE = html_extraction.default_tree()
FIRST, SECOND, CHATTER = (generate_text(Random(seed), 45) for seed in range(3))
MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news</a></ul>"

PAGES = {
    "semantic": f"""<!DOCTYPE html><html><head><title>Site</title><style>p {{}}</style></head><body class="sidebar">
        <header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Tides</h1></header>
        <p>{FIRST}<div class="ad-slot">{CHATTER}</div><script>write("</p><p>{CHATTER}")</script><p>{SECOND}</p>
        <section id=comments><article><p>{CHATTER}</p></article></section></article>
        <aside><p>{CHATTER}</p></aside></main><form><p>{CHATTER}<textarea><p>x</textarea></form><footer>{CHATTER}""",
    "named": f"""<DIV ID="cookieNotice">{CHATTER}</DIV><div class="page has-sidebar"><div class='topMenu'>{MENU}</div>
        <div class="entry-content"><h2>Tides</h2><p title="a > b">{FIRST}</p><!-- <p>{CHATTER}</p> -->
        <p hidden>{CHATTER}</p><p>{SECOND}<button>Share</button></p></div><div class="comment">{CHATTER}</div></div>""",
    "bare": f"""<div>{MENU}</div><div><h1>Tides</h1><div>{FIRST}</div><div>{SECOND}</div></div>
        <div>{MENU}</div><div>&copy; Site</div>""",
    "tables": f"<table><tr><td class=nav>{MENU}<td class=content><h1>Tides</h1>{FIRST}<p>{SECOND}<tr><td id=footer>x",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_without_boilerplate(layout):
    assert html_extraction.main_text(PAGES[layout], TREE) == f"Tides\n{FIRST}\n{SECOND}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p> a \n\t b&nbsp;c </p><p></p><p>d", "a b c\nd"),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#x1F600; &unknown; AT&T</p>",
            "<p> &amp; é😀 &unknown; AT&T",
        ),
        ("<p>un<b>bro</b>ken <i>1 < 2 <br>next", "unbroken 1 < 2 next"),
        (
            "</div></b><p>stray <svg><text>x</text></svg>ends<svg/> here<p class='open",
            "stray ends here",
        ),
        (f"<p>&#{'9' * 5000}; a</p>", "� a"),
    ],
    ids=["space", "references", "inline", "broken", "overlong"],
)
def test_normalizes_block_text(markup, text):
    assert html_extraction.main_text(f"<article>{markup}", TREE) == text


@pytest.mark.parametrize(
    "piece", "<div>|</p>|<a |<!--|<p a='|<b><li>|<script>|<|<a b=c=|&".split("|")
)
def test_repeated_malformed_markup_does_not_hang(piece):
    assert html_extraction.main_text(piece * 100_000, TREE) in ("", piece * 100_000)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > / p a li svg script ! - = ' & ; # x <p> </p> <a> </a> <td> <tr>".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_valid_blocks(fragments):
    for block in parse_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split()) != ""
            and 0 <= block.link_density <= 1
        )


def test_trained_tree_is_accurate_on_held_out_pages(spark):
    tree = html_extraction.train(
        table(
            spark,
            generate_labelled_pages(90, seed=1),
            html=pa.string(),
            main_text=pa.string(),
        )
    )
    is_correct = []
    for page, text in generate_labelled_pages(150, seed=2):
        actual, expected = html_extraction.main_text(page, tree).split(
            "\n"
        ), text.split("\n")
        is_correct += [
            (block.text in actual) == (block.text in expected)
            for block in parse_blocks(page)
        ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_page = "<article>" + f"<p>{FIRST}" * 5000
    rows = [
        (1, None),
        (2, ""),
        (3, long_page),
        (None, f"<nav>{MENU}</nav>"),
        (5, f"<p>{FIRST}"),
        (5, f"<p>{FIRST}"),
    ]
    pages_df = add_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), html=pa.string())
    ).selectExpr("*", "7 AS Text")
    extracted_df = html_extraction.extract_main_text(pages_df)
    expected = [
        (1, ""),
        (2, ""),
        (3, "\n".join([FIRST] * 5000)),
        (5, FIRST),
        (5, FIRST),
        (None, ""),
    ]
    assert collect_sorted_tuples(extracted_df, "page_id", "text") == expected
    assert_conflicting_columns_preserved(extracted_df)
    assert html_extraction.extract_main_text(pages_df.limit(0)).isEmpty()
    assert (
        html_extraction.train(pages_df.selectExpr("html", "html AS main_text").limit(0))
        is True
    )
