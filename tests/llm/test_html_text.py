"""Tests for HTML main-text extraction, using synthetic pages."""

import html
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerhound.llm import jobs
from ledgerhound.llm.html_blocks import extract_block_features
from ledgerhound.llm.html_examples import generate_example_pages
from ledgerhound.llm.html_text import (
    default_tree,
    extract_main_text,
    fit_block_tree,
    is_main_text,
    label_blocks,
    main_text,
)
from tests.llm.support import random_text, with_clashing_columns
from tests.support import read_table_rows

TREE = default_tree()
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>All the news</a></ul>"
ARTICLE_HTML = f"<h1>A title</h1><p>{random_text(1)}</p><h2>Part two</h2><p>Short.</p><p>See <a href=/x>this</a> {random_text(2)}</p>"
ARTICLE_TEXT = f"A title\n{random_text(1)}\nPart two\nShort.\nSee this {random_text(2)}"
OTHER_TEXT = random_text(3, 70)


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<header><h1>Site</h1>{MENU_HTML}</header><main>{ARTICLE_HTML}</main><aside>{OTHER_TEXT}</aside><footer>{OTHER_TEXT}</footer>",
        f"<body class=sidebar-left><div id=cookieBar>{OTHER_TEXT}</div><div class='post has-comments'>{ARTICLE_HTML}</div>"
        f"<div id=comments><div class=content><p>{OTHER_TEXT * 9}</div></div>",
        f"<div class=x1>{MENU_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>All rights ours</div>",
        f"<article>{ARTICLE_HTML}<div class=ad-slot>{OTHER_TEXT}</div>{MENU_HTML}<form>{OTHER_TEXT}<textarea>Hi</textarea></form></article>",
        f"<form id=page><div id=nav>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div id=footer>{OTHER_TEXT}</div></form>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><p hidden>{OTHER_TEXT}</p><div style='display: none'>{OTHER_TEXT}</div>",
        f"<title>Tab</title><style>p {{}}</style><script>x = '<p>{OTHER_TEXT}</p>'</script><!-- {OTHER_TEXT} -->{ARTICLE_HTML}<a href='",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML.replace('<p>', '<div class=x>').replace('</p>', '</div>')}</div><div>Us</div>",
        f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML.replace('<p>', '').replace('</p>', '<br> <br/>')}</div><div>Imprint</div>",
        f"<div>{ARTICLE_HTML}</div><div>{f'<div><b>A reader wrote</b><p>{OTHER_TEXT}</p></div>' * 3}</div>",
    ],
    ids=range(11),
)
def test_extracts_article_from_varied_layouts(page):
    assert main_text(page, TREE) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<main><article>{ARTICLE_HTML}</article><section><h2>Yours</h2><article><p>{OTHER_TEXT * 9}</article></section></main>",
        f"<article>{ARTICLE_HTML}<section><article><p>{OTHER_TEXT}</article><article><p>{OTHER_TEXT}</article></section></article>",
        f"<article>{ARTICLE_HTML}<div aria-label=Advertisement>{OTHER_TEXT}</div><div itemprop=comment>{OTHER_TEXT}</div></article>",
        f"<article>{ARTICLE_HTML}<section id=comment-list><p>{OTHER_TEXT}</section><span class=notice>{OTHER_TEXT}</span></article>",
        f"<article>{ARTICLE_HTML.replace('Short.', 'Short.<span class=ad>Buy</span>')}<ins class=adsbygoogle>Buy</ins>",
        f"<div>{OTHER_TEXT * 4}</div><div role=main>{ARTICLE_HTML}</div>",
        f"<header>{MENU_HTML}<article>{ARTICLE_HTML}</article><footer>{OTHER_TEXT}</footer>",
        f"<div class=post><div class=post-header>{ARTICLE_HTML.replace('</h1>', '</h1></div><div class=post-body>')}",
    ],
    ids=[
        "replies",
        "nested replies",
        "labels",
        "notices",
        "inline adverts",
        "role",
        "open header",
        "own header",
    ],
)
def test_separates_article_from_comments_ads_and_wrappers(page):
    assert main_text(page, TREE) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1><a href=/a>{}</a></h1><p>{}<h2><a href=#b>{}</a></h2><p>See <a href=/c>{}</a></article>",
        "<article><h1 id=social-impact>{}</h1><p>{}<section id=side-effects><h2>{}</h2><p>See {}</section></article>",
        "<div class=sidebar-right><article><h2>{}</h2><p>{}<h2>{}</h2><p>See {}</article><div class=sidebar>Us</div>",
        "<article class='post comments-open'><h2>{}</h2><p>{}<h2>{}</h2><p>See {}</article><footer>Us</footer>",
        "<article><article><h1>{}</h1><p>{}<h2>{}</h2><p>See <span class=comment>{}</span></article></article>",
    ],
    ids=["links", "subject ids", "layout class", "state class", "code comment"],
)
def test_preserves_content_resembling_boilerplate(layout):
    title = "Social impact"
    text = random_text(1)
    heading = "Side effects"
    target = "the whole long report"
    assert (
        main_text(layout.format(title, text, heading, target), TREE)
        == f"{title}\n{text}\n{heading}\nSee {target}"
    )


def test_unmatched_end_tags_parse_quickly_in_deeply_nested_markup():
    start_time = time.process_time()
    assert (
        main_text("<b><div>" + "<i>" * 20_000 + "</b>" * 20_000 + "deep", TREE)
        == "deep"
    )
    assert time.process_time() - start_time < 10


def test_decodes_entities_once_and_normalises_whitespace():
    page = "<article><p> a&nbsp;\n b&amp;lt;&#233;&#x1F600;<b>c</b>d<br>e<script>no</script> 1 < 2</p><p> </p><li>f &"
    assert main_text(page, TREE) == "a b&lt;é\U0001f600cd e 1 < 2\nf &"


def test_block_features_include_adjacent_blocks():
    _, features = extract_block_features(
        "<p><a href=/>ab cd</a><p>ab <a href=/>cd</a> ef gh<p>x"
    )
    assert features[1][:6] == (4, 0.25, 2, 1.0, 1, 0.0)


def test_tree_is_accurate_on_held_out_pages():
    features, labels = label_blocks(generate_example_pages(seed=1))
    assert np.mean([is_main_text(TREE, row) for row in features] == labels) > 0.98


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/&#;![]-= x1'",
                "<p>",
                "</p>",
                "<a href>",
                "</div>",
                "<nav>",
                "<![",
                "<svg/>",
            ]
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert all(
        line == line.strip()
        for line in main_text("".join(fragments), TREE).splitlines()
    )


def test_handles_edge_case_pages_and_empty_input(spark):
    nested_html = "<div><b>" * 20_000 + "deep" + "</i>" * 20_000
    expected = {
        None: "",
        "": "",
        MENU_HTML: "",
        nested_html: "deep",
        f"&#{'9' * 5_000};": "�",
        "<p>é" * 50_000: "é\n" * 50_000,
    }
    pages_df = with_clashing_columns(
        spark.createDataFrame(zip([*expected, MENU_HTML]), "html string"),
        "text",
        "n_chars",
    )
    rows = extract_main_text(pages_df).collect()
    assert len(rows) == len(expected) + 1
    assert all(
        (row.text, row.n_chars) == (text := expected[row.html].strip(), len(text))
        for row in rows
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_fits_tree_on_custom_training_pages(spark):
    pages = [
        (f"<p>{random_text(i)}<p><a href=/>link {i}</a>", f"link {i}")
        for i in range(20)
    ]
    tree = fit_block_tree(spark.createDataFrame(pages, "html string, main_text string"))
    assert (
        main_text(f"<p>{random_text('new')}<p><a href=/>a link</a>", tree) == "a link"
    )


def test_job_extracts_article_from_each_page(spark, sample_dir):
    def extract_article_text(page):
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        return "\n".join(
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_table_rows(sample_dir, "pages")
    }
    assert (
        dict(jobs.page_texts(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )
