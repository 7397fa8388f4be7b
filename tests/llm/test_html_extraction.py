"""Test article extraction on layouts not seen during training. All pages are synthetic."""

import numpy as np
import pytest

from anaquel.functions.relational import create_literal_df
from anaquel.llm.boosted_trees import fit_trees
from anaquel.llm.dom import parse_page
from anaquel.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    marked_article,
    build_training_pages,
)
from anaquel.llm.node_features import Forest
from anaquel.llm.page_layouts import layout_page
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted

TITLE = generate_text(1, 5)
FIRST = generate_text(2, 60)
SECOND = generate_text(3, 35)
OTHER = generate_text(4, 45)
HEADLINE = f"<h1>{TITLE}</h1>"
BODY = f"<p>{FIRST}</p><p>{SECOND}</p>"
ARTICLE = HEADLINE + BODY
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/us>About us</a></ul>"
# Markup that makes article content look like boilerplate, or boilerplate look like an article.
MISLEADING_MARKUP = [
    f"<article><header>{HEADLINE}</header>{BODY}</article>",
    f"<article><header class=entry-header>{HEADLINE}<div>{MENU}</div></header>{BODY}</article>",
    f"<main><div class=post-header>{HEADLINE}</div><div class=post-body>{BODY}</div></main>",
    f"<article>{HEADLINE}<div class='article-body has-ads'>{BODY}</div></article>",
    f"<main>{HEADLINE}<div class='no-sidebar content'>{BODY}</div></main>",
    f"<article><h1 id=how-to-search>{TITLE}</h1>{BODY}</article>",
    f"<aside><article><h1>Also</h1><p>{OTHER}</p></article></aside><article>{ARTICLE}</article>",
    f"<div class=modal><h1>Sign up</h1><p>{OTHER}</p></div><article>{ARTICLE}</article>",
]
LAYOUTS = [
    *(
        f"<nav>{MENU}</nav>{markup}<footer>{OTHER}</footer>"
        for markup in MISLEADING_MARKUP
    ),
    f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{ARTICLE}</article>"
    f"<section id=comments><h2>Comments</h2><article><p>{OTHER * 9}</p></article></section></main>"
    f"<aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>",
    f"<div class=cookieBanner><p>{OTHER}</p><button>OK</button></div><div id=top-menu>{MENU}</div>"
    f"<div class='page with-sidebar'><div class=entry-content>{ARTICLE}"
    f"<div class=share>{MENU}</div></div><div class=sidebar><p>{OTHER}</p></div></div>"
    f"<div class=site-footer>{OTHER}</div>",
    f"<article><h1>{TITLE}</h1><p>{FIRST}<div class=ad-slot>{OTHER}</div><p>{SECOND}"
    f"<form><p>{OTHER}</p><input></form><div class=comment-list><p>{OTHER}</p></div></article>",
    f"<table><tr><td>{MENU}<td>{ARTICLE}</table><div>{MENU}</div>",
    f"<div class=a1>{MENU}</div><div class=b2><div class=c3>{ARTICLE}</div><div class=d4>"
    f"<h3>More</h3>{MENU}</div></div><div class=e5>All rights reserved.</div>",
    f"<form id=whole><div role=navigation>{MENU}</div><div role=main>{ARTICLE}</div></form>",
    f"<header><h1>Site</h1></header><div class=sidebar-left><article>{ARTICLE}</article>"
    f"<aside>{MENU}</aside></div><footer>{OTHER * 5}</footer>",
    ARTICLE,
]


def make_pages(spark, rows):
    return create_literal_df(spark, rows, "page_id long, html string")


def extract_text_blocks(html: str) -> list[str]:
    return [node.text for node in parse_page(html) if node.text]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        build_training_pages(make_pages(spark, [(1, None), (2, "<p>No landmark.")]))
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<title>t</title><style>p{}</style><script>s='</p>'</script><!-- c --><p>a",
            ["a"],
        ),
        ("<p> a&amp;lt;\n &#233;<b>b</b><br>c&nbsp;</p>", ["a&lt; éb c"]),
        ("<p><b>a<br><p>b</b>c</p></i></div>d<hr>e", ["a", "bc", "d", "e"]),
        ("<div>a<p>b</p>c</div><ul><li>d<li>e</ul>", ["a", "b", "c", "d", "e"]),
        (
            "<p hidden>a<p>b<button><div>c</div></button>d<i style='display: none'>e",
            ["bd"],
        ),
        ("<![if x]><p>a < b<![odd[c]]><svg><title>d</title></svg>", ["a < b"]),
        ("<P title='1>0' alt=it's>a<script/>b<!-->c<!-- never closed <p>d", ["abc"]),
    ],
)
def test_extracts_text_blocks_from_malformed_html(html, blocks):
    assert extract_text_blocks(html) == blocks


def test_parses_long_malformed_page_in_linear_time():
    # Deliberately malformed HTML.
    suffixes = [
        "<a " * 200_000,
        "<!--" * 200_000,
        "<b>" * 20_000 + "</i>" * 20_000,
        "<a b='" * 99_999,
    ]
    assert [extract_text_blocks("<p>a" + suffix) for suffix in suffixes] == [
        ["a"]
    ] * len(suffixes)
    assert extract_text_blocks("&#" + "9" * 6_000) == ["\N{REPLACEMENT CHARACTER}"]


@pytest.mark.parametrize("html", MISLEADING_MARKUP, ids=range(len(MISLEADING_MARKUP)))
def test_misleading_markup_yields_correct_training_labels(html):
    assert marked_article(html) == f"{TITLE}\n\n{FIRST}\n\n{SECOND}"


def test_decode_excludes_descendants_of_dropped_nodes():
    forest = Forest([parse_page("<div><p>a</p><p>b</p></div><div><p>c</p></div>")])
    keep_mask = forest.decode(np.array([0, -1, 1, 1, -1, -1, -5, 1, 1], float))
    assert np.flatnonzero(keep_mask).tolist() == [0, 1, 2, 3]


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3_000, 4))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    trees = fit_trees(features[:2_000], labels[:2_000], trees=20)
    assert ((trees.log_odds(features[2_000:]) > 0) == labels[2_000:]).mean() > 0.96


def test_handwritten_layouts(spark, model):
    actual = collect_sorted(
        extract_main_text(make_pages(spark, enumerate(LAYOUTS)), model),
        "page_id",
        "text",
    )
    assert actual == [
        (page_id, f"{TITLE}\n\n{FIRST}\n\n{SECOND}") for page_id in range(len(LAYOUTS))
    ]


def test_held_out_layouts(spark, model):
    html_pages, expected_texts = zip(*map(layout_page, range(10**6, 10**6 + 200)))
    actual = collect_sorted(
        extract_main_text(make_pages(spark, enumerate(html_pages)), model),
        "page_id",
        "text",
    )
    assert np.mean([text == expected_texts[page_id] for page_id, text in actual]) > 0.85


def test_returns_result_for_every_edge_case_page(spark, model):
    long_text = "\n\n".join([FIRST] * 2_000)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{MENU}</nav><footer>{OTHER}</footer>", ""),
        (4, "<article><p>" + long_text.replace("\n\n", "<p>"), long_text),
        (5, "<div>" * 5_000 + f"<article><p>{FIRST}", FIRST),
        *[(None, FIRST, FIRST)] * 2,
    ]
    pages = with_conflicting_columns(make_pages(spark, [case[:2] for case in cases]))
    result = extract_main_text(pages.withColumn("text", pages["page_id"]), model)
    assert result.columns == [*pages.columns, "text"]
    assert_same_rows(
        collect_sorted(result, "page_id", "text"), [case[::2] for case in cases]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_pages(spark, [])
    assert (
        extract_main_text(
            empty_df, fit_extractor(build_training_pages(empty_df, layouts=0))
        ).collect()
        == []
    )
