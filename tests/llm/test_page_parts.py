"""Which parts of a page count as its main text, on small made-up pages."""

from __future__ import annotations

import pytest

from tabulon.llm.pages import main_text, train_block_tree

TEXT = "A long paragraph about the harbour, its ships and the people who work there from early morning on every day of the year."


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(spark)


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="layout has-sidebar"><article><p>{TEXT}</p></article></div>',
        f'<div class="elementor-widget"><p>{TEXT}</p></div>',
        f'<div class="sidebar"><main><p>{TEXT}</p></main></div>',
        f'<main><section id="widget"><article><p>{TEXT}</p></article></section></main>',
    ],
)
def test_articles_in_named_wrappers_stay(tree, page):
    assert main_text(page, tree) == TEXT


@pytest.mark.parametrize(
    "side",
    [
        '<div class="wide sidebar"><p>Other</p></div>',
        '<div class="comments-area"><article><p>Nice text</p></article></div>',
        '<aside><article><p>Teaser</p></article></aside>',
        '<div id="site-header"><p>Site</p></div>',
        '<div class="sidebar"><article><p>Teaser</p></article></div>',
    ],
)
def test_side_parts_go(tree, side):
    assert main_text(f"<article><p>{TEXT}</p>{side}</article>", tree) == TEXT


@pytest.mark.parametrize(
    "before",
    [
        "<html><head><title>T</title><style>p {}</style><body>",
        '<svg viewBox="0 0 1 1" />',
        "<math/>",
        "<button>",
        "<svg><title>Icon</title><text>Icon</text></svg>",
        "<noscript>Turn scripts on</noscript>",
    ],
)
def test_text_after_unclosed_elements_stays(tree, before):
    assert main_text(f"{before}<article><p>{TEXT}</p></article>", tree) == TEXT


def test_unclosed_script_takes_in_the_rest(tree):
    assert main_text(f"<article><p>{TEXT}</p><script>var a = 1;<p>{TEXT}</p></article>", tree) == TEXT


def test_link_lists_of_an_article_stay(tree):
    links = "<ul><li><a>Harbour atlas</a></li><li><a>Ship register</a></li><li><a>Port records of the year</a></li></ul>"
    kept = f"{TEXT}\nHarbour atlas\nShip register\nPort records of the year"
    assert main_text(f"<nav>{links}</nav><article><p>{TEXT}</p>{links}<nav>{links}</nav></article>", tree) == kept
