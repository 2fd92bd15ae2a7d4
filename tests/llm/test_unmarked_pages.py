"""Main text of pages that mark no article, and pages with very many open elements."""

from __future__ import annotations

import time

import pytest

from tabulon.llm.pages import FEATURES, Split, extract_main_text, main_text, train_block_tree

POEM = ["The harbour", "The ships are in", "the gulls are out", "a lantern swings", "and no one speaks"]
LIST = ["Flour", "Two eggs", "Milk", "A pinch of salt"]
MENU = "<div>" + "".join(f"<a href='/{i}'>Topic{i}</a> " for i in range(30)) + "</div>"


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(spark)


def splits(tree) -> set[str]:
    return {FEATURES[tree.feature]} | splits(tree.low) | splits(tree.high) if isinstance(tree, Split) else set()


@pytest.mark.parametrize("before", ["", MENU])
@pytest.mark.parametrize("after", ["", MENU])
@pytest.mark.parametrize("lines", [POEM, LIST])
def test_short_lines_stay_and_menus_go(tree, before, after, lines):
    body = "".join(f"<li>{line}</li>" for line in lines)
    assert main_text(f"<body>{before}<ul>{body}</ul>{after}</body>", tree) == "\n".join(lines)


def test_link_density_decides(tree):
    assert {"links", "aside", "article"} <= splits(tree)


@pytest.mark.parametrize("page", ["<button><object>x " * 20_000, "<section><div>" * 20_000 + "</ul>" * 20_000, "<svg>" * 20_000 + "</svg>"])
def test_open_elements_take_linear_time(tree, page):
    began = time.monotonic()
    main_text(page, tree)
    assert time.monotonic() - began < 3


def test_empty_table(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []
