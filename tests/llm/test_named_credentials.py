"""Credentials that follow a name or a path."""

from __future__ import annotations

import pytest

from tabulon.llm.credentials import FORMATS, find_spans, labelled_tokens, learn_formats, redact


@pytest.fixture(scope="module")
def formats():
    return learn_formats(labelled_tokens())


# Made-up credentials in the formats that the labelled table draws from.
@pytest.mark.parametrize("kind", FORMATS)
@pytest.mark.parametrize("before", ["", "GITHUB_PAT=", "https://example.com/v1/find?key=", "a=1/b=", "https://example.com/hooks/"])
def test_every_format_after_a_name(formats, kind, before):
    for token in [t for k, t in labelled_tokens(5, seed=99) if k == kind and any(map(str.isdigit, t))]:
        text = f"set {before}{token} now"
        assert redact(text, find_spans(text, formats, 1.5)) == f"set {before}[secret] now"


def test_paths_are_no_secrets(formats):
    text = "see https://www.example.com/articles/2024/summer-in-the-city-12 and name=report_final_2024.txt"
    assert find_spans(text, formats, 1.5) == []
