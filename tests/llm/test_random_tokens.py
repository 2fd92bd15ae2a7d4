"""Long tokens that are no credentials, and texts with very many tokens."""

from __future__ import annotations

import random
import string
import time

import pytest

from tabulon.llm.credentials import FORMATS, find_spans, labelled_tokens, learn_formats, redact_secrets

ALNUM = string.ascii_letters + string.digits


@pytest.fixture(scope="module")
def formats():
    return learn_formats(labelled_tokens())


# Random strings made up for the test, as embedded images and identifiers hold them.
@pytest.mark.parametrize("alphabet", [ALNUM, ALNUM + "+/", ALNUM + "_-", string.ascii_uppercase + string.digits])
def test_random_tokens_are_no_secrets(formats, alphabet):
    draw = random.Random(11)
    tokens = ["".join(draw.choices(alphabet, k=length)) for length in range(40, 401)]
    learned = [t for t in tokens if any(span[3] is not None for span in find_spans(f"see {t} here", formats, 1.5))]
    assert len(learned) < 0.01 * len(tokens)


# Made-up credentials in the formats that the labelled table draws from.
@pytest.mark.parametrize("kind", FORMATS)
def test_new_tokens_get_the_name_of_their_format(formats, kind):
    tokens = [token for k, token in labelled_tokens(100, seed=5) if k == kind]
    named = [[span[:3] for span in find_spans(f"Use {t}.", formats, 1.5)] == [(kind, 4, 4 + len(t))] for t in tokens]
    assert sum(named) >= 95


def test_labelled_secrets_set_the_least_length():
    # Made-up short tokens of letters only.
    draw = random.Random(3)
    labelled = [("short", "zq-" + "".join(draw.choices(string.ascii_lowercase, k=9))) for _ in range(60)]
    ordinary = [("ordinary", "".join(draw.choices(string.ascii_lowercase, k=12))) for _ in range(60)]
    formats = learn_formats(labelled + ordinary)
    assert [span[:3] for span in find_spans("my zq-abcdefghi and conversation", formats, 1.5)] == [("short", 3, 15)]


def test_many_checksums_take_linear_time(formats):
    draw = random.Random(4)
    text = "\n".join(f"{draw.getrandbits(256):064x}  part_{i}.txt" for i in range(50_000))
    began = time.monotonic()
    assert len(find_spans(text, formats, 1.5)) == 50_000
    assert time.monotonic() - began < 15


def test_names_with_dots(spark):
    # A made-up password.
    docs = spark.createDataFrame([(1, "password=hunter22", 3), (2, None, None)], "doc_id bigint, `the.text` string, `a.b` int")
    got = redact_secrets(docs, text_col="the.text")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, "[secret]", 3), (2, None, None)]
