"""Top-k search, page texts and quoted mail on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tabulon.llm.pages import extract_main_text
from tabulon.llm.quotes import link_replies, thread_messages
from tabulon.llm.topk import top_k


def test_top_k_equals_brute_force(spark):
    draw = random.Random(1)
    vectors = [[draw.choice([-0.5, 0.0, 0.25, 0.9]) for _ in range(3)] for _ in range(300)] + [[0.1, 0.1, 0.1]] * 50
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0]), (903, [float("nan"), 0.0, 0.0]), (904, [1.0]), (905, [2.0]), (None, [0.1, 0.1, 0.1])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id bigint, embedding array<double>")
    whole = np.floor(np.array(vectors) * 256)
    scores = whole @ whole.T
    expected = {(904, 1, 905, 256 * 512)}
    for q in range(0, 350, 50):
        best = sorted((-scores[q, i], i) for i in range(350) if i != q)[:5]
        expected |= {(q, rank + 1, i, int(-s)) for rank, (s, i) in enumerate(best)}
    asks = (F.col("vec_id") % 50 == 0) | (F.col("vec_id") == 904)
    assert {tuple(r) for r in top_k(table, asks, 5).collect()} == expected
    assert top_k(table.where("false"), asks, 5).count() == 0


# A made-up page with the parts that a reader skips.
PAGE = """<!doctype html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">One</a></li><li><a href="/b">Two words</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for all of you.</div>
<article><h1>Short title</h1><p>First &amp; long   paragraph<br>with a break and some more words to read.</p>
<p>End.</p><section class="comments"><p>Great article, thank you for writing it!</p></section></article>
<aside><p>More stories that you may like to read today.</p></aside><form>Your name</form><footer>&copy; Site</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<nav><a>x</a></nav>")], "page_id bigint, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()}
    text = "Short title\nFirst & long paragraph with a break and some more words to read.\nEnd."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_conversations_from_quotes(spark):
    # Made-up mail.
    mail = [
        ("a", 1, "Shall we meet\non Monday?"),
        ("a", 2, "Kim wrote:\n> Shall we  MEET\n> on Monday?\nYes, at ten."),
        ("a", 3, ">> Shall we meet\n>> on Monday?\n> Yes, at ten.\nFine."),
        ("a", 4, "> never written\nOther topic"),
        ("b", 1, "> Shall we meet\n> on Monday?\nHello"),
        ("b", 2, None),
        (None, 3, "lost"),
    ]
    messages = spark.createDataFrame(mail, "conv_id string, turn bigint, text string")
    got = {(r["scope"], r["message_id"]): (r["reply_to"], r["root_id"], r["depth"], r["text"]) for r in thread_messages(link_replies(messages)).collect()}
    assert got == {
        ("a", 1): (None, 1, 0, "Shall we meet\non Monday?"),
        ("a", 2): (1, 1, 1, "Yes, at ten."),
        ("a", 3): (2, 1, 2, "Fine."),
        ("a", 4): (None, 4, 0, "Other topic"),
        ("b", 1): (None, 1, 0, "Hello"),
        ("b", 2): (None, 2, 0, ""),
    }
