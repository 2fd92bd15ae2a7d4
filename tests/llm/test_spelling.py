"""Spelling variants against a comparison of all pairs of made-up words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tabulon.llm.spelling import count_words, letter_runs, near_words, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def expected(counts):
    form, rows = {}, set()
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    for word, others in around.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    for word in counts:
        root = word
        while form[root] is not None:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(around[word]), counts.get(form[word])))
    return rows


def test_equals_all_pairs(spark):
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randrange(2, 9))) for _ in range(500)} | {"aaaaa" + "b" * k for k in range(9)} | {"漢字漢字", "漢字字", "ab", "a😀b"}
    counts = {w: draw.choice([1, 2, 3, 4, 8, 16, 40]) for w in sorted(words)}
    table = spark.createDataFrame([(w, n, 1, "x") for w, n in counts.items()] + [(None, 3, 1, "x"), ("abab" * 9, None, 1, "x")], "word string, n int, size int, piece string")
    rows = spelling_variants(table).collect()
    assert len(rows) == len(counts)
    assert {tuple(r) for r in rows} == expected(counts)


def test_words_are_never_broadcast(spark):
    words = spark.createDataFrame([("abcde", 3), ("abcd", 5)], "word string, n bigint")
    pairs = near_words(words)
    assert pairs.count() == 1
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Éclair éclair ÉCLAIR_abcde",), ("ABCDE abcd abcde's",), (None,), ("",)], "text string")
    runs = texts.select(F.explode(letter_runs(F.col("text"))).alias("word"))
    assert {tuple(r) for r in count_words(runs, least_count=1).collect()} == {("abcde", 3), ("Éclair", 2), ("éclair", 1)}
    assert [tuple(r) for r in count_words(runs).collect()] == [("abcde", 3)]


def test_empty_table_and_ratio(spark):
    empty = spark.createDataFrame([], "word string, n bigint")
    assert spelling_variants(empty).isEmpty()
    with pytest.raises(ValueError):
        spelling_variants(empty, ratio=1)
