"""The prefix tree of made-up conversations against nested dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tabulon.llm.tries import conversation_trie

TURNS = "conv_id bigint, turn int, role string, text string, head int, depth string"


def expected(talks):
    """All nodes of ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in convs if len(talks[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        rows.add((convs[0], len(node), parent, len(convs), children, sum(n not in parents for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("limit", [100_000, 30, 1])
def test_equals_nested_dictionaries(spark, limit):
    draw = random.Random(2)
    # Made-up turns: few different ones, so that many conversations begin alike.
    said = [("user", "Hi."), ("user", "Why?"), ("assistant", "Because."), (None, "é漢"), ("user", None)]
    talks = {i: [draw.choice(said[:3]) for _ in range(draw.randrange(6))] for i in range(60)}
    talks |= {100 + i: [said[0], said[3], said[4]] * 4 for i in range(30)} | {200: [said[0]] * 40, 201: [said[0]] * 39 + [said[1]]}
    turns = [(c, None if n == 0 else n, r, t, 1, "x") for c, talk in talks.items() for n, (r, t) in enumerate(talk)]
    turns.append((None, 1, "user", "no conversation", 1, "x"))
    ids = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id bigint")
    rows = conversation_trie(spark.createDataFrame(turns, TURNS), ids.distinct(), limit).collect()
    plain = {c: [(r or "", t or "") for r, t in talk] for c, talk in talks.items()}
    assert len(rows) == len({tuple(r) for r in rows})
    assert {tuple(r) for r in rows} == expected(plain)


def test_without_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).isEmpty()
