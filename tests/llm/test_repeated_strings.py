"""Removal of repeated byte strings against a count of every window, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from tabulon.llm.radix import PIECE_BYTES, remove_repeated_strings

DOCS = "doc_id bigint, text string, key int, runs string"


def expected(texts, length):
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(b[k : k + length] for _, b in data for k in range(len(b) - length + 1))
    rows = []
    for i, b in data:
        gone, end = bytearray(len(b)), 0
        for k in range(len(b) - length + 1):
            if seen[b[k : k + length]] > 1:
                gone[max(k, end) : k + length] = b"\1" * (k + length - max(k, end))
                end = k + length
        kept = bytes(x for x, lost in zip(b, gone, strict=True) if not lost)
        spans = len([part for part in bytes(gone).split(b"\0") if part])
        rows.append((i, len(b), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return Counter(rows)


def found(spark, texts, length):
    rows = remove_repeated_strings(spark.createDataFrame([(i, t, 0, "x") for i, t in texts], DOCS), length).collect()
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)
    return Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows)


def test_equals_a_count_of_every_window(spark):
    draw = random.Random(5)
    texts = [(i, "".join(draw.choices("ab c", k=draw.randrange(250)))) for i in range(40)]
    texts += [(100 + i, texts[i][1][:120] + "xyz" + texts[i][1][30:]) for i in range(20)]
    texts += [(None, "a" * 500), (None, None), (7, ""), (7, "ab" * 300), (8, "é漢" * 50), (8, "é漢" * 50), (9, "b" * 20), (None, "only once, but without an id")]
    assert found(spark, texts, 20) == expected(texts, 20)


def test_text_longer_than_a_piece(spark):
    draw = random.Random(6)
    long = draw.randbytes(PIECE_BYTES * 5 // 8).hex()
    passage = long[PIECE_BYTES - 300 : PIECE_BYTES + 100]
    rows = {r.doc_id: r for r in remove_repeated_strings(spark.createDataFrame([(1, long), (2, f"<{passage}>")], "doc_id bigint, text string"), 200).collect()}
    assert (rows[1].n_removed, rows[1].n_spans, bytes(rows[2].kept)) == (400, 1, b"<>")
    assert bytes(rows[1].kept).decode() == long.replace(passage, "")


def test_empty_table(spark):
    assert found(spark, [], 20) == Counter()
