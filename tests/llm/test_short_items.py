"""Benchmark items of a few words, which must appear unchanged."""

from __future__ import annotations

from tabulon.llm.benchmarks import find_contamination


def test_short_items_match_whole_words(spark):
    texts = [(0, "So: who wrote Emma? Austen."), (1, "who wrote Emmaline"), (2, "who wrota Emma"), (3, "请问中国的首都是哪里？北京。"), (4, "anyone who wrote emma"), (5, "xwho wrote emma")]
    items = [(1, "Who wrote Emma?"), (2, "中国的首都是哪里？"), (3, "?!")]
    found = find_contamination(spark.createDataFrame(texts, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, 1, 0, 14), (3, 2, 0, 8), (4, 1, 0, 14)]
