"""Pipeline stages on made-up documents with missing and repeated ids."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tabulon.llm.store import stored

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_rows_are_told_apart_without_ids(spark, tmp_path):
    draw = random.Random(2)
    prose = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(5)]
    item = prose[4][:120]
    texts = [(None, prose[0]), (None, prose[0] + " end"), (7, prose[1]), (7, prose[2]), (8, prose[3]), (8, f"so {item} on"), (None, f"or {item} off {prose[3][:200]}")]
    docs = spark.createDataFrame([(i, t, "en", "x", len(t)) for i, t in texts], DOCS).withColumn("row_key", F.monotonically_increasing_id())
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = stored(docs)
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.drop_contaminated):
        docs = stored(stage(spark, docs, str(tmp_path)))
    got = [(r["doc_id"], r["text"].removesuffix(" end")) for r in docs.collect()]
    assert sorted(got, key=str) == sorted([(None, prose[0]), (7, prose[1]), (7, prose[2]), (8, prose[3])], key=str)


def test_texts_stay_if_no_language_is_labelled(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Some words", None, "x", 10), (2, "漢字", None, "x", 2), (3, "12 !", None, "x", 4), (4, None, None, "x", None)], DOCS)
    kept = corpus_pipeline.keep_identified(spark, docs, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(1, None), (2, None)]
