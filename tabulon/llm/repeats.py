"""Removal of long passages that an earlier document already has.

Seeds are winnowed anchors: every window of 50 words is known by the group of
25 words in it with the least hash, so equal windows have the same anchor.
Consecutive windows with one anchor form a stretch.  Documents are joined on
anchors that several of them have.  A stretch that is equal as a whole in an
earlier document is covered at once; where stretches around an anchor differ,
matches are extended window by window as far as they go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.words import WordSlice, word_slices
from tabulon.llm.store import stored


def _windows(part: WordSlice, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text row and anchor of every window of ``length`` words that lies in one text."""
    seed = length // 2
    if len(part.hashes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = part.windows(np.arange(len(part.hashes) - seed + 1), seed)
    reach, width = length - seed + 1, 1
    while width < reach:  # least hash of ever more neighbours, by doubling
        step = min(width, reach - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    counts = np.maximum(0, np.diff(part.bounds) - length + 1)
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = part.bounds[rows] + np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    return starts, rows, least[starts]


def _column(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64), pa.int64())


STRETCHES = "doc_id bigint, print bigint, anchor bigint, stretch bigint, start bigint, windows bigint"


def _stretches(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(2)):
                starts, rows, anchors = _windows(part, length)
                new = np.ones(len(starts), dtype=bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
                first = np.flatnonzero(new)
                windows = np.diff(np.append(first, len(starts)))
                whole = part.windows(starts[first], windows + length - 1) if len(first) else anchors
                of = pa.array(rows[first] + part.first_row)
                places = starts[first] - part.bounds[rows[first]]
                yield pa.record_batch(
                    [batch.column(0).take(of), batch.column(1).take(of), *map(_column, (anchors[first], whole, places, windows))],
                    names=["doc_id", "print", "anchor", "stretch", "start", "windows"],
                )

    return find


def _extend(length: int):
    """Single windows of the wanted anchors."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(3)
            for part in word_slices(batch.column(2)):
                starts, rows, anchors = _windows(part, length)
                bounds = np.searchsorted(rows, np.arange(len(part.bounds)))
                keep = [
                    a + np.flatnonzero(np.isin(anchors[a:b], np.asarray(wanted[part.first_row + i].values).view(np.uint64)))
                    for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))
                ]
                at = np.concatenate([np.zeros(0, np.int64), *keep])
                of = pa.array(rows[at] + part.first_row)
                places = starts[at] - part.bounds[rows[at]]
                yield pa.record_batch(
                    [batch.column(0).take(of), batch.column(1).take(of), _column(part.windows(starts[at], length) if len(at) else anchors[:0]), _column(places)],
                    names=["doc_id", "print", "window", "start"],
                )

    return find


def _covered(rows: DataFrame, length: int) -> DataFrame:
    """Runs of windows that an earlier document also has: ``doc_id``, ``print``, ``start`` and ``windows``."""
    stretches = rows.where("doc_id is not null").mapInArrow(_stretches(length), STRETCHES)
    shared = stored(stretches.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor"))
    seeds = stored(stretches.join(shared, "anchor"))
    classes = stored(seeds.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("first")))
    whole = seeds.join(classes, ["anchor", "stretch"]).where("first < doc_id").select("doc_id", "print", "start", "windows")
    differing = classes.groupBy("anchor").count().where("count > 1").select("anchor")
    # The first document of each stretch stands for all that have it.
    standing = classes.join(differing, "anchor").groupBy(F.col("first").alias("doc_id")).agg(F.collect_set("anchor").alias("anchors"))
    single = rows.join(standing, "doc_id").select("doc_id", "print", "text", "anchors").mapInArrow(_extend(length), "doc_id bigint, print bigint, window bigint, start bigint")
    single = single.persist(StorageLevel.DISK_ONLY)
    owners = stored(single.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("window", "first"))
    extended = single.join(owners, "window").where("first < doc_id").select("doc_id", "print", "start", F.lit(1).cast("bigint").alias("windows"))
    covered = stored(whole.unionByName(extended).groupBy("doc_id", "print").agg(F.collect_set(F.struct("start", "windows")).alias("runs")))
    single.unpersist()
    return covered


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word covered by a window of ``length`` words that also starts in a document with a smaller id.

    Words are separated by ASCII white space and compared as they are;
    windows are judged on the input.  Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept`` (the other words joined by single spaces) and its
    ``kept_sha256``.  Null and empty texts have no words.  Rows with one id
    never remove each other's words, and a row with a null id keeps all.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.xxhash64(F.col(text_col).cast("string")).alias("print"), F.col(text_col).cast("string").alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2), strict=True):
                words = (text or b"").split()
                n = len(words)
                if runs.is_valid:
                    edges = np.zeros(n + 1, dtype=np.int64)
                    starts, windows = (np.asarray(runs.values.field(name)) for name in ("start", "windows"))
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + windows + length - 1, -1)
                    words = list(compress(words, np.cumsum(edges[:-1]) == 0))
                kept = b" ".join(words)
                out.append((n, n - len(words), kept.decode(), hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out, strict=True)) or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=["doc_id", "n_words", "n_removed", "kept", "kept_sha256"])

    joined = rows.join(_covered(rows, length), ["doc_id", "print"], "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, kept string, kept_sha256 string")
