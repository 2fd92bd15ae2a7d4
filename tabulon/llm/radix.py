"""Removal of every long byte string that a corpus holds more than once.

All suffixes of all texts are sorted by most-significant-digit passes, but only
through ``length`` bytes: suffixes that are still equal then start with a
repeated string, and a suffix that is alone after a pass is done with.

A digit is the part of these bytes, of a given size, that has the least hash.
Neighbouring suffixes mostly agree on where it lies, so a stretch of them is
filed as one row.  Stretches that are equal as a whole repeat all their
suffixes; those that only share the digit go on to the next pass, whose digit
is larger, until it takes in all ``length`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import col
from tabulon.llm.store import stored
from tabulon.llm.words import mix

#: Texts are cut into pieces of at most this many bytes, which bounds memory however long one is; a place in a piece fits 20 bits.
PIECE_BYTES = 1 << 20
_PLACES = np.uint64(PIECE_BYTES - 1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for every place in a piece."""
    if base not in _powers:
        steps = np.full(PIECE_BYTES + 1, base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


@dataclass
class Piece:
    """Bytes ``first`` and following of a column's texts, laid end to end."""

    first: int
    sums: np.ndarray

    def prints(self, starts: np.ndarray, length) -> np.ndarray:
        """Fingerprints of the ``length`` bytes from each start."""
        return mix((self.sums[starts + length] - self.sums[starts]) * _power_table(pow(_BASE, -1, 1 << 64))[starts] + np.asarray(length, dtype=np.uint64))


def _layout(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and where each text starts; the last entry is the end."""
    texts = pc.fill_null(texts, b"").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _pieces(data: np.ndarray, length: int) -> Iterator[Piece]:
    """Every window of ``length`` bytes starts in one piece and ends in it."""
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    step = PIECE_BYTES - length
    for first in range(0, max(0, len(data) - length + 1), step):
        part = data[first : first + PIECE_BYTES - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(letters[part] * _power_table(_BASE)[: len(part)], out=sums[1:])
        yield Piece(first, sums)


def _text_of(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, places, "right") - 1


def _ints(values: np.ndarray, kind=pa.int64()) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, kind)


STRETCHES = "key bigint, print bigint, anchor bigint, stretch bigint, start int, windows int, again boolean"


def _marked(runs: pa.Array, offsets: np.ndarray, extra: int) -> np.ndarray:
    """Which bytes of the texts lie in their runs of windows, each ``extra`` bytes longer than its number of windows."""
    texts = np.repeat(np.arange(len(runs)), pc.fill_null(pc.list_value_length(runs), 0).to_numpy(zero_copy_only=False))
    flat = runs.flatten()
    starts, windows = (np.asarray(flat.field(name), dtype=np.int64) for name in ("start", "windows"))
    edges = np.zeros(offsets[-1] + 1, dtype=np.int32)
    np.add.at(edges, starts + offsets[texts], 1)
    np.add.at(edges, starts + offsets[texts] + windows + extra, -1)
    return np.cumsum(edges[:-1], dtype=np.int32) > 0


def _stretches(length: int, digit: int):
    """Stretches of suffixes that agree on a digit of that many bytes; only of those in ``runs``, where the rows have them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _layout(batch.column(2))
            wanted = _marked(batch.column(3), offsets, 0) if batch.num_columns > 3 else None
            for piece in _pieces(data, length):
                starts = np.arange(min(len(piece.sums) - length, PIECE_BYTES - length))
                if wanted is not None:
                    starts = starts[wanted[starts + piece.first]]
                texts = _text_of(starts + piece.first, offsets)
                inside = starts + piece.first + length <= offsets[texts + 1]
                starts, texts = starts[inside], texts[inside]
                if not len(starts):
                    continue
                grams = piece.prints(np.arange(len(piece.sums) - digit), digit)
                # The place in the low bits makes the first of equal digits the least.
                least, width, reach = (grams & ~_PLACES) | np.arange(len(grams), dtype=np.uint64), 1, length - digit + 1
                while width < reach:
                    step = min(width, reach - width)
                    least = np.minimum(least[: len(least) - step], least[step:])
                    width += step
                places = (least[starts] & _PLACES).astype(np.int64)
                anchors = grams[places]
                new = np.ones(len(starts), dtype=bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (texts[1:] != texts[:-1]) | (starts[1:] != starts[:-1] + 1)
                first = np.flatnonzero(new)
                windows = np.diff(np.append(first, len(starts)))
                again = places[first] != places[first + windows - 1]
                of = pa.array(texts[first])
                whole = piece.prints(starts[first], windows + length - 1)
                begin = starts[first] + piece.first - offsets[texts[first]]
                columns = [batch.column(0).take(of), batch.column(1).take(of), _ints(anchors[first]), _ints(whole), _ints(begin, pa.int32()), _ints(windows, pa.int32()), pa.array(again)]
                yield pa.record_batch(columns, names=[field.split()[0] for field in STRETCHES.split(", ")])

    return find


def _repeated(rows: DataFrame, length: int) -> DataFrame:
    """``key``, ``print`` and ``runs``, the windows of that text that start with a repeated string."""
    run, texts = ["key", "print", "start", "windows"], rows.select("key", "print", "text").where(F.octet_length("text") >= length)
    found, wanted = [], None
    for digit in (length // 3, length * 7 // 8, length):
        if wanted is None:
            stretches = texts.mapInArrow(_stretches(length, digit), STRETCHES)
        else:
            left = texts.join(wanted, ["key", "print"]).select("key", "print", "text", "runs").mapInArrow(_stretches(length, digit), STRETCHES)
            stretches = stored(left.drop("stretch") if digit == length else left)
        met = stored(stretches.groupBy("anchor").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again").select("anchor"))
        seeds = stretches.join(met, "anchor")
        if digit == length:
            found.append(seeds.select(run))
            break
        seeds = stored(seeds)
        classes = stored(seeds.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.max("again").alias("again"), F.min(F.struct(run)).alias("example")))
        found.append(seeds.join(stored(classes.where("n > 1").select("anchor", "stretch")), ["anchor", "stretch"]).select(run))
        mixed = classes.groupBy("anchor").agg(F.count("*").alias("classes"), F.min("n").alias("least"), F.max("again").alias("again"))
        apart = classes.join(mixed.where("least = 1 and (classes > 1 or again)").select("anchor"), "anchor").select("example.*")
        wanted = stored(apart.groupBy("key", "print").agg(F.collect_list(F.struct("start", "windows")).alias("runs")))
    return stored(found[0].unionByName(found[1]).unionByName(found[2]).groupBy("key", "print").agg(F.collect_list(F.struct("start", "windows")).alias("runs")))


KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_sha256 string"


def remove_repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte of a text covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are taken as UTF-8 bytes, a null text as an empty one.  No copy is
    spared, and repeats may overlap or lie in one text; strings never cross
    texts and are judged on the input.  Rows that repeat an id, or have none,
    are texts like any other.  Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed stretches), ``kept`` (the remaining bytes, which may
    break off inside a character) and its ``kept_sha256``; an empty table
    gives no rows.
    """
    text = col(text_col).cast("string")
    doc = col(id_col).cast("bigint")
    # What is removed depends on the text alone, so equal texts may share a key.
    rows = docs.select(doc.alias("doc_id"), F.coalesce(doc, F.lit(0)).alias("key"), F.xxhash64(text).alias("print"), text.cast("binary").alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _layout(batch.column(1))
            gone = _marked(batch.column(2), offsets, length - 1)
            out = []
            for start, end in zip(offsets[:-1], offsets[1:], strict=True):
                lost = gone[start:end]
                spans = int(np.count_nonzero(lost[1:] & ~lost[:-1])) + int(end > start and lost[0])
                kept = data[start:end][~lost].tobytes()
                out.append((int(end - start), int(np.count_nonzero(lost)), spans, kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names=[field.split()[0] for field in KEPT.split(", ")])

    return rows.join(_repeated(rows, length), ["key", "print"], "left").select("doc_id", "text", "runs").mapInArrow(remove, KEPT)
