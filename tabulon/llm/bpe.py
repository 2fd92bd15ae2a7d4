"""Byte-level BPE encoding and decoding with every distinct word encoded once.

Texts fall into pre-tokens by the vocabulary's split pattern.  The ids of the
most frequent ones, whose number is bounded, go to every task.  Every
occurrence of the others is exploded with its document and position and
shuffled by word, so each distinct word is encoded in one place, once; the ids
go back to their documents, which are put together by position.  Decoding
looks ids up in the table of token bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: At most so many frequent pre-tokens are held by every task.
FREQUENT = 500_000
#: A word can be frequent if some task reads it so many times; others occur less often than that in every task.
REPEATED = 2
#: Tasks turn so many rows at a time into Python objects.
PIECE_ROWS = 1000
#: Words that a task remembers at a time.
REMEMBERED = 500_000

#: A space before any character that Python counts as white space, or the mark that chunks are cut at.
UNCUT = r" [\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]|\x{00}"


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes and their ids, and the pattern that splits texts."""

    ranks: dict[bytes, int]
    pattern: str = PATTERN

    @classmethod
    def read(cls, path: str, pattern: str = PATTERN) -> Vocabulary:
        """Read a rank file: on each line a token in base 64 and its id."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def word_encoder(self):
        """A function from a pre-token to the list of its ids."""
        return tiktoken.Encoding("words", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary

    @property
    def size(self) -> int:
        """One more than the greatest id."""
        return max(self.ranks.values(), default=0) + 1


class Alphabet:
    """A character for every id, given out by frequency: UTF-8 takes one byte for the commonest.

    The character ``OPEN`` stands for a word whose ids are still to come.
    """

    OPEN = "\0"

    def __init__(self, counts: np.ndarray):
        self.ids = np.concatenate([[0], np.argsort(-counts, kind="stable")]).astype("<u4")
        self.signs = [""] * len(counts)
        for place, i in enumerate(self.ids[1:].tolist(), 1):
            self.signs[i] = chr(place)

    def write(self, ids: list[int]) -> str:
        return "".join([self.signs[i] for i in ids])

    def read(self, signs: str) -> np.ndarray:
        return self.ids[np.frombuffer(signs.encode("utf-32-le", "surrogatepass"), "<u4")]


def as_list(column: pa.Array) -> list:
    """The same as ``to_pylist``, which takes many times as long for short strings."""
    return column.to_numpy(zero_copy_only=False).tolist()


def distinct_chunks(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different chunks of the texts, which of them stands at each place, and how many places each text has.

    Texts are cut before every single space, where no pre-token can go on; a
    text with longer gaps stays whole.  Most chunks come many times, so what
    is worked out for each different one is worked out seldom.
    """
    whole = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32), texts)
    cut = pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")
    chunks = pc.if_else(pc.match_substring_regex(texts, UNCUT), whole, cut)
    places = chunks.flatten().dictionary_encode()
    return as_list(places.dictionary), places.indices.to_numpy(), pc.list_value_length(chunks).to_numpy()


class Splitter:
    """Pre-tokens of chunks; a plain word, with or without a stop after it, needs no pattern."""

    def __init__(self, pattern: str):
        self.find = regex.compile(pattern).findall
        self.plain = pattern == PATTERN

    def __call__(self, chunk: str) -> tuple[str, ...]:
        if self.plain and chunk[:1] == " ":
            if chunk[1:].isalpha():
                return (chunk,)
            if chunk[-1] in ".,!" and chunk[1:-1].isalpha():
                return (chunk[:-1], chunk[-1])
        return tuple(self.find(chunk))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``PIECE_ROWS``, so that few texts are Python objects at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, PIECE_ROWS):
            yield batch.slice(first, PIECE_ROWS)


def _repeated_words(pattern: str):
    """Task function: words that the task reads ``REPEATED`` times or more, with their counts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = Splitter(pattern)
        chunks: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            counts: dict[str, int] = {}
            for chunk, n in chunks.items():
                for word in split(chunk):
                    counts[word] = counts.get(word, 0) + n
            chunks.clear()
            counts = {word: n for word, n in counts.items() if n >= REPEATED}
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in _pieces(batches):
            found, at, _ = distinct_chunks(batch.column(0))
            for chunk, n in zip(found, np.bincount(at, minlength=len(found)).tolist(), strict=True):
                chunks[chunk] += n
            if len(chunks) > REMEMBERED:
                yield counted()
        yield counted()

    return find


def frequent_words(texts: DataFrame, vocabulary: Vocabulary) -> tuple[dict[str, str], Alphabet]:
    """The ``FREQUENT`` most frequent words of the column ``text`` with their ids, written in an alphabet made from them."""
    counts = texts.select("text").mapInArrow(_repeated_words(vocabulary.pattern), "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    encode = vocabulary.word_encoder()
    words = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    ids = [encode(word) for word in words["word"].to_pylist()]
    times = np.repeat(words["n"].to_numpy(), [len(i) for i in ids])
    alphabet = Alphabet(np.bincount(np.array([i for word in ids for i in word], np.int64), times, vocabulary.size))
    return dict(zip(words["word"].to_pylist(), map(alphabet.write, ids), strict=True)), alphabet


class Reader:
    """Ids of a text's frequent words; every other word leaves an open place."""

    def __init__(self, table: dict[str, str], pattern: str):
        self.table = table
        self.split = Splitter(pattern)

    def others(self, text: str) -> list[str]:
        return [word for word in self.split(text) if word not in self.table]

    def ids(self, text: str) -> str:
        return "".join([self.table.get(word, Alphabet.OPEN) for word in self.split(text)])

    def read(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """For every text its ids in UTF-8, and the list of its other words."""
        chunks, at, sizes = distinct_chunks(texts)
        ids, words, counts = [], [], np.zeros(len(chunks), np.int64)
        for k, chunk in enumerate(chunks):
            known = self.table.get(chunk)
            if not known:
                others = self.others(chunk)
                known = Alphabet.OPEN if others == [chunk] else self.ids(chunk)
                words += others
                counts[k] = len(others)
            ids.append(known.encode("utf-8", "surrogatepass"))
        joined = pc.binary_join(pa.ListArray.from_arrays(_offsets(sizes), pa.array(ids, pa.binary()).take(pa.array(at))), b"")
        lists = pa.ListArray.from_arrays(_offsets(counts), pa.array(words, pa.string())).take(pa.array(at[counts[at] > 0]))
        ends = np.concatenate([[0], np.cumsum(counts[at])])[_offsets(sizes)].astype(np.int32)
        return joined, pa.ListArray.from_arrays(ends, lists.flatten())


def _offsets(sizes: np.ndarray) -> np.ndarray:
    """Where lists of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _pack(plain: bytes) -> bytes:
    """Compressed for the shuffle, after the length."""
    return len(plain).to_bytes(8, "little") + pa.Codec("zstd", 3).compress(plain, asbytes=True)


def _unpack(packed: bytes) -> str:
    return pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True).decode("utf-8", "surrogatepass")


def decode_ids(documents: list[np.ndarray], token_bytes: pa.Array) -> list[bytes]:
    """The bytes that each document's ids stand for."""
    ids = np.concatenate([np.zeros(0, "<u4"), *documents])
    return pc.binary_join(pa.ListArray.from_arrays(_offsets(np.array([len(d) for d in documents], np.int64)), token_bytes.take(pa.array(ids))), b"").to_pylist()


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", key_col: str | None = None) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (4 bytes each, low byte first),
    ``ids_sha256`` and ``decoded_sha256``.  A null or empty text has no ids.
    No part of a text is read as a special token.  Repeated rows each keep
    their row.  ``key_col`` names a column of unique numbers, if there is one
    besides the id, to tell rows apart by.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(F.col(key_col or id_col).cast("bigint"), F.lit(0)).alias("key"), F.hash(text, F.col(id_col)).alias("print"), text.alias("text"), F.col(id_col).cast("bigint").alias("doc_id"))
    # Apart, so that tasks which need no words don't hold them.
    frequent, letters = map(rows.sparkSession.sparkContext.broadcast, frequent_words(rows, vocabulary))
    pattern = vocabulary.pattern

    def read(batches):
        reader = Reader(frequent.value, pattern)
        for batch in _pieces(batches):
            ids, others = reader.read(batch.column(2))
            packed = pa.array(map(_pack, ids.to_pylist()), pa.binary())
            yield pa.record_batch([batch.column(0), batch.column(1), batch.column(3), packed, others], names=["key", "print", "doc_id", "ids", "others"])

    def explode(batches):
        for batch in _pieces(batches):
            others = batch.column(4)
            of, counts = pc.list_parent_indices(others), pc.list_value_length(others).to_numpy()
            places = np.concatenate([np.zeros(0, np.int64), *map(np.arange, counts)]).astype(np.int32)
            yield pa.record_batch([batch.column(0).take(of), batch.column(1).take(of), pa.array(places), others.flatten()], names=["key", "print", "place", "word"])

    def encode(batches):
        encoder, alphabet, known = vocabulary.word_encoder(), letters.value, {}
        for batch in _pieces(batches):
            words = as_list(batch.column(3))
            if len(known) >= REMEMBERED:
                known.clear()
            for word in set(words) - known.keys():
                known[word] = alphabet.write(encoder(word)).encode("utf-8", "surrogatepass")
            pieces = [place.to_bytes(4, "big") + known[word] for place, word in zip(as_list(batch.column(2)), words, strict=True)]
            yield pa.record_batch([*batch.columns[:2], pa.array(pieces, pa.binary())], names=["key", "print", "piece"])

    token_bytes = [b""] * vocabulary.size
    for token, rank in vocabulary.ranks.items():
        token_bytes[rank] = token
    token_bytes = pa.array(token_bytes, pa.binary())

    def assemble(batches):
        gap, alphabet = re.compile(Alphabet.OPEN), letters.value
        for batch in _pieces(batches):
            documents = []
            for packed, fill in zip(batch.column(3).to_pylist(), batch.column(5).to_pylist(), strict=True):
                signs = _unpack(packed)
                if fill:
                    rest = iter([piece[4:].decode("utf-8", "surrogatepass") for piece in sorted(fill)])
                    signs = gap.sub(lambda _: next(rest), signs)
                documents.append(alphabet.read(signs))
            ids = [numbers.tobytes() for numbers in documents]
            digests = [pa.array([hashlib.sha256(part).hexdigest() for part in parts], pa.string()) for parts in (ids, decode_ids(documents, token_bytes))]
            columns = [batch.column(2), pa.array(map(len, documents), pa.int64()), pa.array(ids, pa.binary()), *digests]
            yield pa.record_batch(columns, names=["doc_id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"])

    # Both steps that need what was read take whole rows: so Spark reads and splits the texts once and uses the shuffled rows twice.
    texts_read = rows.mapInArrow(read, "key bigint, print int, doc_id bigint, ids binary, others array<string>").repartition("key", "print")
    places = texts_read.mapInArrow(explode, "key bigint, print int, place int, word string").repartition("word")
    encoded = places.mapInArrow(encode, "key bigint, print int, piece binary")
    filled = encoded.groupBy("key", "print").agg(F.collect_set("piece").alias("fill"))
    whole = texts_read.join(filled, ["key", "print"], "left")
    return whole.mapInArrow(assemble, "doc_id bigint, n_tokens bigint, ids binary, ids_sha256 string, decoded_sha256 string")
