"""Groups of documents with similar word n-grams, by an exact Jaccard join.

Documents with the same set of n-grams are one node.  Each node is filed under
the rarest of its n-grams, just as many as must hold one in common with any
similar node.  Nodes that share such an n-gram are compared if their sizes,
the places of the n-gram and the spread of their other n-grams allow the
wanted similarity, each pair once.

Large groups of near copies are joined in two steps.  First every node is
compared with the plainest node under each of its n-grams; then only nodes
that are still in different groups are compared with each other.  A pair that
is left out links nodes that are linked already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.components import connected_components
from tabulon.llm.gather import sum_counters
from tabulon.llm.store import stored
from tabulon.llm.words import mix, word_slices

#: Cells of the counter that orders n-grams by how common they are, and of the marks on wanted nodes.
ORDER_CELLS = 1 << 20
MARK_CELLS = 1 << 22
#: Parts of the hash range in which n-grams are counted for the spread filter.
SPREAD = 16
#: Tasks hand over sets of n-grams in pieces of about this many.
PIECE_GRAMS = 1 << 18


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's row and its distinct n-grams as ascending hashes."""
    for part in word_slices(texts, lower=True):
        counts = np.diff(part.bounds)
        short = part.windows(part.bounds[:-1], np.minimum(counts, words)) if len(part.hashes) else np.zeros(len(counts), np.uint64)
        grams = part.windows(np.arange(max(0, len(part.hashes) - words + 1)), words)
        for i, (start, n) in enumerate(zip(part.bounds[:-1], counts, strict=True)):
            if n >= words:
                yield part.first_row + i, np.unique(grams[start : start + n - words + 1])
            else:
                yield part.first_row + i, short[i : i + 1] if n else short[:0]


def _pieces(texts: pa.Array, words: int) -> Iterator[list[np.ndarray]]:
    """The texts' sets in pieces, so that memory does not grow with the batch."""
    piece, size = [], 0
    for _, grams in _sets(texts, words):
        piece.append(grams)
        size += len(grams)
        if size >= PIECE_GRAMS:
            yield piece
            piece, size = [], 0
    yield piece


def _fingerprint(grams: np.ndarray) -> int:
    """One number for a set; 0 for the empty set."""
    if not len(grams):
        return 0
    sums = np.array([grams.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(grams))], dtype=np.uint64)
    folded = mix(mix(sums) + np.array([0, 1], dtype=np.uint64))
    return int((folded[:1] ^ (folded[1:] << np.uint64(1))).view(np.int64)[0]) or 1


def _cell(values: np.ndarray, cells: int) -> np.ndarray:
    return (values >> np.uint64(64 - cells.bit_length() + 1)).astype(np.int64)


def _node_marks(nodes: np.ndarray) -> np.ndarray:
    return _cell(mix(nodes.astype(np.int64).view(np.uint64)), MARK_CELLS)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the group it is linked to.

    Texts are read as words between white space with A-Z in lower case.  A
    document's set holds its distinct ``words``-grams, or its whole word
    sequence if it is shorter.  Documents link when their sets' intersection
    is at least ``percent`` hundredths of their union.  Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the least id reachable over links.
    Null and empty texts have no n-grams and link with nothing; repeated rows
    stay, and rows with a null id have a null component unless they are
    linked.  N-grams are compared by 64-bit fingerprints.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def describe(batches):
        for batch in batches:
            found = [(len(grams), _fingerprint(grams), np.bincount(_cell(grams, SPREAD), minlength=SPREAD).tolist()) for _, grams in _sets(batch.column(1), words)]
            columns = list(zip(*found, strict=True)) or [[]] * 3
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int32())), strict=True))], names=["doc_id", "n", "node", "spread"])

    members = stored(rows.mapInArrow(describe, "doc_id bigint, n bigint, node bigint, spread array<int>"))
    common = sum_counters(rows, lambda batches, counter: _count(batches, counter, words), ORDER_CELLS)
    filed = stored(_shared_grams(rows, common, words, percent))

    plainest = stored(filed.groupBy("gram").agg(F.min(F.struct("place", "node", "n")).alias("hub")).select("gram", F.col("hub.node").alias("other"), F.col("hub.n").alias("other_n"), F.col("hub.place").alias("other_place")))
    pairs = stored(_possible(filed.join(plainest, "gram"), percent))
    links = stored(_verified(rows, members, pairs, words, percent))
    groups = stored(connected_components(links))

    grouped = filed.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")) if links.take(1) else filed.withColumn("component", F.col("node"))
    mixed = stored(grouped.groupBy("gram").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("gram"))
    left = stored(grouped.join(mixed, "gram"))
    right = left.select("gram", F.col("node").alias("other"), F.col("n").alias("other_n"), F.col("place").alias("other_place"), F.col("component").alias("other_component"))
    apart = _possible(left.join(right, (left["gram"] == right["gram"]) & (F.col("component") < F.col("other_component")) & _close(percent)).drop(right["gram"]), percent)
    more = stored(apart.join(pairs, ["a", "b"], "left_anti"))
    links = links.unionByName(_verified(rows, members, more, words, percent))
    groups = stored(connected_components(links))

    nodes = members.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    leaders = groups.join(nodes, "node").groupBy("component").agg(F.min("first").alias("component_id"))
    linked = stored(nodes.join(groups.join(leaders, "component"), "node", "left").select("node", F.coalesce("component_id", "first").alias("component_id")))
    return members.join(linked, "node", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _count(batches: Iterator[pa.RecordBatch], counter: np.ndarray, words: int) -> None:
    for batch in batches:
        for part in word_slices(batch.column(1), lower=True):
            grams = part.windows(np.arange(max(0, len(part.hashes) - words + 1)), words)
            counter += np.bincount(_cell(grams, ORDER_CELLS), minlength=ORDER_CELLS).astype(np.uint64)


def _shared_grams(rows: DataFrame, common: np.ndarray, words: int, percent: int) -> DataFrame:
    """Nodes under their rarest n-grams, of those n-grams that file several nodes: ``gram, node, n, place``."""
    common = rows.sparkSession.sparkContext.broadcast(common.clip(max=(1 << 32) - 1).astype(np.uint32))

    def file(batches):
        seen: set[int] = set()
        for piece in (piece for batch in batches for piece in _pieces(batch.column(1), words)):
            grams, nodes, sizes, places = [np.zeros(0, np.uint64)], [], [], []
            for own in piece:
                node, n = _fingerprint(own), len(own)
                if not n or node in seen:
                    continue
                seen.add(node)
                length = n - -(-n * percent // 100) + 1
                count = common.value[_cell(own, ORDER_CELLS)]
                if length < n:
                    near = np.flatnonzero(count <= np.partition(count, length - 1)[length - 1])
                    own, count = own[near], count[near]
                grams.append(own[np.lexsort((own, count))[:length]])
                nodes.append(node)
                sizes.append(n)
                places.append(length)
            of = np.repeat(np.arange(len(nodes)), places)
            place = np.concatenate([np.zeros(0, np.int64), *map(np.arange, places)])
            columns = [np.concatenate(grams).view(np.int64), np.array(nodes, np.int64)[of], np.array(sizes, np.int32)[of], place.astype(np.int32)]
            yield pa.record_batch([pa.array(c) for c in columns], names=["gram", "node", "n", "place"])

    filed = rows.mapInArrow(file, "gram bigint, node bigint, n int, place int")
    several = stored(filed.groupBy("gram").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("gram"))
    return filed.join(several, "gram").distinct()


def _close(percent: int) -> Column:
    """Length and positional filters: the most that the sets can still have in common is enough."""
    most = F.least(F.col("n") - F.col("place"), F.col("other_n") - F.col("other_place"))
    return (100 * F.least("n", "other_n") >= percent * F.greatest("n", "other_n")) & ((100 + percent) * most >= percent * (F.col("n") + F.col("other_n")))


def _possible(matches: DataFrame, percent: int) -> DataFrame:
    return matches.where((F.col("node") != F.col("other")) & _close(percent)).select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _verified(rows: DataFrame, members: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` that are similar enough."""
    spreads = members.groupBy("node").agg(F.first("n").alias("n"), F.first("spread").alias("spread"))
    sides = [spreads.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("spread").alias(f"spread_{s}")) for s in "ab"]
    most = F.aggregate(F.zip_with("spread_a", "spread_b", lambda a, b: F.least(a, b)), F.lit(0), lambda total, n: total + n)
    enough = (100 + percent) * most >= percent * (F.col("n_a") + F.col("n_b"))
    pairs = stored(pairs.join(sides[0], "a").join(sides[1], "b").where(enough).select("a", "b"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node"))

    def mark(batches, counter):
        for batch in batches:
            counter[_node_marks(np.asarray(batch.column(0)))] = 1

    marks = rows.sparkSession.sparkContext.broadcast(np.packbits(sum_counters(wanted, mark, MARK_CELLS) > 0))

    def collect(batches):
        bits = np.unpackbits(marks.value)
        seen: set[int] = set()
        for piece in (piece for batch in batches for piece in _pieces(batch.column(1), words)):
            nodes, sets = [], []
            for grams in piece:
                node = _fingerprint(grams)
                if node not in seen and bits[_node_marks(np.array([node]))[0]]:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(grams.view(np.int64))
            yield pa.record_batch([pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], names=["node", "grams"])

    sets = stored(rows.mapInArrow(collect, "node bigint, grams array<bigint>").dropDuplicates(["node"]))
    both = pairs.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b")
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    return both.where((100 + percent) * overlap >= percent * (F.size("grams_a") + F.size("grams_b"))).select("a", "b")
