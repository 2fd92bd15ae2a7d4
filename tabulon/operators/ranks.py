"""Distributed average ranks, the input of Spearman correlation.

Rows ``(rid, i, v)`` are dealt over ranges of (feature, value, row id), so a
slice stays of bounded size even if one value fills most of a feature.  Each
task sorts its slice and ranks it in place; ranks are never joined back by
value.  What a slice can't know is kept in a table with one row per slice and
feature: how many values lie before it, and the ranks of its first and its
last value, which may go on in the neighbouring slices.  Tied values share the
mean of the positions they span.  NaN ranks above every number, tied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.plans.lineage import written

#: A task holds about this many values; there are as many slices as that takes.
SLICE_ROWS = 1 << 19
PLACED = "slice int, rid bigint, i int, v double, start bigint, ties bigint, edge int"
#: Whether a value is the first or the last one of its feature in the slice.
FIRST, LAST = 1, 2


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one slice; each row's number of smaller values and of equal ones in it."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    i, v = table["i"].to_numpy(), table["v"].to_numpy()
    order = np.lexsort((v, i))
    i, v = i[order], v[order]
    same = (i[1:] == i[:-1]) & ((v[1:] == v[:-1]) | (np.isnan(v[1:]) & np.isnan(v[:-1])))
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    ties = np.diff(np.append(first, len(i)))
    begin, end = np.searchsorted(i, i[first], "left"), np.searchsorted(i, i[first], "right")
    edge = np.where(first == begin, FIRST, np.where(first + ties == end, LAST, 0))
    columns = {
        "slice": np.full(len(i), TaskContext.get().partitionId(), np.int32),
        "rid": table["rid"].to_numpy()[order],
        "i": i,
        "v": v,
        "start": np.repeat(first - begin, ties),
        "ties": np.repeat(ties, ties),
        "edge": np.repeat(edge, ties).astype(np.int32),
    }
    yield from pa.table(columns).to_batches(max_chunksize=1 << 16)


def slices_of(long: DataFrame) -> int:
    """How many slices ``long`` takes; it grows with the rows, so that the memory of a task does not."""
    return max(1, -(-long.count() // SLICE_ROWS))


def average_ranks(long: DataFrame, slices: int | None = None) -> DataFrame:
    """``(rid, i, rank)`` for every row of ``long = (rid, i, v)``, ranked within feature ``i``.

    ``slices`` sets the number of ranges; by default it grows with the rows.
    """
    rows = long.select(F.col("rid").cast("bigint").alias("rid"), F.col("i").cast("int").alias("i"), F.col("v").cast("double").alias("v"))
    slices = slices or slices_of(rows)
    dealt = rows.repartitionByRange(slices, "i", "v", "rid")
    placed = written(dealt.mapInArrow(_place, PLACED))
    earlier = Window.partitionBy("i").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("slice", "i").agg(F.count("*").alias("n")).select("slice", "i", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    edges = placed.where("edge > 0").groupBy("slice", "i", "edge").agg(*[F.min(c).alias(c) for c in ("v", "start", "ties")])
    tied = Window.partitionBy("i", "v")
    rank = F.min(F.col("before") + F.col("start")).over(tied) + (F.sum("ties").over(tied) + 1) / 2
    ranked_edges = edges.join(before, ["slice", "i"]).select("slice", "i", "before", "edge", rank.alias("rank"))
    ends = [F.max(F.when(F.col("edge") == e, F.col("rank"))).alias(name) for e, name in ((FIRST, "first_rank"), (LAST, "last_rank"))]
    known = written(ranked_edges.groupBy("slice", "i", "before").agg(*ends))
    within = F.col("before") + F.col("start") + (F.col("ties") + 1) / 2
    rank = F.when(F.col("edge") == FIRST, F.col("first_rank")).when(F.col("edge") == LAST, F.col("last_rank")).otherwise(within)
    return placed.join(known, ["slice", "i"]).select("rid", "i", rank.alias("rank"))


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's ranks, in feature order, from all ranks of the rows in one partition."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    rid, i, rank = (table[c].to_numpy() for c in ("rid", "i", "rank"))
    order = np.lexsort((rank, i, rid))
    rid = rid[order]
    first = np.flatnonzero(np.concatenate([[True], rid[1:] != rid[:-1]]))
    ranks = pa.ListArray.from_arrays(np.append(first, len(rid)).astype(np.int32), rank[order])
    yield from pa.table({"rid": rid[first], "ranks": ranks}).to_batches(max_chunksize=1 << 16)


def rank_arrays(long: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per ``rid`` with ``ranks``, its features' average ranks in feature order.

    The ranks of a row meet in one of as many partitions as there are slices.
    An aggregation into lists would sort all of them on both sides of the
    shuffle, in memory that grows with what a task reads.
    """
    slices = slices or slices_of(long)
    return average_ranks(long, slices).repartition(slices, "rid").mapInArrow(_gather, "rid bigint, ranks array<double>")
