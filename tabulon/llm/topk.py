"""Exact top-k search by inner product, by distributed histogram selection.

Every query is scored against every candidate.  Tasks count the scores in
histograms that are added up over the cluster and refined until each query's
k-th highest score is known exactly; a last pass keeps the scores above it
and the smallest ids among those equal to it.  Queries are handled in blocks
of bounded size, so no step holds more than one block and a slice of the
candidates.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.blocks import row_blocks

#: Queries held at a time, bins of a score histogram, and score cells a task computes at once.
QUERY_BLOCK = 4096
BINS = 1024
CELLS = 1 << 21

RESULT = "query_id bigint, vec_id bigint, score bigint"


def _matrix(vectors: pa.Array, size: int, scale: float) -> np.ndarray:
    values = np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, size)
    return np.floor(values * scale)


def _scores(batches, ids: np.ndarray, queries: np.ndarray, scale: float):
    """Slices of candidate ids and their exact scores; a query's own id scores minus infinity."""
    size = queries.shape[1]
    longest = np.sqrt((queries**2).sum(axis=1).max())
    order = np.argsort(ids)
    for batch in batches:
        step = max(1, CELLS // len(ids))
        for start in range(0, batch.num_rows, step):
            part = batch.slice(start, step)
            vectors = _matrix(part.column(1), size, scale)
            if longest * np.sqrt((vectors**2).sum(axis=1).max()) >= 2.0**53:
                raise ValueError("vector components are too large for exact integer scores")
            candidates = np.asarray(part.column(0), dtype=np.int64)
            scores = vectors @ queries.T
            at = np.searchsorted(ids, candidates, sorter=order).clip(max=len(ids) - 1)
            own = np.flatnonzero(ids[order[at]] == candidates)
            scores[own, order[at[own]]] = -np.inf
            yield candidates, scores


def _histogram(ids, queries, scale, low, span, width, missing):
    """Task function: counts of scores from ``low`` to ``low + span`` per query and bin, from the top down to the last bin that can matter."""

    def count(batches):
        counts = np.zeros((len(ids), BINS), dtype=np.int64)
        for _, scores in _scores(batches, ids, queries, scale):
            bins = np.floor((scores - low) / width)
            row, query = np.nonzero((scores >= low) & (scores < low + span))
            cells = query * BINS + bins[row, query].astype(np.int64)
            counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)
        above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, bins = np.nonzero((counts > 0) & (above < missing[:, None]))
        yield pa.record_batch([pa.array(query, pa.int32()), pa.array(bins, pa.int32()), pa.array(counts[query, bins], pa.int64())], names=["query", "bin", "n"])

    return count


def _select(ids, queries, scale, kth, ties):
    """Task function: scores above each query's k-th, and per task the smallest ids of those equal to it."""

    def smallest(query, candidate):
        order = np.lexsort((candidate, query))
        query, candidate = query[order], candidate[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        keep = rank < ties[query]
        return query[keep], candidate[keep]

    def keep(batches):
        equal = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for candidates, scores in _scores(batches, ids, queries, scale):
            row, query = np.nonzero(scores > kth)
            yield _rows(ids[query], candidates[row], scores[row, query])
            row, query = np.nonzero(scores == kth)
            equal = smallest(np.concatenate([equal[0], query]), np.concatenate([equal[1], candidates[row]]))
        yield _rows(ids[equal[0]], equal[1], kth[equal[0]])

    return keep


def _rows(query, candidate, score) -> pa.RecordBatch:
    return pa.record_batch([pa.array(query, pa.int64()), pa.array(candidate, pa.int64()), pa.array(score.astype(np.int64))], names=["query_id", "vec_id", "score"])


def _search_block(rows, candidates: DataFrame, size: int, norm: float, k: int, scale: float) -> DataFrame:
    ids = np.array([r["_id"] for r in rows], dtype=np.int64)
    queries = np.floor(np.array([r["_vector"] for r in rows], dtype=np.float64).reshape(len(rows), size) * scale)
    reach = np.ceil(np.sqrt((queries**2).sum(axis=1)) * norm) + 1
    low, span = -reach, 2 * reach + 1
    missing = np.full(len(ids), k, dtype=np.int64)
    short = np.zeros(len(ids), dtype=bool)
    while True:
        width = np.maximum(1.0, np.ceil(span / BINS))
        cumulative = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin")))
        bins = (
            candidates.mapInArrow(_histogram(ids, queries, scale, low, span, width, missing), "query int, bin int, n bigint")
            .groupBy("query", "bin")
            .agg(F.sum("n").alias("n"))
            .withColumn("reached", cumulative)
            .join(F.broadcast(_missing_table(candidates, missing)), "query")
            .where((F.col("reached") >= F.col("missing")) & (F.col("reached") - F.col("n") < F.col("missing")))
            .select("query", "bin", (F.col("missing") - F.col("reached") + F.col("n")).alias("left"))
            .collect()
        )
        found = np.zeros(len(ids), dtype=bool)
        for r in bins:
            found[r["query"]] = True
            low[r["query"]] += r["bin"] * width[r["query"]]
            missing[r["query"]] = r["left"]
        short |= ~found
        span = width
        if (width == 1).all():
            break
    kth = np.where(short, -np.inf, low)
    return candidates.mapInArrow(_select(ids, queries, scale, np.where(short, -reach, kth), np.where(short, 0, missing)), RESULT)


def _missing_table(df: DataFrame, missing: np.ndarray) -> DataFrame:
    return df.sparkSession.createDataFrame([(int(q), int(n)) for q, n in enumerate(missing)], "query int, missing bigint")


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: float = 256.0) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row, itself excluded.

    Components become ``floor(scale * x)`` and scores are exact integers.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to
    the smaller id, and a query with fewer than ``k`` others gets all of them.
    Rows with a null id or a vector that is null, empty or holds a null or
    non-finite component take no part; vectors of different lengths are not
    compared.  Of several query rows with one id, the smallest vector asks.
    """
    x = F.col("_vector")
    usable = F.col("_id").isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("_id"), F.col(vector_col).cast("array<double>").alias("_vector"), is_query.alias("_asks")).where(usable)
    squares = F.aggregate(x, F.lit(0.0), lambda total, v: total + F.pow(F.abs(v) * scale + 1, 2))
    found = []
    for shape in rows.groupBy(F.size(x).alias("size")).agg(F.max(squares).alias("squares")).collect():
        same = rows.where(F.size(x) == shape["size"])
        candidates = same.select("_id", "_vector")
        asking = same.where("_asks").groupBy("_id").agg(F.min("_vector").alias("_vector"))
        for block in row_blocks(asking, "_id", QUERY_BLOCK):
            found.append(_search_block(block, candidates, shape["size"], float(np.sqrt(shape["squares"])), k, scale))
    if not found:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        functools.reduce(DataFrame.unionByName, found)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
