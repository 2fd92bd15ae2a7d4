"""Pearson and Spearman matrices: known values, edge cases and properties."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabulon.operators import ranks
from tabulon.operators.ranks import rank_arrays
from tabulon.plans.lineage import written
from tests.conftest import close

VECTOR = "features struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
NAN = float("nan")


def cells(df, value):
    return {(r.i, r.j): r[value] for r in df.collect()}


@pytest.fixture
def mixed_vectors(spark):
    """Four 4-slot vectors, two stored sparse, with a tie and a constant slot."""
    rows = [
        (0, (0, 4, [0, 3], [1.0, -2.0])),
        (1, (1, None, None, [4.0, 5.0, 0.0, 3.0])),
        (2, (1, None, None, [6.0, 7.0, 0.0, 8.0])),
        (3, (0, 4, [0, 3], [9.0, 1.0])),
    ]
    return spark.createDataFrame(rows, f"id int, {VECTOR}")


def brute_average_ranks(column):
    """Average ranks with NaN above every number and NaNs tied."""
    key = [(math.inf, 1) if math.isnan(v) else (v, 0) for v in column]
    order = sorted(range(len(column)), key=lambda k: key[k])
    ranks = [0.0] * len(column)
    start = 0
    while start < len(order):
        end = start
        while end + 1 < len(order) and key[order[end + 1]] == key[order[start]]:
            end += 1
        for k in order[start : end + 1]:
            ranks[k] = (start + end) / 2 + 1
        start = end + 1
    return ranks


@pytest.mark.parametrize("slices", [None, 1, 7, 60])
def test_distributed_ranks_match_brute_force(spark, slices):
    rng = random.Random(7)
    n = 400
    # Heavy ties (a value holding a third of the rows), NaNs, negatives and zeros.
    columns = [
        [rng.choice([0.0, 0.0, 0.0, 1.5, -2.0, NAN]) for _ in range(n)],
        [rng.gauss(0, 1) for _ in range(n)],
        [float(rng.randint(0, 3)) for _ in range(n)],
    ]
    rows = [(k, [columns[c][k] for c in range(3)]) for k in range(n)]
    df = spark.createDataFrame(rows, "rid long, xs array<double>")
    long = df.select("rid", F.posexplode("xs").alias("i", "v"))
    # With many slices, one value fills several of them.
    got = {r.rid: r.ranks for r in rank_arrays(long, slices).collect()}
    for c in range(3):
        expected = brute_average_ranks(columns[c])
        for k in range(n):
            assert got[k][c] == expected[k], (c, k)


def test_slices_of_ranks_stay_small_as_rows_grow(spark, monkeypatch):
    placed = []
    monkeypatch.setattr(ranks, "SLICE_ROWS", 500)
    monkeypatch.setattr(ranks, "written", lambda df: placed.append(written(df)) or placed[-1])
    long = spark.range(20_000).selectExpr("id as rid", "0 as i", "cast(id % 7 as double) as v")
    assert ranks.average_ranks(long).count() == 20_000
    assert placed[0].groupBy("slice").count().agg({"count": "max"}).first()[0] < 1000


def test_ranks_are_gathered_in_small_partitions_without_lists(spark, monkeypatch):
    monkeypatch.setattr(ranks, "SLICE_ROWS", 500)
    long = spark.range(10_000).selectExpr("id as rid", "0 as i", "cast(id % 7 as double) as v")
    gathered = rank_arrays(long)
    assert "collect_list" not in gathered._jdf.queryExecution().executedPlan().toString()
    assert gathered.count() == 10_000
    assert gathered.groupBy(F.spark_partition_id()).count().agg({"count": "max"}).first()[0] < 1000


def test_a_repeated_row_id_keeps_all_its_ranks(spark):
    rows = [(1, 0, 5.0), (1, 1, 2.0), (2, 0, 7.0), (2, 1, 1.0), (1, 0, 6.0), (1, 1, 3.0)]
    long = spark.createDataFrame(rows, "rid long, i int, v double")
    assert {r.rid: r.ranks for r in rank_arrays(long, 3).collect()} == {1: [1.0, 2.0, 2.0, 3.0], 2: [3.0, 1.0]}
    assert rank_arrays(long.where("rid > 2")).collect() == []
