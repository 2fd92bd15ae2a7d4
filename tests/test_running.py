"""Running totals and exact quantiles over value ranges, on made-up rows with ties and odd values."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tabulon.operators.running import exact_quantiles, running_totals

INF = math.inf


def test_running_totals_across_slices(spark):
    draw = random.Random(1)
    values = [(g, float(v), draw.randrange(1, 9)) for g in (None, "a", "b") for v in draw.sample(range(1000), 200)]
    rows = running_totals(spark.createDataFrame(values, "g string, v double, n int").repartition(5), ["g"], "v", ["n"]).collect()
    assert len(rows) == len(values)
    for r in rows:
        assert r.before_n == sum(n for g, v, n in values if g == r.g and v < r.v)


@pytest.mark.parametrize("hot", [False, True])
def test_median_of_every_group(spark, hot):
    draw = random.Random(2)
    rows = [(draw.choice([None, 1, 2]), draw.choice([None, math.nan, 0.0, -0.0, 5.5, draw.random() * 9])) for _ in range(400)]
    rows += [(3, 1.0), (4, None), (5, -INF), (5, 2.0), (6, INF), (6, INF)] + [(1, 7.0)] * (3000 if hot else 0)
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None and v == v:
            groups[g].append(v)
    df = spark.createDataFrame(rows, "g int, v double")
    found = {r.g: r.quantiles for r in exact_quantiles(df, F.col("v"), [0.5], {"g": F.col("g")}).collect()}
    assert found == {g: [statistics.median(v)] for g, v in groups.items()}
    least = {r.g: r.quantiles for r in exact_quantiles(df, F.col("v"), [0.25, 0.75], {"g": F.col("g")}, interpolate=False).collect()}
    assert least == {g: [sorted(v)[math.ceil(p * len(v)) - 1] for p in (0.25, 0.75)] for g, v in groups.items()}


def test_whole_table_and_no_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (None,)], "v double")
    assert [tuple(r) for r in exact_quantiles(df, F.col("v"), [0.0, 0.5, 1.0]).collect()] == [([1.0, 2.0, 10.0],)]
    assert exact_quantiles(df.where("v is null"), F.col("v"), [0.5]).isEmpty()
