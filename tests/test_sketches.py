"""Approximate distinct counts and quantiles against exact answers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tabulon.operators.sketches import approx_distinct, approx_quantiles

NAN = float("nan")


def test_distinct_within_five_percent(spark):
    rng = random.Random(2)
    # Made-up strings differing only in case and spaces must stay distinct.
    words = ["male", "Male", "male ", " female", "FEMALE"]
    rows = [(rng.randint(0, 30000), rng.choice(words), rng.choice([1.5, NAN, None, -0.0, 0.0])) for _ in range(50000)]
    df = spark.createDataFrame(rows, "a long, s string, x double")
    got = {r.column_name: r.approx_distinct for r in approx_distinct(df).collect()}
    exact_a = len({r[0] for r in rows})
    assert abs(got["a"] - exact_a) <= 0.05 * exact_a
    assert got["s"] == 5
    assert got["x"] == 3  # 1.5, NaN and zero (-0.0 equals 0.0)


def test_quantiles_within_rank_error(spark):
    rng = random.Random(4)
    values = [rng.random() * 100 for _ in range(20000)] + [NAN] * 50
    rows = [(v,) for v in values] + [(None,)] * 30
    df = spark.createDataFrame(rows, "x double")
    clean = sorted(v for v in values if v == v)
    n = len(clean)
    for r in approx_quantiles(df, ["x"]).collect():
        lo = sum(1 for v in clean if v < r.value) + 1
        hi = sum(1 for v in clean if v <= r.value)
        target = r.quantile * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, r


def test_quantiles_of_empty_column_are_null(spark):
    df = spark.createDataFrame([(None,), (NAN,)], "x double")
    assert all(r.value is None for r in approx_quantiles(df, ["x"]).collect())
    assert approx_quantiles(df.where(F.lit(False)), ["x"]).count() == 3


def test_distinct_dates_and_flags(spark):
    df = spark.sql("SELECT date'2026-01-01' + CAST(id % 5 AS INT) AS day, id % 2 = 0 AS even FROM range(50)")
    assert {tuple(r) for r in approx_distinct(df).collect()} == {("day", 5), ("even", 2)}
