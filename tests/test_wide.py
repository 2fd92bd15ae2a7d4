"""Wide tables are summarized by place, with the results of the narrow way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabulon.operators import profile, summary
from tabulon.operators.profile import profile_table
from tabulon.operators.summary import numeric_summary
from tests.conftest import close

ROWS = [
    ("p", 1, 2.5, "one", None, 0),
    ("p", None, float("nan"), None, 1, 7),
    ("q", -3, None, "", 2, 7),
    (None, 4, -0.0, "x", 3, None),
]


def same(a, b):
    a, b = (sorted((tuple(r) for r in df.collect()), key=repr) for df in (a, b))
    assert len(a) == len(b)
    assert all(close(x, y) for r, s in zip(a, b, strict=True) for x, y in zip(r, s, strict=True)), (a, b)


@pytest.mark.parametrize("nulls", ["zero", "skip"])
@pytest.mark.parametrize("rows", [ROWS, ROWS[:1], []], ids=["rows", "one row", "empty"])
def test_same_results_either_way(spark, monkeypatch, nulls, rows):
    df = spark.createDataFrame(rows, "g string, `a.b` int, `its` double, t string, d int, n bigint").withColumn("d", F.col("d").cast("decimal(9,2)"))
    narrow = [numeric_summary(df, nulls=nulls), numeric_summary(df, nulls=nulls, by=["g"]), profile_table(df, nulls)]
    monkeypatch.setattr(summary, "WIDE", 0)
    monkeypatch.setattr(profile, "WIDE", 0)
    wide = [numeric_summary(df, nulls=nulls), numeric_summary(df, nulls=nulls, by=["g"]), profile_table(df, nulls)]
    for a, b in zip(narrow, wide, strict=True):
        assert [(f.name, f.dataType) for f in a.schema] == [(f.name, f.dataType) for f in b.schema]
        same(a, b)


def test_hundreds_of_columns(spark):
    df = spark.range(1000).select(*[(F.col("id") * k).cast("double").alias(f"c{k}") for k in range(300)])
    rows = {r.column_name: r for r in numeric_summary(df).collect()}
    assert len(rows) == 300
    assert (rows["c2"].n, rows["c2"].max, rows["c2"].mean) == (1000, 1998.0, 999.0)
    assert profile_table(df).count() == 300
