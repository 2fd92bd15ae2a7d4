"""Feature projections and vector densification."""

from __future__ import annotations

import math

import pytest

from tabulon.operators.features import (
    assemble_features,
    densify_features,
    labeled_features,
    numeric_to_double,
    select_numeric,
)

VECTOR = "features struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
NAN = float("nan")


def test_select_numeric_keeps_types_and_order(spark):
    df = spark.createDataFrame([(1, "a", None, 2)], "a bigint, s string, b double, c int")
    out = select_numeric(df)
    assert out.columns == ["a", "b", "c"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "double", "int"]
    assert out.first().b is None


def test_numeric_to_double_turns_null_into_zero_and_keeps_nan(spark):
    df = spark.createDataFrame([(None, NAN, "x")], "a int, b double, s string")
    row = numeric_to_double(df).first()
    assert row.a == 0.0 and math.isnan(row.b)
    assert numeric_to_double(df).columns == ["a", "b"]


def test_assemble_features_appends_dense_array(spark):
    df = spark.createDataFrame([(1, None, "x", 2.5)], "a int, b double, s string, c double")
    out = assemble_features(df)
    assert out.columns == ["a", "b", "s", "c", "features"]
    assert out.first().features == [1.0, 0.0, 2.5]
    assert out.schema["features"].metadata["slot_names"] == ["a", "b", "c"]


def test_assemble_without_numeric_columns_raises(spark):
    df = spark.createDataFrame([("x",)], "s string")
    with pytest.raises(ValueError):
        assemble_features(df)


def test_sparse_and_dense_vectors_densify_alike(spark):
    rows = [
        (0, (1, None, None, [0.0, 2.0, 0.0, NAN])),
        (1, (0, 4, [1, 3], [2.0, NAN])),
        (2, (0, 4, [], [])),
        (3, (0, 0, [], [])),
    ]
    df = spark.createDataFrame(rows, f"id int, {VECTOR}")
    got = {r.id: r.features for r in densify_features(df).collect()}
    assert got[0][:3] == got[1][:3] == [0.0, 2.0, 0.0]
    assert math.isnan(got[0][3]) and math.isnan(got[1][3])
    assert got[2] == [0.0, 0.0, 0.0, 0.0] and got[3] == []


def test_labeled_features(spark):
    df = spark.createDataFrame([(1, 3, None), (0, 1, 2.0)], "y int, a int, b double")
    rows = labeled_features(df, "y").collect()
    assert [(r.label, r.features) for r in rows] == [(1.0, [3.0, 0.0]), (0.0, [1.0, 2.0])]
