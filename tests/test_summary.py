"""Numeric summary, single metrics and row counts, including the edge cases."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tabulon.operators import summary
from tabulon.operators.summary import numeric_summary, row_count, vector_summary
from tests.conftest import close, rows_by

NAN = float("nan")
INF = float("inf")


def one_column(spark, values, data_type="double"):
    return spark.createDataFrame([(v,) for v in values], f"x {data_type}")


def summary_of(spark, values, nulls="zero", data_type="double"):
    rows = numeric_summary(one_column(spark, values, data_type), nulls=nulls).collect()
    assert len(rows) == 1
    return rows[0].asDict()


def check(got, n, nonzeros, lo, mean, hi, l1, l2, var):
    expected = dict(n=n, nonzeros=nonzeros, min=lo, mean=mean, max=hi, norm_l1=l1, norm_l2=l2, variance=var)
    for k, v in expected.items():
        assert close(got[k], v, rel=1e-6), (k, got[k], v)


def test_nulls_count_as_zero(spark):
    check(summary_of(spark, [4.0, None, -2.0, 0.0]), 4, 2, -2.0, 0.5, 4.0, 6.0, math.sqrt(20), 19 / 3)


def test_nulls_skipped(spark):
    check(summary_of(spark, [4.0, None, -2.0, 0.0], "skip"), 3, 2, -2.0, 2 / 3, 4.0, 6.0, math.sqrt(20), 28 / 3)


def test_nan_poisons_mean_norms_variance_but_not_min_max(spark):
    check(summary_of(spark, [1.0, NAN, -3.0]), 3, 3, -3.0, NAN, 1.0, NAN, NAN, NAN)


def test_all_nan_gives_null_min_max(spark):
    check(summary_of(spark, [NAN, NAN]), 2, 2, None, NAN, None, NAN, NAN, NAN)


def test_infinity(spark):
    got = summary_of(spark, [1.0, INF, -3.0])
    assert got["mean"] == INF and got["max"] == INF and got["norm_l1"] == INF and got["norm_l2"] == INF
    assert math.isnan(got["variance"])


def test_single_row_variance_is_zero(spark):
    check(summary_of(spark, [3.0]), 1, 1, 3.0, 3.0, 3.0, 3.0, 3.0, 0.0)


def test_no_rows(spark):
    check(summary_of(spark, []), 0, 0, None, None, None, None, None, None)


def test_decimal_is_widened(spark):
    df = spark.createDataFrame([(Decimal("1.50"),), (Decimal("2.00"),)], "x decimal(5,2)")
    assert close(numeric_summary(df).first()["mean"], 1.75)


def test_integer_squares_do_not_overflow(spark):
    df = spark.createDataFrame([(3_000_000_000,), (3_000_000_000,)], "x bigint")
    assert close(numeric_summary(df).first()["norm_l2"], math.sqrt(2) * 3e9)


def test_only_numeric_columns_in_schema_order(spark):
    df = spark.createDataFrame([(1, "a", 2.0, 3)], "b int, s string, a double, c bigint")
    assert [r.column_name for r in numeric_summary(df).collect()] == ["b", "a", "c"]


def test_no_numeric_columns_gives_empty_summary(spark):
    df = spark.createDataFrame([("a",)], "s string")
    assert numeric_summary(df).count() == 0


def test_dotted_column_name(spark):
    df = spark.createDataFrame([(1.0,), (None,)], "`a.b` double")
    assert rows_by(numeric_summary(df), "column_name")["a.b"]["n"] == 2


def test_single_metrics_equal_summary(spark):
    df = spark.createDataFrame(
        [(1, 2.5, None), (None, NAN, 4), (7, -1.0, 0), (7, -1.0, 0)], "a int, b double, c bigint"
    )
    full = rows_by(numeric_summary(df), "column_name")
    for metric in ("nonzeros", "min", "mean", "max", "norm_l1", "norm_l2", "variance"):
        single = rows_by(getattr(summary, f"column_{metric}")(df), "column_name")
        for name, row in single.items():
            assert close(row[metric], full[name][metric]), (metric, name)


def test_grouped_summary_matches_per_group(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None), (2, 5.0), (2, NAN), (2, 1.0)], "g int, x double")
    grouped = {r.g: r.asDict() for r in numeric_summary(df, ["x"], by=["g"]).collect()}
    for g in (1, 2):
        alone = numeric_summary(df.where(F.col("g") == g).select("x")).first().asDict()
        for k in ("n", "nonzeros", "min", "max", "mean", "variance"):
            assert close(grouped[g][k], alone[k]), (g, k)


def test_result_survives_repartitioning(spark):
    df = spark.range(0, 2000).select((F.col("id") % 37 * 1.5).alias("x"), (F.col("id") % 5).alias("y"))
    a = rows_by(numeric_summary(df), "column_name")
    b = rows_by(numeric_summary(df.repartition(13)), "column_name")
    for name in a:
        for k, v in a[name].items():
            assert close(v, b[name][k], rel=1e-12), (name, k)


def test_summary_scans_once(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, 2.0, "x")], "a int, b double, s string").write.parquet(path)
    plan = numeric_summary(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1
    assert "Python" not in plan


def test_row_count_counts_everything(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "x int")
    assert row_count(df).first().total_count == 3
    assert row_count(df.limit(0)).first().total_count == 0


def test_vector_slot_summary_dense_equals_sparse(spark):
    rows = [
        (1, (1, None, None, [1.0, 0.0, 3.0])),
        (2, (0, 3, [0, 2], [1.0, 3.0])),
        (3, (0, 3, [], [])),
    ]
    df = spark.createDataFrame(rows, "id int, features struct<type: tinyint, size: int, indices: array<int>, values: array<double>>")
    got = {r.slot: r.asDict() for r in vector_summary(df, "features", 3).collect()}
    assert got[0]["nonzeros"] == 2 and got[1]["nonzeros"] == 0 and got[2]["max"] == 3.0
    assert got[1]["n"] == 3 and close(got[2]["mean"], 2.0)


@pytest.mark.parametrize("nulls", ["zero", "skip"])
def test_all_null_column(spark, nulls):
    got = summary_of(spark, [None, None], nulls)
    assert got["n"] == (2 if nulls == "zero" else 0)
    assert got["nonzeros"] == 0
