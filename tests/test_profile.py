"""Null profile and whole-table profile."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabulon.operators.features import null_rows
from tabulon.operators.nulls import null_profile
from tabulon.operators.profile import profile_table
from tests.conftest import close, rows_by

NAN = float("nan")


def test_null_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([(1.0, "a"), (None, ""), (NAN, None), (0.0, "b")], "x double, s string")
    got = rows_by(null_profile(df), "column_name")
    assert got["x"]["null_count"] == 1 and close(got["x"]["null_fraction"], 0.25)
    assert got["s"]["null_count"] == 1 and got["s"]["total_count"] == 4


def test_columns_without_nulls_are_left_out(spark):
    df = spark.createDataFrame([(1, "a")], "x int, s string")
    assert null_profile(df).count() == 0
    assert null_profile(df, keep_all=True).count() == 2


def test_empty_table_gives_no_rows(spark):
    df = spark.createDataFrame([], "x int, s string")
    assert null_profile(df).count() == 0


def test_grouped_null_profile(spark):
    df = spark.createDataFrame([("f1", None), ("f1", 1), ("f2", 2)], "file string, x int")
    got = null_profile(df, by=["file"]).collect()
    assert len(got) == 1 and got[0].file == "f1" and got[0].null_count == 1 and got[0].total_count == 2


def test_profile_lists_every_column_in_order(spark):
    df = spark.createDataFrame(
        [(1, "a", None), (2, None, 3.0), (2, "b", NAN)], "id bigint, name string, v double"
    )
    rows = profile_table(df).orderBy("ordinal").collect()
    assert [(r.ordinal, r.column_name, r.data_type) for r in rows] == [
        (0, "id", "bigint"),
        (1, "name", "string"),
        (2, "v", "double"),
    ]
    assert rows[1].n is None and rows[1].null_count == 1
    assert rows[2].n == 3 and rows[2].min == 0.0 and rows[2].max == 3.0
    skip = profile_table(df, nulls="skip").orderBy("ordinal").collect()
    assert skip[2].n == 2 and skip[2].min == 3.0 and skip[2].null_count == 1


def test_profile_of_string_only_table(spark):
    df = spark.createDataFrame([("a",), (None,)], "s string")
    row = profile_table(df).first()
    assert row.null_count == 1 and row.n is None


def test_null_rows_keeps_nan(spark):
    df = spark.createDataFrame([(1, None), (2, NAN), (3, 1.0)], "id int, x double")
    assert [r.id for r in null_rows(df, "x").collect()] == [1]


def test_profile_single_scan(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(10).select("id", F.col("id").cast("string").alias("s")).write.parquet(path)
    plan = profile_table(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == 1 or plan.count("FileScan") == 1
