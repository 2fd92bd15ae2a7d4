"""Chi-square independence tests and contingency counts."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tabulon.operators.independence import chi_square_test, contingency_counts, long_from_columns
from tests.conftest import close


def test_known_statistics_with_empty_cells(spark):
    rows = [(0.0, [0.5, 10.0]), (0.0, [1.5, 20.0]), (1.0, [1.5, 30.0]), (0.0, [3.5, 30.0]), (0.0, [3.5, 40.0]), (1.0, [3.5, 40.0])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    got = {r.feature_index: r for r in chi_square_test(df, "features", "label").collect()}
    assert close(got[0].statistic, 0.75) and got[0].degrees_of_freedom == 2 and close(got[0].p_value, 0.687289279, abs_=1e-9)
    assert close(got[1].statistic, 1.5) and got[1].degrees_of_freedom == 3 and close(got[1].p_value, 0.682270330, abs_=1e-9)


def test_fully_dependent_feature(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 1), (1, 1)], "label int, f int")
    row = chi_square_test(df, ["f"], "label").first()
    assert close(row.statistic, 4.0) and row.degrees_of_freedom == 1 and close(row.p_value, 0.045500264, abs_=1e-9)
    assert row.feature == "f"


def test_constant_feature_has_no_degrees_of_freedom(spark):
    df = spark.createDataFrame([(0, 1), (1, 1)], "label int, f int")
    row = chi_square_test(df, ["f"], "label").first()
    assert row.statistic == 0.0 and row.degrees_of_freedom == 0 and row.p_value == 1.0


def test_too_many_categories_is_an_error(spark):
    df = spark.range(0, 10_500).selectExpr("cast(id % 2 as int) as label", "cast(id as double) as f")
    with pytest.raises((PySparkException, Py4JJavaError)):
        chi_square_test(df, ["f"], "label").collect()


def test_text_categories_are_exact_and_null_is_one(spark):
    # Made-up spellings: case and spaces make different categories.
    rows = [(0, "male"), (0, "Male"), (1, "female"), (1, " female"), (0, None), (1, None), (0, "male")]
    df = spark.createDataFrame(rows, "label int, sex string")
    row = chi_square_test(df, ["sex"], "label").first()
    assert row.degrees_of_freedom == 4  # five categories, two classes
    cells = contingency_counts(long_from_columns(df, ["sex"], "label")).collect()
    assert sum(c["count"] for c in cells) == len(rows)
    assert {(c.value, c.label): c["count"] for c in cells}[(None, 1)] == 1


def test_brute_force_statistic(spark):
    import random

    rng = random.Random(1)
    rows = [(rng.randint(0, 2), rng.randint(0, 4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "label int, f int")
    got = chi_square_test(df, ["f"], "label").first().statistic
    n = len(rows)
    labels = sorted({r[0] for r in rows})
    values = sorted({r[1] for r in rows})
    expected = 0.0
    for v in values:
        for lab in labels:
            o = sum(1 for r in rows if r == (lab, v))
            e = sum(1 for r in rows if r[1] == v) * sum(1 for r in rows if r[0] == lab) / n
            expected += (o - e) ** 2 / e
    assert close(got, expected, rel=1e-10)


def test_null_label_is_an_error(spark):
    df = spark.createDataFrame([(0, 1), (None, 2), (1, 1)], "label int, f int")
    # Raised inside a join stage the error can reach Python unconverted.
    with pytest.raises((PySparkException, Py4JJavaError)):
        chi_square_test(df, ["f"], "label").collect()


def test_continuous_label_is_an_error(spark):
    df = spark.range(300).selectExpr("1 AS a", "CAST(id AS DOUBLE) AS label")
    with pytest.raises(Exception, match="more than 100 categories or classes"):
        chi_square_test(df, ["a"], "label", max_categories=100).collect()
