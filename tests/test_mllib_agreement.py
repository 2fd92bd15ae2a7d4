"""Agreement with Spark ML's Summarizer, Correlation and ChiSquareTest on clean inputs."""

from __future__ import annotations

import random

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest, Correlation, Summarizer
from pyspark.sql import functions as F

from tabulon.operators.ranks import rank_arrays
from tabulon.operators.independence import chi_square_test
from tabulon.operators.summary import numeric_summary
from tests.conftest import close


def clean_frame(spark, n=500, seed=12):
    rng = random.Random(seed)
    rows = [
        (k, float(rng.randint(0, 5)), rng.gauss(10, 3), float(rng.choice([0, 0, 1, 2])), float(rng.randint(0, 1)))
        for k in range(n)
    ]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, label double")


def test_summary_agrees_with_summarizer(spark):
    df = clean_frame(spark)
    cols = ["a", "b", "c"]
    vec = df.select(array_to_vector(F.array(*cols)).alias("v"))
    metrics = ["count", "numNonZeros", "min", "mean", "max", "normL1", "normL2", "variance"]
    ml = vec.select(Summarizer.metrics(*metrics).summary(F.col("v")).alias("s")).first().s
    ours = {r.column_name: r for r in numeric_summary(df, cols).collect()}
    for k, name in enumerate(cols):
        row = ours[name]
        assert row.n == ml["count"]
        assert row.nonzeros == ml["numNonZeros"][k]
        for mine, theirs in [("min", "min"), ("mean", "mean"), ("max", "max"), ("norm_l1", "normL1"), ("norm_l2", "normL2"), ("variance", "variance")]:
            assert close(row[mine], ml[theirs][k], rel=1e-9), (name, mine)


def test_chi_square_agrees_with_ml(spark):
    df = clean_frame(spark).withColumn("features", F.array("a", "c"))
    ml = ChiSquareTest.test(df.select("label", array_to_vector("features").alias("v")), "v", "label", flatten=True)
    theirs = {r.featureIndex: r for r in ml.collect()}
    for r in chi_square_test(df, "features", "label").collect():
        t = theirs[r.feature_index]
        assert r.degrees_of_freedom == t.degreesOfFreedom
        assert close(r.statistic, t.statistic, rel=1e-9)
        assert close(r.p_value, t.pValue, abs_=1e-10)


def test_ranks_are_not_joined_by_value(spark):
    df = clean_frame(spark)
    long = df.select(F.col("id").alias("rid"), F.posexplode(F.array("a", "b")).alias("i", "v"))
    plan = rank_arrays(long)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line]
    assert joins
    for line in joins:
        assert "slice#" in line and "v#" not in line, line
