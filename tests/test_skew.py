"""A passenger id holding a third of all rows: the labeled join stays exact and is split."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabulon.plans.passengers import labeled_passengers

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_id_is_joined_exactly(spark, tmp_path):
    folder = str(tmp_path)
    n = 30000
    ids = F.when(F.col("id") % 3 == 0, F.lit(42)).otherwise(F.col("id"))
    passengers = spark.range(n).select(
        ids.cast("bigint").alias("PassengerId"),
        F.lit(3).alias("Pclass"),
        F.concat(F.lit("Name "), F.col("id").cast("string")).alias("Name"),
        F.lit("male").alias("Sex"),
        (F.col("id") % 80).cast("double").alias("Age"),
        F.lit(0).alias("SibSp"),
        F.lit(0).alias("Parch"),
        F.lit("T").alias("Ticket"),
        F.lit(7.25).alias("Fare"),
        F.lit(None).cast("string").alias("Cabin"),
        F.lit("S").alias("Embarked"),
    )
    passengers.repartition(8).write.parquet(f"{folder}/passengers.parquet")
    outcomes = spark.range(n).select(F.col("id").alias("PassengerId"), (F.col("id") % 2).cast("int").alias("Survived"))
    outcomes.write.parquet(f"{folder}/outcomes.parquet")
    previous = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        df = labeled_passengers(spark, folder)
        joined = df.select("PassengerId")
        ids = [r.PassengerId for r in joined.collect()]
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert sum(1 for i in ids if i == 42) == n // 3
    assert sum(1 for i in ids if i != 42) == n - n // 3
    # The hot id's rows meet its outcome row in a broadcast join, not a shuffle.
    assert "BroadcastHashJoin" in plan
