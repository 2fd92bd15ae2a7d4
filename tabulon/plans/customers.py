"""Jobs over customers and what they order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.profile import profile_table
from tabulon.plans.lineage import written
from tabulon.sources.tables import read_table


def customer_months(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer, with five columns for every month in which anyone ordered.

    ``1995-01 orders``, ``total``, ``least``, ``greatest`` and ``average``
    describe the order values of January 1995; all are null without orders.
    """
    price = F.col("o_totalprice").cast("double")
    orders = read_table(spark, folder, "orders").where("o_custkey is not null and o_orderdate is not null").where(price.isNotNull() & ~F.isnan(price))
    rows = orders.select("o_custkey", F.date_format("o_orderdate", "yyyy-MM").alias("month"), price.alias("price"))
    months = sorted(r["month"] for r in rows.select("month").distinct().collect())
    measures = {"orders": F.count("price"), "total": F.sum("price"), "least": F.min("price"), "greatest": F.max("price"), "average": F.avg("price")}
    wide = rows.groupBy("o_custkey").pivot("month", months).agg(*[m.alias(name) for name, m in measures.items()])
    return wide.toDF("o_custkey", *[f"{month} {name}" for month in months for name in measures])


def profile_customer_months(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the table of :func:`customer_months` and profile each of its monthly columns.

    It goes to ``output``, by default into the session's checkpoint folder.
    """
    profile = profile_table(written(customer_months(spark, folder), output))
    return profile.where("column_name != 'o_custkey'").drop("ordinal", "data_type")
