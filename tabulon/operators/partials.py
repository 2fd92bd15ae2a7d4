"""Profiles that add up: statistics of parts of a table, and those of all parts up to each.

A part's statistics are a few numbers per column.  Stored once, they give the
profile of any sequence of parts without reading their rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabulon.functions.columns import col, quote
from tabulon.functions.literals import sql_array, text_literal
from tabulon.functions.metrics import metric_fields
from tabulon.operators.summary import by_place

STATISTICS = ("nonzeros", "min", "mean", "max", "norm_l1", "norm_l2", "variance")


def partial_profiles(df: DataFrame, part: str) -> DataFrame:
    """Statistics of every other column within each value of ``part``, nulls as 0.0.

    Columns: ``part``, ``column_name``, ``records``, ``null_count`` and the
    statistics of a numeric summary, which text columns lack.
    """
    fields = [f for f in df.schema.fields if f.name != part]
    numbers = [f"coalesce(CAST({quote(f.name)} AS DOUBLE), 0.0D)" if isinstance(f.dataType, NumericType) else "CAST(NULL AS DOUBLE)" for f in fields]
    values = sql_array([f"struct({x} AS x, {quote(f.name)} IS NULL AS missing)" for f, x in zip(fields, numbers, strict=True)])
    counts = [F.count(F.lit(1)).alias("records"), F.count_if("_x.missing").alias("null_count")]
    found = by_place(df, values, len(fields), [*counts, F.count("_x.x").alias("_n"), *metric_fields(F.col("_x.x"), STATISTICS)], [part])
    names = sql_array([text_literal(f.name) for f in fields])
    nonzeros = F.when(F.col("_n") > 0, F.col("nonzeros")).alias("nonzeros")
    return found.select(col(part), F.element_at(names, F.col("_place") + 1).alias("column_name"), "records", "null_count", nonzeros, *STATISTICS[1:])


def running_profiles(partials: DataFrame, order: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """For each part, the profile of its rows and those of all parts before it in ``order``.

    ``partials`` has a row for every part and column, also for parts without
    records; columns named in ``numeric`` get statistics.  Only the parts'
    rows are sorted, a few numbers for each.
    """
    upto = Window.partitionBy("column_name").orderBy(*[col(o) for o in order]).rowsBetween(Window.unboundedPreceding, 0)
    n = F.col("total_count")

    def total(value) -> F.Column:
        return F.coalesce(F.sum(value).over(upto), F.lit(0))

    # Means are taken as distances from the first part's, which keeps the variance of large values exact.
    centred = partials.withColumn("_centre", F.first("mean", ignorenulls=True).over(upto)).withColumn("_off", F.col("mean") - F.col("_centre"))
    sums = centred.select(
        *partials.columns,
        "_centre",
        F.row_number().over(Window.partitionBy("column_name").orderBy(*[col(o) for o in order])).alias("part_number"),
        total("records").alias("total_count"),
        total("null_count").alias("all_null"),
        total("nonzeros").alias("all_nonzeros"),
        F.min("min").over(upto).alias("least"),
        F.max("max").over(upto).alias("greatest"),
        total(F.col("records") * F.col("_off")).alias("_sum"),
        total("norm_l1").alias("l1"),
        total(F.col("norm_l2") * F.col("norm_l2")).alias("squares"),
        total(F.col("variance") * (F.col("records") - 1) + F.col("records") * F.col("_off") * F.col("_off")).alias("_spread"),
    )
    off = F.try_divide("_sum", n)
    variance = F.when(n == 1, F.col("_spread") * 0).otherwise(F.greatest(F.try_divide(F.col("_spread") - n * off * off, n - 1), F.lit(0.0)))
    measured = F.col("column_name").isin(list(numeric))
    known = measured & (n > 0)
    kept = [c for c in partials.columns if c not in ("null_count", *STATISTICS)]
    return sums.select(
        *[col(c) for c in kept],
        "part_number",
        "total_count",
        F.col("all_null").alias("null_count"),
        F.try_divide("all_null", n).cast("double").alias("null_fraction"),
        F.when(measured, F.col("all_nonzeros")).alias("nonzeros"),
        F.when(known, F.col("least")).alias("min"),
        F.when(known, F.col("greatest")).alias("max"),
        F.when(known, F.col("_centre") + off).alias("mean"),
        F.when(known, F.col("l1")).alias("norm_l1"),
        F.when(known, F.sqrt("squares")).alias("norm_l2"),
        F.when(known, variance).alias("variance"),
    )
