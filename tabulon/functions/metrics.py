"""The eight column statistics as Spark aggregate expressions.

Each function takes a double column that already has its null policy
applied (see :func:`tabulon.functions.columns.as_double`), so the count of
non-null values is the number of observations in both policies.  All of them
are declarative aggregates: Spark computes them map-side, merges partial
buffers in the shuffle and keeps them inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_NAMES = ("n", "nonzeros", "min", "mean", "max", "norm_l1", "norm_l2", "variance")



def nan() -> Column:
    """A NaN literal (built on use, so importing needs no Spark session)."""
    return F.lit(float("nan"))


def n(x: Column) -> Column:
    return F.count(x)


def nonzeros(x: Column) -> Column:
    """Values other than 0; NaN is not zero, so it counts."""
    return F.count_if(x != F.lit(0.0))


def minimum(x: Column) -> Column:
    """Least value other than NaN; null when there is none."""
    return F.min(F.when(~F.isnan(x), x))


def maximum(x: Column) -> Column:
    """Greatest value other than NaN; null when there is none."""
    return F.max(F.when(~F.isnan(x), x))


def mean(x: Column) -> Column:
    return F.avg(x)


def norm_l1(x: Column) -> Column:
    return F.sum(F.abs(x))


def norm_l2(x: Column) -> Column:
    return F.sqrt(F.sum(x * x))


def variance(x: Column) -> Column:
    """Sample variance (divisor n - 1); a single observation gives 0.0.

    ``var_samp`` alone returns null for one value, so that case is patched,
    keeping NaN when the lone value is NaN.
    """
    single = F.when(F.isnan(F.sum(x)), nan()).otherwise(F.lit(0.0))
    return F.when(F.count(x) == 1, single).otherwise(F.var_samp(x))


METRICS = {
    "n": n,
    "nonzeros": nonzeros,
    "min": minimum,
    "mean": mean,
    "max": maximum,
    "norm_l1": norm_l1,
    "norm_l2": norm_l2,
    "variance": variance,
}


def metric_fields(x: Column, names: tuple[str, ...] = METRIC_NAMES) -> list[Column]:
    """Aliased aggregate expressions for the named metrics of one column."""
    return [METRICS[name](x).alias(name) for name in names]


def null_metric_fields(names: tuple[str, ...] = METRIC_NAMES) -> list[Column]:
    """Typed nulls standing in for the metrics of a non-numeric column."""
    return [
        F.lit(None).cast("bigint" if name in ("n", "nonzeros") else "double").alias(name)
        for name in names
    ]
