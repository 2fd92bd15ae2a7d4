"""Running totals over sorted values, and what they answer: exact quantiles and distances of distributions.

A sort over a whole group would put it into one task.  Here Spark deals the
rows over ranges of (group, value), so that each range is a slice of bounded
size; totals run within a slice, and a small table with one row per slice and
group adds what lies before it.  The input holds counts of distinct values, so
no value is too frequent for a slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import col
from tabulon.plans.lineage import written

SLICE = "_slice"


def _beside(rows: DataFrame, groups: DataFrame, group: Sequence[str]) -> DataFrame:
    """Each row with the other columns of its group's row in ``groups``; null groups match."""
    named = groups.select(*[col(c).alias(f"_of_{c}" if c in group else c) for c in groups.columns])
    same = reduce(Column.__and__, [col(g).eqNullSafe(col(f"_of_{g}")) for g in group])
    return rows.join(named, same).drop(*[f"_of_{g}" for g in group])


def running_totals(counts: DataFrame, group: Sequence[str], value: str, sums: Sequence[str]) -> DataFrame:
    """Add ``before_<name>`` for each of ``sums``: its total over the smaller values of the row's group.

    ``counts`` holds each value of a group once.  Null is a group like any other.
    """
    keys = [col(g) for g in group]
    sliced = written(counts.repartitionByRange(*keys, col(value)).withColumn(SLICE, F.spark_partition_id()))
    within = Window.partitionBy(SLICE, *keys).orderBy(col(value)).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(SLICE, *keys).agg(*[F.sum(s).alias(f"_{s}") for s in sums])
    offsets = slices.select(SLICE, *keys, *[F.coalesce(F.sum(f"_{s}").over(earlier), F.lit(0)).alias(f"_{s}") for s in sums])
    running = sliced.select("*", *[F.coalesce(F.sum(s).over(within), F.lit(0)).alias(f"before_{s}") for s in sums])
    placed = _beside(running, offsets, [SLICE, *group])
    return placed.select(*[col(c) for c in counts.columns], *[(F.col(f"before_{s}") + F.col(f"_{s}")).alias(f"before_{s}") for s in sums])


def exact_quantiles(df: DataFrame, value: Column, probabilities: Sequence[float], by: dict[str, Column] | None = None, interpolate: bool = True) -> DataFrame:
    """Exact quantiles of the recorded values (neither null nor NaN) in each group: the columns of ``by`` and ``quantiles``.

    With ``interpolate`` a quantile between two values lies proportionally
    between them, so 0.5 is the usual median; otherwise it is the least value
    that at least this share of the values does not exceed.  Groups without
    recorded values have no row.  A null in ``by`` is a group of its own.
    """
    by = by or {"_all": F.lit(0)}
    x = value.cast("double")
    counts = df.select(*[c.alias(g) for g, c in by.items()], x.alias("_value")).where(F.col("_value").isNotNull() & ~F.isnan("_value")).groupBy(*by, "_value").agg(F.count("*").alias("_n"))
    running = running_totals(counts, list(by), "_value", ["_n"])
    placed = _beside(running, running.groupBy(*by).agg(F.sum("_n").alias("_total")), list(by))
    picked = []
    for k, p in enumerate(probabilities):
        if interpolate:
            place = F.lit(float(p)) * (F.col("_total") - 1)
            places = [(F.floor(place), 1 - (place - F.floor(place))), (F.floor(place) + 1, place - F.floor(place))]
        else:
            places = [(F.greatest(F.ceil(F.lit(float(p)) * F.col("_total")) - 1, F.lit(0)), F.lit(1.0))]
        for place, weight in places:
            here = (weight > 0) & (F.col("before__n") <= place) & (place < F.col("before__n") + F.col("_n"))
            picked.append(F.when(here, F.struct(F.lit(k).alias("k"), weight.cast("double").alias("weight"))))
    parts = placed.select(*by, "_value", F.explode(F.array_compact(F.array(*picked))).alias("_part"))
    each = parts.groupBy(*by, F.col("_part.k").alias("_k")).agg(F.sum(F.col("_value") * F.col("_part.weight")).alias("_q"))
    found = each.groupBy(*by).agg(F.transform(F.array_sort(F.collect_list(F.struct("_k", "_q"))), lambda s: s["_q"]).alias("quantiles"))
    return found.drop("_all")


def greatest_share_gap(counts: DataFrame, group: Sequence[str], value: str, left: str, right: str) -> DataFrame:
    """For each group the greatest gap between two sets' shares of values at most x, over all x, as ``distance``.

    ``left`` and ``right`` count each value in the two sets.  A group where
    either set is empty has a null distance.
    """
    running = running_totals(counts, group, value, [left, right])
    upto = [F.col(f"before_{s}") + F.col(s) for s in (left, right)]
    whole = running.groupBy(*group).agg(F.sum(left).alias("_left"), F.sum(right).alias("_right"))
    gap = F.abs(F.try_divide(upto[0], F.col("_left")) - F.try_divide(upto[1], F.col("_right")))
    return _beside(running, whole, group).groupBy(*group).agg(F.max(gap).alias("distance"))
