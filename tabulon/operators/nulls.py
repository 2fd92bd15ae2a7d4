"""Null profile: how many values of each column are missing.

All columns are counted in one aggregate (``count`` of a column skips its
nulls, so ``rows - count(c)`` is its null count), instead of one filtered
count per column.  NaN and empty strings are values, not nulls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import col

PACKED = "_nulls"


def null_counts_packed(df: DataFrame, by: Sequence[str] = ()) -> Column:
    """One aggregate expression holding ``(column_name, total_count, null_count)`` per column."""
    total = F.count(F.lit(1))
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            total.alias("total_count"),
            (total - F.count(col(name))).alias("null_count"),
        )
        for name in df.columns
        if name not in by
    ]
    return F.array(*structs).alias(PACKED)


def finish_null_profile(packed: DataFrame, by: Sequence[str] = (), keep_all: bool = False) -> DataFrame:
    """Unpack the aggregate of :func:`null_counts_packed` into one row per column."""
    out = packed.select(*[col(b) for b in by], F.inline(PACKED)).withColumn(
        "null_fraction", F.try_divide(F.col("null_count"), F.col("total_count")).cast("double")
    )
    return out if keep_all else out.where(F.col("null_count") > 0)


def null_profile(df: DataFrame, by: Sequence[str] = (), keep_all: bool = False) -> DataFrame:
    """One row per column with at least one null.

    Columns: ``column_name, total_count, null_count, null_fraction`` where the
    fraction is ``null_count / total_count``.  ``by`` groups the profile (for
    example per source file); ``keep_all`` also lists columns without nulls.
    """
    grouped = df.groupBy(*[col(b) for b in by]) if by else df.groupBy()
    return finish_null_profile(grouped.agg(null_counts_packed(df, by)), by, keep_all)
