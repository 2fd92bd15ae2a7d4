"""Whole-table profile: types, null counts and numeric summary in one scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabulon.functions.columns import as_double, check_nulls_mode, col, quote, type_name
from tabulon.functions.literals import sql_array, text_literal
from tabulon.functions.metrics import METRIC_NAMES, metric_fields, null_metric_fields
from tabulon.operators.summary import WIDE, by_place

PACKED = "_profile"


def profile_packed(df: DataFrame, nulls: str = "zero") -> Column:
    """One aggregate expression holding the profile struct of every column."""
    check_nulls_mode(nulls)
    total = F.count(F.lit(1))
    structs = []
    for ordinal, field in enumerate(df.schema.fields):
        c = col(field.name)
        if isinstance(field.dataType, NumericType):
            stats = metric_fields(as_double(c, nulls))
        else:
            stats = null_metric_fields()
        structs.append(
            F.struct(
                F.lit(ordinal).alias("ordinal"),
                F.lit(field.name).alias("column_name"),
                F.lit(type_name(field.dataType)).alias("data_type"),
                total.alias("total_count"),
                (total - F.count(c)).alias("null_count"),
                *stats,
            )
        )
    if not structs:
        raise ValueError("cannot profile a table without columns")
    return F.array(*structs).alias(PACKED)


def finish_profile(packed: DataFrame) -> DataFrame:
    """Unpack the aggregate of :func:`profile_packed` into one row per column."""
    return packed.select(F.inline(PACKED)).select(
        "ordinal",
        "column_name",
        "data_type",
        "total_count",
        "null_count",
        F.try_divide(F.col("null_count"), F.col("total_count")).cast("double").alias("null_fraction"),
        *METRIC_NAMES,
    )


def profile_table(df: DataFrame, nulls: str = "zero") -> DataFrame:
    """Profile every column of ``df`` in one pass.

    One row per column, in schema order: ``ordinal, column_name, data_type,
    total_count, null_count, null_fraction`` and the eight statistics of
    :func:`tabulon.operators.summary.numeric_summary`, which are null for
    non-numeric columns.  ``nulls`` chooses whether a null is summarized as
    0.0 (``"zero"``) or left out (``"skip"``); the null counts always cover
    every row.
    """
    if len(df.columns) > WIDE:
        return _profile_by_place(df, nulls)
    return finish_profile(df.agg(profile_packed(df, nulls)))


def _profile_by_place(df: DataFrame, nulls: str) -> DataFrame:
    """The profile of a wide table, whose values are aggregated by their place in the row.

    A value is its number (null unless the column is numeric) and whether it is there.
    """
    check_nulls_mode(nulls)
    fields = df.schema.fields
    numeric = [isinstance(f.dataType, NumericType) for f in fields]
    numbers = [f"CAST({quote(f.name) if n else 'NULL'} AS DOUBLE)" for f, n in zip(fields, numeric, strict=True)]
    values = sql_array([f"struct({x} AS x, {quote(f.name)} IS NOT NULL AS there)" for f, x in zip(fields, numbers, strict=True)])
    counted, missing = F.col("_x.there").isNotNull(), F.col("_x.there") == F.lit(False)
    kinds = sql_array([f"struct({text_literal(f.name)} AS name, {text_literal(type_name(f.dataType))} AS type, {n} AS numeric)" for f, n in zip(fields, numeric, strict=True)])
    x = F.coalesce(F.col("_x.x"), F.when(missing, F.lit(0.0))) if nulls == "zero" else F.col("_x.x")
    found = by_place(df, values, len(fields), [F.count_if(counted).alias("total_count"), F.count_if(missing).alias("null_count"), *metric_fields(x)]).withColumn("_kind", F.element_at(kinds, F.col("_place") + 1))
    return found.select(
        F.col("_place").alias("ordinal"),
        F.col("_kind.name").alias("column_name"),
        F.col("_kind.type").alias("data_type"),
        "total_count",
        "null_count",
        F.try_divide(F.col("null_count"), F.col("total_count")).cast("double").alias("null_fraction"),
        *[F.when(F.col("_kind.numeric"), F.col(m)).alias(m) for m in METRIC_NAMES],
    )
