"""Projections that turn a table into numeric features.

These are narrow transformations: they add no shuffle and stay inside
whole-stage code generation, so they can be chained in front of any
aggregate without an extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import as_double, col, numeric_fields
from tabulon.functions.vectors import densify_column


def numeric_names(df: DataFrame, cols: Sequence[str] | None = None) -> list[str]:
    """The named columns, or every top-level numeric column in schema order."""
    if cols is None:
        return [f.name for f in numeric_fields(df.schema)]
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return list(cols)


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep only the top-level numeric columns, in schema order, values untouched."""
    return df.select(*[col(name) for name in numeric_names(df)])


def numeric_to_double(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Every numeric column widened to double, a null becoming 0.0 and NaN kept.

    String and other non-numeric columns are dropped.  This is the row-to-vector
    conversion: a null has no slot in a dense vector, so it reads as zero.
    """
    return df.select(*[as_double(col(name)).alias(name) for name in numeric_names(df, cols)])


def feature_array(df: DataFrame, cols: Sequence[str] | None = None, nulls: str = "zero") -> Column:
    """``array<double>`` of the numeric columns, with the slot names in metadata."""
    names = numeric_names(df, cols)
    if not names:
        raise ValueError("no numeric columns to assemble into features")
    return F.array(*[as_double(col(name), nulls) for name in names]).alias(
        "features", metadata={"slot_names": names}
    )


def assemble_features(
    df: DataFrame, cols: Sequence[str] | None = None, output: str = "features"
) -> DataFrame:
    """Append one dense feature array built from the numeric columns.

    Slot ``i`` holds the ``i``-th numeric column (or ``cols[i]``) as double,
    nulls as 0.0; the column metadata records the slot names.
    """
    return df.withColumn(output, feature_array(df, cols))


def densify_features(df: DataFrame, name: str = "features", output: str | None = None) -> DataFrame:
    """Replace a mixed dense/sparse vector column with a dense ``array<double>``."""
    return df.withColumn(output or name, densify_column(df, name))


def labeled_features(
    df: DataFrame, label: str, cols: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """The ``(label, features)`` table that the independence test consumes.

    ``label`` is cast to double; ``features`` holds the numeric columns other
    than the label, nulls as 0.0.  Columns named in ``keep`` go in front.
    """
    names = [n for n in numeric_names(df, cols) if n != label and n not in keep]
    return df.select(*[col(k) for k in keep], col(label).cast("double").alias("label"), feature_array(df, names))


def null_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows in which column ``name`` is null (NaN is a value, not a null)."""
    return df.where(col(name).isNull())
