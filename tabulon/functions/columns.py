"""Column naming and numeric type helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField, StructType

NULLS_MODES = ("zero", "skip")


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a top-level column by its exact name, even one like ``a.b``."""
    return F.col(quote(name))


def numeric_fields(schema: StructType) -> list[StructField]:
    """Top-level numeric fields, in schema order (decimals included)."""
    return [f for f in schema.fields if isinstance(f.dataType, NumericType)]


def type_name(data_type: DataType) -> str:
    """Short SQL name of a type: ``int``, ``bigint``, ``double``, ``string``..."""
    return data_type.simpleString()


def as_double(column: Column, nulls: str = "zero") -> Column:
    """Widen a numeric column to double.

    ``nulls="zero"`` turns a null into 0.0, which is how a row becomes a dense
    vector; ``nulls="skip"`` keeps the null so aggregates leave it out.
    NaN stays NaN either way.
    """
    check_nulls_mode(nulls)
    x = column.cast("double")
    return F.coalesce(x, F.lit(0.0)) if nulls == "zero" else x


def check_nulls_mode(nulls: str) -> None:
    if nulls not in NULLS_MODES:
        raise ValueError(f"nulls must be one of {NULLS_MODES}, got {nulls!r}")
