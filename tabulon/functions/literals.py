"""Large literal arrays built as one expression.

Passing a Python list to ``percentile_approx`` or ``F.array`` creates one
literal per element through the JVM gateway; thousands of elements then cost
seconds on the driver.  One SQL expression is parsed in a single call.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_literal(v: float) -> str:
    """A double as SQL text, infinities and NaN included."""
    return f"{v!r}D" if math.isfinite(v) else f"CAST('{v!r}' AS DOUBLE)"


def text_literal(text: str) -> str:
    """A string as SQL text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array(entries: list[str]) -> Column:
    """An array of SQL expressions, built in one call however many there are."""
    return F.expr("array(" + ", ".join(entries) + ")")


def double_array(values: list[float]) -> Column:
    """``array<double>`` literal of ``values``, built in one expression."""
    if not values:
        return F.array().cast("array<double>")
    return F.expr("array(" + ", ".join(double_literal(float(v)) for v in values) + ")")
