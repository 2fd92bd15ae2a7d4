"""Upper tail of the chi-square distribution as a JVM expression.

Spark SQL has no incomplete gamma function, but Spark ships Apache Commons
Math, and ``reflect`` calls a static method without a Python UDF.  The tail
probability of a chi-square variable with ``k`` degrees of freedom at ``x``
is the regularized upper incomplete gamma function ``Q(k / 2, x / 2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi_square_upper_tail(statistic: Column, dof: Column) -> Column:
    call = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        (dof.cast("double") / F.lit(2.0)),
        (statistic.cast("double") / F.lit(2.0)),
    )
    return call.cast("double")
