"""Approximate distinct counts and quantiles, each in one aggregate pass.

Both are mergeable sketches (HyperLogLog and Greenwald-Khanna summaries),
so Spark builds them map-side and merges one small buffer per task; their
memory does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, LongType, NumericType, ShortType, StringType

from tabulon.functions.columns import col


def _sketch_input(df: DataFrame, name: str):
    """The column in a type the HLL sketch accepts, with equal values kept equal.

    Integers and strings go in as they are.  Other values are hashed through
    their string form, numbers after mapping -0.0 to 0.0 and every NaN to one NaN.
    """
    c = col(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, (IntegerType, ShortType, ByteType)):
        return c.cast("int")
    if isinstance(data_type, (LongType, StringType)):
        return c
    if not isinstance(data_type, NumericType):
        return c.cast("string")
    x = c.cast("double")
    return F.when(x == 0, F.lit(0.0)).when(F.isnan(x), F.lit(float("nan"))).otherwise(x).cast("string")


def approx_distinct(df: DataFrame, cols: Sequence[str] | None = None, lg_k: int = 14) -> DataFrame:
    """``column_name, approx_distinct``: estimated distinct non-null values per column.

    Uses Spark's HyperLogLog sketch aggregate with ``2 ** lg_k`` buckets
    (relative standard error about ``1.04 / sqrt(2 ** lg_k)``, 0.8% by
    default); small cardinalities are counted exactly.  The sketch is one
    compact object per task, so the cost does not depend on the precision.
    """
    names = list(cols) if cols is not None else df.columns
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, name), lg_k)), F.lit(0))
            .cast("bigint")
            .alias("approx_distinct"),
        )
        for name in names
    ]
    return df.agg(F.array(*structs).alias("_d")).select(F.inline("_d"))


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10_000,
) -> DataFrame:
    """``column_name, quantile, value`` over each column's non-null, non-NaN values.

    Each value is an actual value of the column whose rank is within
    ``n / accuracy`` of ``quantile * n``.  A column without values gives null.
    """
    probs = [float(p) for p in probabilities]
    structs = []
    for name in cols:
        x = col(name).cast("double")
        sketch = F.percentile_approx(F.when(~F.isnan(x), x), probs, accuracy)
        structs.append(F.struct(F.lit(name).alias("column_name"), sketch.alias("values")))
    return (
        df.agg(F.array(*structs).alias("_q"))
        .select(F.inline("_q"))
        .select(
            "column_name",
            F.posexplode(F.coalesce("values", F.array_repeat(F.lit(None).cast("double"), len(probs)))).alias(
                "k", "value"
            ),
        )
        .select(
            "column_name",
            F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("k") + 1).alias("quantile"),
            "value",
        )
    )
