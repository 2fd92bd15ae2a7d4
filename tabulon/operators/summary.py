"""Row counts and the eight-statistic numeric summary.

The summary of every column is one ``agg`` call: each column contributes a
struct of aggregates, the structs go into one array, and ``inline`` turns the
single result row into one row per column.  Spark therefore scans the input
once, aggregates map-side and shuffles only one partial buffer per task, no
matter how many columns or rows there are.  With grouping keys the same
expressions run under ``groupBy``; partial aggregation keeps a hot key from
landing on one task.

Hundreds of columns would make that one expression too large to compile.
Wide tables therefore turn each row into one array of values, and Spark
aggregates the array's entries by their place: the code no longer grows with
the number of columns, and tasks still send one buffer per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import as_double, check_nulls_mode, col, quote
from tabulon.functions.literals import sql_array, text_literal
from tabulon.functions.metrics import METRIC_NAMES, metric_fields
from tabulon.functions.vectors import checked_vectors, densify_column, slots
from tabulon.operators.features import numeric_names

PACKED = "_summary"
#: Tables with more columns than this are aggregated by the place of a value in its row.
WIDE = 24


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``total_count``, every row counted, nulls and repeats included."""
    return df.agg(F.count(F.lit(1)).alias("total_count"))


def _packed(columns: list[tuple[Column, Column]], key_name: str, metrics: Sequence[str]) -> Column:
    """One aggregate expression holding ``(key, metrics...)`` per ``(key, x)`` pair."""
    metrics = tuple(metrics)
    unknown = set(metrics) - set(METRIC_NAMES)
    if unknown:
        raise ValueError(f"unknown metrics: {sorted(unknown)}")
    if not columns:
        raise ValueError("no numeric columns to summarize")
    structs = [F.struct(key.alias(key_name), *metric_fields(x, metrics)) for key, x in columns]
    return F.array(*structs).alias(PACKED)


def finish_summary(packed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpack a packed summary aggregate into one row per column (and group)."""
    return packed.select(*[col(b) for b in by], F.inline(PACKED))


def _summarize(
    df: DataFrame,
    columns: list[tuple[Column, Column]],
    key_name: str,
    metrics: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``(key, x)`` pairs into one row per key (and group); no pairs gives no rows."""
    if not columns:
        return df.sparkSession.createDataFrame(
            [], f"{key_name} string, " + ", ".join(f"{m} {'bigint' if m in ('n', 'nonzeros') else 'double'}" for m in metrics)
        )
    grouped = df.groupBy(*[col(b) for b in by]) if by else df.groupBy()
    return finish_summary(grouped.agg(_packed(columns, key_name, metrics)), by)


def by_place(df: DataFrame, values: Column, size: int, aggregates: Sequence[Column], by: Sequence[str] = ()) -> DataFrame:
    """``aggregates`` of ``_x`` for each entry of the array ``values``, whose place is in ``_place``.

    Without grouping columns each of the ``size`` places has a row, even if ``df`` has none.
    """
    rows = df.select(*[col(b) for b in by], F.posexplode(values).alias("_place", "_x"))
    if by:
        return rows.groupBy(*[col(b) for b in by], "_place").agg(*aggregates)
    # One row without a value for each place; no aggregate here counts nulls.
    places = df.sparkSession.range(size).select(F.col("id").cast("int").alias("_place"), F.lit(None).cast(rows.schema["_x"].dataType).alias("_x"))
    return rows.unionByName(places).groupBy("_place").agg(*aggregates)


def _wide_summary(df: DataFrame, names: list[str], nulls: str, metrics: Sequence[str], by: Sequence[str]) -> DataFrame:
    values = [f"CAST({quote(n)} AS DOUBLE)" for n in names]
    if nulls == "zero":
        values = [f"coalesce({x}, 0.0D)" for x in values]
    found = by_place(df, sql_array(values), len(names), metric_fields(F.col("_x"), tuple(metrics)), by)
    keys = sql_array([text_literal(n) for n in names])
    return found.select(*[col(b) for b in by], F.element_at(keys, F.col("_place") + 1).alias("column_name"), *metrics)


def numeric_summary_packed(df: DataFrame, cols: Sequence[str] | None = None, nulls: str = "zero") -> Column:
    """The aggregate behind :func:`numeric_summary`, for use in streaming aggregations."""
    check_nulls_mode(nulls)
    names = numeric_names(df, cols)
    return _packed([(F.lit(name), as_double(col(name), nulls)) for name in names], "column_name", METRIC_NAMES)


def numeric_summary(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    nulls: str = "zero",
    metrics: Sequence[str] = METRIC_NAMES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count and seven statistics for every numeric column, in one pass.

    One row per column: ``column_name, n, nonzeros, min, mean, max, norm_l1,
    norm_l2, variance`` (or the chosen subset of metrics).  With
    ``nulls="zero"`` a null counts as 0.0 and ``n`` is the row count; with
    ``nulls="skip"`` each column is summarized over its non-null values.  NaN
    is a value: it counts as non-zero, is ignored by min and max, and makes
    the mean, norms and variance NaN.  ``by`` adds grouping columns in front.
    """
    check_nulls_mode(nulls)
    names = [n for n in numeric_names(df, cols) if n not in by]
    if len(names) > WIDE:
        return _wide_summary(df, names, nulls, metrics, by)
    columns = [(F.lit(name), as_double(col(name), nulls)) for name in names]
    return _summarize(df, columns, "column_name", metrics, by)


def vector_summary(
    df: DataFrame,
    features: str = "features",
    size: int | None = None,
    metrics: Sequence[str] = METRIC_NAMES,
) -> DataFrame:
    """The numeric summary of each slot of a vector column, one row per ``slot``.

    Dense and sparse vectors are densified first, so an unlisted sparse slot
    is a 0.0 observation like any other.  ``size`` defaults to the largest
    vector length, found with one extra aggregate; a null vector, a null
    element or another length is an error.
    """
    dense = densify_column(df, features)
    if size is None:
        size = df.agg(F.max(F.size(dense))).first()[0] or 0
    # Densify once per row, then read plain slot columns in every aggregate.
    staged = df.select(checked_vectors(df, features, size).alias("_features")).select(*[x.alias(f"_s{i}") for i, x in enumerate(slots(F.col("_features"), size))])
    columns = [(F.lit(i), F.col(f"_s{i}")) for i in range(size)]
    out = _summarize(staged, columns, "slot", metrics)
    return out.withColumn("slot", F.col("slot").cast("int"))


def _single(metric: str):
    def run(df: DataFrame, cols: Sequence[str] | None = None, nulls: str = "zero") -> DataFrame:
        return numeric_summary(df, cols, nulls, metrics=(metric,))

    run.__name__ = f"column_{metric}"
    run.__doc__ = (
        f"``column_name`` and ``{metric}`` of every numeric column; a one-metric "
        "view of :func:`numeric_summary` with the same definitions."
    )
    return run


column_nonzeros = _single("nonzeros")
column_min = _single("min")
column_mean = _single("mean")
column_max = _single("max")
column_norm_l1 = _single("norm_l1")
column_norm_l2 = _single("norm_l2")
column_variance = _single("variance")
