"""Chi-square tests of independence between categorical features and a label.

Every distinct value of a feature is a category and every distinct label a
class.  The contingency table is built by one ``groupBy`` over a long table
``(feature_index, value, label)`` (partial aggregation collapses repeated
cells map-side); only observed cells exist, so the empty cells' share of the
statistic is added in closed form:

    statistic = sum over observed cells of (O - E)^2 / E  +  (N - sum of their E)

because an empty cell contributes exactly its expected count ``E``.  No
continuity correction is applied.  The p-value is the chi-square upper tail,
evaluated JVM-side.  A feature with one category (or a single class) has 0
degrees of freedom, statistic 0 and p-value 1.  More than ``max_categories``
categories or classes is an error, which catches continuous inputs.  The
observed cells are computed once; category totals are a window over them and
the other totals are aggregations joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, LongType, NumericType

from tabulon.functions.columns import col
from tabulon.functions.distributions import chi_square_upper_tail
from tabulon.functions.vectors import checked_vectors, densify_column

MAX_CATEGORIES = 10_000


def _checked_label(label: str):
    """The label column; a null label is an error, not a class."""
    c = col(label)
    return F.when(c.isNull(), F.raise_error(F.lit(f"null value in label column {label!r}"))).otherwise(c)


def long_from_vector(df: DataFrame, features: str, label: str) -> DataFrame:
    """``(feature_index, value, label)`` from a vector or array column.

    Vectors must be as long as the first one and hold no null; -0.0 is 0.0.
    """
    first = df.select(F.size(densify_column(df, features)).alias("size")).first()
    values = F.transform(checked_vectors(df, features, (first and first["size"]) or 0), lambda x: x + F.lit(0.0))
    return df.select(F.posexplode(values).alias("feature_index", "value"), _checked_label(label).alias("label"))


def long_from_columns(df: DataFrame, features: Sequence[str], label: str, count: str | None = None) -> DataFrame:
    """``(feature_index, value, label)`` from named columns, and ``rows`` if ``count`` says how many a row stands for.

    Values that all fit a double are compared as doubles, others as exact
    strings; -0.0 is 0.0 either way.  A null is a category of its own.
    """
    names = list(features)
    types = [df.schema[n].dataType for n in names]
    value_type = "double" if all(isinstance(t, NumericType) and not isinstance(t, (LongType, DecimalType)) for t in types) else "string"

    def value(name, data_type):
        return (col(name) + F.lit(0.0) if isinstance(data_type, (FloatType, DoubleType)) else col(name)).cast(value_type)

    entries = [F.struct(F.lit(k).alias("feature_index"), value(n, t).alias("value")) for k, (n, t) in enumerate(zip(names, types, strict=True))]
    counted = [col(count).alias("rows")] if count else []
    return df.select(F.inline(F.array(*entries)), _checked_label(label).alias("label"), *counted)


def contingency_counts(long: DataFrame) -> DataFrame:
    """Observed count of each ``(feature_index, value, label)`` that occurs."""
    rows = F.sum("rows") if "rows" in long.columns else F.count(F.lit(1))
    return long.groupBy("feature_index", "value", "label").agg(rows.alias("count"))


def chi_square_from_long(long: DataFrame, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """``feature_index, statistic, degrees_of_freedom, p_value`` for each feature.

    Categories and classes are counted first, and the small table of these
    numbers is joined to the observed cells before anything else, so a
    continuous feature or label fails the limit before its cells are gathered.
    After that a window over ``(feature, value)`` holds one row per class, and
    the other totals come from partial aggregations and joins.
    """
    by_value = Window.partitionBy("feature_index", "value")
    observed_cells = contingency_counts(long).withColumnRenamed("count", "o")
    sizes = observed_cells.groupBy("feature_index").agg(
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("long"))).alias("categories"),
        F.count_distinct("label").alias("classes"),
    )
    too_many = F.greatest("categories", "classes") > max_categories
    limited = F.when(too_many, F.raise_error(F.lit(f"more than {max_categories} categories or classes"))).otherwise(F.col("categories"))
    cells = observed_cells.join(F.broadcast(sizes.select("feature_index", limited.alias("categories"))), "feature_index").withColumn("r", F.sum("o").over(by_value))
    class_totals = cells.groupBy("feature_index", "label").agg(F.sum("o").alias("k"))
    feature_totals = class_totals.groupBy("feature_index").agg(
        F.sum("k").alias("rows"), F.count(F.lit(1)).alias("classes")
    )
    full = cells.join(class_totals, ["feature_index", "label"]).join(feature_totals, "feature_index")
    expected = F.col("r").cast("double") * F.col("k").cast("double") / F.col("rows").cast("double")
    observed = F.col("o").cast("double")
    sums = full.groupBy("feature_index").agg(
        F.sum((observed - expected) * (observed - expected) / expected).alias("s"),
        F.sum(expected).alias("e"),
        F.first("categories").alias("categories"),
        F.first("classes").alias("classes"),
        F.first("rows").alias("rows"),
    )
    dof = (F.col("categories") - 1) * (F.col("classes") - 1)
    # Empty cells are not in the table; each contributes its expected count.
    raw = F.greatest(F.col("s") + (F.col("rows").cast("double") - F.col("e")), F.lit(0.0))
    statistic = F.when(dof == 0, F.lit(0.0)).otherwise(raw)
    return sums.select(
        F.col("feature_index").cast("int").alias("feature_index"),
        statistic.alias("statistic"),
        dof.cast("int").alias("degrees_of_freedom"),
    ).select(
        "feature_index",
        "statistic",
        "degrees_of_freedom",
        F.when(F.col("degrees_of_freedom") == 0, F.lit(1.0))
        .otherwise(chi_square_upper_tail(F.col("statistic"), F.col("degrees_of_freedom")))
        .alias("p_value"),
    )


def chi_square_test(
    df: DataFrame,
    features: str | Sequence[str],
    label: str = "label",
    max_categories: int = MAX_CATEGORIES,
    count: str | None = None,
) -> DataFrame:
    """Test each feature against ``label`` for independence.

    ``features`` is a vector or array column (slots are the features) or a
    list of column names, in which case a ``feature`` column carries the name
    and ``count`` may name a column with the number of rows that each stands for.
    """
    if isinstance(features, str):
        return chi_square_from_long(long_from_vector(df, features, label), max_categories)
    names = list(features)
    result = chi_square_from_long(long_from_columns(df, names, label, count), max_categories)
    label_names = F.array(*[F.lit(n) for n in names])
    return result.select(
        "feature_index",
        F.element_at(label_names, F.col("feature_index") + 1).alias("feature"),
        "statistic",
        "degrees_of_freedom",
        "p_value",
    )
