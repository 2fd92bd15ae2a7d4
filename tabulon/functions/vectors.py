"""Dense feature arrays from mixed dense and sparse vector columns.

Two storage forms are accepted:

* a struct ``<type, size, indices, values>`` where ``type`` 1 is dense
  (``values`` holds every slot) and ``type`` 0 is sparse (``indices`` lists
  0-based slots, every other slot is 0.0);
* Spark ML's ``VectorUDT``.

Both become ``array<double>``, the one representation the rest of the
library works on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tabulon.functions.columns import col


def densify_struct(v: Column) -> Column:
    """``array<double>`` of a ``<type, size, indices, values>`` vector struct.

    A sparse vector is expanded over ``sequence(0, size - 1)`` with a map
    lookup per slot; ``size = 0`` gives an empty array rather than the
    descending ``sequence(0, -1)``.  A null vector stays null.
    """
    values = v["values"].cast("array<double>")
    slots = F.map_from_arrays(v["indices"], values)
    size = v["size"]
    sparse = F.when(size <= 0, F.array().cast("array<double>")).otherwise(
        F.transform(
            F.sequence(F.lit(0), size - 1),
            lambda i: F.coalesce(F.try_element_at(slots, i), F.lit(0.0)),
        )
    )
    return F.when(v["type"] == 1, values).otherwise(sparse)


def densify_column(df: DataFrame, name: str) -> Column:
    """Dense ``array<double>`` expression for column ``name`` of ``df``."""
    data_type = df.schema[name].dataType
    c = col(name)
    if isinstance(data_type, StructType):
        return densify_struct(c)
    if isinstance(data_type, ArrayType):
        return c.cast("array<double>")
    if data_type.typeName() == "vector":
        from pyspark.ml.functions import vector_to_array

        return vector_to_array(c, "float64")
    raise TypeError(f"column {name!r} of type {data_type.simpleString()} is not a vector")


def checked_vectors(df: DataFrame, name: str, size: int) -> Column:
    """:func:`densify_column` that fails the job on a null vector, a null element or another length than ``size``."""
    dense = densify_column(df, name)
    whole = (F.size(dense) == size) & F.forall(dense, lambda x: x.isNotNull())
    return F.when(whole, dense).otherwise(F.raise_error(F.lit(f"every vector must have {size} slots and no null")))


def slots(features: Column, size: int) -> list[Column]:
    """The first ``size`` slots of an array column as separate columns.

    ``try_element_at`` keeps a short array from failing the whole job; the
    missing slot reads as null and is reported by the caller's checks.
    """
    return [F.try_element_at(features, F.lit(i + 1)) for i in range(size)]
