"""A join to a lookup table that stays balanced when one key holds many rows.

Adaptive execution can split a skewed join partition only when both inputs
come straight from a shuffle; a lookup side that was just aggregated to one
row per key does not qualify.  This join splits the work by key instead:
keys holding at least ``hot_fraction`` of the rows (at most
``1 / hot_fraction`` of them, a proven bound) take their lookup rows from a
broadcast, and every other key goes through an ordinary shuffle join in
which no key is hot.  The result is exactly the inner join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.plans.lineage import materialize

HOT_FRACTION = 1e-4


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, hot_fraction: float = HOT_FRACTION) -> DataFrame:
    """Inner join of ``rows`` to ``lookup`` on ``key``; ``lookup`` holds at most one row per key."""
    threshold = max(2, math.ceil(rows.count() * hot_fraction))
    hot_keys = materialize(
        rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") >= threshold).select(key)
    )
    if hot_keys.isEmpty():
        return rows.join(lookup, key)
    hot_lookup = lookup.join(F.broadcast(hot_keys), key, "left_semi")
    hot = rows.join(F.broadcast(hot_lookup), key)
    cold = rows.join(F.broadcast(hot_keys), key, "left_anti").join(lookup, key)
    return hot.unionByName(cold)
