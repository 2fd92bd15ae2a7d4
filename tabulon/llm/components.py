"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.llm.store import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node's ``node`` and ``component``, the least node it can reach.

    ``links`` has columns ``a`` and ``b``.  Every round ties each node's
    neighbours to the least node around it, first the greater ones and then
    the smaller ones, until every link leads to a component's least node; the
    number of rounds grows with the logarithm of the longest path.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        around = _both_ways(links)
        least = stored(around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        greater = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        tied = stored(greater.where("a != b"))
        low = stored(tied.groupBy("a").agg(F.min("b").alias("least")))
        smaller = tied.join(low, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = stored(smaller.unionByName(low.select("a", F.col("least").alias("b"))).where("a != b").distinct())
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        links = after
