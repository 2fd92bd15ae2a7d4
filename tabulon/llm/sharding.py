"""Sharding by a hierarchical weighted hash tree, in DataFrame expressions only.

A row descends from region to rack to shard.  On each level every child draws
``-ln(u) / weight`` from a hash of the row's key and the child's own name, and
the least draw wins.  A child's draws do not depend on its siblings, so a
changed weight moves rows only into or out of the subtree it belongs to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A shard's rows are numbered in so many hash ranges, each by itself.
SLOT_RANGES = 1024


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """Equal shards, filling racks and regions in order.

    After a full region the next shard opens a region of its own, so it takes
    rows only into itself.
    """
    per_region = racks_per_region * shards_per_rack
    return [Shard(s, f"region{s // per_region}", f"rack{s % per_region // shards_per_rack}") for s in range(shards)]


def _draw(key: Column, name: str, weight: float) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.ln(uniform) / F.lit(float(weight))


def _descend(key: Column, tree: list[Shard], path: str, levels: list[str]) -> Column:
    if not levels:
        return F.lit(tree[0].number)
    children: dict[str, list[Shard]] = {}
    for shard in tree:
        children.setdefault(str(getattr(shard, levels[0])), []).append(shard)
    below = {name: _descend(key, part, f"{path}/{name}", levels[1:]) for name, part in children.items()}
    if len(children) == 1:
        return next(iter(below.values()))
    draws = {name: _draw(key, f"{path}/{name}", sum(s.weight for s in part)) for name, part in children.items()}
    least = F.least(*draws.values())
    choice = F.when(F.lit(False), F.lit(-1))
    for name, column in below.items():
        choice = choice.when(draws[name] == least, column)
    return choice


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard that a key falls into; a null key has its place like any other."""
    return _descend(key, [s for s in tree if s.weight > 0], "", ["region", "rack", "number"]).cast("int")


def place_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's shard and its slot within the shard, now and with the ``grown`` tree.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (0, 1, ... within each shard) and ``grown_shard``.  A
    null text counts as empty.  The key alone decides the shard, so repeated
    ids share one; equal texts under different ids spread over all shards.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    key = F.col(id_col)
    spread = F.xxhash64(key, F.lit("slot"))
    within = F.pmod(spread, F.lit(SLOT_RANGES)).cast("int")
    placed = docs.select(
        key.alias("doc_id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        shard_of(key, grown).alias("grown_shard"),
        within.alias("_range"),
    )
    ranges = docs.groupBy(shard_of(key, tree).alias("shard"), within.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("shard", "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = Window.partitionBy("shard", "_range").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("_place", F.row_number().over(place) - 1)
        .join(F.broadcast(starts), ["shard", "_range"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_place")).cast("bigint").alias("slot"), "grown_shard")
    )
