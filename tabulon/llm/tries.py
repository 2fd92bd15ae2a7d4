"""Prefix tree of conversations: what they share from their first turn on, and where they part.

The tree is a burst trie.  All distinct conversations start in one container.
A container with too many turns bursts: it becomes the heads up to the first
turn in which its conversations differ, and one smaller container for every
next turn.  What is left is sorted, so that one sweep over a container finds
its nodes, and the sums of all containers are folded into the heads above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import col
from tabulon.llm.store import stored

#: Containers with more turns than this burst, unless they hold one distinct conversation.
CONTAINER_TURNS = 100_000

NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
NOBODY = hashlib.sha256(b"").hexdigest()


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    types = {"bigint": pa.int64(), "string": pa.string()}
    return pa.record_batch([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], names=[name for name, _ in fields])


def _sequences(turns: DataFrame, conversations: DataFrame | None, names: tuple[str, str, str, str]) -> DataFrame:
    """``conv_id``, ``ids`` and ``sizes``: a hash and the text's bytes of every turn, in order."""
    conv, turn, role, text = (col(name) for name in names)
    role, text = F.coalesce(role.cast("string"), F.lit("")), F.coalesce(text.cast("string"), F.lit(""))
    said = F.struct(turn.alias("turn"), F.xxhash64(role, text).alias("id"), F.octet_length(text).cast("bigint").alias("size"))
    rows = turns.select(conv.cast("bigint").alias("conv_id"), said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(conv.cast("bigint").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return ordered.select("conv_id", F.col("said.id").alias("ids"), F.col("said.size").alias("sizes"))


MEMBERS = "conv_id bigint, n bigint, ends string"


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and digest of the ids of equal conversations, which follow each other in order of id."""
    last, out = None, []
    for batch in batches:
        for print_, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if print_ == last:
                count += 1
                digest.update(b",%d" % conv)
                continue
            if last is not None:
                out.append((first, count, digest.hexdigest()))
            last, first, count, digest = print_, conv, 1, hashlib.sha256(b"%d" % conv)
        yield _batch(out, MEMBERS)
        out = []
    if last is not None:
        yield _batch([(first, count, digest.hexdigest())], MEMBERS)


class _Container:
    """The nodes of one container, whose conversations come sorted and share their first ``cut`` turns."""

    def __init__(self, head: int, up: int | None, cut: int, above: int | None):
        self.head, self.up, self.cut, self.above = head, up, cut, above
        self.last: list[int] = []
        self.path: list[int] = []
        self.nodes: list[list] = []

    def add(self, ids: list[int], sizes: list[int], conv: int, n: int, ends: str) -> None:
        shared = self.cut
        while self.path and shared < min(len(ids), len(self.last)) and ids[shared] == self.last[shared]:
            shared += 1
        del self.path[shared - self.cut + 1 :]
        for depth in range(self.cut + len(self.path), len(ids) + 1):
            parent = self.path[-1] if self.path else -1
            self.path.append(len(self.nodes))
            self.nodes.append([None, depth, parent, 0, 0, 0, 0, NOBODY, sizes[depth - 1] if depth else 0])
        end = self.nodes[self.path[-1]]
        end[0], end[3], end[7] = conv, n, ends
        self.last = ids

    def rows(self) -> Iterator[tuple]:
        """Children follow their parents, so one pass from the end adds every subtree up."""
        for node in reversed(self.nodes):
            conv, _, parent, n, children, leaves, saved, _, size = node
            node[5], node[6] = leaves or 1, saved + (n - 1) * size
            if parent >= 0:
                into = self.nodes[parent]
                into[0] = conv if into[0] is None else min(into[0], conv)
                into[3], into[4], into[5], into[6] = into[3] + n, into[4] + 1, into[5] + node[5], into[6] + node[6]
        for conv, depth, parent, n, children, leaves, saved, ends, _ in self.nodes:
            top = parent < 0
            yield conv, depth, self.above if top else self.nodes[parent][0], n, children, leaves, saved, ends, self.up if top else None


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = f"{NODE}, up bigint"
    container = None
    for batch in batches:
        out: list[tuple] = []
        for head, up, cut, above, *conversation in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if container is None or head != container.head:
                out += container.rows() if container else ()
                container = _Container(head, up, cut, above)
            container.add(*conversation)
        yield _batch(out, schema)
    if container:
        yield _batch(list(container.rows()), schema)


def _burst(rows: DataFrame, limit: int) -> tuple[list[DataFrame], DataFrame]:
    """Burst containers until all are small; the heads of every round, and all rows with their last container."""
    placed, heads = [], []
    rows = rows.select(F.lit(0).cast("bigint").alias("head"), F.lit(None).cast("bigint").alias("up"), F.lit(0).alias("cut"), F.lit(None).cast("bigint").alias("above"), "*")
    while True:
        groups = rows.groupBy("head", "up", "cut", "above").agg(
            F.sum(F.size("ids") + 1).alias("turns"), F.sum("n").alias("n"), F.min("conv_id").alias("conv_id"), F.min(F.struct("ids", "sizes", "ends")).alias("least"), F.max("ids").alias("greatest")
        )
        differ = F.array_position(F.zip_with("least.ids", "greatest", lambda a, b: F.coalesce(a == b, F.lit(False))), False)
        large = stored(groups.where(F.col("turns") > limit).withColumn("shared", (differ - 1).cast("int")).where("shared >= 0").drop("greatest"))
        if large.isEmpty():
            return heads, rows if not placed else _all([*placed, rows])
        heads.append(large)
        marks = large.select("head", "shared", F.col("conv_id").alias("least_conv"))
        placed.append(rows.join(marks, "head", "left_anti"))
        moving = rows.join(marks, "head").where(F.size("ids") > F.col("shared"))
        following = F.xxhash64("head", F.element_at("ids", F.col("shared") + 1))
        kept = ["ids", "sizes", "conv_id", "n", "ends"]
        rows = stored(moving.select(following.alias("head"), F.col("head").alias("up"), (F.col("shared") + 1).alias("cut"), F.col("least_conv").alias("above"), *kept))


def _all(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _head_nodes(large: DataFrame, tops: DataFrame) -> DataFrame:
    """The nodes of burst containers, from the sums of the containers below them."""
    below = tops.groupBy("up").agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
    rows = large.join(below.withColumnRenamed("up", "head"), "head").withColumn("depth", F.explode(F.sequence("cut", "shared")))

    def added(total: Column, size: Column) -> Column:
        return total + size

    first = F.greatest(F.col("depth"), F.lit(1))
    sizes = F.slice("least.sizes", first, F.greatest(F.col("shared") - first + 1, F.lit(0)))
    last = F.col("depth") == F.col("shared")
    return rows.select(
        "conv_id",
        F.col("depth").cast("bigint").alias("depth"),
        F.when(F.col("depth") == F.col("cut"), F.col("above")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(last, F.col("children")).otherwise(1).cast("bigint").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") + (F.col("n") - 1) * F.aggregate(sizes, F.lit(0).cast("bigint"), added)).alias("saved_tokens"),
        F.when(last & (F.size("least.ids") == F.col("shared")), F.col("least.ends")).otherwise(NOBODY).alias("ends_sha256"),
        F.when(F.col("depth") == F.col("cut"), F.col("up")).alias("up"),
    )


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    limit: int = CONTAINER_TURNS,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per node: a distinct sequence of first turns, each with its role and text.

    ``turns`` has one row per turn; turns follow their number, null first, and
    those with one number a hash of what they say.  A null role or text is
    empty, and rows without a conversation are left out.  ``conversations``
    may list conversations by id that have no turns.  The members of a node
    are the conversations that start with its turns; all are members of the
    root, at depth 0.

    Returns ``conv_id`` (the least member), ``depth``, ``parent_conv_id`` (the
    parent's ``conv_id``), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (nodes without children in its subtree, itself included), ``saved_tokens``
    (bytes that storing the subtree's texts once per node saves) and
    ``ends_sha256`` (a digest of the comma-joined ids of members that end
    here).  Without any conversation there are no nodes.
    """
    paths = stored(_sequences(turns, conversations, (id_col, turn_col, role_col, text_col)))
    same = F.array(F.xxhash64("ids"), F.xxhash64(F.lit(1), "ids"))
    members = paths.select(same.alias("print"), "conv_id").repartition("print").sortWithinPartitions("print", "conv_id").mapInArrow(_list_members, MEMBERS)
    distinct = stored(paths.join(members, "conv_id").select("ids", "sizes", "conv_id", "n", "ends"))
    heads, rows = _burst(distinct, limit)
    sorted_rows = rows.repartition("head").sortWithinPartitions("head", "ids")
    nodes = [stored(sorted_rows.mapInArrow(_sweep, f"{NODE}, up bigint"))]
    tops = nodes[0].where("up is not null")
    for large in reversed(heads):
        nodes.append(stored(_head_nodes(large, tops)))
        tops = tops.unionByName(nodes[-1].where("up is not null"))
    return _all(nodes).drop("up")
