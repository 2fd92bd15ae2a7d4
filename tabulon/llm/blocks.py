"""Bounded blocks of a table's rows, for operators that hold one block against all rows at a time."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def row_blocks(df: DataFrame, key: str, size: int) -> Iterator[list[Row]]:
    """Yield all rows in blocks of about ``size``, one block in memory at a time.

    Rows are dealt by a hash of ``key``, which should be unique.
    """
    count = df.count()
    blocks = -(-count // size)
    for block in range(blocks):
        if rows := df.where(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).collect():
            yield rows
