"""Corpus-wide counters of fixed size, added up as a tree of Spark groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counters travel in parts of this many cells, and one group adds up at most about this many partial parts.
PART_CELLS = 1 << 16
FAN_IN = 64


def sum_counters(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch], np.ndarray], None], cells: int) -> np.ndarray:
    """Let ``count`` fill a zeroed counter in every task, and return the sum of all tasks' counters.

    The result has ``cells`` entries whatever the size of ``df``; partial
    counters meet in groups of bounded size, level by level.
    """

    def partial(batches):
        counter = np.zeros(cells, dtype=np.uint64)
        count(batches, counter)
        task = pa.array([TaskContext.get().partitionId()], pa.int64())
        for part, first in enumerate(range(0, cells, PART_CELLS)):
            yield pa.record_batch([pa.array([part], pa.int32()), task, pa.array([counter[first : first + PART_CELLS].tobytes()])], names=["part", "task", "counts"])

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(len(group["counts"].iloc[0]) // 8, dtype=np.uint64)
        for counts in group["counts"]:
            total += np.frombuffer(counts, dtype=np.uint64)
        return pd.DataFrame({"part": group["part"].iloc[:1], "task": group["task"].iloc[:1], "counts": [total.tobytes()]})

    schema = "part int, task bigint, counts binary"
    tasks = df.rdd.getNumPartitions()
    parts = df.mapInArrow(partial, schema)
    while tasks > FAN_IN:
        tasks = -(-tasks // FAN_IN)
        parts = parts.withColumn("task", F.pmod(F.xxhash64("task"), F.lit(tasks))).groupBy("part", "task").applyInPandas(add, schema)
    rows = sorted(parts.groupBy("part").applyInPandas(add, schema).collect(), key=lambda r: r["part"])
    return np.concatenate([np.frombuffer(bytes(r["counts"]), dtype=np.uint64) for r in rows]) if rows else np.zeros(cells, np.uint64)
