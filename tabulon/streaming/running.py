"""Running aggregates over a stream, published as a table after every micro-batch.

The aggregate state (counts, sums, moment buffers, minima and maxima) lives
in Spark's state store under the checkpoint, so a restart resumes from the
last committed batch and a file is never counted twice.  Each micro-batch
writes the complete current result in a folder of its own; nothing is ever
deleted.  A batch replayed after a failure is written beside its first attempt,
and readers take one attempt of each batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def write_batch(batch: DataFrame, output: str, batch_id: int) -> None:
    """Write a micro-batch under ``output``, apart from any earlier attempt at it."""
    batch.write.mode("errorifexists").parquet(f"{output}/batch_id={batch_id}/attempt={time.time_ns()}")


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """The rows that :func:`write_batch` wrote, with their ``batch_id``, each batch by its last attempt only."""
    written = spark.read.parquet(output)
    last = written.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return written.join(F.broadcast(last), ["batch_id", "attempt"]).drop("attempt")


def start_running_aggregate(
    stream: DataFrame,
    packed: Column,
    finish: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    output: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Aggregate all of ``stream`` with ``packed`` and publish ``finish(result)`` to ``output``."""
    aggregated = stream.agg(packed)

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(finish(batch), output, batch_id)

    writer = (
        aggregated.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """The latest complete result published by :func:`start_running_aggregate`."""
    published = read_batches(spark, output)
    latest = spark.read.parquet(output).agg(F.max("batch_id").alias("batch_id"))
    return published.join(F.broadcast(latest), "batch_id").drop("batch_id")
