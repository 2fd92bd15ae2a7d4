"""Streaming jobs over tables that arrive as Parquet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabulon.operators.profile import finish_profile, profile_packed
from tabulon.streaming.running import start_running_aggregate


def start_running_profile(stream: DataFrame, checkpoint: str, output: str, nulls: str = "zero") -> StreamingQuery:
    """Running table profile (types, nulls, numeric summary) of every row received so far."""
    return start_running_aggregate(stream, profile_packed(stream, nulls), finish_profile, checkpoint, output)


def start_dedup(stream: DataFrame, keys: Sequence[str], checkpoint: str, output: str) -> StreamingQuery:
    """Emit each distinct ``keys`` combination once, across batches and restarts.

    The seen keys live in the state store; the Parquet file sink commits each
    batch exactly once, so a replayed batch writes nothing twice.  Without a
    watermark the state holds every distinct key, which is what exact
    de-duplication over all time requires.
    """
    return (
        stream.dropDuplicates(list(keys))
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
