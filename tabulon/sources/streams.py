"""Folders of arriving files, read as streams."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

#: Spark skips files that are older than the newest one by more than this; copies may keep times of any age.
MAX_FILE_AGE = "36500d"


def file_stream(spark: SparkSession, schema: StructType, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataStreamReader:
    """A reader that takes every new file once, however old its modification time is.

    A micro-batch is bounded by the number of its files or by their size, not
    by both.  The size suits folders of many small files: their number of
    micro-batches then grows with the data only.
    """
    if max_files_per_trigger and max_bytes_per_trigger:
        raise ValueError("bound a micro-batch by files or by bytes, not by both")
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_bytes_per_trigger:
        return reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader
