"""Streaming jobs over manifest CSV files and the table of received lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tabulon.operators.nulls import finish_null_profile, null_counts_packed
from tabulon.operators.summary import finish_summary, numeric_summary_packed
from tabulon.plans.manifests import sailing_date
from tabulon.sources.manifest import (
    PASSENGER_COLUMNS,
    classify,
    line_columns,
    number_lines,
    parse_records,
    quarantined,
    valid_records,
)
from tabulon.sources.streams import file_stream
from tabulon.streaming.running import read_batches, start_running_aggregate, write_batch

TEXT_SCHEMA = StructType([StructField("value", StringType())])


def manifest_line_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """New manifest files in ``folder`` as a stream of ``file_name, block, line``.

    Each file is read whole within one micro-batch, so its lines can be
    numbered inside the batch.
    """
    return file_stream(spark, TEXT_SCHEMA, max_files_per_trigger, max_bytes_per_trigger).text(folder).select(*line_columns())


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_incremental_load(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load manifest files as they arrive, each exactly once, into ``typed`` and ``quarantine``.

    Each micro-batch is loaded with the batch rules (declared schema, line
    numbers, quarantine reasons) and written in a folder of its own; the
    checkpoint records which files were committed, so a restart continues
    with the files not yet loaded.  A batch replayed after a failure is
    written beside its first attempt, of which :func:`read_loaded` reads
    nothing; nothing is ever deleted.  A file sent again under a new name is
    a new file.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify(number_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(valid_records(classified), f"{output}/typed", batch_id)
            write_batch(quarantined(classified), f"{output}/quarantine", batch_id)
        finally:
            classified.unpersist()

    writer = (
        manifest_line_stream(spark, folder, max_files_per_trigger, max_bytes_per_trigger)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def read_loaded(spark: SparkSession, output: str, table: str = "typed") -> DataFrame:
    """The ``typed`` or ``quarantine`` table written by :func:`start_incremental_load`.

    Each record line appears once, even if its batch was written twice.
    """
    return read_batches(spark, f"{output}/{table}").drop("batch_id")


def valid_record_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Typed valid records of newly arriving manifest files (the 11 declared columns)."""
    return parse_records(manifest_line_stream(spark, folder, max_files_per_trigger, max_bytes_per_trigger)).select(*PASSENGER_COLUMNS)


def start_null_profile(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running null profile of the valid records of all files received so far."""
    records = valid_record_stream(spark, folder, max_files_per_trigger, max_bytes_per_trigger)
    return start_running_aggregate(records, null_counts_packed(records), finish_null_profile, checkpoint, output)


def start_numeric_summary(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    output: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running eight-statistic summary (nulls as 0.0) of the valid records' numeric columns."""
    records = valid_record_stream(spark, folder, max_files_per_trigger, max_bytes_per_trigger)
    return start_running_aggregate(records, numeric_summary_packed(records), finish_summary, checkpoint, output)


def start_file_arrivals(lines: DataFrame, checkpoint: str, output: str) -> StreamingQuery:
    """Per file: lines received and first and last arrival, updated as lines stream in.

    ``lines`` is a stream with ``file_name`` and ``received_at``.  Late lines
    update their file's row; nothing is dropped.  Each micro-batch appends
    only the files it changed under ``batch_id=<n>`` (update mode), so the
    output grows with the changes, not with batches times files;
    :func:`read_file_arrivals` keeps the latest row of every file.
    """
    arrivals = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    return (
        arrivals.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _latest_per_key(spark: SparkSession, output: str, key: str) -> DataFrame:
    """The row of each ``key`` from the latest batch that published it."""
    updates = read_batches(spark, output)
    latest = Window.partitionBy(key).orderBy(F.col("batch_id").desc())
    return updates.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).drop("_rank", "batch_id")


def read_file_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """``file_name, line_count, first_received_at, last_received_at`` as last published."""
    return _latest_per_key(spark, output, "file_name")


def start_daily_records(lines: DataFrame, checkpoint: str, output: str, delay: str = "2 days") -> StreamingQuery:
    """Valid records per sailing day, with late deliveries dropped by a watermark.

    ``lines`` is a stream of the line table (``file_name, line, ...``).  The
    event time of a record is midnight UTC of its sailing day; the watermark
    trails the latest sailing day seen by ``delay``, so once a day's window
    has fallen behind it, records of that day that are still arriving (such
    as files resent weeks later) are dropped and its state is released.
    Each batch appends the days it changed under ``batch_id=<n>`` (nothing
    is deleted); :func:`read_daily_records` keeps the latest count of every
    day.
    """
    day = sailing_date(F.col("file_name"))
    records = parse_records(lines).select(
        F.timestamp_seconds(F.unix_date(day).cast("long") * F.lit(86400)).alias("sailing_ts")
    )
    counted = (
        records.withWatermark("sailing_ts", delay)
        .groupBy(F.window("sailing_ts", "1 day"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            F.date_from_unix_date((F.unix_seconds(F.col("window.start")) / F.lit(86400)).cast("int")).alias("sailing_date"),
            "records",
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, batch_id)

    return (
        counted.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_daily_records(spark: SparkSession, output: str) -> DataFrame:
    """``sailing_date, records``: the last published count of every sailing day."""
    return _latest_per_key(spark, output, "sailing_date")
