"""Passenger manifest CSV files: numbered lines, declared-schema validation, quarantine.

A manifest file is a header line followed by one passenger record per line.
Loading under the declared schema keeps every record's origin (file name and
1-based line number), so a bad record can be traced and a rerun reproduces
the same table.

Line numbers come from the text reader without sorting any file: the lines
of one file split are read in order, so ``monotonically_increasing_id``
numbers them consecutively within the split; a small table of per-split line
counts gives each split's offset within its file.  A file of any size is
therefore numbered by as many tasks as it has splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

# Column names and types of a passenger manifest record, in file order.
PASSENGER_SCHEMA = StructType(
    [
        StructField("PassengerId", LongType()),
        StructField("Pclass", IntegerType()),
        StructField("Name", StringType()),
        StructField("Sex", StringType()),
        StructField("Age", DoubleType()),
        StructField("SibSp", IntegerType()),
        StructField("Parch", IntegerType()),
        StructField("Ticket", StringType()),
        StructField("Fare", DoubleType()),
        StructField("Cabin", StringType()),
        StructField("Embarked", StringType()),
    ]
)
PASSENGER_COLUMNS = [f.name for f in PASSENGER_SCHEMA.fields]

_TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in PASSENGER_COLUMNS])
_PARSE_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
# How numbers are written; anything else in a number field is a bad number.
_INTEGER = r"^[+-]?\d+$"
_DECIMAL = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Inf(inity)?)$"

# Why a record line is quarantined.
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file in ``folder``: ``file_name, block, line``.

    ``block`` is the byte offset of the file split the line was read from.
    The reader strips ``\\n``, ``\\r\\n`` and ``\\r`` line ends.
    """
    return spark.read.text(folder).select(*line_columns())


def line_columns() -> list[Column]:
    """Projection of a text source onto ``file_name, block, line`` (batch or stream)."""
    return [
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    ]


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` with 1-based line numbers within each file.

    ``lines`` is the output of :func:`read_lines` (or one micro-batch of the
    same projection over a file stream), before any shuffle.
    """
    tagged = lines.withColumn("_id", F.monotonically_increasing_id())
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        tagged.groupBy("file_name", "block")
        .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_offset", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
        .drop("_lines")
    )
    line_no = F.col("_offset") + F.col("_id") - F.col("_first") + F.lit(1)
    return tagged.join(splits, ["file_name", "block"]).select(
        "file_name", line_no.cast("int").alias("line_no"), "line"
    )


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counting.

    A quote that is never closed takes in the rest of the line.
    """
    return F.size(F.split(F.regexp_replace(line, '"[^"]*("|$)', ""), ",", -1))


def _typed(fields: Column) -> Column:
    """The record's fields in their declared types; a number written in any other way is null."""

    def value(field: StructField) -> Column:
        text = fields[field.name]
        if isinstance(field.dataType, StringType):
            return text
        pattern = _DECIMAL if isinstance(field.dataType, DoubleType) else _INTEGER
        return F.when(text.rlike(pattern), text.try_cast(field.dataType))

    return F.struct(*[value(f).alias(f.name) for f in PASSENGER_SCHEMA.fields])


def _has_bad_number(fields: Column, record: Column) -> Column:
    """Whether a field that is not empty lost its value to :func:`_typed`."""
    return F.exists(F.array(*[(fields[c] != "") & record[c].isNull() for c in PASSENGER_COLUMNS]), lambda bad: F.coalesce(bad, F.lit(False)))


def _judged(text: Column) -> Column:
    """The typed ``record`` of a line and whether it has a ``bad`` number.

    Each step works on the one element of an array, so that Spark parses a
    line once, however often later filters and columns refer to the result.
    """

    def judge(fields: Column) -> Column:
        return F.transform(F.array(_typed(fields)), lambda record: F.struct(record.alias("record"), _has_bad_number(fields, record).alias("bad")))[0]

    parsed = F.from_csv(text, _TEXT_SCHEMA.simpleString(), _PARSE_OPTIONS)
    return F.transform(F.array(parsed), judge)[0]


def classify(numbered: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Tag each numbered line as ``header``, ``blank``, ``valid`` or a quarantine reason.

    A record is valid when it has exactly 11 fields and every non-empty
    numeric field parses as its declared type (NaN is a double).  The parsed
    record is kept in ``record``; ``keep`` passes extra columns through.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    kind = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("line") == "", F.lit("blank"))
        .when(field_count(F.col("line")) != len(PASSENGER_COLUMNS), F.lit(FIELD_COUNT))
        .when(F.col("judged.bad"), F.lit(BAD_NUMBER))
        .otherwise(F.lit("valid"))
    )
    judged = numbered.select("file_name", "line_no", text.alias("line"), _judged(text).alias("judged"), *keep)
    return judged.select("file_name", "line_no", "line", *keep, F.col("judged.record").alias("record"), kind.alias("kind"))


def valid_records(classified: DataFrame) -> DataFrame:
    """Typed rows of the valid records: ``file_name, line_no`` and the 11 declared columns."""
    return classified.where(F.col("kind") == "valid").select(
        "file_name", "line_no", *[F.col("record")[c].alias(c) for c in PASSENGER_COLUMNS]
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Invalid record lines with the reason: ``file_name, line_no, line, reason``."""
    return classified.where(F.col("kind").isin(FIELD_COUNT, BAD_NUMBER)).select(
        "file_name", "line_no", "line", F.col("kind").alias("reason")
    )


def parse_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed valid records from raw lines, without line numbers (stream-friendly).

    Headers and blank lines never parse as valid records (a header's
    ``PassengerId`` is not a number, a blank line has one field), so counting
    valid records needs no line numbers.  ``keep`` passes extra columns through.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    kept = ["file_name", *(keep or [])]
    judged = lines.select(*kept, _judged(text).alias("judged"), field_count(text).alias("field_count"))
    valid = (F.col("field_count") == len(PASSENGER_COLUMNS)) & ~F.col("judged.bad")
    return judged.where(valid).select(*kept, *[F.col("judged.record")[c].alias(c) for c in PASSENGER_COLUMNS])
