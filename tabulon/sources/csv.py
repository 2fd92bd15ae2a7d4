"""CSV files with a header, read with inferred or declared column types.

Quoting follows RFC 4180: a field in double quotes may hold commas, and a
doubled quote inside it is one quote (``escape='"'``; Spark's own default
escape is a backslash, which would leave stray quotes).  Empty fields are
null, blank lines are skipped, a carriage return before the line feed is not
data, and every file's first line is its header.  Short records get nulls for
their missing trailing fields and extra fields are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tabulon.functions.columns import type_name

CSV_DEFAULTS = {"header": "true", "escape": '"', "mode": "PERMISSIVE"}


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options: str
) -> DataFrame:
    """Read every CSV file under ``path``.

    Without ``schema`` the column types are inferred from all values (one
    extra pass over the files): int, then bigint, then double (NaN and
    Infinity included), else string.  Pass a schema to skip inference.
    """
    settings = {**CSV_DEFAULTS, "inferSchema": "true" if schema is None else "false"}
    settings.update({k: str(v) for k, v in options.items()})
    if schema is None:
        inferred = spark.read.options(**settings).csv(path).schema
        schema = StructType([StructField(f.name, _allowed(f.dataType)) for f in inferred])
        settings["inferSchema"] = "false"
    return spark.read.options(**settings).schema(schema).csv(path)


def _allowed(data_type: DataType) -> DataType:
    """Numbers too long for bigint are doubles; dates, times and truth values stay text."""
    if isinstance(data_type, (IntegerType, LongType, DoubleType)):
        return data_type
    return DoubleType() if isinstance(data_type, DecimalType) else StringType()


SCHEMA_TABLE = StructType(
    [
        StructField("ordinal", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("data_type", StringType(), False),
    ]
)


def schema_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """The schema as a table: ``ordinal, column_name, data_type``, one row per column."""
    rows = [(i, f.name, type_name(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_TABLE)


def infer_csv_schema(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Column names from the header and types inferred from every value, as a table."""
    return schema_table(spark, read_csv(spark, path, **options).schema)
