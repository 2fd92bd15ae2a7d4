"""Jobs over passenger manifest CSV files and the table of their received lines.

The CSV jobs take a folder of manifest files (one header line per file).
Two readings are offered:

* inferred: names from the header and types inferred from every value, the
  way an analyst first explores a delivery (``read_manifest_csv`` and the
  profiles built on it);
* declared: the passenger schema is imposed, each record keeps its file
  name and line number, and records that do not fit go to a quarantine with
  the reason (``load_manifest_typed``).

``late_manifest_lines`` reads the line table itself (``manifest_lines``:
``file_name, line_no, line, received_at``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tabulon.operators.nulls import null_profile
from tabulon.operators.partials import partial_profiles, running_profiles
from tabulon.operators.profile import profile_table
from tabulon.operators.running import greatest_share_gap
from tabulon.operators.summary import numeric_summary, row_count
from tabulon.plans.lineage import new_folder, written
from tabulon.sources.csv import infer_csv_schema, read_csv
from tabulon.sources.manifest import PASSENGER_COLUMNS, PASSENGER_SCHEMA, classify, number_lines, quarantined, read_lines, valid_records
from tabulon.sources.tables import read_table

# ------------------------------------------------------- inferred reading


def read_manifest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """All manifest files as one table, types inferred from every value."""
    return read_csv(spark, folder)


def infer_manifest_schema(spark: SparkSession, folder: str) -> DataFrame:
    """``ordinal, column_name, data_type`` of the manifest files as inferred."""
    return infer_csv_schema(spark, folder)


def row_count_manifest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records in all files: headers and blank lines excluded, bad records included.

    Counting needs no column types, so the files are read once, untyped.
    """
    return row_count(read_csv(spark, folder, schema=None, inferSchema="false"))


def profile_manifest_csv(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """The main profiling job: types, null counts and numeric summary per column.

    The profile is one aggregate over one scan of the files (after the
    schema-inference pass); it is written as a Parquet table at ``output``,
    which must not exist yet, and returned from there.
    """
    profile_table(read_manifest_csv(spark, folder)).coalesce(1).write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def numeric_summary_manifest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Eight statistics of each numeric inferred column, nulls as 0.0."""
    return numeric_summary(read_manifest_csv(spark, folder))


def null_profile_manifest_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and fraction of each inferred column that has nulls."""
    return null_profile(read_manifest_csv(spark, folder))


def null_profile_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and fraction of each column within each file, to spot bad deliveries."""
    df = read_manifest_csv(spark, folder)
    tagged = df.select(F.col("_metadata.file_name").alias("file_name"), *[F.col(f"`{c}`") for c in df.columns])
    return null_profile(tagged, by=["file_name"])


def numeric_summary_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Eight statistics (nulls as 0.0) of each numeric column within each file.

    A delivery whose fields are shifted or mistyped stands out by its means and
    ranges next to the other files; the grouping keeps one partial buffer per
    file and task, so a very large file does not land on one task.
    """
    df = read_manifest_csv(spark, folder)
    tagged = df.select(F.col("_metadata.file_name").alias("file_name"), *[F.col(f"`{c}`") for c in df.columns])
    return numeric_summary(tagged, by=["file_name"])


# ------------------------------------------------------- declared loading


def classified_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file, numbered and classified under the declared schema."""
    return classify(number_lines(read_lines(spark, folder)))


def load_manifest_typed(spark: SparkSession, folder: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Load the files under the declared schema, and write valid and quarantined records in one pass.

    ``output`` gets one table partitioned by ``outcome``: ``typed`` rows are
    valid records with their file name and line number, ``quarantine`` rows
    all other record lines with the reason.  Nothing is replaced, so
    ``output`` must not hold files yet; a run that failed before it was
    committed left none and can be repeated.  The same files give the same
    tables (line numbers come from the files, not from the run).  Returns the
    two tables as written.
    """
    if _has_files(spark, output):
        raise FileExistsError(f"{output} already holds files")
    records = classified_lines(spark, folder).where("line_no > 1 and line != ''")
    valid = F.col("kind") == "valid"
    rows = records.select(
        "file_name",
        "line_no",
        *[F.when(valid, F.col("record")[c]).alias(c) for c in PASSENGER_COLUMNS],
        F.when(~valid, F.col("line")).alias("line"),
        F.when(~valid, F.col("kind")).alias("reason"),
        F.when(valid, "typed").otherwise("quarantine").alias("outcome"),
    )
    rows.write.mode("append").partitionBy("outcome").parquet(output)
    table = spark.read.schema(rows.schema).parquet(output)
    typed = table.where("outcome = 'typed'").select("file_name", "line_no", *PASSENGER_COLUMNS)
    return typed, table.where("outcome = 'quarantine'").select("file_name", "line_no", "line", "reason")


def _has_files(spark: SparkSession, folder: str) -> bool:
    try:
        return bool(spark.read.format("binaryFile").load(folder).inputFiles())
    except AnalysisException:
        return False


def quarantine_summary_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined record lines per file and reason, with the first and last line numbers.

    The delivery-quality view of the declared load: a file whose records
    were cut short or carry text in number fields shows up with its count,
    next to the number of records it holds.
    """
    classified = classified_lines(spark, folder)
    records = (
        classified.where(~F.col("kind").isin("header", "blank"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    bad = (
        quarantined(classified)
        .groupBy("file_name", "reason")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )
    return bad.join(records, "file_name")


# ---------------------------------------------------------- line arrivals


def latest_manifest_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The current passenger table: of each passenger the valid record received last.

    On a tie the greater file name wins, then the greater line number.
    ``record_count`` counts all valid records of the passenger.  The table is
    written to ``output``, by default in the session's checkpoint folder.
    """
    valid = classify(read_table(spark, folder, "manifest_lines"), keep=["received_at"]).where("kind = 'valid'")
    latest = (
        valid.where("record.PassengerId is not null")
        .groupBy("record.PassengerId")
        .agg(F.max(F.struct("received_at", "file_name", "line_no", "record")).alias("last"), F.count(F.lit(1)).alias("record_count"))
        .select("last.record.*", "last.file_name", "last.line_no", "last.received_at", "record_count")
    )
    return written(latest, output)


def compare_manifests_with_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """How far delivered manifest records differ from the passengers on file, per column.

    ``distance`` runs from 0, equal distributions, to 1.  For numbers it is the
    greatest gap between the two shares of values at most x, for text half the
    sum of the gaps between the shares of each value.  Nulls and NaN have no
    part in it; the fractions of nulls stand beside it.
    """
    numbers, texts = ["Pclass", "Age", "SibSp", "Parch", "Fare"], ["Sex", "Embarked"]
    blank = {"number": F.lit(None).cast("double"), "text": F.lit(None).cast("string")}

    def values(rows: DataFrame, side: str) -> DataFrame:
        """Every value once, with its number of rows in column ``side``."""
        kinds = [(c, "number", F.col(c).cast("double")) for c in numbers] + [(c, "text", F.col(c)) for c in texts]
        cells = [F.struct(F.lit(c).alias("column_name"), *[(v if k == kind else b).alias(k) for k, b in blank.items()]) for c, kind, v in kinds]
        return rows.select(F.inline(F.array(*cells))).groupBy("column_name", "number", "text").agg(F.count("*").alias(side))

    delivered = valid_records(classify(read_table(spark, folder, "manifest_lines")))
    sides = values(read_table(spark, folder, "passengers"), "a").unionByName(values(delivered, "b"), allowMissingColumns=True)
    counts = written(sides.groupBy("column_name", "number", "text").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in "ab"]))
    missing = F.col("number").isNull() & F.col("text").isNull()
    present = ~missing & ~F.coalesce(F.isnan("number"), F.lit(False))
    totals = counts.groupBy("column_name").agg(*[F.sum(F.when(c, F.col(s)).otherwise(0)).alias(f"{name}_{s}") for s in "ab" for name, c in (("rows", F.lit(True)), ("nulls", missing), ("n", present))])
    recorded = counts.where(present)
    by_number = greatest_share_gap(recorded.where("number is not null").select("column_name", "number", "a", "b"), ["column_name"], "number", "a", "b")
    gap = F.abs(F.try_divide("a", "n_a") - F.try_divide("b", "n_b"))
    by_text = recorded.where("text is not null").join(totals, "column_name").groupBy("column_name").agg((F.sum(gap) / 2).alias("distance"))
    names = spark.createDataFrame([(c,) for c in numbers + texts], "column_name string")
    compared = names.join(totals, "column_name", "left").join(by_number.unionByName(by_text), "column_name", "left")
    return compared.select(
        "column_name",
        F.coalesce("n_a", F.lit(0)).alias("passengers_n"),
        F.coalesce("n_b", F.lit(0)).alias("manifest_n"),
        F.try_divide("nulls_a", "rows_a").cast("double").alias("passengers_null_fraction"),
        F.try_divide("nulls_b", "rows_b").cast("double").alias("manifest_null_fraction"),
        "distance",
    )


def add_delivered_profiles(lines: DataFrame, store: str) -> DataFrame:
    """Append the statistics of files that ``store`` lacks, and return all stored ones.

    ``lines`` has ``file_name, line_no, line, received_at``.  Only lines of new
    files are parsed; what is stored never changes.
    """
    spark = lines.sparkSession
    if _has_files(spark, store):
        lines = lines.join(spark.read.parquet(store).select("file_name").distinct(), "file_name", "left_anti")
    names = F.array(*[F.lit(c) for c in PASSENGER_COLUMNS])
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("first_received")).select("*", F.explode(names).alias("column_name"))
    found = partial_profiles(valid_records(classify(lines)).drop("line_no"), "file_name")
    files.join(found, ["file_name", "column_name"], "left").fillna(0, ["records", "null_count"]).write.mode("append").parquet(store)
    return spark.read.parquet(store)


def manifest_profile_history(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The profile of all deliveries after each file, in order of arrival.

    Each file's statistics are kept in ``store``, by default a new folder
    under the session's checkpoint folder; with an earlier run's store, only
    files that came since are read.
    """
    stored = add_delivered_profiles(read_table(spark, folder, "manifest_lines"), store or new_folder(spark))
    numeric = [f.name for f in PASSENGER_SCHEMA.fields if isinstance(f.dataType, NumericType)]
    history = running_profiles(stored, ["first_received", "file_name"], numeric)
    named = [F.col("part_number").alias("file_number"), F.col("records").alias("file_records")]
    return history.select("file_name", "column_name", *named, *history.columns[history.columns.index("total_count") :])


def sailing_date(file_name) -> F.Column:
    """The sailing day encoded as ``manifest_YYYYMMDD_...`` in a file name."""
    return F.to_date(F.regexp_extract(file_name, r"manifest_(\d{8})", 1), "yyyyMMdd")


def late_manifest_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, the lines received two or more UTC days after the sailing date.

    The cut-off is midnight UTC two days after the sailing date, built from
    epoch days so that it does not depend on the session time zone.
    """
    lines = read_table(spark, folder, "manifest_lines")
    day = sailing_date(F.col("file_name"))
    cutoff = F.timestamp_seconds((F.unix_date(day) + F.lit(2)).cast("long") * F.lit(86400))
    return (
        lines.groupBy("file_name")
        .agg(
            F.first(day).alias("sailing_date"),
            F.count_if(F.col("received_at") >= cutoff).alias("late_lines"),
            F.count(F.lit(1)).alias("line_count"),
        )
        .where(F.col("late_lines") > 0)
    )
