"""Jobs over stored feature vectors: ``vector_rows`` (12 slots) and
``labeled_points`` (5 categorical slots with a 0/1 label).

Vectors are stored dense or sparse in one column; every job densifies them
first, so an unlisted sparse slot is an ordinary 0.0 observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.vectors import densify_column
from tabulon.operators.correlation import correlation_matrices, pearson_matrix, spearman_matrix
from tabulon.operators.independence import chi_square_test, contingency_counts, long_from_vector
from tabulon.operators.summary import vector_summary
from tabulon.operators.approx_ranks import approx_spearman_matrix
from tabulon.sources.tables import read_table

# Slots per stored vector in each table.
VECTOR_SLOTS = 12
LABELED_SLOTS = 5


def vector_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vector_rows")


def labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labeled_points")


def densify_vector_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = vector_rows(spark, folder)
    return df.select("vec_id", densify_column(df, "features").alias("features"))


def densify_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    df = labeled_points(spark, folder)
    return df.select("point_id", "label", densify_column(df, "features").alias("features"))


def vector_slot_summary(spark: SparkSession, folder: str) -> DataFrame:
    return vector_summary(vector_rows(spark, folder), "features", VECTOR_SLOTS)


def pearson_vector_rows(spark: SparkSession, folder: str) -> DataFrame:
    return pearson_matrix(vector_rows(spark, folder), "features", VECTOR_SLOTS)


def spearman_vector_rows(spark: SparkSession, folder: str) -> DataFrame:
    return spearman_matrix(vector_rows(spark, folder), "features", VECTOR_SLOTS, id_col="vec_id")


def correlate_vector_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson and Spearman matrices of the 12 slots over the same rows."""
    return correlation_matrices(vector_rows(spark, folder), "features", VECTOR_SLOTS, id_col="vec_id")


def correlate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson and Spearman matrices of all slots of the table ``embeddings``; rows without a vector are left out."""
    return correlation_matrices(read_table(spark, folder, "embeddings").where("embedding is not null"), "embedding", id_col="vec_id")


def spearman_vector_rows_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman matrix from sketch-based ranks: two passes, no shuffle of the rows."""
    return approx_spearman_matrix(vector_rows(spark, folder), "features", VECTOR_SLOTS)


def pearson_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    return pearson_matrix(labeled_points(spark, folder), "features", LABELED_SLOTS)


def spearman_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    return spearman_matrix(labeled_points(spark, folder), "features", LABELED_SLOTS, id_col="point_id")


def chi_square_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of each of the 5 slots against the label."""
    return chi_square_test(labeled_points(spark, folder), "features", "label")


def contingency_counts_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Observed ``(slot, value, label)`` counts behind the chi-square test."""
    df = labeled_points(spark, folder)
    return contingency_counts(long_from_vector(df, "features", "label")).select(
        F.col("feature_index").cast("int").alias("feature_index"),
        F.col("value").cast("double").alias("value"),
        F.col("label").cast("double").alias("label"),
        "count",
    )
