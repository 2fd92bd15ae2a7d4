"""Table profiling and statistics on Spark, DataFrame in and DataFrame out.

The library loads delimited files with inferred or declared schemas, reports
missing values, summarizes numeric columns in one pass, builds feature
arrays, computes Pearson and Spearman correlation matrices and runs
chi-square independence tests.  Every operator returns a lazy DataFrame, so
results compose with the rest of a Spark job.
"""

from tabulon.operators.approx_ranks import approx_spearman_matrix
from tabulon.operators.features import (
    assemble_features,
    densify_features,
    labeled_features,
    null_rows,
    numeric_to_double,
    select_numeric,
)
from tabulon.operators.independence import chi_square_test, contingency_counts
from tabulon.operators.nulls import null_profile
from tabulon.operators.profile import profile_table
from tabulon.operators.sketches import approx_distinct, approx_quantiles
from tabulon.operators.summary import numeric_summary, row_count, vector_summary
from tabulon.sources.csv import infer_csv_schema, read_csv

__all__ = [
    "approx_distinct",
    "approx_quantiles",
    "approx_spearman_matrix",
    "assemble_features",
    "chi_square_test",
    "contingency_counts",
    "densify_features",
    "infer_csv_schema",
    "labeled_features",
    "null_profile",
    "null_rows",
    "numeric_summary",
    "numeric_to_double",
    "profile_table",
    "read_csv",
    "row_count",
    "select_numeric",
    "vector_summary",
]
