"""Jobs over the passenger manifest (``passengers``) and survival labels (``outcomes``).

Each job takes the Spark session and the folder holding the tables and
returns a lazy DataFrame.  The passenger table is dirty by design: ids
repeat (exact copies and re-entered records), Sex and Embarked have variant
spellings, Age, Cabin, Fare and Embarked have nulls, and Fare holds NaN.
Outcomes repeat too, and a few ids carry both labels; such ids are left out
of every labeled job ("a clear outcome" means exactly one distinct label).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tabulon.functions.metrics import METRIC_NAMES
from tabulon.operators import summary
from tabulon.operators.correlation import _pearson_cells, correlation_matrices, pearson_matrix, spearman_matrix
from tabulon.operators.features import assemble_features, labeled_features, null_rows, numeric_to_double, select_numeric
from tabulon.operators.independence import chi_square_test
from tabulon.operators.joins import lookup_join
from tabulon.operators.nulls import null_profile
from tabulon.operators.profile import profile_table
from tabulon.operators.sketches import approx_distinct, approx_quantiles
from tabulon.plans.lineage import written
from tabulon.sources.tables import read_table

# The passenger measures that correlation and independence jobs use, in order.
MEASURES = ["Pclass", "Age", "SibSp", "Parch", "Fare"]
# The discrete measures tested against survival.
COUNT_FEATURES = ["Pclass", "SibSp", "Parch"]
# The text columns tested against survival and counted by value.
TEXT_FEATURES = ["Sex", "Embarked"]


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passengers")


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "outcomes")


# ---------------------------------------------------------------- summaries


def numeric_summary_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Eight statistics of every numeric passenger column, nulls as 0.0, one scan."""
    return summary.numeric_summary(passengers(spark, folder))


def numeric_summary_passengers_skip(spark: SparkSession, folder: str) -> DataFrame:
    """Eight statistics of every numeric passenger column over its non-null values."""
    return summary.numeric_summary(passengers(spark, folder), nulls="skip")


def column_nonzeros_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return summary.column_nonzeros(passengers(spark, folder))


def column_min_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return summary.column_min(passengers(spark, folder))


def column_mean_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return summary.column_mean(passengers(spark, folder))


def column_max_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return summary.column_max(passengers(spark, folder))


def column_norm_l1_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return summary.column_norm_l1(passengers(spark, folder))


def column_norm_l2_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return summary.column_norm_l2(passengers(spark, folder))


def column_variance_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return summary.column_variance(passengers(spark, folder))


def numeric_summary_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of Age, SibSp, Parch and Fare within each ticket class, nulls as 0.0."""
    return summary.numeric_summary(
        passengers(spark, folder), cols=["Age", "SibSp", "Parch", "Fare"], by=["Pclass"]
    )


def row_count_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return summary.row_count(passengers(spark, folder))


def null_profile_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and fraction of each passenger column that has nulls, one scan."""
    return null_profile(passengers(spark, folder))


def profile_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Types, nulls and numeric summary (nulls as 0.0) of every passenger column."""
    return profile_table(passengers(spark, folder))


def profile_passengers_skip(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`profile_passengers`, with nulls left out of the numeric summary."""
    return profile_table(passengers(spark, folder), nulls="skip")


def profile_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return profile_table(outcomes(spark, folder))


def approx_distinct_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-null values of every passenger column (HyperLogLog++)."""
    return approx_distinct(passengers(spark, folder))


def approx_quantiles_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of Age and Fare over their recorded, non-NaN values."""
    return approx_quantiles(passengers(spark, folder), ["Age", "Fare"])


def category_counts_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per stored value of Sex and Embarked, null as a value, spelling kept exact."""
    df = passengers(spark, folder)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in TEXT_FEATURES])
    return df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


# ------------------------------------------------------------- projections


def select_numeric_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return select_numeric(passengers(spark, folder))


def numeric_to_double_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return numeric_to_double(passengers(spark, folder))


def assemble_passenger_features(spark: SparkSession, folder: str) -> DataFrame:
    return assemble_features(passengers(spark, folder))


def null_age_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return null_rows(passengers(spark, folder), "Age")


def numeric_summary_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of every numeric column by Sex, within each normalized value and within each recorded spelling.

    ``level`` is ``group`` for the normalized values (trimmed, lower case) and
    ``spelling`` for the recorded ones, so a spelling can be held against its group.
    """
    df = passengers(spark, folder)
    sex = F.lower(F.trim("Sex"))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), value.alias("value"), sex.alias("sex_group")) for level, value in (("group", sex), ("spelling", F.col("Sex")))])
    result = summary.numeric_summary(df.select("*", F.inline(levels)), by=["level", "value", "sex_group"])
    return result.select("level", "value", "column_name", F.col("sex_group").alias("sex"), *METRIC_NAMES)


# ------------------------------------------------------------ data quality


def duplicate_passenger_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on two or more rows, with the number of distinct versions among them.

    Rows travel as a hash of their values, in which nulls are equal, and so are
    all NaNs and both zeros; exact copies are counted before the shuffle.
    """
    df = passengers(spark, folder)
    values = [F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, DoubleType) else F.col(f.name) for f in df.schema]
    version = F.xxhash64(*values, *[F.col(c).isNull() for c in df.columns])
    versions = df.groupBy("PassengerId", version.alias("version")).agg(F.count(F.lit(1)).alias("copies"))
    return (
        versions.groupBy("PassengerId")
        .agg(F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("row_count") >= 2)
    )


def outcome_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome ids recorded both as survived and as not survived."""
    return (
        outcomes(spark, folder)
        .groupBy("PassengerId")
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("Survived").alias("lo"), F.max("Survived").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("PassengerId", "row_count")
    )


def orphan_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome ids that match no passenger row, with their outcome row counts."""
    counted = outcomes(spark, folder).groupBy("PassengerId").agg(F.count(F.lit(1)).alias("row_count"))
    # Distinct ids first: a heavily repeated passenger id cannot skew the join.
    known = passengers(spark, folder).select("PassengerId").distinct()
    return counted.join(known, "PassengerId", "left_anti")


def passengers_without_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger ids that have no outcome row at all, with their passenger row counts."""
    counted = passengers(spark, folder).groupBy("PassengerId").agg(F.count(F.lit(1)).alias("row_count"))
    labeled = outcomes(spark, folder).select("PassengerId").distinct()
    return counted.join(labeled, "PassengerId", "left_anti")


# ------------------------------------------------------------ labeled rows


def clear_outcomes(outcome_rows: DataFrame) -> DataFrame:
    """``PassengerId, Survived`` for ids whose outcome rows all agree."""
    return (
        outcome_rows.groupBy("PassengerId")
        .agg(F.min("Survived").alias("Survived"), F.max("Survived").alias("hi"))
        .where(F.col("Survived") == F.col("hi"))
        .drop("hi")
    )


def labeled_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Passenger rows (repeats included) whose id has a clear outcome, plus ``Survived``.

    Both sides grow with the data, so the join is a shuffle join on the id;
    ids holding a large share of the passenger rows are split off and joined
    through a broadcast of their (at most one per id) outcome rows.
    """
    return lookup_join(passengers(spark, folder), clear_outcomes(outcomes(spark, folder)), "PassengerId")


def labeled_counts(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """How many labeled passenger rows have each combination of ``columns`` and ``Survived``, in ``rows``.

    Rows are counted by id and values before they meet their outcome, so an id
    with many rows is a few counts by then, and no id is hot in the join.
    """
    counted = passengers(spark, folder).groupBy("PassengerId", *columns).agg(F.count(F.lit(1)).alias("rows"))
    joined = counted.join(clear_outcomes(outcomes(spark, folder)), "PassengerId")
    return joined.groupBy(*columns, "Survived").agg(F.sum("rows").alias("rows"))


def labeled_passenger_features(spark: SparkSession, folder: str) -> DataFrame:
    """``PassengerId, label, features``: the table behind the survival statistics."""
    return labeled_features(labeled_passengers(spark, folder), "Survived", MEASURES, keep=["PassengerId"])


def gender_baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline rule: a passenger survives exactly when recorded as female.

    Sex is compared after trimming spaces and ignoring case, so ``' female'``
    and ``FEMALE`` count; an id is predicted to survive if any of its rows is
    female.
    """
    female = (F.lower(F.trim(F.col("Sex"))) == "female").cast("int")
    return (
        passengers(spark, folder)
        .groupBy("PassengerId")
        .agg(F.coalesce(F.max(female), F.lit(0)).cast("int").alias("Survived"))
    )


def gender_baseline_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """``scored, correct, accuracy`` of the baseline over ids with a clear outcome."""
    predicted = gender_baseline_predictions(spark, folder).withColumnRenamed("Survived", "predicted")
    scored = predicted.join(clear_outcomes(outcomes(spark, folder)), "PassengerId")
    return scored.agg(
        F.count(F.lit(1)).alias("scored"),
        F.coalesce(F.sum((F.col("predicted") == F.col("Survived")).cast("long")), F.lit(0)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct"), F.col("scored")).cast("double"))


def survival_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Survivor share per stored value of Sex, Pclass and Embarked (null as a value)."""
    df = labeled_counts(spark, folder, ["Sex", "Pclass", "Embarked"])
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in ["Sex", "Pclass", "Embarked"]
        ]
    )
    return (
        df.select(F.inline(pairs), "Survived", "rows")
        .groupBy("column_name", "value")
        .agg(F.sum("rows").alias("rows"), F.sum(F.col("Survived") * F.col("rows")).alias("survived"))
        .withColumn("rate", (F.col("survived") / F.col("rows")).cast("double"))
    )


def label_correlation_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of survival with each measure over labeled rows."""
    df = labeled_passengers(spark, folder)
    xs = [F.col("Survived").cast("double")] + [F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in MEASURES]
    names = F.array(*[F.lit(m) for m in MEASURES])
    return (
        _pearson_cells(df, xs)
        .where((F.col("i") == 0) & (F.col("j") > 0))
        .select(
            (F.col("j") - 1).cast("int").alias("feature_index"),
            F.element_at(names, F.col("j")).alias("feature"),
            F.col("value").alias("pearson"),
        )
    )


def chi_square_passenger_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of Pclass, SibSp and Parch against survival."""
    return chi_square_test(labeled_counts(spark, folder, COUNT_FEATURES), COUNT_FEATURES, "Survived", count="rows")


def chi_square_passenger_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square test of Sex and Embarked (exact stored strings, null a category) against survival."""
    return chi_square_test(labeled_counts(spark, folder, TEXT_FEATURES), TEXT_FEATURES, "Survived", count="rows")


# ------------------------------------------------------------ correlations


def pearson_passenger_columns(spark: SparkSession, folder: str) -> DataFrame:
    return pearson_matrix(passengers(spark, folder), MEASURES)


def spearman_passenger_columns(spark: SparkSession, folder: str) -> DataFrame:
    return spearman_matrix(passengers(spark, folder), MEASURES)


def correlation_matrices_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return correlation_matrices(passengers(spark, folder), MEASURES)


# -------------------------------------------------------------- classifier


def survival_features(df: DataFrame) -> DataFrame:
    """Model inputs from raw passenger rows; every dirty spelling is normalized here."""
    sex = F.lower(F.trim(F.col("Sex")))
    port = F.upper(F.trim(F.col("Embarked")))
    fare = F.col("Fare")
    return df.select(
        "*",
        (sex == "female").cast("double").alias("f_female"),
        (F.col("Pclass") == 1).cast("double").alias("f_first"),
        (F.col("Pclass") == 2).cast("double").alias("f_second"),
        F.coalesce(F.col("Age"), F.lit(0.0)).alias("f_age"),
        F.col("Age").isNull().cast("double").alias("f_age_missing"),
        (F.coalesce(F.col("Age"), F.lit(99.0)) < 14).cast("double").alias("f_child"),
        F.col("SibSp").cast("double").alias("f_sibsp"),
        F.col("Parch").cast("double").alias("f_parch"),
        F.log1p(F.when(F.isnan(fare) | fare.isNull(), F.lit(0.0)).otherwise(fare)).alias("f_log_fare"),
        F.coalesce((port == "C").cast("double"), F.lit(0.0)).alias("f_port_c"),
        F.coalesce((port == "Q").cast("double"), F.lit(0.0)).alias("f_port_q"),
    )


SURVIVAL_INPUTS = [
    "f_female",
    "f_first",
    "f_second",
    "f_age",
    "f_age_missing",
    "f_child",
    "f_sibsp",
    "f_parch",
    "f_log_fare",
    "f_port_c",
    "f_port_q",
]


def train_survival_model(labeled: DataFrame):
    """Fit a logistic regression of ``Survived`` on the passenger features.

    MLlib trains with distributed gradient aggregation (one tree aggregate
    per iteration), so the training set never leaves the executors.  It reads
    the set more than once, so the model inputs are written first.
    """
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=SURVIVAL_INPUTS, outputCol="model_features"),
            LogisticRegression(
                featuresCol="model_features",
                labelCol="label",
                maxIter=50,
                regParam=0.01,
                probabilityCol="model_probability",
                rawPredictionCol="model_raw",
                predictionCol="model_prediction",
            ),
        ]
    )
    train = survival_features(labeled).select(*SURVIVAL_INPUTS, F.col("Survived").cast("double").alias("label"))
    return pipeline.fit(written(train))


def score_passengers(model, rows: DataFrame) -> DataFrame:
    """``PassengerId, survival_probability, Survived`` for every row of ``rows``."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(survival_features(rows))
    return scored.select(
        "PassengerId",
        vector_to_array("model_probability")[1].alias("survival_probability"),
        F.col("model_prediction").cast("int").alias("Survived"),
    )


def survival_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on passengers with a clear outcome and score every passenger row."""
    model = train_survival_model(labeled_passengers(spark, folder))
    return score_passengers(model, passengers(spark, folder))
