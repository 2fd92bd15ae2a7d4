"""Jobs that prepare passengers for survival models and judge the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.joins import lookup_join
from tabulon.operators.running import exact_quantiles
from tabulon.plans.lineage import written
from tabulon.plans.passengers import (
    clear_outcomes,
    gender_baseline_predictions,
    labeled_passengers,
    outcomes,
    passengers,
    survival_features,
    train_survival_model,
)


def _recorded(name: str) -> Column:
    """The value, or null where it is missing or NaN."""
    return F.when(~F.isnan(name), F.col(name))


def impute_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """All passenger rows with missing Age, Fare and Embarked filled in.

    Age takes the median of the same class and sex (trimmed, any case), Fare
    that of the same class, and either the median of the whole table if its
    group has none.  Embarked takes the most frequent port.  A missing class
    or sex is a group like any other.
    """
    df = passengers(spark, folder)
    sex = F.lower(F.trim("Sex"))

    def entry(kind: str, value: str, class_: Column | None = None, sex_: Column | None = None) -> Column:
        unset = F.lit(None)
        return F.struct(F.lit(kind).alias("kind"), (unset.cast("int") if class_ is None else class_).alias("class"), (unset.cast("string") if sex_ is None else sex_).alias("sex"), F.col(value).alias("value"))

    entries = [entry("age", "Age", F.col("Pclass"), sex), entry("fare", "Fare", F.col("Pclass")), entry("any age", "Age"), entry("any fare", "Fare")]
    groups = {name: F.col(name) for name in ("kind", "class", "sex")}
    usual = written(exact_quantiles(df.select(F.inline(F.array(*entries))), F.col("value"), [0.5], groups).withColumn("usual", F.col("quantiles")[0]))
    whole = {r["kind"]: r["usual"] for r in usual.where("kind like 'any%'").collect()}
    ports = df.where("Embarked is not null").groupBy("Embarked").count()
    port = ports.agg(F.min_by("Embarked", F.struct(-F.col("count"), F.col("Embarked"))).alias("port")).first()["port"]
    ages = usual.where("kind = 'age'").select(F.col("class").alias("age_class"), F.col("sex").alias("age_sex"), F.col("usual").alias("usual_age"))
    fares = usual.where("kind = 'fare'").select(F.col("class").alias("fare_class"), F.col("usual").alias("usual_fare"))
    filled = {
        "Age": F.coalesce(_recorded("Age"), F.col("usual_age"), F.lit(whole.get("any age")).cast("double")),
        "Fare": F.coalesce(_recorded("Fare"), F.col("usual_fare"), F.lit(whole.get("any fare")).cast("double")),
        "Embarked": F.coalesce(F.col("Embarked"), F.lit(port).cast("string")),
    }
    joined = df.join(ages, F.col("Pclass").eqNullSafe(F.col("age_class")) & sex.eqNullSafe(F.col("age_sex")), "left")
    return joined.join(fares, F.col("Pclass").eqNullSafe(F.col("fare_class")), "left").select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])


def outlying_passenger_values(spark: SparkSession, folder: str) -> DataFrame:
    """Ages and fares far outside those of their ticket class, with the bounds that they exceed.

    The bounds lie one and a half times the distance between the quartiles
    outside of them; quartiles are recorded values.
    """
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in ("Age", "Fare")]
    rows = passengers(spark, folder).select("PassengerId", "Pclass", F.inline(F.array(*values)))
    quartiles = exact_quantiles(rows, F.col("value"), [0.25, 0.75], {"class": F.col("Pclass"), "name": F.col("column_name")}, interpolate=False)
    first, third = F.col("quantiles")[0], F.col("quantiles")[1]
    bounds = written(quartiles.select("class", "name", (first - 1.5 * (third - first)).alias("low"), (third + 1.5 * (third - first)).alias("high")))
    beside = rows.join(bounds, F.col("Pclass").eqNullSafe(F.col("class")) & (F.col("column_name") == F.col("name")))
    outside = ~F.isnan("value") & ((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")))
    return beside.where(outside).select("PassengerId", "Pclass", "column_name", "value", "low", "high")


def ticket_group_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Per passenger and ticket, how many of the others on the ticket are known to have survived.

    The counts of a whole ticket less the passenger's own part never depend
    on the passenger's own outcome.  Without a ticket there are no companions.
    """
    pairs = passengers(spark, folder).select("PassengerId", "Ticket").distinct()
    own = pairs.join(clear_outcomes(outcomes(spark, folder)), "PassengerId", "left").select(
        "PassengerId",
        "Ticket",
        F.col("PassengerId").isNotNull().cast("long").alias("one"),
        F.col("Survived").isNotNull().cast("long").alias("labeled"),
        F.coalesce(F.col("Survived"), F.lit(0)).cast("long").alias("survived"),
    )
    parts = ["one", "labeled", "survived"]
    with_ticket = own.where("Ticket is not null")
    totals = with_ticket.groupBy("Ticket").agg(*[F.sum(c).alias(f"all_{c}") for c in parts])
    alone = own.where("Ticket is null").select("*", *[F.col(c).alias(f"all_{c}") for c in parts])
    companions, labeled, survived = (F.col(f"all_{c}") - F.col(c) for c in parts)
    return lookup_join(with_ticket, totals, "Ticket").unionByName(alone).select(
        "PassengerId",
        "Ticket",
        companions.alias("companions"),
        labeled.alias("labeled_companions"),
        survived.alias("survived_companions"),
        F.try_divide(survived, labeled).cast("double").alias("survival_share"),
    )


def survival_classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the survival classifier on held-out ids, next to that of the female-survives rule.

    A fifth of the labeled ids, chosen by their CRC-32, is held out of training.
    """
    held_out = F.crc32(F.col("PassengerId").cast("string").cast("binary")) % 5 == 0
    labeled = labeled_passengers(spark, folder)
    model = train_survival_model(labeled.where(~held_out))
    predicted = model.transform(survival_features(labeled.where(held_out).dropDuplicates(["PassengerId"])))
    baseline = gender_baseline_predictions(spark, folder).withColumnRenamed("Survived", "baseline")
    scored = predicted.select("PassengerId", "Survived", "model_prediction").join(baseline, "PassengerId")
    right = scored.agg(
        F.count(F.lit(1)).alias("test_ids"),
        F.count_if(F.col("model_prediction") == F.col("Survived")).alias("correct"),
        F.count_if(F.col("baseline") == F.col("Survived")).alias("baseline_correct"),
    )
    train_ids = labeled.where(~held_out).select("PassengerId").distinct().count()
    return right.select(
        F.lit(train_ids).cast("bigint").alias("train_ids"),
        "test_ids",
        "correct",
        F.try_divide("correct", "test_ids").cast("double").alias("accuracy"),
        F.try_divide("baseline_correct", "test_ids").cast("double").alias("baseline_accuracy"),
    )
