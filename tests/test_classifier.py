"""The survival classifier, scored on passengers held out of training."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tabulon.plans.passengers import labeled_passengers, score_passengers, train_survival_model
from tabulon.plans.preparation import survival_classifier_accuracy


def test_held_out_accuracy_beats_majority_class(spark, data_dir):
    labeled = labeled_passengers(spark, os.path.join(data_dir, "sf0.01"))
    held_out = F.xxhash64("PassengerId") % 5 == 0
    model = train_survival_model(labeled.where(~held_out))
    test = labeled.where(held_out)
    scored = score_passengers(model, test).withColumnRenamed("Survived", "predicted")
    truth = test.select("PassengerId", "Survived").distinct()
    joined = scored.join(truth, "PassengerId")
    accuracy = joined.agg(F.avg((F.col("predicted") == F.col("Survived")).cast("double"))).first()[0]
    majority = max(truth.agg(F.avg("Survived")).first()[0], 1 - truth.agg(F.avg("Survived")).first()[0])
    assert accuracy > majority + 0.05, (accuracy, majority)
    probs = scored.agg(F.min("survival_probability"), F.max("survival_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_held_out_accuracy_keeps_up_with_the_baseline(spark, data_dir):
    (row,) = survival_classifier_accuracy(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert row.test_ids > 1000 and row.train_ids > 3 * row.test_ids
    assert row.accuracy == row.correct / row.test_ids >= row.baseline_accuracy - 0.005
