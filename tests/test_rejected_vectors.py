"""Vectors that are null, hold a null or differ in length are errors everywhere."""

from __future__ import annotations

import math
import os
import time

import pytest
from pyspark.errors import PySparkException

from tabulon import chi_square_test, read_csv, vector_summary
from tabulon.sources.streams import file_stream

BAD = {"null vector": None, "null element": [1.0, None], "short": [1.0], "long": [1.0, 2.0, 3.0]}


@pytest.mark.parametrize("bad", BAD)
@pytest.mark.parametrize("operator", [ vector_summary, lambda d, f, size: chi_square_test(d, f, "label")])
def test_bad_vectors_fail(spark, operator, bad):
    rows = spark.createDataFrame([(0.0, [1.0, 2.0]), (1.0, [2.0, 1.0]), (1.0, [3.0, 5.0]), (0.0, BAD[bad])], "label double, features array<double>")
    with pytest.raises(Exception, match="slots and no null") as error:
        operator(rows, "features", size=2).collect()
    assert isinstance(error.value, PySparkException) or "Py4J" in type(error.value).__name__


def test_inferred_types_are_numbers_or_text(spark, tmp_path):
    (tmp_path / "a.csv").write_text("i,big,huge,x,day,truth\n1,3000000000,99999999999999999999,1.5,2026-01-02,true\n")
    types = dict(read_csv(spark, str(tmp_path)).dtypes)
    assert types == {"i": "int", "big": "bigint", "huge": "double", "x": "double", "day": "string", "truth": "string"}


def test_old_files_are_not_skipped(spark, tmp_path):
    source, schema = tmp_path / "in", spark.createDataFrame([("a",)], "value string").schema
    source.mkdir()
    for name, age in (("new.txt", 0), ("old.txt", 30 * 86400)):
        (source / name).write_text(name)
        os.utime(source / name, (time.time() - age,) * 2)
        stream = file_stream(spark, schema).text(str(source))
        query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "chk")).trigger(availableNow=True).start(str(tmp_path / "out"))
        query.awaitTermination()
    assert {r["value"] for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {"new.txt", "old.txt"}
