"""Distances between delivered records and passengers on file, against a direct computation on made-up rows."""

from __future__ import annotations

import math
import random

import pytest

from tabulon.plans.manifests import compare_manifests_with_passengers
from tabulon.sources.manifest import PASSENGER_COLUMNS, PASSENGER_SCHEMA
from tests.conftest import close

NUMBERS, TEXTS = ["Pclass", "Age", "SibSp", "Parch", "Fare"], ["Sex", "Embarked"]


def made_up(seed, n):
    """Invented records with missing values, NaN and repeats."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        age, fare = draw.choice([None, 0.5, 30.0 + seed, draw.randrange(80) + 0.0]), draw.choice([None, math.nan, 0.0, 7.25, draw.random() * 50])
        rows.append((i, draw.choice([1, 2, 3]), "A, B. C", draw.choice(["male", "female", "Male", " female"][: 2 + seed]), age, draw.randrange(3), 0, "T 1", fare, None, draw.choice([None, "S", "Q", "C"])))
    return rows


def line(record):
    return ",".join(f'"{v}"' if name == "Name" else "" if v is None else "NaN" if v != v else str(v) for name, v in zip(PASSENGER_COLUMNS, record, strict=True))


def expected(left, right):
    out = {}
    for name in NUMBERS + TEXTS:
        k = PASSENGER_COLUMNS.index(name)
        sides = [[r[k] for r in rows] for rows in (left, right)]
        a, b = ([v for v in side if v is not None and v == v] for side in sides)
        nulls = [side.count(None) / len(side) if side else None for side in sides]
        distance = None
        if a and b and name in NUMBERS:
            distance = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})
        elif a and b:
            distance = sum(abs(a.count(x) / len(a) - b.count(x) / len(b)) for x in {*a, *b}) / 2
        out[name] = (len(a), len(b), *nulls, distance)
    return out


@pytest.mark.parametrize("sizes", [(300, 200), (1, 1), (0, 50), (50, 0), (0, 0)])
def test_equals_direct_computation(spark, tmp_path, sizes):
    left, right = made_up(0, sizes[0]), made_up(2, sizes[1])
    spark.createDataFrame(left, PASSENGER_SCHEMA).repartition(3).write.parquet(f"{tmp_path}/passengers.parquet")
    lines = [("f.csv", 1, ",".join(PASSENGER_COLUMNS)), ("f.csv", 2, ""), ("f.csv", 3, "1,2")] + [("f.csv", i + 4, line(r)) for i, r in enumerate(right)]
    spark.createDataFrame(lines, "file_name string, line_no int, line string").write.parquet(f"{tmp_path}/manifest_lines.parquet")
    found = {r[0]: tuple(r)[1:] for r in compare_manifests_with_passengers(spark, str(tmp_path)).collect()}
    wanted = expected(left, right)
    assert found.keys() == wanted.keys()
    for name, values in wanted.items():
        assert all(close(x, y) for x, y in zip(found[name], values, strict=True)), (name, found[name], values)
