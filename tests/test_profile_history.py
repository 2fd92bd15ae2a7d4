"""The stored profile of deliveries equals a full profile after every made-up file."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tabulon.operators.profile import profile_table
from tabulon.plans.manifests import manifest_profile_history
from tabulon.sources.manifest import PASSENGER_COLUMNS, classify, valid_records
from tests.conftest import close

STATISTICS = ["null_count", "null_fraction", "nonzeros", "min", "max", "mean", "norm_l1", "norm_l2", "variance"]
# Invented records.
FILES = {
    "d.csv": ['5,x,"A, B. C",male,4,0,0,T,1,,S'],
    "b.csv": ['900001,1,"A, B. C",male,,1,0,T,7.25,,S', '900002,3,"D, E. F",female,30,0,2,T,0,C1,'],
    "a.csv": ['900007,2,"G, H. I",male,0.5,0,0,U,,,Q', "", "1,2", '900007,2,"G, H. I",male,0.5,0,0,U,,,Q'],
    "c.csv": ['900009,2,"J, K. L",male,8,0,0,U,NaN,,Q'],
    "e.csv": ['900010,1,"M, N. O",female,60,0,0,V,5,,C'],
}


def deliver(spark, folder, names):
    start = datetime.datetime(2026, 1, 1)
    arrived = {name: start + datetime.timedelta(days=day) for day, name in enumerate(FILES)}
    rows = [(n, i + 1, line, arrived[n] + datetime.timedelta(hours=9 - i)) for n in names for i, line in enumerate([",".join(PASSENGER_COLUMNS), *FILES[n]])]
    spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at timestamp").write.parquet(f"{folder}/manifest_lines.parquet")


def test_history_equals_full_profiles(spark, tmp_path):
    first, all_ = str(tmp_path / "first"), str(tmp_path / "all")
    deliver(spark, first, list(FILES)[:2])
    deliver(spark, all_, list(FILES))
    store = str(tmp_path / "store")
    early = {(r.file_name, r.column_name): r for r in manifest_profile_history(spark, first, store).collect()}
    rows = {(r.file_name, r.column_name): r for r in manifest_profile_history(spark, all_, store).collect()}
    assert len(early) == 22 and len(rows) == 55
    assert all(rows[key] == r for key, r in early.items())
    assert spark.read.parquet(store).count() == 55
    records = valid_records(classify(spark.read.parquet(f"{all_}/manifest_lines.parquet")))
    for number, name in enumerate(FILES, 1):
        files = list(FILES)[:number]
        here = records.where(F.col("file_name").isin(files)).select(PASSENGER_COLUMNS)
        for full in profile_table(here).collect():
            r = rows[name, full.column_name]
            assert (r.file_number, r.total_count) == (number, full.total_count)
            if full.total_count:
                assert all(close(r[s], full[s]) for s in STATISTICS), (r, full)
            else:
                assert r.null_count == 0 and r["mean"] is None and r.null_fraction is None
