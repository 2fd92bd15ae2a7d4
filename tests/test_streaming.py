"""Streaming jobs: each file once, state kept across stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tabulon.operators.nulls import null_profile
from tabulon.operators.profile import profile_table
from tabulon.plans.manifests import load_manifest_typed
from tabulon.streaming import manifests as SM
from tabulon.streaming import tables as ST
from tabulon.streaming.running import read_batches, read_published, write_batch
from tests.conftest import close

HEADER = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def write_manifest(folder, name, records, crlf=False):
    os.makedirs(folder, exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + end for line in [HEADER, *records]))


# Made-up manifest records: valid ones, a bad number, a short record.
FIRST = ['1,3,"A, Mr. B",male,22,1,0,T1,7.25,,S', '2,1,"C, Mrs. D",female,,1,0,T2,71.28,C85,C', '3,3,"E, F",male,NA,0,0,T3,8.05,,S']
SECOND = ['4,2,"G, H",female,35,0,0,T4,NaN,,', '5,3,"I, J",male,1,0,0', '4,2,"G, H",female,35,0,0,T4,NaN,,']


def rows(df):
    """Sorted row tuples with NaN made comparable."""
    return sorted(tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect())


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_incremental_load_equals_batch_load_across_restart(spark, tmp_path):
    source, ck, out = (str(tmp_path / d) for d in ("src", "ck", "out"))
    write_manifest(source, "manifest_20260101_0000001.csv", FIRST, crlf=True)
    run(SM.start_incremental_load(spark, source, ck, out, max_files_per_trigger=1))
    first_count = SM.read_loaded(spark, out).count()
    write_manifest(source, "manifest_20260102_0000002.csv", SECOND)
    write_manifest(source, "manifest_20260101_0000001_resent.csv", FIRST)
    run(SM.start_incremental_load(spark, source, ck, out, max_files_per_trigger=1))
    run(SM.start_incremental_load(spark, source, ck, out, max_files_per_trigger=1))
    streamed = rows(SM.read_loaded(spark, out))
    typed, quarantine = load_manifest_typed(spark, source, str(tmp_path / "batch"))
    assert first_count == 2
    assert streamed == rows(typed)
    assert rows(SM.read_loaded(spark, out, "quarantine")) == rows(quarantine)


def test_many_small_files_need_few_batches(spark, tmp_path):
    source, ck, out = (str(tmp_path / d) for d in ("src", "ck", "out"))
    for day in range(10, 30):
        write_manifest(source, f"manifest_202601{day}_0000001.csv", FIRST)
    run(SM.start_incremental_load(spark, source, ck, out, max_bytes_per_trigger=1 << 20))
    loaded = read_batches(spark, f"{out}/typed")
    assert loaded.count() == 40 and loaded.select("batch_id").distinct().count() == 1
    run(SM.start_numeric_summary(spark, source, str(tmp_path / "ck2"), str(tmp_path / "summary"), max_bytes_per_trigger=1 << 20))
    assert read_batches(spark, str(tmp_path / "summary")).select("batch_id").distinct().count() == 1
    with pytest.raises(ValueError, match="not by both"):
        SM.start_null_profile(spark, source, str(tmp_path / "ck3"), out, max_files_per_trigger=1, max_bytes_per_trigger=1)


def test_running_null_profile_and_summary(spark, tmp_path):
    source = str(tmp_path / "src")
    write_manifest(source, "a.csv", FIRST)
    run(SM.start_null_profile(spark, source, str(tmp_path / "ck1"), str(tmp_path / "nulls")))
    run(SM.start_numeric_summary(spark, source, str(tmp_path / "ck2"), str(tmp_path / "summary")))
    write_manifest(source, "b.csv", SECOND)
    run(SM.start_null_profile(spark, source, str(tmp_path / "ck1"), str(tmp_path / "nulls")))
    run(SM.start_numeric_summary(spark, source, str(tmp_path / "ck2"), str(tmp_path / "summary")))
    typed, _ = load_manifest_typed(spark, source, str(tmp_path / "batch"))
    records = typed.drop("file_name", "line_no")
    expected = {r.column_name: r.null_count for r in null_profile(records).collect()}
    got = {r.column_name: r.null_count for r in read_published(spark, str(tmp_path / "nulls")).collect()}
    assert got == expected and got["Cabin"] == 3
    summary = {r.column_name: r for r in read_published(spark, str(tmp_path / "summary")).collect()}
    assert summary["PassengerId"].n == 4 and summary["Fare"].mean != summary["Fare"].mean


def test_dedup_and_profile_of_table_streams(spark, tmp_path):
    source = str(tmp_path / "src")
    rows = [(1, 0), (1, 0), (2, 1), (2, 0)]
    spark.createDataFrame(rows[:2], "PassengerId bigint, Survived int").coalesce(1).write.parquet(source)
    schema = "PassengerId bigint, Survived int"

    def stream():
        return spark.readStream.schema(schema).parquet(source)

    run(ST.start_dedup(stream(), ["PassengerId", "Survived"], str(tmp_path / "ck"), str(tmp_path / "out")))
    run(ST.start_running_profile(stream(), str(tmp_path / "ckp"), str(tmp_path / "profile")))
    spark.createDataFrame(rows[1:], schema).coalesce(1).write.mode("append").parquet(source)
    run(ST.start_dedup(stream(), ["PassengerId", "Survived"], str(tmp_path / "ck"), str(tmp_path / "out")))
    run(ST.start_running_profile(stream(), str(tmp_path / "ckp"), str(tmp_path / "profile")))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect())) == [(1, 0), (2, 0), (2, 1)]
    whole = spark.read.parquet(source)
    expected = {r.column_name: r for r in profile_table(whole).collect()}
    for r in read_published(spark, str(tmp_path / "profile")).collect():
        assert r.total_count == 5 and close(r.mean, expected[r.column_name].mean) and close(r.variance, expected[r.column_name].variance)


def test_file_arrivals_and_late_days(spark, tmp_path):
    source = str(tmp_path / "src")
    schema = "file_name string, line_no int, line string, received_at timestamp"
    day = dt.datetime(2026, 1, 10, 12, 0, 0)
    rec = '1,3,"A, B",male,22,1,0,T1,7.25,,S'
    early = [
        ("manifest_20260110_0000001.csv", 1, HEADER, day),
        ("manifest_20260110_0000001.csv", 2, rec, day),
        ("manifest_20260120_0000002.csv", 2, rec, day + dt.timedelta(days=10)),
    ]
    late = [
        ("manifest_20260110_0000001_resent.csv", 2, rec, day + dt.timedelta(days=20)),
        ("manifest_20260110_0000001.csv", 3, rec, day + dt.timedelta(days=1)),
    ]
    spark.createDataFrame(early, schema).coalesce(1).write.parquet(source)

    def stream():
        return spark.readStream.schema(schema).parquet(source)

    run(SM.start_file_arrivals(stream(), str(tmp_path / "ck1"), str(tmp_path / "arrivals")))
    run(SM.start_daily_records(stream(), str(tmp_path / "ck2"), str(tmp_path / "daily"), delay="2 days"))
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(source)
    run(SM.start_file_arrivals(stream(), str(tmp_path / "ck1"), str(tmp_path / "arrivals")))
    run(SM.start_daily_records(stream(), str(tmp_path / "ck2"), str(tmp_path / "daily"), delay="2 days"))
    arrivals = {r.file_name: r for r in SM.read_file_arrivals(spark, str(tmp_path / "arrivals")).collect()}
    assert arrivals["manifest_20260110_0000001.csv"].line_count == 3
    assert len(arrivals) == 3
    daily = {r.sailing_date: r.records for r in SM.read_daily_records(spark, str(tmp_path / "daily")).collect()}
    # The Jan 10 records of the second batch arrive after the watermark passed Jan 18 and are dropped.
    assert daily == {dt.date(2026, 1, 10): 1, dt.date(2026, 1, 20): 1}


def test_replayed_batch_is_read_once(spark, tmp_path):
    output = str(tmp_path / "batches")
    write_batch(spark.range(3), output, 0)
    write_batch(spark.range(10, 12), output, 1)
    write_batch(spark.range(10, 15), output, 1)  # The first attempt broke off after two rows.
    assert sorted(tuple(r) for r in read_batches(spark, output).select("batch_id", "id").collect()) == [(0, 0), (0, 1), (0, 2), *[(1, i) for i in range(10, 15)]]
    assert sorted(r.id for r in read_published(spark, output).collect()) == list(range(10, 15))
