"""CSV reading, schema inference and the declared-schema manifest loader."""

from __future__ import annotations

import os

from tabulon.plans.manifests import classified_lines, latest_manifest_records, load_manifest_typed, quarantine_summary_by_file
from tabulon.sources.csv import infer_csv_schema, read_csv
from tabulon.sources.manifest import classify, number_lines, parse_records, read_lines

HEADER = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"


def write(folder, name, lines, crlf=False):
    os.makedirs(folder, exist_ok=True)
    end = "\r\n" if crlf else "\n"
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + end for line in lines))


def test_quotes_crlf_blank_lines_and_headers(spark, tmp_path):
    folder = str(tmp_path / "csv")
    # Made-up passenger records with the quirks of real manifests.
    write(folder, "a.csv", [HEADER, '1,3,"Doe, Ms. A (Bee"")""",female,0.5,0,0,A 1,7.25,,S', "", '2,1,"Roe, Mr. B ",male,,1,0,99,NaN,C1 C2,Q'], crlf=True)
    write(folder, "b.csv", [HEADER, '3,2,"Émile, Mr. É",male,40,0,2,12,0,,C'])
    df = read_csv(spark, folder)
    rows = {r.PassengerId: r for r in df.collect()}
    assert len(rows) == 3
    assert rows[1].Name == 'Doe, Ms. A (Bee")"'
    assert rows[2].Name == "Roe, Mr. B " and rows[2].Age is None and rows[2].Fare != rows[2].Fare
    assert rows[3].Name == "Émile, Mr. É"
    types = {r.column_name: r.data_type for r in infer_csv_schema(spark, folder).collect()}
    assert types["PassengerId"] == "int" and types["Age"] == "double" and types["Fare"] == "double"
    assert types["Ticket"] == "string" and types["Cabin"] == "string"


def test_short_and_long_records(spark, tmp_path):
    folder = str(tmp_path / "csv")
    write(folder, "a.csv", [HEADER, '1,3,"A, B",male,NA,0,0', '2,3,"A, C",male,5,0,0,T,1.0,,S,extra'])
    rows = {r.PassengerId: r for r in read_csv(spark, folder).collect()}
    assert rows[1].Ticket is None and rows[1].Embarked is None and rows[1].Age == "NA"
    assert rows[2].Embarked == "S"


def test_line_numbers_survive_file_splits(spark, tmp_path):
    folder = str(tmp_path / "big")
    lines = [HEADER] + [f'{k},1,"N, M",male,{k % 70},0,0,T{k},1.5,,S' for k in range(1, 3001)]
    write(folder, "big.csv", lines)
    write(folder, "small.csv", [HEADER, '9,1,"N, M",male,1,0,0,T,1.5,,S'])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        numbered = number_lines(read_lines(spark, folder))
        assert read_lines(spark, folder).select("block").distinct().count() > 3
        got = {(r.file_name, r.line_no): r.line for r in numbered.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == 3003
    for k in range(3001):
        assert got[("big.csv", k + 1)] == lines[k]
    assert got[("small.csv", 2)].startswith("9,")


def test_declared_load_and_quarantine(spark, tmp_path):
    folder = str(tmp_path / "m")
    write(
        folder,
        "manifest_20260101_0000001.csv",
        [
            HEADER,
            '1,3,"Doe, Mr. ""Kit""",male,34.5,0,0,A 1,7.8,,S',
            '2,3,"Doe, Mr. X",male,NA,0,0,A 1,7.8,,S',
            "",
            '3,3,"Doe, Mr. X",male,3,0,0',
            '4,3,"Doe, Mr. X",male,3,0,0,A 1,NaN,,S,extra',
            '5,3,"Doe, Mr. X",male,,0,0,A 1,,,',
            '5,3,"Doe, Mr. X",male,,0,0,A 1,,,',
            '6,3.0,"Doe, Mr. X",male,4,0,0,A 1,1,,S',
        ],
        crlf=True,
    )
    typed, quarantine = load_manifest_typed(spark, folder, str(tmp_path / "out"))
    valid = {r.line_no: r for r in typed.collect()}
    assert sorted(valid) == [2, 7, 8]
    assert valid[2].Name == 'Doe, Mr. "Kit"' and valid[2].Age == 34.5 and valid[2].Cabin is None
    assert valid[7].Age is None and valid[7].Embarked is None
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert reasons == {3: "bad_number", 5: "field_count", 6: "field_count", 9: "bad_number"}
    assert all(not r.line.endswith("\r") for r in quarantine.collect())
    first = sorted(map(tuple, typed.collect()))
    again, _ = load_manifest_typed(spark, folder, str(tmp_path / "rerun"))
    assert sorted(map(tuple, again.collect())) == first
    kinds = {r.line_no: r.kind for r in classified_lines(spark, folder).collect()}
    assert kinds[1] == "header" and kinds[4] == "blank"
    summary = {r.reason: r for r in quarantine_summary_by_file(spark, folder).collect()}
    assert summary["bad_number"].lines == 2 and summary["bad_number"].first_line_no == 3
    assert summary["field_count"].last_line_no == 6 and summary["field_count"].records == 7


def test_per_file_profiles(spark, tmp_path):
    from tabulon.plans.manifests import null_profile_by_file, numeric_summary_by_file

    folder = str(tmp_path / "m")
    # Made-up deliveries: one clean file, one with missing ages and a missing fare.
    write(folder, "clean.csv", [HEADER, '1,3,"A, B",male,20,0,0,T,7.0,C1,S', '2,1,"C, D",female,30,1,0,T,9.0,C2,C'])
    write(folder, "gaps.csv", [HEADER, '3,2,"E, F",male,,0,0,T,,C3,S', '4,2,"G, H",female,,0,1,T,5.0,C4,Q'])
    nulls = {(r.file_name, r.column_name): (r.null_count, r.total_count) for r in null_profile_by_file(spark, folder).collect()}
    assert nulls == {("gaps.csv", "Age"): (2, 2), ("gaps.csv", "Fare"): (1, 2)}
    summary = {(r.file_name, r.column_name): r for r in numeric_summary_by_file(spark, folder).collect()}
    assert summary[("clean.csv", "Age")].mean == 25.0 and summary[("gaps.csv", "Age")].mean == 0.0
    assert summary[("gaps.csv", "Fare")].n == 2 and summary[("gaps.csv", "Fare")].max == 5.0


def test_numbers_and_quotes_are_checked_strictly(spark):
    # Made-up records, each with one thing to find.
    lines = {
        2: ("valid", '1,3,"A, B",male,22.5,1,0,T1,7e1,,S'),
        3: ("valid", "2,3,A,male,,1,0,T1,NaN,,"),
        4: ("bad_number", "3,3,A,male,22d,1,0,T1,7,,S"),
        5: ("bad_number", "4,3,A,male, 22,1,0,T1,7,,S"),
        6: ("bad_number", "5,3,A,male,22,1,0,T1,0x1p3,,S"),
        7: ("bad_number", "6,99999999999,A,male,22,1,0,T1,7,,S"),
        8: ("field_count", '7,3,"A, B,male,22,1,0,T1,7,,S'),
        9: ("field_count", "8,3,A,male,22,1,0,T1,7,,S,"),
    }
    numbered = spark.createDataFrame([("f.csv", n, line) for n, (_, line) in lines.items()], "file_name string, line_no int, line string")
    assert {r.line_no: r.kind for r in classify(numbered).collect()} == {n: kind for n, (kind, _) in lines.items()}
    assert sorted(r.PassengerId for r in parse_records(numbered).collect()) == [1, 2]


def test_latest_record_of_each_passenger(spark, tmp_path):
    # Made-up deliveries: the second file comes later, and its last record is broken.
    rows = [
        ("a.csv", 1, "header", 1), ("a.csv", 2, "1,3,Old,male,22,1,0,T1,7,C1,S", 1), ("a.csv", 3, "2,3,Only,male,22,1,0,T1,7,,S", 1),
        ("b.csv", 1, "header", 2), ("b.csv", 2, "1,3,Tied,male,22,1,0,T1,7,,S", 2), ("b.csv", 3, "1,3,New,male,,1,0,T1,7,,S", 2), ("b.csv", 4, "2,x,Bad,male,22,1,0,T1,7,,S", 3),
    ]
    table = spark.createDataFrame(rows, "file_name string, line_no int, line string, at long").selectExpr("file_name", "line_no", "line", "timestamp_seconds(at) AS received_at")
    table.write.parquet(str(tmp_path / "manifest_lines.parquet"))
    got = latest_manifest_records(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted((r.PassengerId, r.Name, r.Age, r.Cabin, r.file_name, r.line_no, r.record_count) for r in got) == [(1, "New", None, None, "b.csv", 3, 3), (2, "Only", 22.0, None, "a.csv", 3, 1)]
