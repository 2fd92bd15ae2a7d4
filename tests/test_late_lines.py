"""Late manifest lines at the exact cut-off, in any session time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from tabulon.plans.manifests import late_manifest_lines

UTC = dt.timezone.utc


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_cutoff_is_midnight_utc_two_days_after_sailing(spark, tmp_path, zone):
    folder = str(tmp_path)
    cutoff = dt.datetime(2026, 3, 10, 0, 0, 0, tzinfo=UTC)
    rows = [
        ("manifest_20260308_0000001.csv", 1, "header", cutoff - dt.timedelta(microseconds=1)),
        ("manifest_20260308_0000001.csv", 2, "a", cutoff),
        ("manifest_20260308_0000001.csv", 3, "b", cutoff + dt.timedelta(days=3)),
        ("manifest_20260309_0000002.csv", 1, "header", cutoff),
        ("manifest_20260309_0000002_resent.csv", 1, "header", cutoff + dt.timedelta(days=1)),
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.createDataFrame(rows, "file_name string, line_no int, line string, received_at timestamp").write.parquet(
        f"{folder}/manifest_lines.parquet"
    )
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r.file_name: (r.sailing_date, r.late_lines, r.line_count) for r in late_manifest_lines(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == {
        "manifest_20260308_0000001.csv": (dt.date(2026, 3, 8), 2, 3),
        "manifest_20260309_0000002_resent.csv": (dt.date(2026, 3, 9), 1, 1),
    }
