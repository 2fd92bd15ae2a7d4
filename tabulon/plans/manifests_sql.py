"""Expected-result SQL (DuckDB dialect) for the jobs over the ``manifest_lines`` table."""

from __future__ import annotations

LATE_MANIFEST_LINES = """SELECT file_name,
  strptime(regexp_extract(file_name, 'manifest_(\\d{8})', 1), '%Y%m%d')::DATE AS sailing_date,
  count_if(received_at >= (strptime(regexp_extract(file_name, 'manifest_(\\d{8})', 1), '%Y%m%d')::DATE + 2)::TIMESTAMP AT TIME ZONE 'UTC')::BIGINT AS late_lines,
  count(*)::BIGINT AS line_count
FROM manifest_lines GROUP BY file_name HAVING late_lines > 0"""
