"""Expected-result SQL (DuckDB dialect) for the vector jobs in :mod:`tabulon.plans.vectors`."""

from __future__ import annotations

from tabulon.plans.passengers_sql import METRICS_SQL, _pearson_long, _ranked, chi_square_sql


def _dense(size: int) -> str:
    """Dense list of a ``<type, size, indices, values>`` vector; DuckDB lists start at 1."""
    return (
        "CASE WHEN features.type = 1 THEN features.values "
        f"ELSE list_transform(range({size}), lambda s: coalesce(features.values[list_position(features.indices, s)], 0.0)) END"
    )


DENSIFY_VECTOR_ROWS = f"SELECT vec_id, {_dense(12)} AS features FROM vector_rows"
DENSIFY_LABELED_POINTS = f"SELECT point_id, label, {_dense(5)} AS features FROM labeled_points"

_VECTOR_LONG = f"SELECT vec_id AS rid, unnest(range(12)) AS i, unnest({_dense(12)}) AS x FROM vector_rows"
_POINT_LONG = f"SELECT point_id AS rid, unnest(range(5)) AS i, unnest({_dense(5)}) AS x FROM labeled_points"

VECTOR_SLOT_SUMMARY = f"""SELECT i::INT AS slot,
  {METRICS_SQL}
FROM ({_VECTOR_LONG}) GROUP BY i ORDER BY i"""

PEARSON_VECTOR_ROWS = _pearson_long(_VECTOR_LONG, None)
SPEARMAN_VECTOR_ROWS = _pearson_long(_ranked(_VECTOR_LONG), None).replace("AS pearson", "AS spearman")
CORRELATE_VECTOR_ROWS = f"""SELECT p.i, p.j, p.pearson, s.spearman
FROM ({PEARSON_VECTOR_ROWS}) p JOIN ({SPEARMAN_VECTOR_ROWS}) s USING (i, j)"""

PEARSON_LABELED_POINTS = _pearson_long(_POINT_LONG, None)
SPEARMAN_LABELED_POINTS = _pearson_long(_ranked(_POINT_LONG), None).replace("AS pearson", "AS spearman")

_POINT_CELLS = f"SELECT unnest(range(5)) AS f, unnest({_dense(5)}) AS v, label FROM labeled_points"

CHI_SQUARE_LABELED_POINTS = chi_square_sql(_POINT_CELLS)

CONTINGENCY_COUNTS_LABELED_POINTS = f"""SELECT f::INT AS feature_index, v AS value, label, count(*)::BIGINT AS count
FROM ({_POINT_CELLS}) GROUP BY f, v, label"""
