"""Every table job against its expected-result SQL, on the smallest sample and on dirty data."""

from __future__ import annotations

import os

import pytest

from tabulon.plans import  passengers, vectors
from tests.sqlcheck import duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, duck(folder)


def test_approximate_spearman_close_to_exact(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    exact = {(r.i, r.j): r.spearman for r in vectors.spearman_vector_rows(spark, folder).collect()}
    for r in vectors.spearman_vector_rows_approx(spark, folder).collect():
        e = exact[(r.i, r.j)]
        assert (e != e and r.spearman != r.spearman) or abs(r.spearman - e) <= 0.01


def test_approximate_distinct_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    con = duck(folder)
    for r in passengers.approx_distinct_passengers(spark, folder).collect():
        exact = con.execute(f'SELECT count(DISTINCT "{r.column_name}") FROM passengers').fetchone()[0]
        assert abs(r.approx_distinct - exact) <= max(1, 0.05 * exact), r
