"""Spearman correlation from approximate ranks, without shuffling rows.

One aggregate pass builds a quantile sketch of every feature on a fixed
probability grid (plus exact counts of NaN).  The grid, ``features x grid``
numbers, is collected once; each row's rank is then read off it with a
vectorized binary search (an Arrow-batched pandas function, since Spark has
no built-in search in a sorted array), and a second pass computes Pearson
over those ranks.  With a grid of ``g`` points and sketch accuracy ``a`` a value's estimated rank is
off by about ``n / g + n / a`` positions, which moves a correlation by far
less than 0.01 for ``g = 1000``.  Ties stay exact in the limit: a value
spanning many grid points gets the midpoint of the grid points it spans,
which is its average rank.  NaN ranks above every number, all NaNs tied, as
in the exact version.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabulon.functions.literals import double_array
from tabulon.operators.correlation import _feature_frame, _label, _pearson_cells

GRID = 1000
ACCURACY = 10_000


def _grid_ranks(grids: list, finite: list[int], nans: list[int]):
    """Arrow-batched ranks read off each feature's sorted grid with ``numpy.searchsorted``.

    A value's rank is the midpoint of the grid points below it and at or
    below it, scaled to the number of non-NaN rows; NaN takes the shared rank
    above every number.  The grids (features x grid size numbers) travel with
    the function to the tasks.
    """
    d = len(grids)
    schema = StructType([StructField(f"r{k}", DoubleType()) for k in range(d)])

    @F.pandas_udf(schema)
    def rank(batch: pd.DataFrame) -> pd.DataFrame:
        out = {}
        for k in range(d):
            x = batch.iloc[:, k].to_numpy(dtype=float)
            nan_rank = finite[k] + (nans[k] + 1) / 2.0
            grid = grids[k]
            if grid is None:
                r = np.full(len(x), nan_rank)
            else:
                below = np.searchsorted(grid, x, side="left")
                upto = np.searchsorted(grid, x, side="right")
                r = (below + upto) / (2.0 * len(grid)) * finite[k] + 0.5
                r[np.isnan(x)] = nan_rank
            out[f"r{k}"] = r
        return pd.DataFrame(out)

    return rank


def approx_spearman_matrix(
    df: DataFrame, features, size: int | None = None, grid: int = GRID, accuracy: int = ACCURACY
) -> DataFrame:
    """Approximate Spearman matrix: ``i, j[, feature_i, feature_j], spearman``."""
    wide, xs, names = _feature_frame(df, features, size)
    d = len(xs)
    probs = double_array([(k + 0.5) / grid for k in range(grid)])
    aggs = []
    for k in range(d):
        x = F.col(f"x{k}")
        aggs += [
            F.percentile_approx(F.when(~F.isnan(x), x), probs, F.lit(accuracy)).alias(f"q{k}"),
            F.count_if(F.isnan(x)).alias(f"nan{k}"),
            F.count(x).alias(f"n{k}"),
        ]
    sketch = wide.agg(*aggs).first()
    grids = [np.sort(np.asarray(sketch[f"q{k}"], dtype=float)) if sketch[f"q{k}"] else None for k in range(d)]
    nans = [int(sketch[f"nan{k}"]) for k in range(d)]
    finite = [int(sketch[f"n{k}"]) - nans[k] for k in range(d)]
    rank = _grid_ranks(grids, finite, nans)
    staged = wide.select(rank(F.struct(*[F.col(f"x{k}") for k in range(d)])).alias("r")).select("r.*")
    ranks = [F.col(f"r{k}") for k in range(d)]
    cells = _pearson_cells(staged, ranks).withColumnRenamed("value", "spearman")
    return _label(cells, names, ["spearman"])
