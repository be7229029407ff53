"""Fits on the shared tables, with sizes and iteration counts worked out
independently (NumPy and DuckDB) for these inputs."""

import pytest

from centroidal.operators.lloyd import fit
from centroidal.plans.fits import embedding_points, lineitem_points


def test_flagship_embeddings(spark, small_dir):
    pts = embedding_points(spark, small_dir)
    nested = fit(pts, 8)
    assert nested.iterations == 12 and nested.converged
    assert nested.sizes == [57, 63, 62, 58, 82, 50, 63, 65]
    assert nested.history[2].sizes == [60, 60, 59, 62, 78, 52, 61, 68]
    assert fit(pts, 8, rule="l2").iterations == 4


def test_lineitem_ten_columns(spark, small_dir):
    pts = lineitem_points(spark, small_dir)
    seeds = sorted(r.row_id for r in pts.orderBy("row_key").limit(4).collect())
    assert seeds == [1, 10, 100, 1000]
    result = fit(pts, 4)
    assert result.history[2].sizes == [1517, 1176, 1113, 2194]
    assert result.iterations == 46
    assert result.sizes == [1449, 1627, 1459, 1465]
