"""Refreshes of a stored run: new files enter once, and only after the stored set."""

import datetime as dt
import os

import numpy as np
import pytest

from centroidal.plans.refresh import refresh_clusters, refreshed_points
from centroidal.schema import FILE_ORDER, LINE_SCHEMA, SNAPSHOT_SCHEMA
from centroidal.sources.points import group_columns

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def day(n):
    return DAY + dt.timedelta(days=n)


def made_lines(path, n, values):
    """Made-up lines whose ten fields hold one number."""
    return [(path, i, "site_0001", day(n), "\t".join([str(v)] * 10)) for i, v in enumerate(values, 1)]


@pytest.fixture()
def folder(spark, tmp_out):
    def write(lines):
        spark.createDataFrame(lines, LINE_SCHEMA).write.mode("overwrite").parquet(f"{tmp_out}/energy_lines.parquet")

    points = [(i, f"row{i}", *[float(v)] * 10) for i, v in enumerate([0, 1, 10, 11], 1)]
    schema = "row_id long, row_key string, " + ", ".join(f"{c} double" for c in FILE_ORDER)
    group_columns(spark.createDataFrame(points, schema)).write.parquet(f"{tmp_out}/point_rows.parquet")
    stored = [("run", i, j, [float(c)] * 10, 2, day(5)) for i in (0, 1) for j, c in enumerate((0.5, 10.5))]
    spark.createDataFrame(stored, SNAPSHOT_SCHEMA).write.parquet(f"{tmp_out}/centroid_snapshots.parquet")
    return tmp_out, write


def test_new_files_enter_once(spark, folder):
    path, write = folder
    out = os.path.join(path, "out")
    old = made_lines("old", 4, [50]) + made_lines("old", 7, [60])  # only delivered again
    first = made_lines("a", 6, [2, "bad", 12]) + made_lines("a", 8, [3, "bad", 12])
    write(old + first)
    rows = refresh_clusters(spark, path, output=out).orderBy("cluster_id").collect()
    assert [(r.n, r.added, round(r.centroid[0], 9)) for r in rows] == [(3, 1, round(4 / 3, 9)), (3, 1, 11.0)]
    assert np.allclose([r.moved for r in rows], [(4 / 3 - 0.5) * 10 ** 0.5, 0.5 * 10 ** 0.5])
    points = refreshed_points(spark, path, out, "run").orderBy("row_id").collect()
    assert [(p.row_key, p.Property.Y2) for p in points][4:] == [("row5", 3.0), ("row7", 12.0)]
    # A later refresh takes only what has landed since.
    rows = refresh_clusters(spark, path, output=out).collect()
    assert sorted((r.n, r.added, r.moved) for r in rows) == [(3, 0, 0.0), (3, 0, 0.0)]
    write(old + first + made_lines("b", 9, [1]))
    rows = refresh_clusters(spark, path, output=out).orderBy("cluster_id").collect()
    assert [(r.n, r.added) for r in rows] == [(4, 1), (3, 0)]
    assert refreshed_points(spark, path, out, "run").count() == 7


def test_a_run_without_a_complete_set(spark, folder):
    path, write = folder
    write(made_lines("a", 6, [1]))
    with pytest.raises(ValueError):
        refresh_clusters(spark, path, run_id="other")
