"""A stopped run, resumed from its stored iterations, ends where an
uninterrupted fit ends; resuming again changes nothing."""

import datetime as dt

import numpy as np

from centroidal.operators.lloyd import fit
from centroidal.plans.common import point_vectors
from centroidal.plans.jobs import resume_stopped_run
from centroidal.schema import FILE_ORDER, SNAPSHOT_SCHEMA
from centroidal.sources.points import group_columns


def test_resume_reaches_uninterrupted_fit(spark, small_dir, tmp_out):
    data = f"{tmp_out}/tables"
    spark.read.parquet(f"{small_dir}/point_rows.parquet").write.parquet(f"{data}/point_rows.parquet")
    pts = point_vectors(spark, data)
    when = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    stored = []

    def keep(sets):
        for _, (iteration, cents, sizes) in sets.items():
            stored.extend(("fr-00001", iteration, j, c, sizes[j], when) for j, c in enumerate(cents))

    partial = fit(pts, 3, max_iter=3, on_iteration=keep)
    # The run stopped while it stored its third iteration.
    stored = [r for r in stored if r[1] < 3 or r[2] == 0]
    stored.extend(("fr-00001", 0, j, c, None, when) for j, c in enumerate(partial.seeds))
    spark.createDataFrame(stored, SNAPSHOT_SCHEMA).write.parquet(f"{data}/centroid_snapshots.parquet")
    # A made-up request row for the stopped run; defaults apply to its nulls.
    spark.createDataFrame(
        [("fr-00001", None, 3, None, None, "nested", "row_key", when, "stopped")],
        "run_id string, site string, k int, max_iter int, tol double, stop_rule string, "
        "seed_order string, submitted_at timestamp, status string",
    ).write.parquet(f"{data}/fit_runs.parquet")

    whole = fit(pts, 3)
    assert whole.iterations > 3
    store = f"{tmp_out}/store"
    first = sorted(resume_stopped_run(spark, data, "fr-00001", store=store).collect(), key=lambda r: r.cluster_id)
    assert [r.n for r in first] == whole.sizes
    assert {r.iterations for r in first} == {whole.iterations}
    assert {r.converged for r in first} == {whole.converged}
    assert np.allclose([r.centroid for r in first], whole.centroids, atol=1e-9)
    assert spark.read.parquet(store).select("iteration").distinct().count() == whole.iterations - 2

    second = sorted(resume_stopped_run(spark, data, "fr-00001", store=store).collect(), key=lambda r: r.cluster_id)
    assert [r.n for r in second] == [r.n for r in first]
    assert [r.iterations for r in second] == [r.iterations for r in first]
    assert np.allclose([r.centroid for r in second], [r.centroid for r in first], atol=0.0)
    third = resume_stopped_run(spark, data, "fr-00001", store=store).collect()
    assert {r.iterations for r in third} == {whole.iterations}


def test_resume_with_a_negative_tolerance_runs_to_the_cap(spark, tmp_out):
    """The only run is not marked as stopped, and no shift meets its tolerance."""
    data = f"{tmp_out}/tables"
    when = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    records = [[float(i % 2 * 50 + i)] * 10 for i in range(12)]
    points = spark.createDataFrame([(i, f"row{i}", *r) for i, r in enumerate(records, 1)], ["row_id", "row_key", *FILE_ORDER])
    group_columns(points).write.parquet(f"{data}/point_rows.parquet")
    spark.createDataFrame([("fr-00001", 0, j, records[j], None, when) for j in range(2)], SNAPSHOT_SCHEMA).write.parquet(
        f"{data}/centroid_snapshots.parquet")
    # A made-up request.
    spark.createDataFrame(
        [("fr-00001", None, 2, 9, -0.5, "nested", "row_key", when, "failed")],
        "run_id string, site string, k int, max_iter int, tol double, stop_rule string, "
        "seed_order string, submitted_at timestamp, status string",
    ).write.parquet(f"{data}/fit_runs.parquet")
    rows = sorted(resume_stopped_run(spark, data).collect())
    assert [(r.cluster_id, r.n, r.iterations, r.converged) for r in rows] == [(0, 6, 9, False), (1, 6, 9, False)]
    assert [r.centroid[0] for r in rows] == [5.0, 56.0]
