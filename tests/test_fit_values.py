"""Registered fits against an independent NumPy fit of the same stored points."""

import math

import numpy as np
import pytest

from centroidal.plans import fits
from centroidal.schema import FILE_ORDER, VECTOR_ORDER

K = 4


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    """All stored rows in seeding order, as one column per field."""
    rows = spark.read.parquet(f"{small_dir}/point_rows.parquet").select("row_id", "row_key", "Area.*", "Property.*").toPandas()
    return rows.sort_values("row_key").reset_index(drop=True)


def valid(stored, columns):
    x = stored[columns].to_numpy(float)
    return x[np.isfinite(x).all(axis=1)]


def numpy_fit(x, k, rule="nested"):
    """First-k seeds; per update its sizes, sum of squares, shifts and centroids."""
    centroids, updates = x[:k].copy(), []
    while len(updates) < 100:
        distance = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        label = distance.argmin(axis=1)
        new = np.array([x[label == j].mean(axis=0) if (label == j).any() else centroids[j] for j in range(k)])
        moves = ((new - centroids) ** 2).sum(axis=1)
        nested = 0.0
        for m in moves:
            nested = math.sqrt(nested + m)
        updates.append((np.bincount(label, minlength=k), distance.min(axis=1).sum(), nested, math.sqrt(moves.sum()), new, label))
        centroids = new
        if (nested if rule == "nested" else updates[-1][3]) <= 0.1:
            break
    return updates


def check_fit(frame, updates):
    rows = sorted(frame.collect(), key=lambda r: r.cluster_id)
    assert [r.n for r in rows] == updates[-1][0].tolist()
    assert {r.iterations for r in rows} == {len(updates)}
    assert np.allclose([r.centroid for r in rows], updates[-1][4], rtol=1e-9, atol=1e-7)
    return rows


def test_nested_and_l2_fits(spark, small_dir, stored):
    x = valid(stored, VECTOR_ORDER)
    check_fit(fits.fit_centroids_nested(spark, small_dir, k=K), numpy_fit(x, K))
    check_fit(fits.fit_centroids_l2(spark, small_dir, k=K), numpy_fit(x, K, "l2"))


def test_area_fit_ignores_the_other_family(spark, small_dir, stored):
    check_fit(fits.fit_area_family_only(spark, small_dir, k=K), numpy_fit(valid(stored, VECTOR_ORDER[:5]), K))


def test_standardized_fit(spark, small_dir, stored):
    x = valid(stored, VECTOR_ORDER)
    mean, sd = x.mean(axis=0), x.std(axis=0)
    updates = numpy_fit((x - mean) / np.where(sd > 0, sd, 1), K)
    rows = check_fit(fits.standardized_fit(spark, small_dir, k=K), updates)
    assert np.allclose([r.centroid_raw for r in rows], updates[-1][4] * sd + mean, rtol=1e-6)


def test_sum_of_squares_for_each_k(spark, small_dir, stored):
    x = valid(stored, VECTOR_ORDER)
    rows = {r.k: r for r in fits.k_sweep_inertia(spark, small_dir).collect()}
    assert sorted(rows) == list(range(1, 11))
    for k, r in rows.items():
        updates = numpy_fit(x, k)
        distance = ((x[:, None] - updates[-1][4][None]) ** 2).sum(axis=2)
        assert r.iterations == len(updates) and math.isclose(r.sse, distance.min(axis=1).sum(), rel_tol=1e-9)
        assert r.empty_clusters == k - len(np.unique(distance.argmin(axis=1)))


def test_trace_and_empty_clusters(spark, small_dir, stored):
    updates = numpy_fit(valid(stored, VECTOR_ORDER), K)
    rows = sorted(fits.convergence_trace(spark, small_dir, k=K).collect(), key=lambda r: r.iteration)
    assert [list(r.sizes) for r in rows] == [u[0].tolist() for u in updates]
    assert np.allclose([(r.sse, r.shift, r.shift_l2) for r in rows], [u[1:4] for u in updates], rtol=1e-7, atol=1e-6)
    empty = {(r.iteration, r.cluster_id) for r in fits.empty_cluster_report(spark, small_dir, k=K).collect()}
    assert empty == {(i, int(j)) for i, u in enumerate(updates, 1) for j in np.flatnonzero(u[0] == 0)}


def test_assignments_and_profile(spark, small_dir, stored):
    whole = stored[np.isfinite(stored[VECTOR_ORDER].to_numpy(float)).all(axis=1)]
    x = whole[VECTOR_ORDER].to_numpy(float)
    last = numpy_fit(x, K)[-1]
    distance = ((x[:, None] - last[4][None]) ** 2).sum(axis=2)
    got = {r.row_id: (r.cluster_id, r.sq_dist) for r in fits.write_assignments(spark, small_dir, k=K).collect()}
    assert {i: c for i, (c, _) in got.items()} == dict(zip(whole["row_id"], distance.argmin(axis=1)))
    assert np.allclose([got[i][1] for i in whole["row_id"]], distance.min(axis=1), rtol=1e-7, atol=1e-6)
    for r in fits.cluster_profile(spark, small_dir, k=K).collect():
        assert r.column in FILE_ORDER
        own = whole[r.column].to_numpy(float)[last[5] == r.cluster_id]
        assert r.n == len(own)
        assert np.allclose((r.min, r.max, r.mean, r.stddev), (own.min(), own.max(), own.mean(), own.std(ddof=1)), rtol=1e-7, atol=1e-9)


def test_design_clusters_report_loads(spark, small_dir, stored):
    whole = stored[np.isfinite(stored[VECTOR_ORDER].to_numpy(float)).all(axis=1)]
    updates = numpy_fit(whole[VECTOR_ORDER[:8]].to_numpy(float), K)
    for r in check_fit(fits.load_by_design_cluster(spark, small_dir, k=K), updates):
        own = whole[updates[-1][5] == r.cluster_id]
        assert np.allclose((r.heating_mean, r.cooling_mean), (own["Y1"].mean(), own["Y2"].mean()))
