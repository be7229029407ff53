"""Scores and load drivers of stored runs, and customer segments, against NumPy."""

import math
import os

import numpy as np
import pytest

from centroidal.plans import runs
from centroidal.plans.common import resolve_run, snapshots
from centroidal.plans.customers import segment_customers
from centroidal.plans.runs import least_squares, load_drivers_by_cluster, publish_best_run
from centroidal.schema import DESIGN_ORDER, VECTOR_ORDER
from tests.test_fit_values import numpy_fit, stored, valid


def test_the_best_run_is_published(spark, small_dir, tmp_out, stored):
    x, sets = valid(stored, VECTOR_ORDER), runs.latest_sets(snapshots(spark, small_dir))
    out = os.path.join(tmp_out, "published")
    rows = {r.run_id: r for r in publish_best_run(spark, small_dir, out).collect()}
    assert rows.keys() == sets.keys()
    for run, centroids in sets.items():
        d = np.sort(np.sqrt(((x[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)), axis=1)
        assert rows[run].k == len(centroids) and math.isclose(rows[run].mean_sq_dist, (d[:, 0] ** 2).mean(), rel_tol=1e-9)
        if len(centroids) == 1:
            assert rows[run].score is None
        else:
            score = np.where(d[:, 1] > 0, 1 - d[:, 0] / np.where(d[:, 1] > 0, d[:, 1], 1), 0).mean()
            assert math.isclose(rows[run].score, score, rel_tol=1e-9)
    (best,) = [r for r in rows.values() if r.published]
    assert best.score == max(r.score for r in rows.values() if r.score is not None)
    assert [r.centroid for r in spark.read.parquet(out).orderBy("cluster_id").collect()] == sets[best.run_id]


def test_load_drivers_equal_least_squares(spark, small_dir, stored):
    x = valid(stored, VECTOR_ORDER)
    snaps = snapshots(spark, small_dir)
    centroids = np.array(runs.load_set(snaps, resolve_run(snaps, None)))
    label = ((x[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    found = {}
    for r in load_drivers_by_cluster(spark, small_dir).collect():
        found.setdefault((r.cluster_id, r.load), {})[r.column] = r
    assert found.keys() == {(j, load) for j in set(label) for load in ("heating", "cooling")}
    for (j, load), rows in found.items():
        members, y = x[label == j, :8], x[label == j, 8 if load == "heating" else 9]
        design = members - members.mean(axis=0)
        spread = design.std(axis=0)
        used = np.ptp(members, axis=0) > 0
        scaled = design[:, used] / spread[used]
        slopes, _, rank, _ = np.linalg.lstsq(scaled, y - y.mean(), rcond=1e-8)
        r2 = 1 - ((y - y.mean() - scaled @ slopes) ** 2).sum() / ((y - y.mean()) ** 2).sum() if np.ptp(y) else None
        want = iter(slopes / spread[used])
        for c, u in zip(DESIGN_ORDER, used):
            assert rows[c].n == len(y) and rows[c].r2 == (r2 if r2 is None else pytest.approx(r2, abs=1e-7))
            slope = next(want) if u else None
            assert rows[c].slope == (None if slope is None or rank < used.sum() else pytest.approx(slope, rel=1e-5, abs=1e-7))


def test_slopes_that_are_not_unique():
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(2, 50))
    fields = np.stack([a, b, a + b, np.ones(50), 3 * a - b])
    fields -= fields.mean(axis=1, keepdims=True)
    varies = np.array([True, True, True, False, True])
    slopes, r2 = least_squares(fields @ fields.T, varies)
    assert slopes == [None] * 4 and r2 == pytest.approx(1)
    two = [0, 1, 3, 4]
    slopes, r2 = least_squares((fields @ fields.T)[np.ix_(two, two)], varies[two])
    assert slopes == [pytest.approx(3), pytest.approx(-1), None] and r2 == pytest.approx(1)
    assert least_squares(np.zeros((2, 2)), np.array([False, False])) == ([None], None)


def test_customer_segments(spark, small_dir, tmp_out):
    out = os.path.join(tmp_out, "profile")
    got = {r.c_custkey: r for r in segment_customers(spark, small_dir, 3, out).collect()}
    orders = spark.read.parquet(f"{small_dir}/orders.parquet").toPandas()
    known = set(spark.read.parquet(f"{small_dir}/customer.parquet").toPandas()["c_custkey"])
    orders = orders[orders.o_custkey.isin(known) & orders.o_orderdate.notna() & np.isfinite(orders.o_totalprice)]
    habits = orders.groupby("o_custkey").agg(n=("o_totalprice", "size"), spend=("o_totalprice", "sum"), last=("o_orderdate", "max"))
    habits["days"] = (habits["last"].dt.normalize().max() - habits["last"].dt.normalize()).dt.days
    habits = habits.loc[sorted(habits.index, key=lambda c: f"row{c}")]
    x = habits[["n", "spend", "days"]].to_numpy(float)
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    centroids = numpy_fit(x, 3)[-1][4]
    label = ((x[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert got.keys() == set(habits.index)
    for c, j, row in zip(habits.index, label, habits.itertuples()):
        assert (got[c].segment, got[c].orders, got[c].days_since) == (j, row.n, row.days)
        assert math.isclose(got[c].spend, row.spend, rel_tol=1e-12)
    profile = spark.read.parquet(out).collect()
    assert sorted((r.segment, r.customers) for r in profile) == sorted(enumerate(np.bincount(label).tolist()))
