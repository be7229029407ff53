"""Operator semantics: ties, empty clusters, stop rule, parsing, numbering."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.functions.numbers import invalid_reason, parsed_fields
from centroidal.operators.assign import assign
from centroidal.operators.lloyd import fit
from centroidal.operators.numbering import with_row_keys
from centroidal.operators.shift import centroid_shift, l2_shift, nested_shift
from centroidal.operators.update import update_centroids
from centroidal.sources.centroids import centroid_frame
from centroidal.sources.union import union_sources


def points_1d(spark, values):
    rows = [(i + 1, f"row{i + 1}", [float(v)]) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "row_id bigint, row_key string, features array<double>")


@pytest.mark.parametrize(
    "values,k,max_iter,iterations,converged,final,sizes",
    [
        ([0, 1, 10, 11], 2, 100, 3, True, [0.5, 10.5], [2, 2]),
        ([0, 1, 10, 11], 2, 1, 1, False, [0, 22 / 3], [1, 3]),
        ([0, 2, 1], 2, 100, 2, True, [0.5, 2], [2, 1]),
        ([0, 0, 9], 2, 100, 3, True, [9, 0], [1, 2]),
        ([5, 5, 5], 2, 100, 1, True, [5, 5], [3, 0]),
        ([0, 1, 20, 10, 11, 11, 11], 3, 100, 3, True, [0.5, 5.5, 12.6], [2, 0, 5]),
    ],
)
def test_one_dimensional_cases(spark, values, k, max_iter, iterations, converged, final, sizes):
    result = fit(points_1d(spark, values), k, max_iter=max_iter)
    assert result.iterations == iterations
    assert result.converged is converged
    assert [c[0] for c in result.centroids] == pytest.approx(final)
    assert result.sizes == sizes


@pytest.mark.parametrize("values,k", [([0, 0, 9], 2), ([5, 5, 5], 2), ([0, 1, 20, 10, 11, 11, 11], 3)])
def test_empty_cluster_can_fail(spark, values, k):
    with pytest.raises(ValueError):
        fit(points_1d(spark, values), k, on_empty="error")


@pytest.mark.parametrize("k", [0, 5])
def test_k_out_of_range(spark, k):
    with pytest.raises(ValueError):
        fit(points_1d(spark, [1, 2, 3, 4]), k)


@pytest.mark.parametrize(
    "new,shift,converged",
    [([3, 4], 4.358899, False), ([4, 3], 3.605551, False), ([0.05, 0], 0.223607, False),
     ([0, 0.05], 0.05, True), ([0.1], 0.1, True), ([1e-16] + [0] * 7, 0.749894, False)],
)
def test_nested_shift(spark, new, shift, converged):
    moves = [v * v for v in new]
    assert round(nested_shift(moves), 6) == shift
    old = centroid_frame(spark, [[0.0] for _ in new]).select("cluster_id", "centroid")
    fresh = centroid_frame(spark, [[float(v)] for v in new]).select("cluster_id", "centroid")
    rows = centroid_shift(old, fresh, "nested", 0.1).collect()
    assert len(rows) == len(new)
    assert all(round(r.shift, 6) == shift and r.converged is converged for r in rows)


def test_l2_shift_is_order_free():
    assert l2_shift([9, 16]) == l2_shift([16, 9]) == 5.0
    assert nested_shift([9, 16]) != nested_shift([16, 9])


def test_assignment_ties_go_to_lowest_id(spark):
    pts = points_1d(spark, [1.0, 0.0, 2.0])
    got = {r.row_id: (r.cluster_id, r.sq_dist) for r in assign(pts, [[0.0], [2.0], [0.0]]).collect()}
    assert got == {1: (0, 1.0), 2: (0, 0.0), 3: (1, 0.0)}


def test_update_keeps_empty_cluster(spark):
    pts = points_1d(spark, [0.0, 1.0])
    assigned = assign(pts, [[0.0], [100.0]])
    rows = {r.cluster_id: r for r in update_centroids(assigned, [[0.0], [100.0]]).collect()}
    assert rows[0].n == 2 and rows[0].centroid == [0.5]
    assert rows[1].n == 0 and rows[1].centroid == [100.0]


# Malformed lines made up for the test; each is one altered design record.
GOOD = "0.9\t500\t300\t100\t7\t2\t0.0\t0\t20\t24"
LINES = {
    GOOD: None,
    GOOD + "\t\t": None,
    GOOD + "\textra field": None,
    " 0.9 \t500\t300\t100\t7\t2\t0.0\t0\t20\t24": None,
    "1e2\t+500\t300.\t.5\t7\t2\t0.0\t0\t20\t24": None,
    "": "blank",
    "\t\t\t\t\t\t\t\t\t": "blank",
    "0.9\t500\t300\t100\t7\t2\t0.0\t0\t20": "too_few_fields",
    "X1\tX2\tX3\tX4\tX5\tX6\tX7\tX8\tY1\tY2": "bad_number",
    "0.9\t500\t\t100\t7\t2\t0.0\t0\t20\t24": "bad_number",
    "0.9\t500 1\t300\t100\t7\t2\t0.0\t0\t20\t24": "bad_number",
    "0,9\t500\t300\t100\t7\t2\t0.0\t0\t20\t24": "bad_number",
    "NaN\t500\t300\t100\t7\t2\t0.0\t0\t20\t24": "bad_number",
    "−0.9\t500\t300\t100\t7\t2\t0.0\t0\t20\t24": "bad_number",
    "０.9\t500\t300\t100\t7\t2\t0.0\t0\t20\t24": "bad_number",
    "0.9 \t500\t300\t100\t7\t2\t0.0\t0\t20\t24": "bad_number",
    "1e400\t500\t300\t100\t7\t2\t0.0\t0\t20\t24": "not_finite",
}


def test_line_reasons(spark):
    df = spark.createDataFrame([(v,) for v in LINES], "value string")
    got = {r.value: r.reason for r in df.select("value", invalid_reason("value").alias("reason")).collect()}
    assert got == LINES


def test_parsed_values(spark):
    df = spark.createDataFrame([("1e2\t+500\t300.\t.5\t7\t2\t0.0\t0\t20\t24",)], "value string")
    row = df.select(*[p.alias(f"c{i}") for i, p in enumerate(parsed_fields("value"))]).first()
    assert list(row) == [100.0, 500.0, 300.0, 0.5, 7.0, 2.0, 0.0, 0.0, 20.0, 24.0]


def test_numbering_is_dense_across_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b"), F.col("id"))
    numbered = with_row_keys(df, ["a", "b", "id"])
    rows = numbered.select("row_id", "row_key", "a", "b", "id").collect()
    assert sorted(r.row_id for r in rows) == list(range(1, 5001))
    assert all(r.row_key == f"row{r.row_id}" for r in rows)
    expected = sorted(rows, key=lambda r: (r.a, r.b, r.id))
    assert [r.row_id for r in expected] == list(range(1, 5001))


def test_numbering_with_many_pieces_and_nulls(spark, monkeypatch):
    from centroidal.operators import numbering

    df = spark.createDataFrame([(g, x) for g in (None, "a", "b", "c") for x in (None, 2, 1)] * 2, "g string, x int")
    few = sorted(tuple(r) for r in with_row_keys(df, ["x"], pieces=[F.col("g")]).select("row_id", "g", "x").collect())
    monkeypatch.setattr(numbering, "FEW_PIECES", 2)
    many = sorted(tuple(r) for r in with_row_keys(df, ["x"], pieces=[F.col("g")]).select("row_id", "g", "x").collect())
    assert few == many == [(i, g, x) for i, (g, x) in enumerate(
        [(g, x) for g in (None, "a", "b", "c") for x in (None, None, 1, 1, 2, 2)], 1)]


def test_numbering_within_groups(spark):
    df = spark.createDataFrame([("s1", 3), ("s2", 1), ("s1", 1), ("s1", 2), ("s2", 5)], "g string, x int")
    got = sorted((r.g, r.x, r.row_id) for r in with_row_keys(df, ["x"], partition_by=["g"]).collect())
    assert got == [("s1", 1, 1), ("s1", 2, 2), ("s1", 3, 3), ("s2", 1, 1), ("s2", 5, 2)]


def test_union_sources_prunes(spark):
    a = spark.createDataFrame([(1, "x")], "id int, s string")
    b = spark.createDataFrame([(2.0,)], "v double")
    only_a = union_sources({"a": a, "b": b}, ["a"])
    assert [(r.source_table, r.id) for r in only_a.collect()] == [("a", 1)]
    with pytest.raises(ValueError):
        union_sources({"a": a}, [])


def numpy_lloyd(x, k, tol=0.1, max_iter=100):
    """Independent NumPy version: first-k seeds, nested shift, exact keep for empty clusters."""
    cents = x[:k].copy()
    for it in range(1, max_iter + 1):
        d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        new = cents.copy()
        for j in range(k):
            if (lab == j).any():
                new[j] = x[lab == j].mean(axis=0)
        s = 0.0
        for m in ((new - cents) ** 2).sum(axis=1):
            s = math.sqrt(s + m)
        cents = new
        if s <= tol:
            return cents, np.bincount(lab, minlength=k), it
    return cents, np.bincount(lab, minlength=k), max_iter


def test_matches_numpy_version(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(c, 1.0, size=(60, 3)) for c in (0, 6, 12)])
    rows = [(i + 1, f"row{i + 1:04d}", [float(v) for v in p]) for i, p in enumerate(x)]
    pts = spark.createDataFrame(rows, "row_id bigint, row_key string, features array<double>")
    result = fit(pts, 3, max_iter=50)
    cents, sizes, iterations = numpy_lloyd(x, 3, max_iter=50)
    assert result.iterations == iterations
    assert result.sizes == list(sizes)
    assert np.allclose(result.centroids, cents, atol=1e-9)
    # The same fit on a repartitioned input gives the same answer.
    again = fit(pts.repartition(3), 3, max_iter=50)
    assert again.iterations == iterations and again.sizes == result.sizes
    # Sum of squares never rises between updates.
    sse = [h.sse for h in result.history]
    assert all(b <= a + 1e-9 for a, b in zip(sse, sse[1:]))


def test_shared_runs_match_separate_fits(spark):
    from centroidal.operators.lloyd import Lloyd, RunSpec

    rng = np.random.default_rng(9)
    x = np.vstack([rng.normal(c, 1.5, size=(40, 2)) for c in (0, 5, 10)])
    rows = [(i + 1, f"row{i + 1:04d}", [float(v) for v in p]) for i, p in enumerate(x)]
    pts = spark.createDataFrame(rows, "row_id bigint, row_key string, features array<double>")
    seeds = {k: [list(map(float, x[j])) for j in range(k)] for k in (1, 2, 3)}
    engine = Lloyd(pts, width=2, shared=True)
    try:
        together = engine.run(seeds, {k: RunSpec(k) for k in seeds})
    finally:
        engine.close()
    for k in seeds:
        alone = fit(pts, k)
        assert together[k].iterations == alone.iterations
        assert together[k].sizes == alone.sizes
        assert np.allclose(together[k].centroids, alone.centroids, atol=1e-9)


def test_oversampled_seeds_cover_all_groups(spark):
    from centroidal.operators.seeding import oversampled

    points = spark.range(4000).select(
        F.col("id").alias("row_id"),
        F.array((F.col("id") % 20 * 100 + F.col("id") / 4000), F.lit(1.0)).alias("features"))
    seeds = oversampled(points, 20, seed=4)
    assert seeds == oversampled(points.repartition(5), 20, seed=4)
    assert sorted(int(s[0] // 100) for s in seeds) == list(range(20))
    with pytest.raises(ValueError):
        oversampled(points.limit(3), 4, seed=1)
