"""Approximate jobs stay within their stated error bounds (exact answers from DuckDB)."""

import math

from centroidal.plans import sql
from centroidal.plans.lines import approx_distinct_designs
from centroidal.plans.points import QUANTILES, approx_feature_quantiles
from centroidal.plans.scoring import approx_distance_quantiles_per_cluster
from tests.compare import duck_rows

NAMES = ["q01", "q25", "q50", "q75", "q99"]


def within_rank_window(value, ordered, p):
    n = len(ordered)
    lo = ordered[max(1, math.ceil((p - 0.01) * n)) - 1]
    hi = ordered[min(n, math.ceil((p + 0.01) * n)) - 1]
    return lo <= value <= hi and value in set(ordered)


def test_feature_quantiles(spark, small_dir):
    got = {r["column"]: r for r in approx_feature_quantiles(spark, small_dir).collect()}
    for col in got:
        group = "Area" if col in ("X2", "X3", "X4", "X7", "X8") else "Property"
        rows, _ = duck_rows(f"SELECT {group}.{col} AS x FROM point_rows WHERE isfinite({group}.{col}) ORDER BY 1", small_dir)
        ordered = [r["x"] for r in rows]
        assert got[col]["finite"] == len(ordered)
        values = [got[col][n] for n in NAMES]
        assert values == sorted(values)
        for p, v in zip(QUANTILES, values):
            assert within_rank_window(v, ordered, p), (col, p, v)


def test_distinct_designs(spark, small_dir):
    statement = sql.load("duplicate_value_report").split("SELECT list_transform")[0] + (
        "SELECT site, count(*) AS valid_lines, count(DISTINCT [X1, X2, X3, X4, X5, X6, X7, X8, Y1, Y2]) AS exact "
        "FROM classified WHERE reason IS NULL GROUP BY site")
    exact = {r["site"]: r for r in duck_rows(statement, small_dir)[0]}
    got = approx_distinct_designs(spark, small_dir).collect()
    assert {r.site for r in got} == set(exact)
    for r in got:
        assert r.valid_lines == exact[r.site]["valid_lines"]
        assert r.distinct_designs <= r.valid_lines
        assert abs(r.distinct_designs - exact[r.site]["exact"]) <= 0.05 * exact[r.site]["exact"]


def test_distance_quantiles(spark, small_dir):
    assigned = sql.load("assign_nearest_centroid")
    rows, _ = duck_rows(f"SELECT cluster_id, list(sq_dist ORDER BY sq_dist) AS d FROM ({assigned}) GROUP BY 1", small_dir)
    exact = {r["cluster_id"]: r["d"] for r in rows}
    for r in approx_distance_quantiles_per_cluster(spark, small_dir).collect():
        ordered = exact[r.cluster_id]
        assert r.n == len(ordered) and r.p50 <= r.p90
        assert within_rank_window(r.p50, ordered, 0.5) and within_rank_window(r.p90, ordered, 0.9)
