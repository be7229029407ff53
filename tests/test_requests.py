"""Fit requests run together give what each would give run alone."""

import numpy as np

from centroidal.operators.lloyd import fit
from centroidal.operators.parsing import number_lines
from centroidal.plans.common import table, with_line_vector
from centroidal.plans.jobs import run_fit_requests, validate_fit_requests


def test_requests_match_single_fits(spark, small_dir, tmp_out):
    out = run_fit_requests(spark, small_dir, output=tmp_out)
    got = {}
    for r in out.collect():
        got.setdefault(r.run_id, {})[r.cluster_id] = r
    checked = {r.run_id: r for r in validate_fit_requests(spark, small_dir).collect()}
    requests = {r.run_id: r for r in table(spark, small_dir, "fit_runs").collect()}
    assert all(checked[run].valid for run in got)
    assert not any(run in got for run, r in checked.items() if not r.valid)
    lines = table(spark, small_dir, "energy_lines")
    site_run = next(run for run in sorted(got) if requests[run].site is not None)
    all_run = next(run for run in sorted(got) if requests[run].site is None)
    for run in (site_run, all_run):
        req, spec = requests[run], checked[run]
        if req.site is None:
            pts = with_line_vector(number_lines(lines))
        else:
            pts = with_line_vector(number_lines(lines.filter(lines.site == req.site)))
        alone = fit(pts.select("row_id", "row_key", "features"), spec.k, max_iter=spec.max_iter,
                    tol=spec.tol, rule=spec.stop_rule, order_by=spec.seed_order)
        rows = [got[run][j] for j in range(spec.k)]
        assert [r.n for r in rows] == alone.sizes
        assert {r.iterations for r in rows} == {alone.iterations}
        assert np.allclose([r.centroid for r in rows], alone.centroids, atol=1e-9)


def test_failing_requests_are_reported_and_stop_no_other(spark, small_dir, tmp_out):
    data = f"{tmp_out}/tables"
    lines = table(spark, small_dir, "energy_lines")
    site = lines.groupBy("site").count().orderBy("count", "site").first()["site"]
    lines.filter(lines.site == site).write.parquet(f"{data}/energy_lines.parquet")
    # Made-up requests, one for each way to fail.
    rows = [("good", site, 2, 0.1, "nested"), ("padded", None, 2, 0.1, "\t Nested\n"), ("nan", None, 2, float("nan"), "l2"),
            ("large", site, 10**6, 0.1, "l2"), ("none", site, None, 0.1, "l2"), ("rule", site, 2, 0.1, "other")]
    spark.createDataFrame([(r, s, k, 3, t, rule, "row_key") for r, s, k, t, rule in rows],
                          "run_id string, site string, k int, max_iter int, tol double, stop_rule string, seed_order string"
                          ).write.parquet(f"{data}/fit_runs.parquet")
    got = {r.run_id for r in run_fit_requests(spark, data, output=f"{tmp_out}/fits").collect()}
    assert got == {"good", "padded"}
    rejected = {r.run_id: r.reason for r in spark.read.parquet(f"{tmp_out}/fits/rejected").collect()}
    assert rejected == {"nan": "tol must be a non-negative number", "large": "fewer_lines_than_k",
                        "none": "k_missing", "rule": "bad_stop_rule"}
