"""Streaming jobs: any batching and a stop and restart give the batch result."""

import os

import pytest

from centroidal.operators.assign import assign
from centroidal.plans.common import with_line_vector
from centroidal.plans.lines import invalid_reason_counts_by_site
from centroidal.plans.scoring import score_lines_with_run, site_cluster_mix
from centroidal.streaming import jobs as streams
from tests.compare import norm


def landing(spark, small_dir, folder, parts=4):
    """Split the landed lines into files in landing order; return their paths."""
    lines = spark.read.parquet(f"{small_dir}/energy_lines.parquet")
    ordered = lines.orderBy("landed_at", "file_path", "line_no").collect()
    size = len(ordered) // parts + 1
    paths = []
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        path = os.path.join(folder, f"part-{i}")
        spark.createDataFrame(chunk, lines.schema).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def rows(df, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


@pytest.fixture()
def staged(spark, small_dir, tmp_out):
    staging = os.path.join(tmp_out, "staging")
    return landing(spark, small_dir, staging), tmp_out


def _land(paths, folder, upto):
    """Move staged parquet files into the landing folder, one folder per delivery."""
    import shutil

    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"delivery-{i}.parquet")
                if not os.path.exists(target):
                    shutil.copy(os.path.join(p, name), target)


def test_score_lines_restart(spark, small_dir, staged):
    paths, tmp = staged
    land = os.path.join(tmp, "landing")
    out, ck = os.path.join(tmp, "out"), os.path.join(tmp, "ck")
    _land(paths, land, 2)
    first = streams.stream_score_lines(spark, small_dir, output=out, checkpoint=ck, source=land,
                                       max_files_per_trigger=1)
    assert first.count() > 0
    _land(paths, land, 4)
    final = streams.stream_score_lines(spark, small_dir, output=out, checkpoint=ck, source=land,
                                       max_files_per_trigger=1)
    cols = ["file_path", "line_no", "landed_at", "cluster_id", "sq_dist"]
    assert rows(final, cols) == rows(score_lines_with_run(spark, small_dir), cols)


def test_counts_restart(spark, small_dir, staged):
    paths, tmp = staged
    land = os.path.join(tmp, "landing")
    _land(paths, land, 1)
    args = dict(output=os.path.join(tmp, "o1"), checkpoint=os.path.join(tmp, "c1"), source=land,
                max_files_per_trigger=1)
    streams.stream_cluster_counts(spark, small_dir, **args)
    streams.stream_invalid_line_counts(spark, small_dir, output=os.path.join(tmp, "o2"),
                                       checkpoint=os.path.join(tmp, "c2"), source=land)
    _land(paths, land, 4)
    counts = streams.stream_cluster_counts(spark, small_dir, **args)
    invalid = streams.stream_invalid_line_counts(spark, small_dir, output=os.path.join(tmp, "o2"),
                                                 checkpoint=os.path.join(tmp, "c2"), source=land)
    mix = site_cluster_mix(spark, small_dir).select("site", "cluster_id", "lines")
    assert rows(counts, ["site", "cluster_id", "lines"]) == rows(mix, ["site", "cluster_id", "lines"])
    batch = invalid_reason_counts_by_site(spark, small_dir).select("site", "reason", "lines")
    assert rows(invalid, ["site", "reason", "lines"]) == rows(batch, ["site", "reason", "lines"])


def test_ingest_restart_matches_batch(spark, small_dir, staged):
    from centroidal.plans import sql
    from tests.compare import diff

    paths, tmp = staged
    land = os.path.join(tmp, "landing")
    args = dict(output=os.path.join(tmp, "o"), checkpoint=os.path.join(tmp, "c"), source=land)
    _land(paths, land, 3)
    streams.ingest_landed_files(spark, small_dir, **args)
    _land(paths, land, 4)
    final = streams.ingest_landed_files(spark, small_dir, **args)
    assert diff(final, sql.load("ingest_landed_files"), small_dir) is None


def test_alerts_parse_each_line_a_few_times(spark):
    rows = [("a", i, "site", "\t".join(str(i * 100 + j) for j in range(10))) for i in range(3)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, site string, value string")
    centroids = [[float(j)] * 10 for j in range(6)]
    designs = with_line_vector(lines)
    far = streams.far_designs(designs, centroids, 2500.0)
    expected = assign(designs, centroids).filter("sq_dist > 2500D").select(far.columns)
    assert sorted(far.collect()) == sorted(expected.collect()) and far.count() == 2
    plan = far._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") < 60
