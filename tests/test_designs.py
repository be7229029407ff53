"""Repaired points, load estimates and the agreement of runs."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.operators.repair import repair_points
from centroidal.plans.fits import load_by_design_cluster
from centroidal.plans.runs import adjusted_rand_index, run_agreement
from centroidal.schema import FILE_ORDER, GROUPS, VECTOR_ORDER
from centroidal.sources.points import group_columns


def test_repair_fills_only_what_is_missing(spark):
    rng = random.Random(3)
    odd = [None, math.nan, math.inf, -math.inf]
    rows = [(i, f"row{i}", *[rng.choice(odd) if rng.random() < i / 40 else rng.uniform(-5, 5) for _ in FILE_ORDER])
            for i in range(41)]
    schema = "row_id long, row_key string, " + ", ".join(f"{c} double" for c in FILE_ORDER)
    centroids = [[rng.uniform(-5, 5) for _ in VECTOR_ORDER] for _ in range(4)]
    centroids.append(centroids[1])
    points = group_columns(spark.createDataFrame(rows, schema)).withColumn(
        "Area", F.when(F.col("row_id") != 7, F.col("Area")))
    repaired = repair_points(points, centroids)
    got = {r.row_id: r for r in repaired.collect()}
    for i, _, *values in rows:
        cells = {c: v for c, v in zip(FILE_ORDER, values)
                 if v is not None and math.isfinite(v) and not (i == 7 and c in GROUPS["Area"])}
        assert got[i].filled == [c for c in FILE_ORDER if c not in cells]
        if not cells:
            assert got[i].cluster_id is None
            continue
        near = min((sum((cells[c] - x) ** 2 for c, x in zip(VECTOR_ORDER, v) if c in cells), j) for j, v in enumerate(centroids))[1]
        assert got[i].cluster_id == near
        assert {c: got[i][c] for c in FILE_ORDER} == dict(zip(VECTOR_ORDER, centroids[near])) | cells
    assert got[40].cluster_id is None
    usable = repaired.filter("cluster_id is not null")
    again = repair_points(group_columns(usable), centroids)
    assert again.select("row_id", *FILE_ORDER).exceptAll(usable.select("row_id", *FILE_ORDER)).count() == 0
    assert again.filter("size(filled) > 0").count() == 0


def test_agreement_ignores_cluster_numbers():
    shared = {(0, 0): 5, (0, 1): 2, (1, 1): 7, (2, 0): 1}
    value = adjusted_rand_index(shared)
    assert 0 < value < 1
    assert value == adjusted_rand_index({(b, 9 - a): n for (a, b), n in shared.items()})
    assert adjusted_rand_index({(0, 3): 4, (1, 2): 6}) == 1
    assert adjusted_rand_index({(0, 0): 1}) == adjusted_rand_index({}) == 1


def test_a_run_agrees_with_itself(spark, small_dir):
    from centroidal.plans.common import resolve_run, snapshots

    run = resolve_run(snapshots(spark, small_dir), None)
    rows = run_agreement(spark, small_dir, run, run).collect()
    assert all(r.cluster_a == r.cluster_b and r.agreement == 1 for r in rows)


@pytest.fixture(scope="module")
def landed(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/energy_lines.parquet").collect()
