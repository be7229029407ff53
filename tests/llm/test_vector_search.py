"""Searches over embeddings equal a search of all pairs on small tables with odd rows."""

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from centroidal.llm.clusters import clustered
from centroidal.llm.negatives import mined_negatives
from centroidal.llm.search import best_matches

SCHEMA = "label int, extra string, vec_id long, embedding array<float>"


def made_vectors(n, width, seed, ids=True):
    """Made-up unit vectors in a few groups, with copies, ties and unusable rows."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(n):
        v = [c + rng.gauss(0, 0.4) for c in rng.choice(centres)]
        size = math.sqrt(sum(x * x for x in v)) or 1.0
        rows.append((rng.randrange(10), "x", i, [x / size for x in v]))
    copy = rows[20][3]
    for i in range(n, n + 60):  # a large group of equal vectors
        rows.append((rows[20][0], "x", i, copy))
    odd = [None, [0.0] * width, [None] + [1.0] * (width - 1), [float("nan")] * width, [float("inf")] * width,
           [1e30] + [0.0] * (width - 1), [2.0] * (width - 3), []]
    rows += [(3, None, n + 100 + 20 * i, v) for i, v in enumerate(odd)]
    rows += [(None, "x", n + 400, copy), (1, "x", None, copy)]
    return rows


def codes_of(rows, scale, largest=1 << 26):
    """Rows (id, label, integer components) that a search can use, stored as 32-bit numbers first."""
    out = []
    for label, _, i, v in rows:
        if i is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        import numpy as np
        out.append((i, label, [int(max(-largest, min(largest, math.floor(float(np.float32(x)) * scale)))) for x in v]))
    return out


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture(scope="module", params=[0, 1])
def some(request, spark):
    rows = made_vectors(900, 12, request.param)
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture()
def small_shards(monkeypatch):
    """Several shards, blocks and slices even for a few rows."""
    from centroidal.llm import scores
    for name, size in (("SHARD", 300), ("BLOCK", 40), ("SLICE", 20)):
        monkeypatch.setattr(scores, name, size)


def test_matches_equal_all_pairs(some, small_shards):
    rows, table = some
    got = {}
    for r in best_matches(table, F.col("vec_id") % 20 == 0, 7).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    codes = codes_of(rows, 64)
    want = {}
    for q, _, a in codes:
        if q % 20 == 0:
            best = sorted((-dot(a, b), i) for i, _, b in codes if i != q)[:7]
            want[q] = [(n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert {q: sorted(found) for q, found in got.items()} == want


def test_fewer_rows_than_matches(spark):
    table = spark.createDataFrame([(0, "x", i, [1.0, float(i)]) for i in range(4)], SCHEMA)
    got = best_matches(table, F.col("vec_id") == 0, 20).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in got] == [(1, 1, 4096), (2, 2, 4096), (3, 3, 4096)]


def wanted_negatives(rows, positives, negatives):
    codes = [r for r in codes_of(rows, 256) if r[1] is not None]
    out = set()
    for a, label, v in codes:
        if a % 50:
            continue
        scored = sorted((-dot(v, w), i, other) for i, other, w in codes if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [(i, -t) for t, i, other in scored if other != label and 30 * -s <= 100 * -t <= 90 * -s]
            out |= {(a, p, n, i, -s, t) for n, (i, t) in enumerate(fits[:negatives], 1)}
    return out


def test_negatives_equal_all_pairs(some, small_shards):
    rows, table = some
    found = mined_negatives(table, F.col("vec_id") % 50 == 0, positives=4, negatives=6).collect()
    assert {tuple(r) for r in found} == wanted_negatives(rows, 4, 6)
    assert len(found) == len(set(found))


def wanted_clusters(rows, k, rounds, width):
    kept = [(i, v) for i, _, v in codes_of(rows, 256) if len(v) == width]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[j]) for x in zip(*members[j])] if j in members else c
                     for j, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {}
    for _, d, j in found:
        inertia[j] = inertia.get(j, 0) + d
    return {(i, j, d, inertia[j], sum(inertia.values()),
             hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest()) for i, d, j in found}


@pytest.mark.parametrize("k", [1, 9, 2000])
def test_clusters_equal_a_full_search(some, k):
    rows, table = some
    if k == 2000:  # more centroids than vectors
        rows, table = [r for r in rows if r[2] is not None and r[2] < 40], table.filter("vec_id < 40")
    assert {tuple(r) for r in clustered(table, k, 3, width=12).collect()} == wanted_clusters(rows, k, 3, 12)


def test_empty_tables(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert best_matches(table, F.col("vec_id") % 20 == 0).count() == 0
    assert mined_negatives(table, F.col("vec_id") % 100 == 0).count() == 0
    assert clustered(table).count() == 0
