"""Starting centroids.

* First-k seeding: the k points with the smallest order key (``row_key``
  compares bytewise, so row1 < row10 < row100 < row2). No deduplication.
* Distance-weighted seeding: the first seed uniformly at random, each next
  one with probability proportional to its squared distance to the nearest
  seed so far. Each draw is one distributed pass that keeps the point with
  the smallest exponential key ``-ln(u) / w`` (weighted sampling of one item),
  with ``u`` a hash of the point id, the random seed and the draw number, so
  the same seed on the same data gives the same seeds.
* Oversampled seeding: a few passes each draw several points at once by the same
  weights. Every point then counts for its nearest candidate, and k of the candidates
  are drawn by weighted distance on the driver. The number of passes is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from centroidal.operators.assign import nearest_columns
from centroidal.operators.index import CentroidIndex, squared_distances

# Passes of oversampled seeding that draw candidates, and candidates per seed and pass.
DRAWS, PER_SEED = 3, 2


def first_k(points: DataFrame, k: int, order_by: str = "row_key",
            features: str = "features") -> list[tuple]:
    """``[(order value, vector), ...]`` of the first k points; fails below k."""
    if k is None or k < 1:
        raise ValueError("k must be at least 1")
    rows = points.select(order_by, features).orderBy(F.col(order_by).asc()).limit(k).collect()
    if len(rows) < k:
        raise ValueError(f"k={k} exceeds the {len(rows)} valid points")
    return [(r[0], [float(v) for v in r[1]]) for r in rows]


def first_k_per_group(points: DataFrame, group_col: str, ks: Mapping, order_by: str = "row_key",
                      features: str = "features") -> dict:
    """First ``ks[g]`` points of every group ``g`` by ``order_by``.

    The window filter on a literal bound lets Spark cut each group to the
    largest k before the shuffle, so a hot group never moves whole.
    Groups with fewer points than their k are left out of the result.
    """
    kmax = max(ks.values())
    w = Window.partitionBy(group_col).orderBy(F.col(order_by).asc())
    top = (
        points.select(group_col, order_by, features)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= kmax)
        .collect()
    )
    by_group: dict = {}
    for r in top:
        by_group.setdefault(r[group_col], []).append((r["_rn"], r[order_by], r[features]))
    out = {}
    for g, k in ks.items():
        rows = sorted(by_group.get(g, []))[:k]
        if len(rows) == k:
            out[g] = [[float(v) for v in r[2]] for r in rows]
    return out


def _unit_uniform(id_col: str, seed: int, draw: int) -> F.Column:
    """A reproducible uniform number in (0, 1) per point and draw."""
    h = F.xxhash64(F.col(id_col), F.lit(int(seed)), F.lit(int(draw)))
    frac = (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)
    return frac


def _drawn(points: DataFrame, known: Sequence[Sequence[float]], count: int, seed: int, draw: int,
           id_col: str, features: str) -> list[list[float]]:
    """``count`` points drawn with weights of their squared distance to the ``known`` ones."""
    if known:
        _, weight = nearest_columns(features, known)
    else:
        weight = F.lit(1.0)
    key = -F.log(_unit_uniform(id_col, seed, draw)) / F.col("_w")
    rows = points.select(id_col, features, weight.alias("_w")).filter(F.col("_w") > 0).select(
        id_col, features, key.alias("_key")).orderBy("_key", id_col).limit(count).collect()
    return [[float(v) for v in r[features]] for r in rows]


def distance_weighted(points: DataFrame, k: int, seed: int, id_col: str = "row_id",
                      features: str = "features") -> list[list[float]]:
    """k seeds by squared-distance weighting (k passes over the points)."""
    if k is None or k < 1:
        raise ValueError("k must be at least 1")
    seeds = _drawn(points, [], 1, seed, 0, id_col, features)
    if not seeds:
        raise ValueError("no points")
    for draw in range(1, k):
        pick = _drawn(points, seeds, 1, seed, draw, id_col, features)
        if not pick:
            raise ValueError(f"only {len(seeds)} distinct points; cannot draw k={k} seeds")
        seeds += pick
    return seeds


def _drawn_together(points: DataFrame, known: Mapping[int, list], count: int, draw: int,
                    id_col: str, features: str) -> dict[int, list]:
    """As ``_drawn``, for several random seeds in one pass; ``known`` has the points of each seed."""
    seeds = list(known)
    schema = f"seed int, id long, key double, {features} array<double>"

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [CentroidIndex(known[seed]) for seed in seeds]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, xs = batch.column(0).to_numpy(), _coordinates(batch.column(1))
            for nr, index in enumerate(indexes):
                _, weight = index.nearest(xs)
                with np.errstate(divide="ignore"):
                    key = batch.column(nr + 2).to_numpy() / weight
                first = np.lexsort((ids, key))[:count]
                first = first[weight[first] > 0]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(first), nr, np.int32)), pa.array(ids[first]), pa.array(key[first]),
                    pa.array(list(xs[:, first].T), pa.list_(pa.float64()))], names=["seed", "id", "key", features])

    draws = [(-F.log(_unit_uniform(id_col, seed, draw))).alias(f"_e{nr}") for nr, seed in enumerate(seeds)]
    place = F.row_number().over(Window.partitionBy("seed").orderBy("key", "id"))
    rows = points.select(F.col(id_col).cast("long"), features, *draws).mapInArrow(best, schema).withColumn(
        "place", place).filter(F.col("place") <= count).orderBy("seed", "place").collect()
    return {seed: [list(r[features]) for r in rows if r["seed"] == nr] for nr, seed in enumerate(seeds)}


def _members_together(points: DataFrame, candidates: Mapping[int, np.ndarray], features: str) -> dict[int, np.ndarray]:
    """For each random seed, how many points are nearest to each of its candidates."""
    seeds = list(candidates)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [CentroidIndex(candidates[seed]) for seed in seeds]
        total = [np.zeros(len(candidates[seed]), np.int64) for seed in seeds]
        for batch in batches:
            if batch.num_rows:
                xs = _coordinates(batch.column(0))
                for index, n in zip(indexes, total, strict=True):
                    n += np.bincount(index.nearest(xs)[0], minlength=len(n))
        for nr, n in enumerate(total):
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(n), nr, np.int32)), pa.array(np.arange(len(n), dtype=np.int32)), pa.array(n)],
                names=["seed", "candidate", "n"])

    out = {seed: np.zeros(len(candidates[seed])) for seed in seeds}
    for r in points.select(features).mapInArrow(count, "seed int, candidate int, n long").groupBy(
            "seed", "candidate").agg(F.sum("n").alias("n")).collect():
        out[seeds[r["seed"]]][r["candidate"]] = r["n"]
    return out


def _coordinates(vectors: pa.Array) -> np.ndarray:
    """Vectors of one width as one row per coordinate."""
    return np.ascontiguousarray(vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).T)


def oversampled(points: DataFrame, k: int, seed: int, id_col: str = "row_id",
                features: str = "features") -> list[list[float]]:
    """k seeds in ``DRAWS`` + 2 passes over the points, whatever k is."""
    return oversampled_sets(points, k, [seed], id_col, features)[seed]


def oversampled_sets(points: DataFrame, k: int, seeds: Sequence[int], id_col: str = "row_id",
                     features: str = "features") -> dict[int, list[list[float]]]:
    """k starting centroids for each random seed, in passes over the points that all of them share.

    At most ``1 + DRAWS * PER_SEED * k`` candidates of each reach the driver.
    """
    if k is None or k < 1:
        raise ValueError("k must be at least 1")
    found = {seed: _drawn(points, [], 1, seed, 0, id_col, features) for seed in seeds}
    for draw in range(1, DRAWS + 1):
        if all(found.values()):
            for seed, more in _drawn_together(points, found, PER_SEED * k, draw, id_col, features).items():
                found[seed] += more
    candidates = {seed: np.unique(np.array(f), axis=0) if f else np.zeros((0, 1)) for seed, f in found.items()}
    fewest = min(map(len, candidates.values()))
    if fewest < k:
        raise ValueError(f"only {fewest} distinct points; cannot draw k={k} seeds")
    weights = _members_together(points, candidates, features)
    return {seed: _weighted_choice(candidates[seed], weights[seed], k, seed) for seed in seeds}


def _weighted_choice(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int) -> list[list[float]]:
    """k of the candidates by weighted distance."""
    rng = np.random.default_rng(seed)
    chosen = [rng.choice(len(candidates), p=weights / weights.sum())]
    distance = np.full(len(candidates), np.inf)
    while len(chosen) < k:
        distance = np.minimum(distance, squared_distances(candidates.T, candidates[chosen[-1:]])[:, 0])
        share = weights * distance
        chosen.append(rng.choice(len(candidates), p=share / share.sum()))
    return candidates[chosen].tolist()
