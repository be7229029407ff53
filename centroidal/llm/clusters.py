"""k-means over integer vectors, with Orchard's search for the nearest centroid.

Every centroid lists the others by distance. A vector walks down the list of the
nearest centroid it knows and moves to the list of a nearer one as soon as it finds
it. It stops where the next centroid on the list is more than twice as far from the
list's owner as the vector is: by the triangle inequality no later one can be nearer.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.scores import finite, integers, matrix
from centroidal.llm.tables import read_table, staged

#: Vectors that walk the lists together.
TOGETHER = 2048


class Orchard:
    """Nearest of some integer centroids, by squared distance; ties go to the smaller number."""

    def __init__(self, centroids: Sequence[Sequence[int]]):
        self.centroids = np.asarray(centroids, np.int64)
        apart = np.stack([((self.centroids - c) ** 2).sum(axis=1) for c in self.centroids])
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, axis=1)
        #: Each vector starts at the nearest of the first few centroids.
        self.first = math.isqrt(len(self.centroids) - 1) + 1

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid."""
        parts = [self._walk(vectors[i:i + TOGETHER].astype(np.int64)) for i in range(0, len(vectors), TOGETHER)]
        return tuple(np.concatenate(x) for x in zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n, k = len(vectors), len(self.centroids)
        known = np.stack([((vectors - c) ** 2).sum(axis=1) for c in self.centroids[:self.first]], axis=1)
        at, distance = known.argmin(axis=1), known.min(axis=1)
        visited = np.zeros((n, k), bool)
        visited[:, :self.first] = True
        place, going = np.zeros(n, np.int64), np.arange(n)
        while len(going):
            # Strictly beyond twice the distance; squares compare four times.
            going = going[place[going] < k]
            going = going[self.apart[at[going], place[going]] <= 4 * distance[going]]
            candidate = self.order[at[going], place[going]]
            place[going] += 1
            new = ~visited[going, candidate]
            who, candidate = going[new], candidate[new]
            visited[who, candidate] = True
            far = ((vectors[who] - self.centroids[candidate]) ** 2).sum(axis=1)
            nearer = (far < distance[who]) | ((far == distance[who]) & (candidate < at[who]))
            who, candidate = who[nearer], candidate[nearer]
            at[who], distance[who], place[who] = candidate, far[nearer], 0
        return at, distance


def _packed(rows: DataFrame, scale: float) -> DataFrame:
    """Ids and integer vectors of many rows in one, so that each round reads them as they are."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame([{"n": len(batch), "ids": batch["vec_id"].to_list(), "codes": integers(batch["vector"], scale).tobytes()}])
    return staged(rows.mapInPandas(pack, "n int, ids array<long>, codes binary"), "packed-vectors")


def _means(packs: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the floor of the exact mean of its vectors; one without vectors stays."""
    width = len(centroids[0])

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = Orchard(centroids)
        total, count = np.zeros((len(centroids), width), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for n, codes in zip(batch["n"], batch["codes"]):
                vectors = matrix(codes, n)
                cluster, _ = search.nearest(vectors)
                order = np.argsort(cluster, kind="stable")
                present, starts = np.unique(cluster[order], return_index=True)
                total[present] += np.add.reduceat(vectors[order].astype(np.int64), starts)
                count[present] += np.diff(np.append(starts, n))
        held = np.flatnonzero(count)
        yield pd.DataFrame({"cluster": held, "n": count[held], "sums": list(total[held])})

    parts = packs.select("n", "codes").mapInPandas(sums, "cluster int, n long, sums array<long>")
    added = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    moved = {r["cluster"]: [s // r["n"] for s in r["sums"]] for r in added.collect()}
    return [moved.get(i, c) for i, c in enumerate(centroids)]


def clustered(vectors: DataFrame, k: int = 40, rounds: int = 5, *, width: int = 64, scale: float = 256,
              seed: int = 2) -> DataFrame:
    """The cluster of every row of ``vectors`` (vec_id, embedding) with ``width`` finite components.

    Components become integers, floor(scale * x). The ``k`` rows whose ids have the
    smallest hashes with ``seed`` are the first centroids. Each round assigns all rows
    to their nearest centroid by squared distance, ties to the smaller number, and
    moves the centroids to the floor of their members' mean; then rows are assigned
    once more. Returns vec_id, cluster, distance (squared), cluster_inertia and
    inertia (its sums) and centroid_sha256 (of the components, joined by commas).

    Other rows, and those without an id, take no part. With fewer than ``k`` rows each
    is a centroid. Repeated rows count as several. Scaled components beyond 2^26
    count as 2^26. An empty table gives no rows.
    """
    embedding = F.col("embedding")
    rows = vectors.filter(F.col("vec_id").isNotNull() & (F.size(embedding) == width) & finite(embedding)).select(
        F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("vector"))
    luck = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(luck, "vector").limit(k).collect()
    schema = "vec_id long, cluster int, distance long"
    if not first:
        return vectors.sparkSession.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = integers([r["vector"] for r in first], scale).tolist()
    packs = _packed(rows, scale)
    for _ in range(rounds):
        centroids = _means(packs, centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = Orchard(centroids)
        for batch in batches:
            for n, ids, codes in zip(batch["n"], batch["ids"], batch["codes"]):
                cluster, distance = search.nearest(matrix(codes, n))
                yield pd.DataFrame({"vec_id": ids, "cluster": cluster, "distance": distance})

    assigned = staged(packs.mapInPandas(assign, schema), "assigned-vectors")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    found = [(i, inertia[i], sum(inertia.values()), name) for i, name in enumerate(names) if i in inertia]
    # One row per centroid, so at most k.
    clusters = vectors.sparkSession.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters, with distances and inertia."""
    return clustered(read_table(spark, data_dir, "embeddings"))
