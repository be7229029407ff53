"""Exact nearest-centroid search over large sets.

Centroids are grouped around some of them. By the triangle inequality no member of a
group is nearer to a point than the group's centre less its radius, so a point takes
the groups by that bound and stops once it is above the distance already found.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np


def squared_distances(xs: Sequence[np.ndarray], centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each point, given column by column, to each centroid.

    Summed in vector order, as everywhere, so that results agree to the last digit.
    """
    total = np.zeros((len(xs[0]), len(centroids))) if len(xs) else np.zeros((0, len(centroids)))
    for x, c in zip(xs, centroids.T):
        gap = x[:, None] - c
        total += gap * gap
    return total


class CentroidIndex:
    """Finds the nearest of a fixed set of centroids; ties go to the lowest id."""

    #: Points that are searched together.
    TOGETHER = 2048

    def __init__(self, centroids: Sequence[Sequence[float]]):
        self.centroids = np.asarray(centroids, np.float64)
        #: Distances between points and centroids that were computed.
        self.computed = 0
        groups = math.isqrt(len(self.centroids)) if len(self.centroids) >= 64 else 1
        # Each centre is the centroid farthest from all earlier ones.
        centres, apart = [0], None
        while True:
            new = np.sqrt(squared_distances(self.centroids.T, self.centroids[centres[-1:]]))
            apart = new if apart is None else np.hstack([apart, new])
            if len(centres) == groups or not apart.min(axis=1).any():
                break
            centres.append(int(apart.min(axis=1).argmax()))
        group = apart.argmin(axis=1)
        self.members = [np.flatnonzero(group == g) for g in range(len(centres))]
        self.centres = self.centroids[centres]
        self.radii = np.array([apart[m, g].max() for g, m in enumerate(self.members)])

    def nearest(self, xs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Id and squared distance of the nearest centroid of each point (columns ``xs``)."""
        n = len(xs[0])
        parts = [self._nearest([x[i:i + self.TOGETHER] for x in xs]) for i in range(0, n, self.TOGETHER)]
        return tuple(np.concatenate(p) for p in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0))

    def _nearest(self, xs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        n = len(xs[0])
        if len(self.members) == 1:
            # One row per centroid, as there are few.
            apart = squared_distances(self.centroids.T, np.array(xs).T)
            self.computed += apart.size
            cluster = apart.argmin(axis=0)
            return cluster, apart[cluster, np.arange(n)]
        best, cluster = np.full(n, np.inf), np.zeros(n, np.int64)
        far = np.sqrt(squared_distances(xs, self.centres))
        self.computed += far.size
        # Less a little for rounding, so that equal distances are still compared.
        bounds = np.maximum(far - self.radii - 1e-9 * (far + self.radii), 0)
        order = np.argsort(bounds, axis=1)
        for group in order.T:
            near = bounds[np.arange(n), group] ** 2 <= best
            if not near.any():
                break
            for g in np.unique(group[near]):
                who = np.flatnonzero(near & (group == g))
                members = self.members[g]
                distances = squared_distances([x[who] for x in xs], self.centroids[members])
                self.computed += distances.size
                at = distances.argmin(axis=1)
                found, ids = distances[np.arange(len(who)), at], members[at]
                nearer = (found < best[who]) | ((found == best[who]) & (ids < cluster[who]))
                best[who[nearer]], cluster[who[nearer]] = found[nearer], ids[nearer]
        return cluster, best
