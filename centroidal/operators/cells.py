"""Points packed into small boxes, so that one comparison decides for many of them.

A box keeps the count, the sums and the spread of its points. If all of the box is
nearest to one centroid, these numbers are added to that cluster and its points aren't
looked at. Only boxes on a border between clusters are opened.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Points that are dealt to boxes together, and the most that one box holds.
TOGETHER, BOX_POINTS = 1 << 18, 32
#: Larger sets are compared point by point, through an index.
MOST_CENTROIDS = 64
SCHEMA = ("n long, within double, h1 long, h2 long, sums array<double>, middle array<double>, "
          "half array<double>, ids binary, xs binary")


def id_hashes(ids: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of each id."""
    with np.errstate(over="ignore"):
        x = ids.astype(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, np.ascontiguousarray(values).ravel())


def _binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Rows from ``starts[i]`` to ``starts[i + 1]`` of ``values`` as one binary value each."""
    bytes_each = values.itemsize * (values.shape[1] if values.ndim > 1 else 1)
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
        None, pa.py_buffer((starts * bytes_each).astype(np.int32).tobytes()), pa.py_buffer(values.tobytes())])


def halved(xs: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Boxes of at most ``most`` points: all are halved across their longest side until they are small.

    Returns the order that puts each box together, where each starts and the last ends,
    and the lowest and highest coordinates of each.
    """
    n, at = len(xs), np.arange(len(xs))
    levels = max(0, int(np.ceil(np.log2(n / most))))
    for level in range(levels + 1):
        starts = np.arange((1 << level) + 1) * n >> level
        low, high = (f.reduceat(xs, starts[:-1]) for f in (np.minimum, np.maximum))
        if level == levels:
            return at, starts, low, high
        box = np.repeat(np.arange(1 << level), np.diff(starts))
        with np.errstate(over="ignore"):
            longest = (high - low).argmax(axis=1)
        order = np.lexsort((xs[np.arange(n), longest[box]], box))
        at, xs = at[order], xs[order]


def boxes_of(ids: np.ndarray, xs: np.ndarray) -> pa.RecordBatch:
    """Small boxes of points."""
    order, starts, low, high = halved(xs, BOX_POINTS)
    ids, xs = ids[order], xs[order]
    counts = np.diff(starts)
    with np.errstate(over="ignore", invalid="ignore"):
        sums = np.add.reduceat(xs, starts[:-1])
        apart = xs - np.repeat(sums / counts[:, None], counts, axis=0)
        within = np.add.reduceat((apart * apart).sum(axis=1), starts[:-1])
        middle = low / 2 + high / 2
        half = np.maximum(high - middle, middle - low)
    hashes = [np.bitwise_xor.reduceat(id_hashes(ids, seed), starts[:-1]) for seed in (1, 2)]
    return pa.RecordBatch.from_arrays(
        [pa.array(counts), pa.array(within), *map(pa.array, hashes), _lists(sums), _lists(middle), _lists(half),
         _binary(ids, starts), _binary(xs, starts)],
        names=["n", "within", "h1", "h2", "sums", "middle", "half", "ids", "xs"])


def packed(points: DataFrame, id_col: str, columns: Sequence[str]) -> DataFrame:
    """The boxes of all ``points``, each made of points of one partition."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0

        def boxes() -> pa.RecordBatch:
            ids, *xs = (np.concatenate(c) for c in zip(*waiting, strict=True))
            return boxes_of(ids, np.column_stack(xs))

        for batch in batches:
            if batch.num_rows:
                waiting.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                n += batch.num_rows
            if n >= TOGETHER:
                yield boxes()
                waiting, n = [], 0
        if waiting:
            yield boxes()

    return points.select(id_col, *columns).mapInArrow(pack, SCHEMA)


@dataclass
class Boxes:
    """One batch of boxes as arrays."""

    n: np.ndarray
    within: np.ndarray
    hashes: list[np.ndarray]
    sums: np.ndarray
    middle: np.ndarray
    half: np.ndarray
    ids: pa.Array
    xs: pa.Array

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Boxes:
        n, within, h1, h2 = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
        lists = [batch.column(i).flatten().to_numpy(zero_copy_only=False).reshape(len(n), -1) for i in (4, 5, 6)]
        return cls(n, within, [h1, h2], *lists, batch.column(7), batch.column(8))

    def owners(self, centroids: np.ndarray) -> np.ndarray:
        """The centroid that is nearest to every place in a box; -1 if there is none.

        A box counts as undecided if rounding could matter.
        """
        k = len(centroids)
        if k > MOST_CENTROIDS:
            return np.full(len(self.n), -1)
        with np.errstate(over="ignore", invalid="ignore"):
            norms = (centroids * centroids).sum(axis=1)
            apart = norms - 2 * self.middle @ centroids.T
            best = apart.argmin(axis=1)
            lead = apart - apart[np.arange(len(best)), best][:, None]
            reach = np.empty_like(lead)
            for j in range(k):
                here = best == j
                # How much of the lead can be lost between the middle and a corner.
                reach[here] = 2 * self.half[here] @ np.abs(centroids - centroids[j]).T
            size = ((np.abs(self.middle) + self.half) ** 2).sum(axis=1) + norms.max()
            sure = lead > reach + 1e-12 * size[:, None]
        sure[np.arange(len(best)), best] = True
        # Sums that overflow say nothing.
        return np.where(sure.all(axis=1) & np.isfinite(size) & np.isfinite(self.within), best, -1)

    def points(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and coordinates (one row per coordinate) of the points in some boxes."""
        which = pa.array(np.flatnonzero(which))
        ids, xs = (np.frombuffer(b"".join(c.take(which).to_pylist()), t) for c, t in ((self.ids, np.int64), (self.xs, np.float64)))
        return ids, np.ascontiguousarray(xs.reshape(len(ids), -1).T) if len(ids) else np.zeros((self.sums.shape[1], 0))
