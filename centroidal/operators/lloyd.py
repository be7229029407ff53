"""Lloyd's k-means: assign every point to its nearest centroid, move each
centroid to the mean of its members, repeat until the stop rule holds.

Many independent runs (sites, requests, values of k) are fitted together:
points carry a group key, the current centroids of every active group form
one small table that is broadcast-joined to the cached points, and one
distributed aggregation per iteration returns, per group and cluster, the
member count, coordinate sums, sum of squared distances and a membership
fingerprint. Only those rows (groups x k) reach the driver, which computes
the new means and the stop test. Each iteration builds a fresh plan from the
cached points, so plans do not grow.

Rounding: Spark may add partial sums in a different order each time, so an
unchanged cluster could move by its last bit, which the nested stop rule
magnifies. A cluster whose members (count and two 64-bit hash XORs of the
member ids) are unchanged since the previous assignment therefore keeps its
centroid exactly.

Runs over all points read them in small boxes (``_box_pass``): a box that lies in one
cluster counts as a whole, so a pass compares only the points near a border. Runs over
groups of points are compared in generated code, and wide sets on whole batches
(``_batch_pass``) through an index that skips distances. All sum a distance in vector
order, so they find the same clusters.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.functions.numbers import is_finite
from centroidal.operators.cells import Boxes, id_hashes, packed
from centroidal.operators.index import CentroidIndex, squared_distances
from centroidal.operators.shift import l2_shift, nested_shift, squared_move

STOP_RULES = ("nested", "l2", "unchanged")

# Upper bound on the centroid table that is broadcast each iteration.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Coordinates up to which points are packed into boxes.
BOXED_WIDTH = 16


@dataclass
class RunSpec:
    """Parameters of one fit."""

    k: int
    max_iter: int = 100
    tol: float = 0.1
    rule: str = "nested"
    # Whether tol may be negative: no shift is that small, so the fit runs to max_iter.
    endless: bool = False

    def check(self) -> None:
        if self.k is None or self.k < 1:
            raise ValueError("k must be at least 1")
        if self.max_iter is None or self.max_iter < 1:
            raise ValueError("max_iter must be at least 1")
        if self.tol is None or not (self.tol >= 0 or self.endless):
            raise ValueError("tol must be a non-negative number")
        if self.rule not in STOP_RULES:
            raise ValueError(f"stop rule must be one of {STOP_RULES}")


@dataclass
class Iteration:
    """What one update did."""

    iteration: int
    sizes: list[int]
    sse: float
    shift: float
    shift_l2: float
    converged: bool
    centroids: list[list[float]]
    empty: list[int]


@dataclass
class FitResult:
    """Final centroids of one fit with its trace."""

    seeds: list[list[float]]
    centroids: list[list[float]]
    sizes: list[int]
    iterations: int
    converged: bool
    history: list[Iteration] = field(default_factory=list)

    @property
    def sse(self) -> float | None:
        return self.history[-1].sse if self.history else None


@dataclass
class _State:
    spec: RunSpec
    seeds: list[list[float]]
    centroids: list[list[float]]
    iterations: int
    fingerprint: dict | None
    history: list[Iteration] = field(default_factory=list)
    sizes: list[int] | None = None
    converged: bool = False
    done: bool = False


def sql_double(v) -> str:
    """A double as an exact SQL literal (shortest round-trip text)."""
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    x = float(v)
    if not math.isfinite(x):
        raise ValueError("centroid coordinates must be finite")
    return f"{x!r}D"


def sql_literal(v) -> str:
    """A group key as an SQL literal."""
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(v, bool) or v is None:
        return {True: "TRUE", False: "FALSE", None: "NULL"}[v]
    return repr(v)


def distance_sql(xs, cs) -> str:
    """Squared distance as SQL text, summed in coordinate order."""
    return " + ".join(f"({x} - {c}) * ({x} - {c})" for x, c in zip(xs, cs))


def nearest_sql(dists) -> tuple[str, str]:
    """SQL (cluster id, distance) of the smallest of ``dists``; ties to the lowest id."""
    best = dists[0] if len(dists) == 1 else f"least({', '.join(dists)})"
    case = "CASE " + " ".join(f"WHEN {d} = {best} THEN {j}" for j, d in enumerate(dists)) + " END"
    return case, best


class BatchSums:
    """Per cluster of one run: members, squared distances, id hashes and coordinate sums."""

    def __init__(self, centroids: Sequence[Sequence[float]]):
        self.index = CentroidIndex(centroids)
        k, width = self.index.centroids.shape
        self.n, self.sse, self.sums = np.zeros(k, np.int64), np.zeros(k), np.zeros((k, width))
        self.hashes = np.zeros((2, k), np.int64)

    def add(self, hashes: Sequence[np.ndarray], xs: Sequence[np.ndarray]) -> None:
        """Add points, given by two hashes of their ids and column by column."""
        k = len(self.n)
        cluster, distance = self.index.nearest(xs)
        self.n += np.bincount(cluster, minlength=k)
        self.sse += np.bincount(cluster, distance, k)
        for i, x in enumerate(xs):
            self.sums[:, i] += np.bincount(cluster, x, k)
        self._add_hashes(cluster, hashes)

    def add_boxes(self, boxes: Boxes) -> np.ndarray:
        """Add the boxes that lie in one cluster as a whole; tells which others there are."""
        k, centroids = len(self.n), self.index.centroids
        owner = boxes.owners(centroids)
        done = owner >= 0
        cluster, n, sums = owner[done], boxes.n[done], boxes.sums[done]
        away = sums / n[:, None] - centroids[cluster]
        self.n += np.bincount(cluster, n, k).astype(np.int64)
        self.sse += np.bincount(cluster, boxes.within[done] + n * (away * away).sum(axis=1), k)
        for i, x in enumerate(sums.T):
            self.sums[:, i] += np.bincount(cluster, x, k)
        self._add_hashes(cluster, [h[done] for h in boxes.hashes])
        return ~done

    def _add_hashes(self, cluster: np.ndarray, hashes: Sequence[np.ndarray]) -> None:
        if not len(cluster):
            return
        # Small numbers are sorted much faster.
        order = np.argsort(cluster.astype(np.min_scalar_type(len(self.n))), kind="stable")
        present, starts = np.unique(cluster[order], return_index=True)
        for total, some in zip(self.hashes, hashes, strict=True):
            total[present] ^= np.bitwise_xor.reduceat(some[order], starts)

    def rows(self, nr: int) -> pa.RecordBatch:
        """One row per cluster with points, of the run with this number."""
        held = np.flatnonzero(self.n)
        return pa.RecordBatch.from_arrays([
            pa.array(np.full(len(held), nr, np.int32)), pa.array(held.astype(np.int32)), pa.array(self.n[held]),
            pa.array(self.sse[held]), *[pa.array(h[held]) for h in self.hashes],
            pa.array(list(self.sums[held]), pa.list_(pa.float64())),
        ], names=["_grp", "_c", "n", "sse", "h1", "h2", "sums"])


def _fingerprints(rows, k):
    return {r["_c"]: (r["n"], r["h1"], r["h2"]) for r in rows if r["_c"] is not None and r["_c"] < k}


class Lloyd:
    """Fits one or more groups of points; see the module docstring."""

    def __init__(self, points: DataFrame, *, group_col: str | None = None, id_col: str = "row_id",
                 features: str = "features", width: int | None = None, check_points: bool = True,
                 unroll_limit: int = 128, shared: bool = False, order_by: str | None = None):
        self.spark = points.sparkSession
        self.group_col = group_col
        self.unroll_limit = unroll_limit
        # shared: every run uses all points (no group column).
        self.shared = shared
        # Fingerprints of the two kinds of passes differ, so an engine keeps to one.
        self.batches = True if shared else None
        if shared and group_col is not None:
            raise ValueError("shared runs use all points; drop group_col")
        if width is None:
            first = points.select(F.size(features)).first()
            if first is None:
                raise ValueError("no points")
            width = int(first[0])
        self.width = width
        # Boxes of wide vectors are seldom small enough to lie in one cluster.
        self.boxed, self.boxes = group_col is None and width <= BOXED_WIDTH, None
        g = F.col(group_col) if group_col else F.lit("all")
        arr = F.col(features).cast("array<double>")
        proj = points.select(
            g.alias("_g"), F.col(id_col).cast("long").alias("_id"),
            *[F.get(arr, i).alias(f"_x{i}") for i in range(width)],
            *([F.col(order_by).alias("_order")] if order_by else []),
            F.size(arr).alias("_w"),
        )
        if check_points:
            ok = F.coalesce(F.col("_w") == width, F.lit(False))
            for i in range(width):
                ok = ok & is_finite(F.col(f"_x{i}"))
            message = F.lit("point with a wrong width or a null or non-finite value")
            proj = proj.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
        proj = proj.drop("_w")
        self.group_type = proj.schema["_g"].dataType
        self.points = proj.persist(StorageLevel.MEMORY_AND_DISK)
        self.view = f"centroidal_points_{uuid.uuid4().hex}"
        self.points.createOrReplaceTempView(self.view)

    def cached_points(self) -> DataFrame:
        """The cached points as ``group, order, features``; needs ``order_by``."""
        xs = F.array(*[F.col(f"_x{i}") for i in range(self.width)])
        return self.points.select(F.col("_g").alias("group"), F.col("_order").alias("order"), xs.alias("features"))

    def close(self) -> None:
        self.spark.catalog.dropTempView(self.view)
        self.points.unpersist()
        if self.boxes is not None:
            self.boxes.unpersist()

    # One distributed pass: per (group, cluster) counts, sums, sse, fingerprints.
    # The pass is one SQL statement over the cached points' temp view, so
    # building it costs one call however wide the vectors are.
    def _aggregate_sql(self, source: str, group: str) -> str:
        xs = [f"_x{i}" for i in range(self.width)]
        sums = ", ".join(f"sum({x}) AS s{i}" for i, x in enumerate(xs))
        return (
            f"SELECT {group} AS _grp, _c, count(1) AS n, sum(_d) AS sse, "
            f"bit_xor(xxhash64(_id)) AS h1, bit_xor(xxhash64(_id, {0x5EED})) AS h2, {sums} "
            f"FROM ({source}) GROUP BY {group}, _c"
        )

    def _collect(self, statement: str, key) -> dict:
        out: dict = {}
        for r in self.spark.sql(statement).collect():
            out.setdefault(key(r["_grp"]), []).append(r)
        return out

    def _pass(self, sets: Mapping) -> dict:
        if self.boxed:
            return self._box_pass(sets)
        kmax = max(len(c) for c in sets.values())
        w = self.width
        if self.batches is None:
            self.batches = kmax * w > self.unroll_limit
        if self.batches:
            return self._batch_pass(sets)
        xs = [f"_x{i}" for i in range(w)]
        cols = ", ".join(xs)
        if len(sets) > 1 and len(sets) * kmax * w * 8 > BROADCAST_LIMIT_BYTES:
            # Too large to broadcast at once: half the groups at a time, so that
            # points never have to be shuffled by group.
            groups = list(sets)
            half = len(groups) // 2
            return self._pass({g: sets[g] for g in groups[:half]}) | self._pass({g: sets[g] for g in groups[half:]})
        gtype = self.group_type.simpleString()
        # Centroid coordinates arrive as columns of a small VALUES table,
        # so every iteration generates the same code (compiled once) and
        # the distance is plain arithmetic in generated code.
        names = [f"_c{j}_{i}" for j in range(kmax) for i in range(w)]
        rows = []
        for gkey, cents in sets.items():
            vals = []
            for j in range(kmax):
                vals.extend(cents[j] if j < len(cents) else [None] * w)
            rows.append("(" + ", ".join([sql_literal(gkey)] + [sql_double(v) for v in vals]) + ")")
        dists = ", ".join(
            f"{distance_sql(xs, [f'_c{j}_{i}' for i in range(w)])} AS _d{j}" for j in range(kmax))
        cid, d = nearest_sql([f"_d{j}" for j in range(kmax)])
        joined = (
            f"SELECT /*+ BROADCAST(t) */ p._g, p._id, {', '.join('p.' + x for x in xs)}, {dists} "
            f"FROM {self.view} p JOIN (SELECT CAST(_g AS {gtype}) AS _g, {', '.join(names)} "
            f"FROM VALUES {', '.join(rows)} AS v(_g, {', '.join(names)})) t ON p._g = t._g"
        )
        source = f"SELECT _g, _id, {cols}, {cid} AS _c, {d} AS _d FROM ({joined})"
        return self._collect(self._aggregate_sql(source, "_g"), lambda g: g)

    def _batch_pass(self, sets: Mapping) -> dict:
        """The same sums from whole batches of points, for wide sets.

        A task adds up its points and sends one row per run and cluster.
        """
        keys, width, shared = list(sets), self.width, self.shared

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            runs = {key: BatchSums(sets[key]) for key in keys}
            for batch in batches:
                ids, *xs = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(1, width + 2))
                hashes = [id_hashes(ids, seed) for seed in (1, 2)]
                if shared:
                    for run in runs.values():
                        run.add(hashes, xs)
                    continue
                groups = batch.column(0).dictionary_encode()
                codes = groups.indices.to_numpy(zero_copy_only=False)
                for code, key in enumerate(groups.dictionary.to_pylist()):
                    if key in runs:
                        here = codes == code
                        runs[key].add([h[here] for h in hashes], [x[here] for x in xs])
            for nr, run in enumerate(runs.values()):
                yield run.rows(nr)

        return self._summed(self.points.select("_g", "_id", *[f"_x{i}" for i in range(width)]), add_up, keys)

    def _box_pass(self, sets: Mapping) -> dict:
        """The same sums from boxes of points, for runs that use all points."""
        if self.boxes is None:
            self.boxes = packed(self.points, "_id", [f"_x{i}" for i in range(self.width)]).persist(StorageLevel.MEMORY_AND_DISK)
            self.boxes.count()
            # From here on only the boxes are read.
            self.points.unpersist()
        keys = list(sets)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            runs = [BatchSums(sets[key]) for key in keys]
            for batch in batches:
                if not batch.num_rows:
                    continue
                boxes = Boxes.read(batch)
                for run in runs:
                    ids, xs = boxes.points(run.add_boxes(boxes))
                    if len(ids):
                        run.add([id_hashes(ids, seed) for seed in (1, 2)], xs)
            for nr, run in enumerate(runs):
                yield run.rows(nr)

        return self._summed(self.boxes, add_up, keys)

    def silhouettes(self, sets: Mapping) -> dict:
        """The mean silhouette of all points under each of ``sets``, with squared distances.

        Points alone in their cluster, or in the only one, count as 0.
        """
        rows = self._box_pass(sets)
        keys, clusters = list(sets), []
        for key in keys:
            held = sorted(rows.get(key, []), key=lambda r: r["_c"])
            n = np.array([r["n"] for r in held], np.float64)
            means = np.array([[r[f"s{i}"] for i in range(self.width)] for r in held]).reshape(len(held), -1) / n[:, None]
            own = np.asarray(sets[key], np.float64)[[r["_c"] for r in held]]
            # Squared distances to the mean are those to the centroid less the way between them.
            spread = np.array([r["sse"] for r in held]) - n * ((own - means) ** 2).sum(axis=1)
            clusters.append(([r["_c"] for r in held], n, means, np.maximum(spread, 0)))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            indexes = [CentroidIndex(sets[key]) for key in keys]
            for batch in batches:
                if not batch.num_rows:
                    continue
                boxes = Boxes.read(batch)
                _, xs = boxes.points(np.ones(len(boxes.n), bool))
                for nr, (index, (ids, n, means, spread)) in enumerate(zip(indexes, clusters, strict=True)):
                    total = 0.0
                    for low in range(0, xs.shape[1] if len(ids) > 1 else 0, index.TOGETHER):
                        some = xs[:, low:low + index.TOGETHER]
                        at = np.arange(some.shape[1])
                        own = np.searchsorted(ids, index.nearest(some)[0])
                        apart = n * squared_distances(some, means) + spread
                        inside = apart[at, own] / np.maximum(n[own] - 1, 1)
                        apart /= n
                        apart[at, own] = np.inf
                        outside = apart.min(axis=1)
                        larger = np.maximum(inside, outside)
                        total += ((outside - inside) / np.where(larger > 0, larger, 1))[n[own] > 1].sum()
                    yield pa.RecordBatch.from_arrays([pa.array([nr], pa.int32()), pa.array([float(total)])], names=["nr", "total"])

        totals = dict(self.boxes.mapInArrow(add_up, "nr int, total double").groupBy("nr").agg(F.sum("total")).collect())
        return {key: float(totals[nr] / clusters[nr][1].sum()) for nr, key in enumerate(keys)}

    def _summed(self, rows: DataFrame, add_up: Callable, keys: list) -> dict:
        parts = rows.mapInArrow(add_up, "_grp int, _c int, n long, sse double, h1 long, h2 long, sums array<double>")
        added = parts.groupBy("_grp", "_c").agg(*[F.expr(e) for e in (
            "sum(n) AS n", "sum(sse) AS sse", "bit_xor(h1) AS h1", "bit_xor(h2) AS h2",
            *[f"sum(sums[{i}]) AS s{i}" for i in range(self.width)])])
        out: dict = {}
        for r in added.collect():
            out.setdefault(keys[r["_grp"]], []).append(r)
        return out

    def evaluate(self, sets: Mapping) -> dict:
        """Per group: member counts and total squared distance under ``sets``."""
        res = self._pass(sets)
        out = {}
        for g, cents in sets.items():
            rows = {r["_c"]: r for r in res.get(g, [])}
            sizes = [int(rows[j]["n"]) if j in rows else 0 for j in range(len(cents))]
            sse = sum(float(rows[j]["sse"]) for j in rows)
            out[g] = (sizes, sse)
        return out

    def fingerprints(self, sets: Mapping) -> dict:
        """Membership fingerprints of an assignment to ``sets`` (no update)."""
        res = self._pass(sets)
        return {g: _fingerprints(res.get(g, []), len(c)) for g, c in sets.items()}

    def run(self, seeds: Mapping, specs: Mapping[object, RunSpec], *, on_empty: str = "keep",
            start: Mapping[object, int] | None = None, previous: Mapping | None = None,
            on_iteration: Callable[[int, dict], None] | None = None) -> dict:
        """Fit every group of ``seeds`` to its spec; returns ``{group: FitResult}``.

        ``start`` gives iterations already done (counted toward max_iter);
        ``previous`` gives, per group, the set before the starting one, so the
        first update can recognise unchanged members. ``on_iteration`` is
        called after each pass with ``{group: (iteration, centroids, sizes)}``.
        """
        states: dict = {}
        for g, cents in seeds.items():
            spec = specs[g]
            spec.check()
            if len(cents) != spec.k:
                raise ValueError(f"group {g}: {len(cents)} seeds for k={spec.k}")
            if any(len(c) != self.width for c in cents):
                raise ValueError(f"group {g}: seed width differs from {self.width}")
            begun = int((start or {}).get(g, 0))
            states[g] = _State(spec, [list(c) for c in cents], [list(c) for c in cents], begun, None)
            if begun >= spec.max_iter:
                states[g].done = True
        if previous:
            prior = {g: previous[g] for g in previous if g in states and not states[g].done}
            if prior:
                for g, fp in self.fingerprints(prior).items():
                    states[g].fingerprint = fp
        while True:
            active = {g: s.centroids for g, s in states.items() if not s.done}
            if not active:
                break
            results = self._pass(active)
            stored = {}
            for g in active:
                st = states[g]
                self._update(st, results.get(g, []), on_empty, g)
                stored[g] = (st.iterations, st.centroids, st.sizes)
            if on_iteration:
                on_iteration(stored)
        return {
            g: FitResult(s.seeds, s.centroids, s.sizes or [], s.iterations, s.converged, s.history)
            for g, s in states.items()
        }

    def _update(self, st: _State, rows, on_empty: str, g) -> None:
        k, w = st.spec.k, self.width
        by_id = {r["_c"]: r for r in rows}
        fp = _fingerprints(rows, k)
        new, sizes, empty = [], [], []
        sse = 0.0
        for j in range(k):
            r = by_id.get(j)
            n = int(r["n"]) if r is not None else 0
            sizes.append(n)
            if n == 0:
                if on_empty == "error":
                    raise ValueError(f"group {g}: cluster {j} received no points")
                empty.append(j)
                new.append(list(st.centroids[j]))
                continue
            sse += float(r["sse"])
            if st.fingerprint is not None and st.fingerprint.get(j) == fp.get(j):
                new.append(list(st.centroids[j]))
            else:
                new.append([float(r[f"s{i}"]) / n for i in range(w)])
        moves = [squared_move(a, b) for a, b in zip(st.centroids, new)]
        nested, l2 = nested_shift(moves), l2_shift(moves)
        if st.spec.rule == "unchanged":
            converged = st.fingerprint is not None and st.fingerprint == fp
        else:
            converged = (nested if st.spec.rule == "nested" else l2) <= st.spec.tol
        st.iterations += 1
        st.history.append(Iteration(st.iterations, sizes, sse, nested, l2, converged, new, empty))
        st.centroids, st.sizes, st.fingerprint = new, sizes, fp
        st.converged = converged
        if converged or st.iterations >= st.spec.max_iter:
            st.done = True


def fit(points: DataFrame, k: int, *, init: Sequence[Sequence[float]] | None = None,
        max_iter: int = 100, tol: float = 0.1, rule: str = "nested", order_by: str = "row_key",
        id_col: str = "row_id", features: str = "features", width: int | None = None,
        on_empty: str = "keep", on_iteration=None) -> FitResult:
    """Fit one k-means model on valid points (``id_col``, ``features``).

    Seeds are the first k points by ``order_by`` unless ``init`` is given. The points
    are read once if ``width``, the length of their vectors, is given or in ``init``.
    """
    from centroidal.operators.seeding import first_k

    spec = RunSpec(k, max_iter, tol, rule)
    spec.check()
    if init is not None:
        if len(init) != k:
            raise ValueError("init must hold k centroids")
        width = len(init[0])
    engine = Lloyd(points, id_col=id_col, features=features, width=width, order_by=None if init else order_by)
    try:
        seeds = [list(c) for c in init] if init else [v for _, v in first_k(engine.cached_points(), k, "order")]
        return engine.run({"all": seeds}, {"all": spec}, on_empty=on_empty,
                          on_iteration=on_iteration)["all"]
    finally:
        engine.close()


def result_rows(result: FitResult) -> list[tuple]:
    """``(cluster_id, n, centroid, iterations, converged)`` per cluster."""
    return [
        (j, int(result.sizes[j]) if result.sizes else None, [float(v) for v in c],
         int(result.iterations), bool(result.converged))
        for j, c in enumerate(result.centroids)
    ]
