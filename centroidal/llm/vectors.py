"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors are sorted by their grid cells on the leading principal directions
and cut into blocks. Intervals of the sequence are joined from coarse to fine:
a pair whose bounding boxes lie further apart than the threshold allows is
skipped with all blocks below it. What is left is compared exactly, block by
block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.graph import connected_components
from centroidal.llm.tables import read_table, staged

#: Principal directions of the grid, and distinct vectors that they are fitted on at most.
DIRECTIONS, SAMPLE = 8, 10_000
#: Vectors per block.
BLOCK = 512
#: Block numbers are shifted right by these bits for ever finer intervals.
LEVELS = (8, 4, 0)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, not all zero."""
    # A nonzero finite component may still square to zero, so it is compared itself.
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(rows: np.ndarray) -> np.ndarray:
    """The rows in double precision, scaled to length 1."""
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_directions(nodes: DataFrame) -> np.ndarray:
    """Leading orthonormal directions (as columns), from the nodes with the smallest hashes."""
    sample = nodes.orderBy("node").limit(SAMPLE).select("vector").toPandas()["vector"]
    width = max(map(len, sample), default=0)
    moments = np.zeros((width, width))
    for vector in sample:
        x = np.zeros(width)
        x[:len(vector)] = unit(np.asarray(vector)[None])[0]
        moments += np.outer(x, x)
    return np.linalg.eigh(moments)[1][:, ::-1][:, :DIRECTIONS] if width else np.zeros((0, 0))


def projected(directions: np.ndarray):
    """A column function: the vector's coordinates along the directions."""
    def project(vectors: pd.Series) -> pd.Series:
        out = []
        for vector in vectors:
            n = min(len(vector), len(directions))
            place = np.zeros(DIRECTIONS)
            place[:directions.shape[1]] = unit(np.asarray(vector)[None])[0, :n] @ directions[:n]
            out.append(place)
        return pd.Series(out)
    return F.pandas_udf(project, "array<double>")


def grid_blocks(nodes: DataFrame, reach: float) -> DataFrame:
    """Blocks of the vectors in epsilon grid order.

    A group (``grp``: equal label and length) never shares a block with another.
    ``part`` and ``nr`` give a block's place; ``low`` and ``high`` its bounding box.
    """
    placed = staged(nodes.withColumn("at", projected(principal_directions(nodes))("vector")), "projected")
    cells = [F.floor(F.col("at")[i] / reach).alias(f"cell{i}") for i in range(DIRECTIONS)]
    order = ["grp", *[f"cell{i}" for i in range(DIRECTIONS)], "node"]
    ordered = placed.select("*", *cells).repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("part"), "grp", "node", "n", "vector", "at")

    def pack(rows: pd.DataFrame, nr: int) -> dict:
        at = np.stack(rows["at"].to_list())
        return {"grp": rows["grp"].iloc[0], "part": rows["part"].iloc[0], "nr": nr, "nodes": rows["node"].to_numpy(),
                "n": rows["n"].to_numpy(), "vectors": np.stack(rows["vector"].to_list()).astype(np.float64).tobytes(),
                "low": at.min(axis=0), "high": at.max(axis=0)}

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, nr = None, 0
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch])
            last = held["grp"].iloc[-1] if len(held) else None
            ready = []
            for grp, rows in held.groupby("grp", sort=False):
                whole = len(rows) // BLOCK * BLOCK if grp == last else len(rows)
                ready += [rows.iloc[i:min(i + BLOCK, whole)] for i in range(0, whole, BLOCK)]
                held = rows.iloc[whole:] if grp == last else held
            yield from (pd.DataFrame([pack(rows, nr + i)]) for i, rows in enumerate(ready))
            nr += len(ready)
        if held is not None and len(held):
            yield pd.DataFrame([pack(held, nr)])

    return staged(ordered.mapInPandas(
        blocks, "grp long, part int, nr int, nodes array<long>, n array<long>, vectors binary, low array<double>, high array<double>"), "blocks")


def near_intervals(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks (part and nr of a and b) that may hold vectors within ``reach``."""
    pairs = None
    for shift, above in zip(LEVELS, (None, *LEVELS), strict=False):
        nr = F.shiftright("nr", shift)
        ends = [F.array(*[f(F.col(c)[i]) for i in range(DIRECTIONS)]).alias(c) for f, c in ((F.min, "low"), (F.max, "high"))]
        level = blocks.groupBy("grp", "part", nr.alias("i")).agg(*ends)
        a, b = (level.select("grp", *[F.col(c).alias(f"{s}_{c}") for c in ("part", "i", "low", "high")]) for s in "ab")
        if pairs is None:
            joined = a.join(b, "grp")
        else:
            up = [F.shiftright(F.col(f"{s}_i"), above - shift).alias(f"{s}_up") for s in "ab"]
            joined = pairs.join(a.withColumn("a_up", up[0]), ["grp", "a_part", "a_up"]).join(
                b.withColumn("b_up", up[1]), ["grp", "b_part", "b_up"])
        gaps = [F.greatest(F.lit(0.0), F.col("a_low")[i] - F.col("b_high")[i], F.col("b_low")[i] - F.col("a_high")[i]) for i in range(DIRECTIONS)]
        near = sum((g * g for g in gaps), F.lit(0.0)) <= reach * reach + 1e-9
        ordered = F.struct("a_part", "a_i") <= F.struct("b_part", "b_i")
        pairs = joined.filter(near & ordered).select(
            "grp", "a_part", F.col("a_i").alias("a_up"), "b_part", F.col("b_i").alias("b_up"))
        pairs = staged(pairs, "near-intervals")
    return pairs.select("a_part", F.col("a_up").alias("a_nr"), "b_part", F.col("b_up").alias("b_nr"))


def joined_blocks(pairs: DataFrame, blocks: DataFrame, least: float) -> DataFrame:
    """Per node and pair of blocks: the number of ``links`` and a ``root`` it is connected to there."""
    a, b = (blocks.select(*[F.col(c).alias(f"{s}_{c}") for c in ("part", "nr", "nodes", "n", "vectors")]) for s in "ab")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                left, right = np.asarray(row.a_nodes), np.asarray(row.b_nodes)
                x, y = (unit(np.frombuffer(v).reshape(len(n), -1)) for v, n in ((row.a_vectors, left), (row.b_vectors, right)))
                hits = x @ y.T >= least
                rows, cols = hits.any(axis=1), hits.any(axis=0)
                if not rows.any():
                    continue
                # Labels spread over the hits until each connected part has one.
                one, two = left.copy(), right.copy()
                most = np.iinfo(np.int64).max
                while True:
                    new_one = np.minimum(one, np.where(hits, two, most).min(axis=1))
                    new_two = np.minimum(two, np.where(hits, new_one[:, None], most).min(axis=0))
                    if (new_one == one).all() and (new_two == two).all():
                        break
                    one, two = new_one, new_two
                yield pd.DataFrame({"node": left[rows], "links": (hits @ np.asarray(row.b_n))[rows], "root": one[rows]})
                if (row.a_part, row.a_nr) != (row.b_part, row.b_nr):
                    yield pd.DataFrame({"node": right[cols], "links": (np.asarray(row.a_n) @ hits)[cols], "root": two[cols]})

    whole = pairs.join(a, ["a_part", "a_nr"]).join(b, ["b_part", "b_nr"])
    return whole.mapInPandas(compare, "node long, links long, root long")


def similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to every row of ``vectors`` (vec_id, embedding, label).

    Two rows are linked if their labels are equal and their vectors, of the same
    length, have a cosine of ``least`` or more in double precision. Rows with a
    null label or a vector without direction have no links. Equal vectors are
    compared once. Repeated rows count as several.
    """
    group = F.xxhash64("label", F.size("embedding"))
    rows = vectors.select("vec_id", F.when(
        usable(F.col("embedding")) & F.col("label").isNotNull(), group).alias("grp"), F.col("embedding").alias("vector"))
    rows = staged(rows.withColumn("node", F.when(F.col("grp").isNotNull(), F.xxhash64("grp", "vector"))), "vectors")
    nodes = staged(rows.filter("node is not null").groupBy("node").agg(
        F.first("grp").alias("grp"), F.first("vector").alias("vector"), F.count("*").alias("n"), F.min("vec_id").alias("first")), "distinct-vectors")
    reach = math.sqrt(2 - 2 * least)
    blocks = grid_blocks(nodes.select("node", "grp", "vector", "n"), reach)
    found = staged(joined_blocks(near_intervals(blocks, reach), blocks, least), "vector-links")
    counts = found.groupBy("node").agg((F.sum("links") - 1).alias("n_links"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    least_id = F.min("first").over(Window.partitionBy("root"))
    classes = nodes.join(roots, "node").join(counts, "node").select("node", "n_links", least_id.alias("component_id"))
    return rows.join(staged(classes, "vector-groups"), "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def link_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.93 or more: vec_id, n_links, component_id, kept."""
    return similar_vectors(read_table(spark, data_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
