"""Exact search for the highest inner products, block by block.

Each component of a vector is a term with a weight. A block of vectors keeps the
largest and smallest weight of every term, so the sum of a query's best products
with them bounds all scores in the block. A query takes the blocks by falling
bound, scores whole blocks, and stops when the bound is under its k-th score.
It starts in its own shard, where vectors with the same strong terms stand, and
takes the score reached there along to all others.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.scores import (
    NONE, Best, finite, matrix, met, packed, products, queries_in, ranked, slices_for,
)
from centroidal.llm.tables import read_table, staged

#: Strongest terms that decide where a vector stands.
STRONGEST = 3


def strongest_terms(vectors: pd.Series) -> pd.Series:
    """The components that are largest by amount, with their signs, strongest first."""
    def terms(vector: np.ndarray) -> np.ndarray:
        top = np.argsort(-np.abs(vector), kind="stable")[:STRONGEST]
        return (2 * top + (vector[top] < 0)).astype(np.int32)
    return vectors.map(terms)


def term_range(codes: np.ndarray) -> dict:
    """Largest and smallest weight of every term in a block."""
    return {"high": codes.max(axis=0), "low": codes.min(axis=0)}


def block_bounds(asking: np.ndarray, blocks: pd.DataFrame) -> np.ndarray:
    """For each query and block: a number that no score in the block exceeds."""
    bounds = np.zeros((len(asking), len(blocks)))
    gains, losses = np.maximum(asking, 0).astype(np.float64), np.minimum(asking, 0).astype(np.float64)
    for i, block in enumerate(blocks.itertuples()):
        width = min(asking.shape[1], block.width)
        high, low = (matrix(x, 1)[0, :width] for x in (block.high, block.low))
        bounds[:, i] = gains[:, :width] @ high + losses[:, :width] @ low
    return bounds + np.abs(bounds) * 1e-12


def best_in_blocks(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """A comparison that finds each query's ``k`` highest scores in some blocks."""
    def search(asking: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        ids = [np.frombuffer(x, np.int64) for x in blocks["ids"]]
        codes = [matrix(x, len(i)) for x, i in zip(blocks["codes"], ids)]
        for _, alike in asking.groupby("width"):
            own, vectors = alike["vec_id"].to_numpy(), matrix(b"".join(alike["codes"]), len(alike))
            bounds = block_bounds(vectors, blocks)
            order = np.argsort(-bounds, axis=1, kind="stable")
            best = Best(alike["least"].to_numpy(np.int64), k)
            for block in order.T:
                going = bounds[np.arange(len(own)), block] >= best.least
                if not going.any():
                    break
                candidates = []
                for b in np.unique(block[going]):
                    who = np.flatnonzero(going & (block == b))
                    candidates.append(best.picked(
                        who, ids[b], products(vectors[who], codes[b]), own[who, None] != ids[b]))
                best.add(candidates)
            at, hits, scores = best.held
            found.append(pd.DataFrame({
                "query": alike["query"].to_numpy()[at], "asked": own[at], "vec_id": hits, "score": scores}))
        return pd.concat(found)
    return search


def best_matches(vectors: DataFrame, asks: Column, k: int = 20, scale: float = 64) -> DataFrame:
    """The ``k`` rows with the highest score for each row of ``vectors`` (vec_id, embedding) that ``asks``.

    The score is the inner product of the components as integers, floor(scale * x);
    what a shorter vector lacks counts as 0. Returns query_id, rank (from 1),
    vec_id and score; equal scores rank by vec_id. Rows with the query's own id are
    no matches. Rows without an id or with a null or non-finite component take no
    part. Repeated rows count as several, as queries and as matches. Scaled
    components beyond 2^26 count as 2^26. An empty table gives no rows.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & finite(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("label"),
        F.coalesce(asks, F.lit(False)).alias("asks"), F.col("embedding").alias("vector"))
    terms = F.pandas_udf(strongest_terms, "array<int>")
    blocks = packed(rows.withColumn("terms", terms("vector")), ["terms"], scale, term_range, "high low")
    queries = queries_in(blocks)
    search = best_in_blocks(k)
    near = staged(met(queries.withColumn("least", F.lit(int(NONE))), blocks, search), "own-shard")
    reached = near.groupBy("query").agg(F.when(F.count("*") == k, F.min("score")).otherwise(F.lit(int(NONE))).alias("least"))
    shards = blocks.agg(F.max("shard")).first()[0] or 0
    others = queries.join(reached, "query", "left").fillna(int(NONE), "least").withColumn("home", F.col("shard")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards)))).filter("shard <> home").drop("home")
    far = met(others, blocks, search, slices_for(queries))
    return ranked(near.unionByName(far), ["query"], k).select(
        F.col("asked").alias("query_id"), F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all: query_id, rank, vec_id, score."""
    return best_matches(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
