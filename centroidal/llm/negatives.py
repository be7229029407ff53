"""Hard negatives for contrastive training by angular triangle filtering.

Every vector keeps its angles to a few reference directions. The angle between two
vectors lies between the difference and the sum of their angles to any reference,
so its cosine lies in an interval; times the two lengths that bounds their score.
Scores are computed only where the bounds overlap the window that is looked for.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.llm.scores import (
    NONE, Best, finite, integers, matrix, met, packed, products, queries_in, ranked, slices_for,
)
from centroidal.llm.tables import staged

#: Reference directions: the vectors with the smallest hashes of their ids.
REFERENCES = 8
#: Rounding of an angle, in radians, and of a cosine. An arccosine near 0 loses half of the digits.
ANGLE_ERROR, COSINE_ERROR = 1e-6, 1e-11


def reference_directions(rows: DataFrame, scale: float) -> np.ndarray:
    """Unit vectors (rows) that angles are measured to, filled up with zeros to one length."""
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).select("vector").collect()
    codes = [integers([r["vector"]], scale)[0].astype(np.float64) for r in chosen]
    codes = [c / np.sqrt(c @ c) for c in codes if c.any()]
    out = np.zeros((len(codes), max(map(len, codes), default=0)))
    for row, code in zip(out, codes):
        row[:len(code)] = code
    return out


def angles_to(references: np.ndarray) -> Callable[[np.ndarray], dict]:
    """A function that gives the ``norms`` of vectors and their ``angles`` to the references."""
    def measure(codes: np.ndarray) -> dict:
        codes = codes.astype(np.float64)
        width = min(codes.shape[1], references.shape[1])
        norms = np.sqrt((codes * codes).sum(axis=1))
        cosines = codes[:, :width] @ references[:, :width].T / np.maximum(norms, 1)[:, None]
        return {"norms": norms, "angles": np.arccos(np.clip(cosines, -1, 1))}
    return measure


def score_bounds(a: dict, b: dict) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest score that each pair of rows of a and b can have.

    Angles to the references of both give the interval of the angle between them.
    """
    least, most = np.zeros((len(a["norms"]), len(b["norms"]))), np.full((len(a["norms"]), len(b["norms"])), np.pi)
    for x, y in zip(a["angles"].T, b["angles"].T):
        both = x[:, None] + y
        np.maximum(least, np.abs(x[:, None] - y), out=least)
        np.minimum(most, np.minimum(both, 2 * np.pi - both), out=most)
    sizes = a["norms"][:, None] * b["norms"]
    slack = sizes * COSINE_ERROR + 1e-6
    low = np.cos(np.minimum(most + ANGLE_ERROR, np.pi)) * sizes - slack
    return low, np.cos(np.maximum(least - ANGLE_ERROR, 0)) * sizes + slack


def best_in_windows(k: int, same_label: bool, measure: Callable[[np.ndarray], dict]) -> Callable:
    """A comparison that finds, per row of the questions, the ``k`` highest scores from ``low`` to ``high``.

    Several questions may share an anchor (``query``), whose scores are computed once.
    """
    def search(asking: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, alike in asking.groupby("width"):
            alike = alike.sort_values(["query", "nr"])
            _, first, anchor = np.unique(alike["query"], return_index=True, return_inverse=True)
            own, labels = alike["vec_id"].to_numpy(), alike["label"].to_numpy()
            vectors = matrix(b"".join(alike["codes"].iloc[first]), len(first))
            measured, high = measure(vectors), alike["high"].to_numpy(np.int64)
            best = Best(alike["low"].to_numpy(np.int64), k)
            for block in blocks.itertuples():
                ids = np.frombuffer(block.ids, np.int64)
                stored = {"norms": np.frombuffer(block.norms), "angles": matrix(block.angles, len(ids), np.float64)}
                low, top = score_bounds(measured, stored)
                fits = (labels == block.label) == same_label
                # An anchor's window is the hull of those of its questions.
                floor, roof = np.full(len(first), np.inf), np.full(len(first), -np.inf)
                np.minimum.at(floor, anchor[fits], best.least[fits])
                np.maximum.at(roof, anchor[fits], high[fits])
                overlap = (top >= floor[:, None]) & (low <= roof[:, None])
                rows, columns = np.flatnonzero(overlap.any(axis=1)), np.flatnonzero(overlap.any(axis=0))
                if not len(rows):
                    continue
                scores = np.full((len(first), len(columns)), NONE)
                scores[rows] = products(vectors[rows], matrix(block.codes, len(ids))[columns])
                who = np.flatnonzero(fits & np.isin(anchor, rows))
                scores, hits = scores[anchor[who]], ids[columns]
                allowed = (scores >= best.least[who, None]) & (scores <= high[who, None]) & (own[who, None] != hits)
                best.add([best.picked(who, hits, scores, allowed)])
            at, hits, scores = best.held
            found.append(pd.DataFrame({
                "query": (alike["query"] * 64 + alike["nr"]).to_numpy()[at], "asked": own[at], "vec_id": hits, "score": scores}))
        return pd.concat(found)
    return search


def mined_negatives(vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 10,
                    scale: float = 256, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, embedding, label) that ``anchors`` marks.

    An anchor's positives are the rows of its label with the highest scores (at most
    63 may be asked for), its negatives for each positive the highest scores among
    rows of other labels that lie within ``window`` percent of the positive's score.
    A score is the inner product of the components as integers, floor(scale * x);
    what a shorter vector lacks counts as 0. Equal scores rank by vec_id. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows without an id or label or with a null or non-finite component take no part;
    rows with the anchor's own id are not its positives. Repeated rows count as
    several. Scaled components beyond 2^26 count as 2^26. Anchors without a positive,
    and empty tables, give no rows.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.coalesce(anchors, F.lit(False)).alias("asks"), F.col("embedding").alias("vector"))
    measure = angles_to(reference_directions(rows, scale))
    blocks = packed(rows, [], scale, measure, "norms angles")
    asking = queries_in(blocks).drop("shard")
    slices = slices_for(asking)

    # Positives: an anchor meets only shards that hold its label.
    held = blocks.select("label", "shard").distinct()
    every = asking.join(held, "label").withColumns(
        {"nr": F.lit(0), "low": F.lit(int(NONE)), "high": F.lit(np.iinfo(np.int64).max)})
    near = ranked(met(every, blocks, best_in_windows(positives, True, measure), slices), ["query"], positives)
    pairs = staged(near.select(F.expr("query div 64").alias("query"), F.col("rank").alias("nr"),
                               F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # Under a negative score no window is open, as its lower end lies above the upper one.
    shards = blocks.agg(F.max("shard")).first()[0] or 0
    ends = pairs.filter("positive_score >= 0").withColumn("exact", F.col("positive_score").cast("decimal(20, 0)")).select(
        "query", "nr", F.expr(f"(exact * {window[0]} + 99) div 100").alias("low"), F.expr(f"exact * {window[1]} div 100").alias("high"))
    sought = asking.join(ends.filter("low <= high"), "query").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(shards))))
    far = ranked(met(sought, blocks, best_in_windows(negatives, False, measure), slices), ["query"], negatives)
    return far.select(
        F.expr("query div 64").alias("query"), F.expr("cast(query % 64 as int)").alias("nr"),
        F.col("asked").alias("anchor_id"), F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"),
    ).join(pairs, ["query", "nr"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
