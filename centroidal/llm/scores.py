"""Integer vectors packed in blocks, and the best inner products between them.

Rows are sorted so that like vectors stand together, and cut into shards (one
task each) of small blocks. A search sends its queries, in slices, to the shards
they have to meet; each meeting keeps the best scores of every query, and the
few that are left are ranked over all shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from centroidal.llm.tables import staged

#: Rows of a shard and of a block, and queries of a slice, at most about.
SHARD, BLOCK, SLICE = 8192, 512, 1024
#: Scaled components stay within this, so that sums of squares fit 64 bits.
LARGEST = 1 << 26
#: Stands for no score.
NONE = np.iinfo(np.int64).min

QUERY = "shard int, query long, vec_id long, label long, width int, codes binary"
FOUND = "query long, asked long, vec_id long, score long"


def finite(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(math.inf), F.lit(False))), F.lit(False))


def integers(vectors: Sequence, scale: float) -> np.ndarray:
    """floor(scale * x) of each component x, at most ``LARGEST`` from zero. Vectors have one length."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    return np.clip(np.floor(rows * scale), -LARGEST, LARGEST).astype(np.int32)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of a and b; what a shorter vector lacks counts as 0."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    # No partial sum exceeds the product of the lengths, so it is exact in the smallest type that holds that.
    most = math.prod(math.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) + 1 for x in (a, b))
    kind = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


class Best:
    """The ``k`` highest scores of each of some questions so far; ties go to the smaller id.

    ``least`` is the score that a candidate has to reach, per question.
    """

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least.copy()
        self.held = [np.zeros(0, np.int64)] * 3

    def picked(self, questions: np.ndarray, ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> tuple:
        """Candidates among ``scores`` (questions by ids): question, id and score of each."""
        scores = np.where(allowed, scores, NONE)
        least = self.least[questions]
        if scores.shape[1] > self.k and (least == NONE).any():
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(scores >= np.maximum(least, NONE + 1)[:, None])
        return questions[row], ids[column], scores[row, column]

    def add(self, candidates: list[tuple]) -> None:
        """Merge what ``picked`` gave."""
        at, ids, scores = (np.concatenate(x) for x in zip(self.held, *candidates))
        order = np.lexsort((ids, -scores, at))
        at, ids, scores = at[order], ids[order], scores[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        last = rank == self.k - 1
        self.least[at[last]] = np.maximum(self.least[at[last]], scores[last])
        self.held = [x[rank < self.k] for x in (at, ids, scores)]


def packed(rows: DataFrame, order: Sequence[str], scale: float,
           describe: Callable[[np.ndarray], dict] = lambda codes: {}, described: str = "") -> DataFrame:
    """``rows`` (vec_id, label, asks, vector) as blocks of one label and vector length.

    Rows are sorted by the label, the length of the vector, the ``order`` columns
    and the id. ``asks`` marks queries. ``describe`` gives further binary columns
    of a block, which ``described`` names.
    """
    order = ["label", "width", *order, "vec_id"]
    shards = max(1, math.ceil(rows.count() / SHARD))
    ordered = rows.withColumn("width", F.size("vector")).repartitionByRange(shards, *order).sortWithinPartitions(
        *order).select(F.spark_partition_id().alias("shard"), "label", "width", "vec_id", "asks", "vector")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nr = 0
        for batch in batches:
            for (label, width), alike in batch.groupby(["label", "width"], sort=False):
                for i in range(0, len(alike), BLOCK):
                    some = alike.iloc[i:i + BLOCK]
                    codes = integers(some["vector"], scale)
                    yield pd.DataFrame([{
                        "shard": some["shard"].iloc[0], "nr": nr, "label": label, "width": width,
                        "ids": some["vec_id"].to_numpy(np.int64).tobytes(), "asks": some["asks"].to_numpy(bool).tobytes(),
                        "codes": codes.tobytes(), **{k: np.ascontiguousarray(v).tobytes() for k, v in describe(codes).items()}}])
                    nr += 1

    schema = "shard int, nr int, label long, width int, ids binary, asks binary, codes binary"
    more = "".join(f", {name} binary" for name in described.split())
    return staged(ordered.mapInPandas(pack, schema + more), "vector-blocks")


def matrix(data: bytes, rows: int, kind: type = np.int32) -> np.ndarray:
    """Rows of numbers out of a binary column."""
    return np.frombuffer(data, kind).reshape(rows, -1) if data else np.zeros((rows, 0), kind)


def queries_in(blocks: DataFrame) -> DataFrame:
    """One row per marked vector of the blocks: its shard, a number of its own, id, label and codes."""
    def asking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                ids, asks = np.frombuffer(block.ids, np.int64), np.frombuffer(block.asks, bool)
                codes, at = matrix(block.codes, len(ids)), np.flatnonzero(asks)
                yield pd.DataFrame({
                    "shard": block.shard, "query": (block.shard << 32) + block.nr * BLOCK + at, "vec_id": ids[at],
                    "label": block.label, "width": block.width, "codes": [codes[i].tobytes() for i in at]})

    return staged(blocks.select("shard", "nr", "label", "width", "ids", "asks", "codes").mapInPandas(asking, QUERY), "vector-queries")


def met(queries: DataFrame, blocks: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
        slices: int = 1) -> DataFrame:
    """What ``compare`` finds between each query and the blocks of the shard that its row names."""
    sliced = queries.withColumn("slice", F.pmod(F.xxhash64("query"), F.lit(slices)).cast("int"))
    # Fresh names, because the queries come from the same blocks.
    copies = blocks.select(*[F.col(c).alias(c) for c in blocks.columns]).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    def meet(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or block.empty:
            return pd.DataFrame({"query": [], "asked": [], "vec_id": [], "score": []}, dtype=np.int64)
        return compare(asking, block)

    return sliced.groupBy("shard", "slice").cogroup(copies.groupBy("shard", "slice")).applyInPandas(meet, FOUND)


def slices_for(queries: DataFrame) -> int:
    """Into how many slices the queries have to be cut."""
    return max(1, math.ceil(queries.count() / SLICE))


def ranked(found: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """The ``k`` highest scores of each question, with their ``rank``; ties go to the smaller id."""
    best = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
