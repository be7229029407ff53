"""MinHash near-duplicates by an inverted join on signature coordinates.

Texts become sets of word shingles, and equal sets one node. Each node has a
signature of ``COORDINATES`` smallest hashes. Two sets of similarity 0.8 agree in
at least ``MATCHES`` coordinates but for one pair in some ten thousand. Any two
signatures with so many matches also share one of the ``PREFIX`` coordinates that
come first when frequent values are put last, so nodes are only posted under
those. Pairs in a posting list that are in one component already are skipped,
so a large group of near copies costs about one pair per member, not its square:
its members first meet the one whose values are the most common, close to the text
that all were made from. Parity bitmaps of the sets rule out most other pairs
inside the join. Links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.graph import connected_components
from centroidal.llm.tables import mixed, read_table, shingle_hashes, staged, word_hashes

COORDINATES = 20
MATCHES = 9
PREFIX = COORDINATES - MATCHES + 1
#: Most coordinate values that count as frequent; their list is broadcast.
FREQUENT = 100_000
#: Rounds that compare each list with one member, before all other pairs.
STAR_ROUNDS = 2
#: 64-bit words of a set's parity bitmap.
BITMAP = 8

_SEEDS = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
_NODE = "doc_id long, text_hash long, n_shingles long, node long, signature array<long>, sketch array<long>"


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    Words are what stands between ASCII white space, with A-Z in lower case. A
    null text or one without words has none.
    """
    words, _ = word_hashes(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8))
    return np.unique(shingle_hashes(words, width))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each of ``COORDINATES`` hash functions."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1 << 16):
        part = shingles[start:start + (1 << 16), None] * _SEEDS
        low = np.minimum(low, (part ^ (part >> np.uint64(29))).min(axis=0))
    # The coordinate's number is part of the value, so one column holds all lists.
    return mixed(low + _SEEDS).view(np.int64)


def sketch(shingles: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A parity bitmap of the set, then the last byte of each signature coordinate.

    Two bitmaps differ in at most as many bits as the sets differ in shingles.
    """
    odd = np.bincount((shingles % np.uint64(64 * BITMAP)).astype(np.int64), minlength=64 * BITMAP) & 1
    last = np.zeros(-(-COORDINATES // 8) * 8, np.uint8)
    last[:COORDINATES] = values.astype(np.uint8)
    return np.concatenate([np.packbits(odd.astype(bool)), last]).view(np.int64)


def differing(a: str, b: str, words: range) -> list[Column]:
    """The bits in which ``words`` of the sketches of structs ``a`` and ``b`` differ."""
    return [F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]) for i in words]


def bitmaps_allow(a: str, b: str, percent: int) -> Column:
    """False only if the sets of structs ``a`` and ``b`` (sketch, n_shingles) can't be similar.

    Short enough to be compiled into a join that compares many pairs.
    """
    bits = sum((F.bit_count(d) for d in differing(a, b, range(BITMAP))), F.lit(0))
    return (100 + percent) * bits <= (100 - percent) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def signatures_match(a: str, b: str) -> Column:
    """Whether the signatures of structs ``a`` and ``b`` agree in ``MATCHES`` last bytes."""
    unlike = F.lit(0)
    for d in differing(a, b, range(BITMAP, BITMAP + -(-COORDINATES // 8))):
        for shift in (4, 2, 1):  # gathers the bits of each byte in its lowest one
            d = d.bitwiseOR(F.shiftrightunsigned(d, shift))
        unlike = unlike + F.bit_count(d.bitwiseAND(F.lit(0x0101010101010101)))
    return unlike <= COORDINATES - MATCHES


def with_signatures(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, node (hash of the set), signature and sketch of every row."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch.pop("text")]
            batch["n_shingles"] = [len(s) for s in sets]
            batch["node"] = [int(mixed(np.add.reduce(mixed(s), keepdims=True)).view(np.int64)[0]) if len(s) else None for s in sets]
            batch["node"] = batch["node"].astype("Int64")
            batch["signature"] = [signature(s) if len(s) else None for s in sets]
            batch["sketch"] = [sketch(s, v) if len(s) else None for s, v in zip(sets, batch["signature"])]
            yield batch
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInPandas(sign, _NODE)


def posted(nodes: DataFrame) -> DataFrame:
    """``value``, ``node``, ``rank``: each node under the first ``PREFIX`` values of its signature.

    ``rank`` is low for nodes whose values are common: the middle of a group.
    """
    n = nodes.count() * COORDINATES
    values = nodes.select(F.explode("signature").alias("value")).groupBy("value").count()
    frequent = values.filter(F.col("count") > max(20, n // FREQUENT)).toPandas().sort_values("value")
    shared = nodes.sparkSession.sparkContext.broadcast((frequent["value"].to_numpy(), frequent["count"].to_numpy()))

    def choose(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known, counts = shared.value
        for batch in batches:
            if not len(batch):
                yield pd.DataFrame({"values": [], "rank": []})
                continue
            rows = np.stack(batch.to_list())
            weight = np.zeros(rows.shape, np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, rows), len(known) - 1)
                weight = np.where(known[at] == rows, counts[at], 0)
            # Equal counts stand in the order of the values, the same for every node.
            order = np.lexsort((rows, weight), axis=1)[:, :PREFIX]
            yield pd.DataFrame({"values": list(np.take_along_axis(rows, order, axis=1)),
                                "rank": -np.log2(1 + weight).sum(axis=1)})

    chosen = nodes.select("node", F.pandas_udf(choose, "values array<long>, rank double")("signature").alias("x"))
    return chosen.select("node", "x.rank", F.explode("x.values").alias("value"))


def resembling(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches don't rule out a link."""
    known = nodes.select("node", F.struct("sketch", "n_shingles").alias("of"))
    return pairs.join(known.toDF("a", "of_a"), "a").join(known.toDF("b", "of_b"), "b").filter(
        bitmaps_allow("of_a", "of_b", percent)).filter(signatures_match("of_a", "of_b")).select("a", "b")


def confirmed(near: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Sets are built anew from one text per node, only for nodes in ``near``.
    """
    wanted = near.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select(
        "node", F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"))

    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shingle_set(t, width).view(np.int64) for t in batch])

    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("of"))
                                              & (F.xxhash64("text") == F.col("hash"))).select("node", "text")
    full = staged(texts.select("node", F.pandas_udf(sets, "array<long>")("text").alias("set")).dropDuplicates(["node"]), "sets")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return near.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b").filter(
        100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def near_duplicate_nodes(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The signed rows of ``docs`` and the ``node`` and ``root`` of every linked node."""
    signed = staged(with_signatures(docs, width), "signatures")
    nodes = staged(signed.filter("node is not null").groupBy("node").agg(
        F.min_by(F.struct("doc_id", "text_hash", "n_shingles", "signature", "sketch"), F.struct("doc_id", "text_hash")).alias("x")).select(
        "node", "x.*"), "nodes")
    lists = staged(posted(nodes), "postings")
    links = roots = None
    seen = None
    for turn in range(STAR_ROUNDS + 1):
        now = lists if roots is None else lists.join(roots, "node", "left").select(
            "value", "node", "rank", F.coalesce("root", "node").alias("root"))
        now = now if roots is not None else now.withColumn("root", F.col("node"))
        # At first all lists of a group choose its middle; those it doesn't link meet another member in each list.
        chance = F.xxhash64(F.lit(turn), "node", "value") if turn else F.col("rank")
        luck = F.struct(chance.alias("chance"), F.col("node").alias("node"), F.col("root").alias("root"))
        groups = now.groupBy("value").agg(F.min(luck).alias("pivot"), F.min("root").alias("low"), F.max("root").alias("high"))
        mixed_lists = groups.filter("low <> high")
        if turn < STAR_ROUNDS:
            pairs = now.join(mixed_lists, "value").filter("root <> pivot.root").select("node", F.col("pivot.node").alias("other"))
        else:
            now = now.join(mixed_lists.select("value"), "value").join(
                nodes.select("node", F.struct("sketch", "n_shingles").alias("of")), "node")
            now = staged(now.select("value", "node", "root", "of"), "open-lists")
            # Each node knows its open lists, so that a pair is made only in the first one that it shares.
            now = now.join(now.groupBy("node").agg(F.collect_list("value").alias("lists")), "node")
            # All pairs across components: the largest component's members meet only the others.
            sizes = now.groupBy("value", "root").count()
            largest = sizes.groupBy("value").agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
            others = now.join(largest, "value").filter("root <> largest").select(
                "value", F.col("node").alias("other"), F.col("root").alias("other_root"), F.col("of").alias("other_of"),
                F.col("lists").alias("other_lists"), "largest")
            pairs = now.join(others, "value").filter(
                "root <> other_root").filter(bitmaps_allow("of", "other_of", percent)).filter(
                F.array_min(F.array_intersect("lists", "other_lists")) == F.col("value")).filter(
                "root = largest or node < other").select("node", "other")
        pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        if seen is not None:
            pairs = pairs.join(seen, ["a", "b"], "left_anti")
        pairs = staged(resembling(pairs, nodes, percent), "pairs")
        found = staged(confirmed(pairs, nodes, docs, width, percent), "confirmed")
        links = found if links is None else links.unionByName(found)
        seen = pairs if seen is None else seen.unionByName(pairs)
        roots = connected_components(links)
    return signed, roots


def near_duplicate_groups(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near-duplicates of every row of ``docs`` (doc_id, text).

    Columns: doc_id, text_hash, n_shingles, component_id (the smallest doc_id that
    links reach), first_hash (the smallest text_hash with that id there). A text without words has the empty set and is linked with
    nothing. Repeated rows are in one group. Null ids come last.
    """
    signed, roots = near_duplicate_nodes(docs, width, percent)
    firsts = signed.filter("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first"))
    grouped = firsts.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = staged(grouped.withColumn("first", F.min("first").over(Window.partitionBy("root"))).select(
        "node", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("first_hash")), "groups")
    alone = F.col("n_shingles") == 0
    return signed.join(grouped, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.when(alone, F.col("text_hash")).otherwise(F.col("first_hash")).alias("first_hash"))


def without_near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs`` per group of near-duplicates, the one with the smallest doc_id.

    Null ids come last, and the text's hash decides between equal ids. All columns stay. Rows without words stay too, repeated ones once.
    """
    groups = near_duplicate_groups(docs, width=width, percent=percent)
    stays = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_hash"))
    keys = groups.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n"), F.max(stays).alias("stays"))
    keys = staged(keys.filter("n > 1 or not stays").select(
        F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"), "stays"), "left-out")

    def matches(other: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(other["of"]) & (F.xxhash64(docs["text"]) == other["hash"])

    repeated = keys.filter("stays")
    once = docs.join(repeated, matches(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(keys, matches(keys), "left_anti").unionByName(once)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word pairs agree to 80 %: doc_id, n_shingles, component_id, kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicate_groups(docs, width=2).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
