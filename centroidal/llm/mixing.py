"""Mixing sources to target weights, dealt to output shards by a splitting tree.

Whole documents are taken, in a random order fixed by a hash, so that a rerun
gives the same mix. Everything runs as DataFrame operations; only numbers of
blocks reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.tables import read_table, running_total, staged

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: A source gives at most so many times its own size.
MOST_REPEATS = 3
#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Sampling hashes have 62 bits; their upper 12 number the cells that are summed first.
CELL_BITS = 50
#: Documents per source that are chosen by size to close the gap to the target.
PICKS = 3


def word_count(text: str = "text") -> Column:
    """Number of words of a text column (null: 0)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources share the sum of all sizes by weight. None gets more than ``most``
    times its size; what it can't take goes to the others by weight. That is one
    common level: the target is the smaller of ``level * weight`` and the limit.
    The table has one short row per source, which a single task orders.
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.lit(most) * F.col("source_size"))
    # Sources reach their limit in the order of limit / weight, as the level rises.
    by_limit = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(onward)
    rows = rows.withColumn("level", level).withColumn("nr", F.row_number().over(by_limit)).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("nr", "level"))).over(everything)["level"])
    return rows.select("source", "source_size", F.least(
        F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def sampling_cuts(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source what makes its documents' sizes meet the target.

    It is taken ``full`` times as a whole. Documents below the hash ``cut`` are
    taken once more, as long as they fit, and so are the few in ``picks``, whose
    sizes come nearest to what is then missing.
    """
    wanted = targets.withColumn("full", F.coalesce(
        F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")).withColumn(
        "rest", F.col("target") - F.col("full") * F.col("source_size"))
    cells = rows.groupBy("source", F.shiftright("order", CELL_BITS).alias("cell")).agg(F.sum("size").alias("sum"))
    ahead = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    w = wanted.select(F.col("source").alias("of"), "rest")
    edge = cells.withColumn("start", F.coalesce(F.sum("sum").over(ahead), F.lit(0))).join(
        w, F.col("source").eqNullSafe(F.col("of"))).filter(
        (F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("sum"))).select(
        "of", F.col("cell").alias("at"), "start", "rest")
    near = rows.join(edge, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("order", CELL_BITS) == F.col("at")))
    inside = Window.partitionBy("of", "at").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.col("start") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") <= F.col("rest")
    cuts = near.withColumn("taken", taken).groupBy("of", "at").agg(
        F.coalesce(F.min(F.when(~F.col("taken"), F.col("order"))), F.shiftleft(F.col("at") + 1, CELL_BITS)).alias("cut"),
        (F.first("rest") - F.first("start") - F.coalesce(F.sum(F.when(F.col("taken"), F.col("size"))), F.lit(0))).alias("missing"))
    gaps = staged(cuts.drop("at").withColumn("picks", F.array().cast("array<long>")), "mix-gaps")
    for _ in range(PICKS):
        off = F.abs(F.col("size") - F.col("missing"))
        fits = rows.join(gaps, F.col("source").eqNullSafe(F.col("of"))).filter(
            (F.col("order") >= F.col("cut")) & (off < F.col("missing")) & ~F.array_contains("picks", F.col("order")))
        # Those that fit come before those that are a little too large.
        best = fits.groupBy(F.col("of").alias("from")).agg(F.min(F.struct(
            (off * F.when(F.col("size") > F.col("missing"), 8).otherwise(1)).alias("off"), "order", "size")).alias("best"))
        gaps = staged(gaps.join(best, F.col("of").eqNullSafe(F.col("from")), "left").select(
            "of", "cut", (F.col("missing") - F.coalesce("best.size", F.lit(0))).alias("missing"),
            F.when(F.col("best").isNull(), F.col("picks")).otherwise(
                F.array_append("picks", F.col("best.order"))).alias("picks")), "mix-gaps")
    return wanted.join(gaps, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "full", F.coalesce("cut", F.lit(0)).alias("cut"),
        F.coalesce("picks", F.array().cast("array<long>")).alias("picks"))


def split_quotas(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal each source's number of ``blocks`` to ``2 ** levels`` shards.

    A node of the tree holds a number of blocks per source. Half of all its
    blocks, drawn without replacement, go to its left child: the sources' parts
    then follow the multivariate hypergeometric distribution, and every block
    goes to exactly one shard.
    """
    quotas = blocks.select(F.lit(0).alias("shard"), "source", "blocks")
    for level in range(levels):
        drawn = quotas.withColumn("draw", F.explode(F.sequence(F.lit(1), F.col("blocks").cast("int")))).withColumn(
            "luck", F.xxhash64(F.lit(seed + level), "shard", "source", "draw"))
        ranked = running_total(drawn, F.lit(1), ["shard"], ["luck"], total="all")
        side = (F.col("before") * 2 >= F.col("all")).cast("int")
        quotas = staged(ranked.groupBy((F.col("shard") * 2 + side).alias("shard"), "source").agg(
            F.count("*").alias("blocks")), "mix-quotas")
    return quotas


def mix(rows: DataFrame, *, levels: int = 3, block_rows: int = 64, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``rows`` (``source``, ``size``, ``order``: 62-bit hash).

    Returns the sources (size, target, full, cut, number of blocks) and the
    blocks (source, block, shard, buffer). ``taken_rows`` applies both.
    """
    sizes = staged(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    cuts = staged(sampling_cuts(rows, source_targets(sizes)), "mix-cuts")
    counts = with_copies(rows, cuts).groupBy("source").agg(
        F.ceil(F.sum("copies") / block_rows).cast("int").alias("blocks"))
    counts = staged(counts, "mix-blocks").filter("blocks > 0")
    quotas = split_quotas(counts, levels, seed)
    upto = Window.partitionBy("source").orderBy("shard")
    blocks = quotas.withColumn("end", F.sum("blocks").over(upto)).withColumn(
        "block", F.explode(F.sequence(F.col("end") - F.col("blocks"), F.col("end") - 1)))
    in_shard = F.count("*").over(Window.partitionBy("shard"))
    blocks = blocks.select("source", "block", "shard", F.pmod(
        F.xxhash64(F.lit(seed), "source", "block"), F.ceil(in_shard / 4)).alias("buffer"))
    c = counts.select(F.col("source").alias("of"), "blocks")
    sources = cuts.join(c, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    return staged(sources, "mix-sources"), staged(blocks, "mix-places")


def with_copies(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each row's source and add ``copies``, how often the mix takes the row."""
    s = sources.withColumnRenamed("source", "of")
    more = ((F.col("order") < F.col("cut")) | F.array_contains("picks", F.col("order"))) & (F.col("full") < MOST_REPEATS)
    return rows.join(s, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "copies", F.col("full") + more.cast("int"))


def taken_rows(rows: DataFrame, sources: DataFrame, blocks: DataFrame, seed: int = 17) -> DataFrame:
    """One row per taken copy with its ``shard``, ``buffer`` and ``luck``.

    Sorting a shard by buffer and luck is its local shuffle: four blocks' rows
    are mixed at a time.
    """
    copies = with_copies(rows, sources).filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))).withColumn(
        "luck", F.xxhash64(F.lit(seed), "order", "copy"))
    b = blocks.select(F.col("source").alias("of"), F.col("block").alias("at"), "shard", "buffer")
    return copies.join(b, F.col("source").eqNullSafe(F.col("of")) & (F.pmod("luck", "blocks") == F.col("at"))).drop("of", "at")


def sampling_order(seed: int = 17) -> Column:
    """The 62-bit hash that fixes a document's place in its source's random order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 2)


def mixed_documents(docs: DataFrame, *, levels: int = 3) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeats included, shard by shard.

    Needs doc_id, text and source; further columns stay as they are. A null text
    or one without words is not taken. No rows give no rows.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "source", word_count().alias("size"),
                       sampling_order().alias("order"))
    plan = staged(rows.select("source", "size", "order"), "mix-rows")
    sources, blocks = mix(plan, levels=levels)
    taken = taken_rows(rows.filter("size > 0"), sources, blocks)
    return taken.repartition("shard", "buffer").sortWithinPartitions("shard", "buffer", "luck").select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes.

    Columns: doc_id, size (words), source_size, target (its source's), taken
    (words, repeats counted), shards (where the copies go).
    """
    docs = read_table(spark, data_dir, "documents")
    rows = staged(docs.select("doc_id", "source", word_count().alias("size"), sampling_order().alias("order"),
                              F.monotonically_increasing_id().alias("row")), "mix-rows")
    sources, blocks = mix(rows)
    taken = taken_rows(rows.filter("size > 0"), sources, blocks).groupBy("row").agg(
        F.sum("size").alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards"))
    return with_copies(rows, sources).join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))
