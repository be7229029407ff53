"""Balanced label propagation: linked documents gather in the same output shard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.tables import read_table, running_total, staged

#: Consecutive places of a group that are dealt to shards in one task.
CHUNK = 256


def move_quotas(wanted: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many documents may move from shard to shard without overfilling any.

    Opposite moves cancel out, so as many as the smaller side may always go.
    What is left over goes where ``room`` remains.
    """
    room, quota = list(room), {}
    for (a, b), n in sorted(wanted.items()):
        swapped = min(n, wanted.get((b, a), 0))
        more = min(n - swapped, room[b])
        room[b] -= more
        quota[a, b] = swapped + more
    return quota


def propagate(cells: DataFrame, capacity: list[int], rounds: int) -> DataFrame:
    """Move the members of each group towards the shard that most of them are in.

    ``cells`` has one row per ``link`` and ``shard`` with the number ``n`` of
    members there; a group of any size is a few rows. Per round, every cell asks
    to join the group's fullest shard that has room, and quotas cap the moves.
    Small groups go first, because large ones find room in several shards. Stops when nothing moves or after ``rounds`` rounds. Only totals per
    pair of shards reach the driver.
    """
    shards = len(capacity)
    for _ in range(rounds):
        filled = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = [capacity[s] - filled.get(s, 0) for s in range(shards)]
        group = Window.partitionBy("link")
        rank = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
        # A group gathers in its fullest shard with room; without any, members can only swap places.
        best = cells.withColumn("rank", rank).withColumn(
            "first", F.max("rank").over(group)).withColumn(
            "open", F.max(F.when(F.element_at(F.lit(room), F.col("shard") + 1) > 0, F.col("rank"))).over(group))
        gathers = (F.col("open.shard") != F.col("shard")) & (F.col("open.n") >= F.col("n"))
        target = F.when(gathers, F.col("open.shard")).when(
            F.col("first") > F.col("rank"), F.col("first.shard"))
        asked = staged(best.select("link", "shard", "n", target.alias("to")), "label-moves")
        wanted = {(r["shard"], r["to"]): r["n"] for r in asked.filter("to is not null").groupBy(
            "shard", "to").agg(F.sum("n").alias("n")).collect()}
        quota = {k: n for k, n in move_quotas(wanted, room).items() if n}
        if not quota:
            break
        limits = F.create_map(*[F.lit(x) for (a, b), n in quota.items() for x in (a * shards + b, n)])
        movers = running_total(
            asked.filter("to is not null").withColumn("size_class", F.floor(F.log2("n")).cast("int")),
            F.col("n"), ["shard", "to"], ["link"], order=["size_class"])
        limit = F.coalesce(F.try_element_at(limits, F.col("shard") * shards + F.col("to")), F.lit(0))
        moved = movers.withColumn("go", F.greatest(F.lit(0), F.least(F.col("n"), limit - F.col("before"))))
        parts = asked.filter("to is null").select("link", "shard", "n").unionByName(
            moved.select("link", F.explode(F.array(
                F.struct("shard", (F.col("n") - F.col("go")).alias("n")),
                F.struct(F.col("to").alias("shard"), F.col("go").alias("n")))).alias("p")).select("link", "p.*"))
        cells = staged(parts.filter("n > 0").groupBy("link", "shard").agg(F.sum("n").alias("n")), "label-cells")
    return cells


def balanced_shards(rows: DataFrame, shards: int, *, link: str, key: list[str],
                    rounds: int = 8) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0) to every row.

    Rows with equal ``link`` are neighbours; a null links nulls. Shards differ by
    at most one row, whatever the groups' sizes: a group larger than a shard
    fills several. ``key`` columns fix the order; rows equal in all of them may
    swap places. An empty input gives an empty result.
    """
    extra = [c for c in rows.columns if c not in (link, *key) and c.lower() not in ("shard", "slot")]
    base = staged(rows.select(F.xxhash64(link).alias("link"), F.struct(*key).alias("key"),
                              F.struct(link, *extra).alias("rest")), "shard-rows")
    placed = staged(running_total(base, F.lit(1), ["link"], ["key"], name="place", total="members"), "shard-groups")
    n = placed.count()
    capacity = [n // shards + (s < n % shards) for s in range(shards)]
    # Start evenly: a group's members are dealt round the shards, on from the group before.
    groups = staged(placed.filter("place = 0 and members > 1").select("link", F.col("members").alias("n")), "linked")
    dealt = running_total(groups, F.col("n"), [], ["link"]).withColumn(
        "i", F.explode(F.sequence(F.lit(0), F.least("n", F.lit(shards)).cast("int") - 1)))
    cells = dealt.select(
        "link", F.pmod(F.col("before") + F.col("i"), F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"(n - i + {shards} - 1) div {shards}").alias("n"))
    cells = propagate(staged(cells, "label-cells"), capacity, rounds)

    # The rows without neighbours are one more group, which fills what is left.
    filled = {r["shard"]: r["n"] for r in cells.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    spare = [(s, capacity[s] - filled.get(s, 0)) for s in range(shards)]
    alone = rows.sparkSession.createDataFrame([x for x in spare if x[1]], "shard int, n long").select(
        F.lit(None).cast("long").alias("link"), "shard", "n")
    upto = Window.partitionBy("link").orderBy("shard")
    ranges = cells.unionByName(alone).withColumn("end", F.sum("n").over(upto)).withColumn(
        "start", F.col("end") - F.col("n")).withColumn(
        "chunk", F.explode(F.expr(f"sequence(start div {CHUNK}, (end - 1) div {CHUNK})"))).select(
        F.col("link").alias("of"), F.col("chunk").alias("at"), "start", "end", "shard")
    single = running_total(placed.filter("members = 1"), F.lit(1), [], ["key"], name="spot").select(
        F.lit(None).cast("long").alias("link"), "key", "rest", F.col("spot").alias("place"))
    seats = placed.filter("members > 1").select("link", "key", "rest", "place").unionByName(single)
    chosen = seats.join(ranges, F.col("link").eqNullSafe(F.col("of"))
                        & (F.expr(f"place div {CHUNK}") == F.col("at"))
                        & (F.col("place") >= F.col("start")) & (F.col("place") < F.col("end")))
    out = running_total(staged(chosen.select("key", "rest", "shard"), "sharded"), F.lit(1), ["shard"], ["key"], name="slot")
    return out.select("key.*", "rest.*", "shard", "slot")


def text_size() -> Column:
    """UTF-8 bytes of the text plus 1 (a null text counts as empty)."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def sharded_rows(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every row of ``docs`` with its ``shard`` and ``slot``, equal texts together.

    Texts move once: shards are found from hashes, then each copy of a row takes
    one of the places found for its id and text. Columns that are already named
    shard or slot are replaced.
    """
    key = [F.col("doc_id").alias("of"), F.xxhash64("text").alias("hash")]
    places = balanced_shards(docs.select(*key, F.xxhash64("text").alias("text_hash")),
                             shards, link="text_hash", key=["of", "hash"])
    places = places.groupBy("of", "hash").agg(F.sort_array(F.collect_list(F.struct("shard", "slot"))).alias("places"))
    names = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    copy = F.row_number().over(Window.partitionBy("id", "text_hash").orderBy(F.lit(0)))
    rows = docs.select(F.struct(*names).alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    return rows.withColumn("copy", copy).join(
        places, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash"))).withColumn(
        "place", F.element_at("places", F.col("copy"))).select("row.*", "place.shard", "place.slot")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents in ``shards`` shards of equal row counts, equal texts together.

    Columns: doc_id, size, text_crc32, law (``rows``: counts differ by at most
    one), shard, slot, grown_shard (null: adding a shard deals all rows anew).
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", text_size().alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"))
    out = balanced_shards(docs, shards, link="text_hash", key=["doc_id", "text_crc32"])
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))
