"""Text quality by the perplexity of an interpolated modified Kneser-Ney model of word pairs.

The model learns from all trusted text how likely each word is after the one before it.
Behind the pairs stand single words, and behind those the characters of a word, so every
text has a probability. The counts of words and pairs grow with the corpus and stay in
Spark: each pair of a document is joined with them, except for the most frequent ones,
which every task holds. A document is dropped if its perplexity is far above what trusted
text of its language has.

The logarithm of a text's probability is a plain sum: what its characters give, plus what
each word and each pair that is known adds to that (``gains``).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.tables import discard, mixed, read_table, staged, word_hashes

ORDER, BITS = 4, 6
CLASSES = 1 << BITS
#: A document may be this much above the quantile of its language.
QUANTILE, MARGIN = 0.99, 1.15
#: Short texts scatter more: the threshold's logarithm rises by this over the root of their bytes.
SCATTER = 2.0
#: Size of the filters that find trusted documents and known pairs, and of the pieces they are built in.
FILTER_BITS, SEGMENT_BITS = 1 << 26, 1 << 18
#: A byte that UTF-8 never has: the word that ends each text.
END = b"\xff"
#: Texts that are taken apart together.
TOGETHER = 256
#: At most so many of the most frequent words and pairs are sent to every task.
FREQUENT = 1 << 19
#: Pairs are counted in so many parts, one after another, so that few are on disk at once.
PARTS = 4


def character_classes() -> np.ndarray:
    """The class of each byte of UTF-8.

    Small letters and common signs have their own. Capitals share one, and so do
    digits, other signs, and the first bytes of longer characters; their further
    bytes share 21.
    """
    own = b" \n.,;:!?'\"-|"
    out = np.full(256, 42, np.int32)
    out[list(own)] = np.arange(26, 26 + len(own))
    out[ord("a"):ord("z") + 1] = np.arange(26)
    out[ord("A"):ord("Z") + 1], out[ord("0"):ord("9") + 1] = 38, 39
    out[0xC0:], out[0x80:0xC0], out[END[0]] = 40, 43 + np.arange(64) % 21, 41
    return out


class Words:
    """The words of some texts, each text followed by the word ``END``.

    ``codes`` has one number per character: its class and the three before it in the same
    word. A space ends each word. ``ids`` are hashes of the words as written, ``before``
    those of the words that stand before them, and ``text`` tells whose they are.
    """

    def __init__(self, texts: list[str | None]):
        data = np.frombuffer(b"".join((t or "").encode("utf-8", "replace") + b" " + END + b" " for t in texts), np.uint8)
        space = (data == 32) | (data >= 9) & (data <= 13)
        # One space is left of several.
        data = np.where(space, 32, data)[~(space & np.roll(space, 1))].astype(np.uint8)
        ids, self.starts = word_hashes(data)
        place = np.arange(len(data)) - np.repeat(self.starts, np.diff(np.append(self.starts, len(data))))
        capital = (data >= ord("A")) & (data <= ord("Z"))
        capitals = np.add.reduceat(np.where(capital, np.uint64(1) << (place % 64).astype(np.uint64), np.uint64(0)), self.starts)
        self.ids = (ids ^ mixed(capitals)).view(np.int64)
        self.before = np.roll(self.ids, 1)
        ends = data[self.starts] == END[0]
        self.text = np.cumsum(ends) - ends
        classes = character_classes()[data]
        self.codes, blank = classes.copy(), character_classes()[32]
        for back in range(1, ORDER):
            self.codes |= np.where(place >= back, np.roll(classes, back), blank) << (BITS * back)

    def by_characters(self, logs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The logarithm of each word's probability, given ``packed_logs``."""
        rows, row_of = logs
        return np.add.reduceat(rows[row_of[self.codes >> BITS], self.codes % CLASSES].astype(np.float64), self.starts)

    def pairs(self) -> np.ndarray:
        """A hash of each word with the one before it, as ``pair_hash`` gives."""
        before = self.before.view(np.uint64)
        return (before << np.uint64(1) | before >> np.uint64(63)).view(np.int64) ^ self.ids


def pair_hash(before: str, word: str) -> Column:
    """A hash of two words in this order, from columns with their own hashes."""
    return F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63)).bitwiseXOR(F.col(word))


def some_texts(texts: pd.Series) -> Iterator[list[str | None]]:
    for low in range(0, len(texts), TOGETHER):
        yield list(texts.iloc[low:low + TOGETHER])


def count_grams(texts: DataFrame) -> np.ndarray:
    """How often each gram of characters occurs in all ``texts``, summed in Spark by gram."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES ** ORDER, np.int64)
        for batch in batches:
            for texts in some_texts(batch["text"]):
                np.add.at(total, *np.unique(Words(texts).codes, return_counts=True))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"gram": used, "n": total[used]})

    rows = texts.filter("text is not null").select("text").mapInPandas(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CLASSES ** ORDER, np.float32)
    counts[rows["gram"]] = rows["n"]
    return counts


def count_pairs(texts: DataFrame, logs: Broadcast, part: int) -> DataFrame:
    """In how many of ``texts`` each word ``w`` follows each word ``v``, for one part of all ``v``: v, w, n.

    Pairs of a single text are left to their sum: rows without ``w`` have, for each word,
    the sum over all its pairs, and its probability by characters as ``base``.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for texts in some_texts(batch["text"]):
                words = Words(texts)
                base = pd.Series(words.by_characters(logs.value), words.ids)
                pairs = pd.DataFrame({"text": words.text, "v": words.before, "w": words.ids})[words.before % PARTS == part].drop_duplicates()
                yield pairs.groupby(["v", "w"], sort=False).size().reset_index(name="n").assign(base=0.0)
                sums = pairs.groupby("v", sort=False).size().reset_index(name="n")
                yield sums.assign(w=0, base=base[~base.index.duplicated()].reindex(sums["v"]).to_numpy())[["v", "w", "n", "base"]]

    rows = texts.filter("text is not null").select("text").mapInPandas(count, "v long, w long, n long, base double")
    return rows.groupBy("v", "w").agg(F.sum("n").alias("n"), F.min("base").alias("base")).filter("w = 0 or n > 1")


def filter_bits(places: DataFrame) -> np.ndarray:
    """``FILTER_BITS`` bits, packed into bytes, of which those at each ``place`` are set."""
    def pack(part: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(SEGMENT_BITS, bool)
        bits[part["place"] % SEGMENT_BITS] = True
        return pd.DataFrame({"segment": part["segment"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})

    used = places.distinct().withColumn("segment", F.expr(f"place div {SEGMENT_BITS}"))
    table = np.zeros((FILTER_BITS // SEGMENT_BITS, SEGMENT_BITS // 8), np.uint8)
    # At most FILTER_BITS in all, however many places there are.
    for row in used.groupBy("segment").applyInPandas(pack, "segment long, bits binary").collect():
        table[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def is_set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and a few others.

    A Bloom filter of fixed size tells them apart where they are read, so that the
    texts of all others never move. An exact join has to follow.
    """
    places = F.array(*[F.pmod(F.xxhash64(F.lit(i), F.col("doc_id").cast("string")), F.lit(FILTER_BITS)) for i in range(3)])
    shared = docs.sparkSession.sparkContext.broadcast(filter_bits(ids.select(F.explode(places).alias("place"))))

    def held(hashes: pd.Series) -> pd.Series:
        if not len(hashes):
            return pd.Series([], dtype=bool)
        return pd.Series(is_set(shared.value, np.stack(hashes.to_list())).all(axis=1))

    return docs.filter(F.pandas_udf(held, "boolean")(places))


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more lose, estimated from how many counts are 1, 2, 3 and 4."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    less = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return np.array([0, *(min(max(d, 0.05), i) for i, d in enumerate(less, 1))], np.float32)


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """The probability of each gram's last class after the others.

    The longest grams have their counts; shorter ones count the different classes
    that stand before them. What discounts take from a context is shared out by
    the next shorter one, and at last evenly.
    """
    orders = [counts]
    while len(orders[0]) > CLASSES:
        orders.insert(0, (orders[0].reshape(CLASSES, -1) > 0).sum(axis=0).astype(np.float32))
    probs = np.full(1, 1 / CLASSES, np.float32)
    for n in orders:
        lost = discounts(*(float((n == i).sum()) for i in (1, 2, 3, 4)))[np.minimum(n, 3).astype(np.int8)].reshape(-1, CLASSES)
        n = n.reshape(-1, CLASSES)
        total = n.sum(axis=1, keepdims=True)
        seen = np.maximum(total, 1)
        rest = np.where(total > 0, lost.sum(axis=1, keepdims=True) / seen, 1)
        # The shorter context's row is found by dropping the first class.
        shorter = np.broadcast_to(probs.reshape(-1, CLASSES) if len(probs) > 1 else probs, (max(1, len(probs) // CLASSES), CLASSES))
        probs = ((n - lost) / seen + rest * np.tile(shorter, (len(n) // len(shorter), 1))).astype(np.float32).ravel()
    return probs


def packed_logs(probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The logarithms of ``probs``: the different rows of contexts, and which of them each context has.

    Contexts that were never seen share the rows of shorter ones, so most of the table is repeated.
    """
    logs = np.log(probs).reshape(-1, CLASSES)
    _, first, row_of = np.unique(logs.view(f"V{logs.itemsize * CLASSES}").ravel(), return_index=True, return_inverse=True)
    return logs[first], row_of.astype(np.int32)


def small_counts(rows: DataFrame, n: str) -> list[float]:
    """How many rows have a count of 1, 2, 3 and 4."""
    found = dict(rows.filter(F.col(n) <= 4).groupBy(n).count().collect())
    return [float(found.get(i, 0)) for i in (1, 2, 3, 4)]


def discounted(n: str, lost: np.ndarray) -> Column:
    return F.col(n) - F.when(F.col(n) == 1, float(lost[1])).when(F.col(n) == 2, float(lost[2])).otherwise(float(lost[3]))


def gains(counted: DataFrame) -> tuple[DataFrame, float]:
    """What each known word and pair adds to the logarithm of a text's probability, as
    ``gram, gain, n``, and the logarithm of the share that characters have in a word's.

    ``counted`` comes from ``count_pairs``. Pairs of a single text lose all of their count
    to the words behind them, so that no trusted text vouches for itself.
    """
    words, pairs = counted.filter("w = 0").drop("w"), counted.filter("w != 0").drop("base")
    known, met = pairs.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    single = (words.agg(F.sum("n")).first()[0] or 0) - met
    pairs = pairs.withColumn("left", discounted("n", discounts(single, *small_counts(pairs, "n")[1:])))
    # A word counts by the different words that it follows.
    follows = pairs.groupBy(F.col("w").alias("v")).agg(F.count("n").alias("types"))
    lost = discounts(*small_counts(follows, "types"))
    follows = follows.withColumn("own", discounted("types", lost) / F.lit(float(max(known, 1))))
    share = 1 - (follows.agg(F.sum("own")).first()[0] or 0.0)
    by_characters = F.lit(share) * F.exp("base")
    own = F.coalesce("own", F.lit(0.0))
    words = staged(words.join(follows, "v", "left").join(pairs.groupBy("v").agg(F.sum("left").alias("left")), "v", "left").select(
        "v", "n", (own + by_characters).alias("p"), (F.col("n") - F.coalesce("left", F.lit(0.0))).alias("rest"),
        F.log1p(own / by_characters).alias("gain")), "words")
    single_words = words.select(F.col("v").alias("gram"), (F.col("gain") + F.log(F.col("rest") / F.col("n"))).alias("gain"), "n")
    both = pairs.join(words.select("v", "rest"), "v").join(words.select(F.col("v").alias("w"), "p"), "w").select(
        pair_hash("v", "w").alias("gram"), F.log1p(F.col("left") / (F.col("rest") * F.col("p"))).alias("gain"), "n")
    out = staged(single_words.filter("gain != 0").unionByName(both), "gains")
    discard(words)
    return out, float(np.log(share))


def frequent(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The grams that occur most often, at most ``FREQUENT``, in order, and their gains."""
    size = F.floor(F.log2("n") * 8)
    least, held = float("inf"), 0
    for row in table.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        held += row["count"]
        if held > FREQUENT:
            break
        least = row["size"]
    rows = table.filter(size >= F.lit(least)).select("gram", "gain").toArrow()
    grams, values = (rows.column(name).to_numpy() for name in ("gram", "gain"))
    order = np.argsort(grams)
    return grams[order], values[order]


def with_perplexity(docs: DataFrame, logs: Broadcast, table: DataFrame, share: float) -> DataFrame:
    """``docs`` with their ``perplexity`` per character instead of ``text`` (null or empty text: null)."""
    context = docs.sparkSession.sparkContext
    grams, values = frequent(table)
    places = F.array(*[F.shiftrightunsigned("gram", by).bitwiseAND(F.lit(FILTER_BITS - 1)) for by in (0, 32)])
    shared = context.broadcast((grams, values, filter_bits(table.select(F.explode(places).alias("place")))))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        grams, values, bits = shared.value
        for batch in batches:
            parts = [pd.DataFrame({"size": [], "log": [], "rare": []})]
            for texts in some_texts(batch):
                words = Words(texts)
                total = np.bincount(words.text, words.by_characters(logs.value) + share, len(texts))
                size = np.bincount(words.text, np.diff(np.append(words.starts, len(words.codes))), len(texts))
                rare = []
                for found in (words.ids, words.pairs()):
                    unsigned = found.view(np.uint64)
                    likely = np.flatnonzero(np.logical_and(*[
                        is_set(bits, (unsigned >> np.uint64(by) & np.uint64(FILTER_BITS - 1)).astype(np.int64)) for by in (0, 32)]))
                    some, text = found[likely], words.text[likely]
                    at = np.minimum(np.searchsorted(grams, some), max(len(grams) - 1, 0))
                    held = grams[at] == some if len(grams) else np.zeros(len(some), bool)
                    total += np.bincount(text[held], values[at[held]], len(texts))
                    rare.append(np.split(some[~held], np.searchsorted(text[~held], np.arange(1, len(texts)))))
                parts.append(pd.DataFrame({"size": size, "log": total, "rare": [np.concatenate(r) for r in zip(*rare, strict=True)]}))
            yield pd.concat(parts[1:] or parts, ignore_index=True)

    scored = staged(docs.withColumn("_s", F.pandas_udf(score, "size double, log double, rare array<long>").asNondeterministic()("text"))
                    .withColumn("_nr", F.monotonically_increasing_id())
                    .withColumn("_full", F.coalesce(F.col("text") != "", F.lit(False))).drop("text"), "scores")
    rest = scored.select("_nr", F.explode("_s.rare").alias("gram")).join(table, "gram").groupBy("_nr").agg(F.sum("gain").alias("_rest"))
    log = F.col("_s.log") + F.coalesce("_rest", F.lit(0.0))
    out = staged(scored.join(rest, "_nr", "left").withColumn(
        "perplexity", F.when(F.col("_full"), F.exp(-log / F.col("_s.size")))).drop("_s", "_nr", "_full", "_rest"), "perplexities")
    discard(scored)
    return out


def judged_by_perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id, lang, perplexity, threshold and kept for every row of ``docs``.

    ``trusted`` has the doc_id of documents that are known to be good; the model
    and each language's threshold come from all of them. Languages without trusted
    text, and null, take the highest threshold. Null and empty texts are not kept;
    without trusted text all others are.
    """
    ids = trusted.select("doc_id").distinct()
    good = staged(likely_among(docs.select("doc_id", "text"), ids).join(ids, "doc_id", "left_semi").select("text"), "trusted")
    logs = docs.sparkSession.sparkContext.broadcast(packed_logs(kneser_ney(count_grams(good))))
    counted = [staged(count_pairs(good, logs, part), "pairs") for part in range(PARTS)]
    discard(good)
    table, share = gains(reduce(DataFrame.unionByName, counted))
    discard(*counted)
    scored = with_perplexity(docs.select("doc_id", "lang", "text", F.octet_length("text").alias("size")), logs, table, share)
    discard(table)
    limits = scored.join(ids, "doc_id", "left_semi").groupBy("lang").agg(
        (F.percentile_approx("perplexity", QUANTILE, 1000) * MARGIN).alias("threshold"))
    limits = staged(limits, "thresholds")
    highest = limits.agg(F.max("threshold")).first()[0]
    limit = F.coalesce("threshold", F.lit(highest).cast("double"), F.lit(float("inf"))) * F.exp(
        SCATTER / F.sqrt(F.greatest("size", F.lit(1))))
    return scored.join(limits, "lang", "left").select(
        "doc_id", "lang", "perplexity", limit.alias("threshold"),
        F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("kept"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like trusted text: doc_id, lang, perplexity, threshold, kept."""
    labels = read_table(spark, data_dir, "labels").filter("quality = 1 and toxic = 0")
    return judged_by_perplexity(read_table(spark, data_dir, "documents"), labels)
