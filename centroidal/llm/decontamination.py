"""Benchmark decontamination by templates.

Numbers, names and units become typed placeholders, so a question that was asked
again with other values keeps its template. A capitalised word that starts a
sentence may be a name or not, so windows over one have a template for each. Windows of ``WIDTH`` template words
are joined by hash. A document leaks an item if it holds enough of the item's
windows in one place and the values in the slots were replaced consistently there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.llm.tables import read_table, shingle_hashes, staged

WIDTH = 5
#: Share of an item's windows that a document must hold.
LEAST_SHARE = 0.8
#: Share of the slots that must map each value to one other value.
LEAST_CONSISTENT = 0.9
#: Bits of the filter that spares most windows the join. Its size never grows.
FILTER_BITS = 22

UNITS = frozenset(
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec second seconds min minute minutes h hour hours "
    "day days week weeks month months year years c f k w kw kwh j kj cal kcal v a hz khz mhz ghz pa kpa bar "
    "percent degrees dollars euros pounds cents usd eur gbp kb mb gb tb mph kmh".split())
NUMBER = re.compile(r"[$€£+\-−]?\d+(?:[.,:/]\d+)*(%|[^\W\d_]{1,4}\.?)?")
#: Characters round a word that its template leaves out, and what ends a sentence.
AROUND = "\0.,;:!?\"'()[]{}<>|#$%&*_~`«»“”„…-"
END = re.compile(r"[\0.!?:|]$|[.!?:][\"')\]#$%&*]*$")
PLAIN, NUMERIC, CAPITAL, UNIT, NOTHING = range(5)
_WINDOW = "doc_id long, text_hash long, place int, template long, slots array<string>, windows int"


class Numbered(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Templates:
    """Template words of texts; seen words are remembered up to a fixed number."""

    def __init__(self, most: int = 400_000):
        self.most, self.known = most, Numbered()
        self.clear()

    def clear(self) -> None:
        self.known.clear()
        self.kinds, self.hashes, self.ends, self.used = (
            np.zeros(1024, np.int8), np.zeros(1024, np.uint64), np.zeros(1024, bool), 0)

    def _learn(self, words: list[str]) -> None:
        """Note the kind and the hash of newly numbered words, and whether they end a sentence."""
        start, self.used = self.used, self.used + len(words)
        while self.used > len(self.kinds):
            self.kinds, self.hashes, self.ends = (np.concatenate([a, np.zeros_like(a)]) for a in (self.kinds, self.hashes, self.ends))
        bare = [word.strip(AROUND) for word in words]
        low = [word.lower() for word in bare]
        self.hashes[start:self.used] = [xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace")) for word in low]
        for i, (word, core, small) in enumerate(zip(words, bare, low, strict=True), start):
            if core is not word and END.search(word):
                self.ends[i] = True
            if not core:
                self.kinds[i] = NOTHING
            elif small in UNITS:
                self.kinds[i] = UNIT
            elif core is small or core == small:
                if not core.isalpha() and NUMBER.fullmatch(core):
                    self.kinds[i] = NUMERIC
            elif NUMBER.fullmatch(core):
                self.kinds[i] = NUMERIC
            elif core[0].isupper() and not core.isupper():
                self.kinds[i] = CAPITAL

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Hashes, kinds and places of the template's words, which of them may be names, and all words as written.

        Words that may be names are the capitalised ones at the start of a sentence; they count as plain.
        """
        words = (text or "").replace("\n", " \0 ").split()
        if self.used > self.most:
            self.clear()
        ids = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        if len(self.known) > self.used:
            self._learn(list(islice(reversed(self.known), len(self.known) - self.used))[::-1])
        kinds, ends = self.kinds[ids], self.ends[ids]
        real = kinds != NOTHING
        first = np.concatenate([[True], ends[:-1]]) if len(ids) else ends
        # A line break counts as a sentence's end for the next real word.
        after = np.maximum.accumulate(np.where(real, np.arange(len(ids)), -1)) if len(ids) else ids
        previous = np.concatenate([[-1], after[:-1]]) if len(ids) else ids
        follows_number = (previous >= 0) & (kinds[previous] == NUMERIC) if len(ids) else first
        unsure = (kinds == CAPITAL) & first
        kinds = np.where(unsure, PLAIN, kinds)
        kinds = np.where((kinds == UNIT) & ~follows_number, PLAIN, kinds)
        hashes = np.where(kinds == PLAIN, self.hashes[ids], kinds.astype(np.uint64))
        at = np.flatnonzero(real)
        return hashes[at], kinds[at], at, unsure[at], words


def whole_text(words: list[str]) -> np.uint64:
    """A hash of all words of a short text, values included."""
    text = " ".join(w.strip(".,;:!?").lower() for w in words)
    return np.uint64(xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")))


def template_windows(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """The template windows of ``texts`` (doc_id, text) with the values in their slots.

    ``wanted`` marks hashes (by their low bits) that can match; others are left
    out. A text of fewer than ``WIDTH`` words is one window with all its words as they
    are. A window over a capitalised start of a sentence comes a second time with a
    name there.
    """
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(wanted)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates, mask = Templates(), np.uint64((1 << FILTER_BITS) - 1)
        for batch in batches:
            rows = []
            for doc, text_hash, text in zip(batch["doc_id"], batch["text_hash"], batch["text"], strict=True):
                hashes, kinds, at, unsure, words = templates(text)
                if len(hashes) < WIDTH:
                    whole = whole_text([words[i] for i in at])
                    if len(hashes) and (shared is None or shared.value[whole & mask]):
                        rows.append((doc, text_hash, 0, int(whole.view(np.int64)), [], 1))
                    continue
                over = np.convolve(unsure, np.ones(WIDTH, int), "valid") > 0
                for named in (False, True) if over.any() else (False,):
                    if named:
                        hashes, kinds = np.where(unsure, np.uint64(CAPITAL), hashes), np.where(unsure, CAPITAL, kinds)
                    found = shingle_hashes(hashes, WIDTH)
                    keep = np.ones(len(found), bool) if shared is None else shared.value[found & mask]
                    for i in np.flatnonzero(keep & over if named else keep):
                        slots = [words[at[j]].strip(".,;:!?").lower() for j in range(i, i + WIDTH) if kinds[j] != PLAIN]
                        rows.append((doc, text_hash, i, int(found[i:i + 1].view(np.int64)[0]), slots, len(found)))
            out = pd.DataFrame(rows, columns=["doc_id", "text_hash", "place", "template", "slots", "windows"])
            yield out.astype({"doc_id": "Int64"})

    return texts.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInPandas(cut, _WINDOW)


def consistency(old: list[str], new: list[str]) -> float:
    """The share of slots whose value pair is the commonest one on both of its sides."""
    counts = Counter(zip(old, new, strict=True))
    ranked = sorted(counts, key=lambda p: (-counts[p], p))
    by_old, by_new = {}, {}
    for pair in ranked:
        by_old.setdefault(pair[0], pair)
        by_new.setdefault(pair[1], pair)
    return sum(n for p, n in counts.items() if by_old[p[0]] == p == by_new[p[1]]) / len(old) if old else 1.0


def best_occurrence(places: np.ndarray, item_places: np.ndarray, slots: np.ndarray, item_slots: np.ndarray,
                    windows: int) -> tuple[float, float]:
    """Share and consistency of the occurrence of an item that fits best in a document.

    The arguments are the matches of the document's windows with the item's. In one
    occurrence, all stand about as far from their place in the item. Two occurrences
    are more than ``windows`` apart, so words added inside one may shift it so far.
    An item that is torn further apart is judged from all matches.
    """
    shifts = np.asarray(places, np.int64) - item_places
    order = np.argsort(shifts, kind="stable")
    shifts, item_places = shifts[order], np.asarray(item_places, np.int64)[order]
    sizes = np.array([len(slots[i]) for i in order])

    def judged(shift: int, reach: int) -> tuple[bool, float, float]:
        low, high = np.searchsorted(shifts, [shift - reach, shift + reach + 1])
        near = item_places[low:high]
        # Of several matches of an item's window, the one that stands closest counts.
        rank = np.lexsort((sizes[low:high], np.abs(shifts[low:high] - shift), near))
        chosen = rank[np.append(True, np.diff(near[rank]) > 0)] + low
        share = len(chosen) / windows
        if share < LEAST_SHARE:
            return False, share, 0.0
        same = consistency([v for i in order[chosen] for v in item_slots[i]], [v for i in order[chosen] for v in slots[i]])
        return same >= LEAST_CONSISTENT, share, same

    best, whole = (False, 0.0, 0.0), (True, 1.0, 1.0)
    values, counts = np.unique(shifts, return_counts=True)
    for shift in values[np.argsort(-counts, kind="stable")].tolist():
        best = max(best, judged(shift, windows))
        if best == whole:
            break
    if not best[0]:
        best = max(best, judged(int(values[counts.argmax()]), int(shifts[-1] - shifts[0])))
    return best[1:]


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items (item_id, text) that documents (doc_id, text) hold.

    Columns: doc_id, text_hash, item_id, share (of the item's windows), consistent
    (share of slots whose values map one to one). Items of fewer than ``WIDTH``
    words are found only as whole documents, as chance brings them into longer ones.
    Null texts match nothing. Repeated rows count once.
    """
    items = staged(template_windows(benchmark.select(F.col("item_id").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("item_id"), F.col("text_hash").alias("item_hash"), F.col("place").alias("item_place"),
        "template", F.col("slots").alias("item_slots"), F.col("windows").alias("item_windows")).distinct(), "item-windows")
    wanted = np.zeros(1 << FILTER_BITS, bool)
    low = items.select(F.col("template").bitwiseAND((1 << FILTER_BITS) - 1).alias("low")).distinct().toPandas()
    wanted[low["low"]] = True
    found = staged(template_windows(docs.select("doc_id", "text"), wanted).drop("windows").join(
        items, "template").filter(F.size("slots") == F.size("item_slots")), "window-matches")

    def judge(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([best_occurrence(*row) for row in zip(*batch, strict=True)], columns=["share", "consistent"])

    columns = ["place", "item_place", "slots", "item_slots"]
    pairs = found.groupBy("doc_id", "text_hash", "item_id", "item_hash").agg(
        F.first("item_windows").alias("item_windows"), F.size(F.collect_set("item_place")).alias("held"),
        F.collect_list(F.struct(*columns)).alias("m")).filter(F.col("held") >= LEAST_SHARE * F.col("item_windows"))
    best = F.pandas_udf(judge, "share double, consistent double")(*[F.col(f"m.{c}") for c in columns], "item_windows")
    return pairs.select("doc_id", "text_hash", "item_id", best.alias("best")).filter(
        (F.col("best.share") >= LEAST_SHARE) & (F.col("best.consistent") >= LEAST_CONSISTENT)).groupBy(
        "doc_id", "text_hash", "item_id").agg(F.max("best.share").alias("share"), F.max("best.consistent").alias("consistent"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns kept."""
    leaks = staged(leaked_items(docs, benchmark).select(
        F.col("doc_id").alias("of"), F.col("text_hash").alias("hash")).distinct(), "leaks")
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["of"]) & (F.xxhash64(docs["text"]) == leaks["hash"]), "left_anti")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per pair: doc_id, item_id, share, consistent."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")).drop("text_hash")
