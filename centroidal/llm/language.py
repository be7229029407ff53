"""Language identification with piece probabilities summed over all segmentations.

Each language has a probability for every piece of a fixed vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which a forward pass
finds without listing them. A text's language is the one under which its words
are likeliest.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.tables import read_table

#: Runs of letters; longer words are scored in parts, which keeps products above zero.
LETTERS = re.compile(r"[^\W\d_]{1,16}")
#: Longest piece in bytes that a word is cut into.
LONGEST = 8
#: Bytes after which sums over segmentations are brought back to about 1.
RESCALED = 4
#: Bits of the filter that spares most parts of words the search among pieces.
FILTER_BITS = 20
#: Added to every expected piece count.
SMOOTHING = 0.1
#: Scored words that a task remembers.
REMEMBERED = 300_000
#: Texts whose words a task holds at once, and words whose sums it holds at once.
TEXTS_TOGETHER, WORDS_TOGETHER = 256, 4096
UNKNOWN = "und"


def read_pieces(path: str | None = None) -> dict[bytes, int]:
    """Pieces of a ranked vocabulary file (``base64 rank`` lines), numbered from 0.

    ``path`` defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder that the
    environment variable TOKENIZER_DIR names. Long pieces are left out; single
    bytes are always in, so that every word can be cut.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranked = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    kept = [p for p in ranked if len(p) <= LONGEST] + [bytes([b]) for b in range(256)]
    return {piece: i for i, piece in enumerate(dict.fromkeys(kept))}


def words_of(text: str | None) -> list[str]:
    """The lower-case letter runs of a text (none if it has no letter)."""
    found = LETTERS.findall(text.lower()) if text else []
    return found if any(c.isalpha() for word in found for c in word) else []


class Segmentations:
    """Sums over all ways to cut words into pieces.

    ``probs`` has a row per piece and a column per language. Words of one length
    are handled together, position by position.
    """

    def __init__(self, pieces: dict[bytes, int], probs: np.ndarray):
        self.probs = probs
        # A piece is looked up as a number made of its bytes. Words hold no zero byte.
        packed = {int.from_bytes(piece, "big"): i for piece, i in pieces.items() if 0 not in piece}
        self.keys = np.array(sorted(packed), np.uint64)
        self.numbers = np.array([packed[key] for key in sorted(packed)], np.int64)
        self.likely = np.zeros(1 << FILTER_BITS, bool)
        self.likely[self._slot(self.keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FILTER_BITS)

    def _cuts(self, words: list[bytes], length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start and end of every part that is a piece in some words, these words' places and the pieces."""
        letters = np.frombuffer(b"".join(words), np.uint8).reshape(-1, length).T.astype(np.uint64)
        parts = {}
        for end in range(1, length + 1):
            parts.pop(end - LONGEST - 1, None)
            parts[end - 1] = np.zeros(len(words), np.uint64)
            for start in parts:
                keys = parts[start] = parts[start] << np.uint64(8) | letters[end - 1]
                at = np.flatnonzero(self.likely[self._slot(keys)])
                found = np.minimum(np.searchsorted(self.keys, keys[at]), len(self.keys) - 1)
                same = self.keys[found] == keys[at]
                if same.any():
                    yield start, end, at[same], self.numbers[found[same]]

    @staticmethod
    def _by_length(words: list[str]) -> Iterator[tuple[int, list[int], list[bytes]]]:
        """Length, places and bytes of words of one length, ``WORDS_TOGETHER`` at most."""
        groups = defaultdict(list)
        for i, word in enumerate(words):
            groups[len(b := word.encode("utf-8", "replace"))].append((i, b))
        for length, rows in groups.items():
            for low in range(0, len(rows), WORDS_TOGETHER):
                some = rows[low:low + WORDS_TOGETHER]
                yield length, [i for i, _ in some], [b for _, b in some]

    def log_probability(self, words: list[str]) -> np.ndarray:
        """One row per word, one column per language.

        Sums are rescaled on the way, so no word's probability becomes zero,
        however rare its pieces are.
        """
        out = np.zeros((len(words), self.probs.shape[1]))
        for length, at, group in self._by_length(words):
            ahead = np.zeros((length + 1, len(group), self.probs.shape[1]))
            ahead[0] = 1
            logs, done = np.zeros(ahead.shape[1:]), 0
            for start, end, some, ids in self._cuts(group, length):
                if end - 1 >= done + RESCALED:
                    # Later pieces start at one of these places.
                    done, recent = end - 1, ahead[max(0, end - LONGEST):end]
                    scale = recent.max(axis=0)
                    scale[scale == 0] = 1
                    recent /= scale
                    logs += np.log(scale)
                ahead[end, some] += ahead[start, some] * self.probs[ids]
            out[at] = np.log(ahead[length]) + logs
        return out

    def expected_pieces(self, words: list[str], weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, under the first column."""
        probs, total = self.probs[:, 0], np.zeros(len(self.probs))
        for length, at, group in self._by_length(words):
            cuts = list(self._cuts(group, length))
            ahead, behind = np.zeros((2, length + 1, len(group)))
            ahead[0] = behind[length] = 1
            for start, end, some, ids in cuts:
                ahead[end, some] += ahead[start, some] * probs[ids]
            for start, end, some, ids in sorted(cuts, key=lambda c: -c[0]):
                behind[start, some] += behind[end, some] * probs[ids]
            for start, end, some, ids in cuts:
                share = ahead[start, some] * probs[ids] * behind[end, some] / ahead[length, some]
                np.add.at(total, ids, share * weights[at][some])
        return total


def fit_pieces(labelled: DataFrame, pieces: dict[bytes, int]) -> tuple[list[str], np.ndarray]:
    """Piece probabilities per language, from all rows of ``labelled`` (text, lang).

    One expectation step from equal probabilities: each word's count is shared
    out over its segmentations. Words are counted per task before they are
    shuffled. The driver gets one number per language and piece that occurs.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = defaultdict(Counter)
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                found[lang].update(words_of(text))
            for lang, words in found.items():
                yield pd.DataFrame({"lang": lang, "word": list(words), "n": list(words.values())})

    counts = labelled.filter("lang is not null and text is not null").select("lang", "text").mapInPandas(
        count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    spark = labelled.sparkSession
    known = spark.sparkContext.broadcast(pieces)

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = defaultdict(lambda: np.zeros(len(known.value)))
        model = Segmentations(known.value, np.full((len(known.value), 1), 1 / len(known.value)))
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                sums[lang] += model.expected_pieces(list(rows["word"]), rows["n"].to_numpy(float))
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "piece": used, "n": total[used]})

    found = counts.mapInPandas(expect, "lang string, piece int, n double").groupBy("lang", "piece").agg(
        F.sum("n").alias("n")).toPandas()
    langs = sorted(found["lang"].unique())
    expected = np.zeros((len(pieces), len(langs)))
    expected[found["piece"], np.searchsorted(langs, found["lang"])] = found["n"]
    expected += SMOOTHING
    return langs, expected / expected.sum(axis=0)


def language_scorer(spark: SparkSession, pieces: dict[bytes, int], langs: list[str], probs: np.ndarray):
    """A column function of a text: struct of ``lang`` and ``score``, its share among the languages."""
    shared = spark.sparkContext.broadcast((pieces, langs, probs))

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces, langs, probs = shared.value
        model, known, table, size = Segmentations(pieces, probs), {}, np.zeros((0, len(langs))), 0
        for batch in batches:
            out = []
            for low in range(0, len(batch), TEXTS_TOGETHER):
                split = [words_of(text) for text in batch.iloc[low:low + TEXTS_TOGETHER]]
                if len(known) > REMEMBERED:
                    known, table, size = {}, table[:0], 0
                new = [w for w in dict.fromkeys(w for words in split for w in words) if w not in known] if langs else []
                if new:
                    known.update(zip(new, range(size, size + len(new)), strict=True))
                    if size + len(new) > len(table):
                        table = np.vstack([table, np.zeros((len(table) + len(new), len(langs)))])
                    table[size:size + len(new)] = model.log_probability(new)
                    size += len(new)
                for words in split:
                    if not words or not langs:
                        out.append((UNKNOWN, 0.0))
                        continue
                    total = table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))].sum(axis=0)
                    best = int(total.argmax())
                    out.append((langs[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(out, columns=["lang", "score"])

    return F.pandas_udf(score, "lang string, score double").asNondeterministic()


def is_held_out() -> Column:
    """Rows kept from training: CRC-32 of doc_id as text leaves 2 when divided by 4."""
    return F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % 4 == 2


def with_language(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``guess`` (lang, score) to every row, trained on the rows that aren't held out.

    A text that is null or has no letter gets ``und`` with score 0, and so does
    every text if no row has a language. A column named guess is replaced.
    """
    pieces = read_pieces(vocabulary)
    langs, probs = fit_pieces(docs.filter(~is_held_out()), pieces)
    return docs.withColumn("guess", language_scorer(docs.sparkSession, pieces, langs, probs)("text"))


def documents_in_known_languages(docs: DataFrame, least: float = 0.4, vocabulary: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose language is clear, all columns kept.

    Texts without a letter go, and texts so short that no language stands out.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "lang")
    return with_language(rows, vocabulary).filter(
        (F.col("guess.lang") != UNKNOWN) & (F.col("guess.score") >= least)).select("row.*")


def identify_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return with_language(docs, vocabulary).select(
        "doc_id", is_held_out().alias("held_out"), F.col("guess.lang").alias("lang_pred"), "guess.score")
