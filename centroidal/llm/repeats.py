"""Removal of later copies of repeated byte strings, by previous factors in suffix order.

A byte goes if a string of ``LENGTH`` bytes over it also starts in a document
with a smaller id. In suffix order, all suffixes that agree in so many bytes
stand together, and one whose previous factor is long enough has a smaller
document in its run.

Sorting every suffix of a corpus would move fifty times its size. So each string
of ``LENGTH`` bytes is found by an anchor inside it: the ``GRAM`` bytes with the
smallest hash, which are the same wherever the string occurs. Documents are
packed into blocks; anchors that occur in one document only drop out first, and
only the surroundings of the others are sorted, bucket by bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.tables import mixed, read_table, staged

LENGTH, GRAM = 50, 16
#: Anchor places in a string, and the bytes before an anchor that matter.
PLACES = LENGTH - GRAM + 1
BEFORE = PLACES - 1
CONTEXT = BEFORE + LENGTH
#: Bytes of text per block and per bucket of anchors.
BLOCK_BYTES, BUCKET_BYTES = 4 << 20, 4 << 20
LAST = np.iinfo(np.int64).max

_BASE = 0x9E3779B97F4A7C15
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def pack(x: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(x).tobytes())


def unpack(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` successive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = best(x[:-step], x[step:])
        done += step
    return x


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are smallest in some string of ``LENGTH`` bytes."""
    places, hashes, piece = [], [], 1 << 19
    for start in range(0, max(0, len(text) - GRAM + 1), piece):
        low = max(0, start - BEFORE)
        part = text[low:start + piece + BEFORE + GRAM]
        words = np.empty(len(part) - 7, np.uint64)
        for i in range(8):
            words[i::8] = np.frombuffer(part[i:i + (len(part) - i) // 8 * 8].tobytes(), "<u8")
        with np.errstate(over="ignore"):
            grams = mixed(words[:-8] * np.uint64(_BASE) + mixed(words[8:] + np.uint64(1)))
        if len(grams) < PLACES:
            continue
        least = np.pad(sliding(np.minimum, grams, PLACES), BEFORE)
        at = np.flatnonzero(sliding(np.maximum, least, PLACES) == grams)
        at = at[(at + low >= start) & (at + low < start + piece)]
        places.append(at + low)
        hashes.append(grams[at])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(places), np.concatenate(hashes)


def blocks_of(docs: DataFrame) -> DataFrame:
    """Documents packed into rows of about ``BLOCK_BYTES``: block, rows (ids and lengths), text."""
    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size, first = [], [], 0, None

        def block() -> pd.DataFrame:
            return pd.DataFrame([{"block": first, "ids": ids, "lengths": [len(t) for t in texts],
                                  "text": pack(np.frombuffer(b"".join(texts), np.uint8))}])
        for batch in batches:
            for row, doc, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                first = row if first is None else first
                ids.append(None if pd.isna(doc) else int(doc))
                texts.append((text or "").encode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, texts, size, first = [], [], 0, None
        if texts:
            yield block()

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("doc_id"), "text")
    return staged(rows.mapInPandas(fill, "block long, ids array<long>, lengths array<int>, text binary"), "text-blocks")


def gram_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket (upper half) and 32 bits of each hash."""
    return (hashes % np.uint64(buckets) << np.uint64(32)) | (hashes >> np.uint64(32))


class Block:
    """A block's text with the anchors that lie in one document, and what surrounds them."""

    def __init__(self, row, buckets: int):
        self.text = unpack(row.text, "u1")
        self.ids = np.array([LAST if pd.isna(i) else i for i in row.ids], np.int64)
        ends = np.cumsum(np.asarray(row.lengths, np.int64))
        at, hashes = anchors(self.text)
        doc = np.searchsorted(ends, at, side="right")
        before = np.minimum(at - (ends - row.lengths)[doc], BEFORE)
        after = np.minimum(ends[doc] - at, LENGTH)
        whole = (before + after >= LENGTH) & (after >= GRAM)
        self.at, self.doc, self.before, self.after = at[whole], self.ids[doc[whole]], before[whole], after[whole]
        self.keys = gram_keys(hashes[whole], buckets)

    def contexts(self, chosen: np.ndarray) -> np.ndarray:
        """The bytes round the chosen anchors; what lies outside the document is 0."""
        padded = np.pad(self.text, (BEFORE, LENGTH))
        found = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)[self.at[chosen]]
        column = np.arange(CONTEXT)
        inside = (column >= BEFORE - self.before[chosen, None]) & (column < BEFORE + self.after[chosen, None])
        return np.where(inside, found, 0).astype(np.uint8)


def by_bucket(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The runs of equal upper halves in sorted keys."""
    buckets = keys >> np.uint64(32)
    cuts = np.flatnonzero(np.diff(buckets)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(keys)], strict=True):
        if high > low:
            yield int(buckets[low]), slice(low, high)


def shared_keys(blocks: DataFrame, keys_of: Callable) -> DataFrame:
    """The keys of each block that occur in several documents of all blocks.

    ``keys_of`` gives a block's keys (see ``gram_keys``) and their documents. A
    block sends each key once, or twice if two of its own documents have it, so
    no key is hot. Columns: block, bucket, keys (32-bit numbers).
    """
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                keys, docs = keys_of(row)
                order = np.lexsort((docs, keys))
                keys, docs = keys[order], docs[order]
                twice = np.unique(keys[1:][(keys[1:] == keys[:-1]) & (docs[1:] != docs[:-1])])
                sent = np.sort(np.concatenate([np.unique(keys), twice]))
                yield pd.DataFrame([(b, row.block, sent[s].astype(np.uint32).tobytes()) for b, s in by_bucket(sent)],
                                   columns=["bucket", "block", "keys"])

    def repeated(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(k, np.uint32) for k in rows["keys"]]
        keys = np.sort(np.concatenate(parts))
        shared = np.unique(keys[1:][keys[1:] == keys[:-1]])
        if not len(shared):
            return pd.DataFrame({"block": [], "bucket": [], "keys": []})
        kept = [np.unique(p[shared[np.minimum(np.searchsorted(shared, p), len(shared) - 1)] == p]) for p in parts]
        found = pd.DataFrame({"block": rows["block"], "bucket": rows["bucket"], "keys": [k.tobytes() for k in kept]})
        return found[[len(k) > 0 for k in kept]]

    return blocks.mapInPandas(send, "bucket long, block long, keys binary").groupBy("bucket").applyInPandas(
        repeated, "block long, bucket long, keys binary")


def is_shared(keys: np.ndarray, lists: pd.DataFrame) -> np.ndarray:
    """Which keys are in a block's rows of ``shared_keys``."""
    wanted = np.sort(np.concatenate([np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(b << 32)
                                     for b, k in zip(lists["bucket"], lists["keys"], strict=True)]))
    return wanted[np.minimum(np.searchsorted(wanted, keys), len(wanted) - 1)] == keys


def text_bytes(blocks: DataFrame) -> int:
    """Bytes of all texts in ``blocks``."""
    return blocks.select(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x))).first()[0] or 0


def window_masks(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """A bit for each string over an anchor that lies in the document; bit 0 starts ``BEFORE`` bytes ahead."""
    one = np.uint64(1)
    return (one << (after - GRAM + 1).astype(np.uint64)) - (one << (BEFORE - before).astype(np.uint64))


def earlier_copies(contexts: np.ndarray, docs: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """The bits of ``masks`` whose string also starts in a smaller document.

    Suffixes are ordered by their first bytes, then by a fingerprint of all
    ``LENGTH`` bytes, then by document: the head of each run of equal strings is
    the previous factor of all that follow.
    """
    sums = np.zeros((CONTEXT + 1, len(docs)), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(CONTEXT):
            sums[i + 1] = sums[i] * np.uint64(_BASE) + _BYTES[contexts[:, i]]
        power = np.uint64(pow(_BASE, LENGTH, 1 << 64))
        removed = np.zeros(len(docs), np.uint64)
        for place in range(PLACES):
            there = np.flatnonzero(masks >> np.uint64(place) & np.uint64(1))
            if not len(there):
                continue
            prints = mixed(sums[place + LENGTH, there] - sums[place, there] * power)
            order = np.lexsort((docs[there], prints))
            prints, there = prints[order], there[order]
            head = np.concatenate([[True], prints[1:] != prints[:-1]])
            first = docs[there[np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]]
            removed[there[docs[there] > first]] |= np.uint64(1) << np.uint64(place)
    return removed


def without_later_copies(docs: DataFrame) -> DataFrame:
    """What stays of every row of ``docs`` (doc_id, text), as UTF-8 bytes.

    Columns: doc_id, n_bytes, spans (start and length of the removed runs), kept
    (binary). Null texts count as empty, and null ids as larger than all others.
    Rows that repeat an id never remove bytes of each other.
    """
    blocks = blocks_of(docs)
    buckets = 64 + text_bytes(blocks) // BUCKET_BYTES

    def grams(row) -> tuple[np.ndarray, np.ndarray]:
        block = Block(row, buckets)
        return block.keys, block.doc

    shared = shared_keys(blocks, grams)

    def surroundings(rows: pd.DataFrame, lists: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(lists):
            return pd.DataFrame(columns=["bucket", "block", "places", "masks", "docs", "contexts"])
        row = next(rows.itertuples())
        block = Block(row, buckets)
        chosen = np.flatnonzero(is_shared(block.keys, lists))
        chosen = chosen[np.argsort(block.keys[chosen], kind="stable")]
        out = []
        for bucket, part in by_bucket(block.keys[chosen]):
            some = chosen[part]
            contexts, masks, docs = block.contexts(some), window_masks(block.before[some], block.after[some]), block.doc[some]
            # Equal surroundings in one block: only the smallest document's can have an earlier copy elsewhere.
            words = np.pad(contexts, ((0, 0), (0, -CONTEXT % 8))).view(np.uint64)
            same = masks.copy()
            for i in range(words.shape[1]):
                same = mixed(same * np.uint64(_BASE) + words[:, i])
            order = np.lexsort((docs, same))
            head = np.concatenate([[True], same[order][1:] != same[order][:-1]])
            first = docs[order][np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]
            later = np.zeros(len(some), bool)
            later[order] = docs[order] > first
            places = block.at[some].astype(np.uint32)
            if later.any():
                out.append((-1 - row.block, row.block, pack(places[later]), pack(masks[later]), None, None))
            out.append((bucket, row.block, pack(places[~later]), pack(masks[~later]), pack(docs[~later]), pack(contexts[~later])))
        return pd.DataFrame(out, columns=["bucket", "block", "places", "masks", "docs", "contexts"])

    near = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(
        surroundings, "bucket long, block long, places binary, masks binary, docs binary, contexts binary")

    def match(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iloc[0] < 0:  # known already; has a bucket of its own
            return rows[["block", "places", "masks"]]
        masks = [unpack(m, "u8") for m in rows["masks"]]
        contexts = np.concatenate([unpack(c, "u1").reshape(-1, CONTEXT) for c in rows["contexts"]])
        gone = earlier_copies(contexts, np.concatenate([unpack(d, "i8") for d in rows["docs"]]), np.concatenate(masks))
        parts = np.split(gone, np.cumsum([len(m) for m in masks])[:-1])
        return pd.DataFrame({"block": rows["block"], "places": rows["places"], "masks": [pack(p) for p in parts]})

    found = near.groupBy("bucket").applyInPandas(match, "block long, places binary, masks binary")

    def cut(rows: pd.DataFrame, removed: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row in rows.itertuples():
            text = unpack(row.text, "u1")
            starts = np.zeros(len(text) + BEFORE + 1, bool)
            for places, masks in zip(removed["places"], removed["masks"], strict=True):
                at, bits = unpack(places, "u4").astype(np.int64), unpack(masks, "u8")
                for place in range(PLACES):
                    starts[at[(bits >> np.uint64(place) & np.uint64(1)).astype(bool)] + place] = True
            steps = np.zeros(len(text) + LENGTH + 1, np.int32)
            begun = np.flatnonzero(starts) - BEFORE
            steps[begun] += 1
            steps[begun + LENGTH] -= 1
            gone = np.cumsum(steps)[:len(text)] > 0
            end = 0
            for doc, length in zip(row.ids, row.lengths, strict=True):
                own, bytes_ = gone[end:end + length], text[end:end + length]
                end += length
                edges = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
                spans = [{"start": int(a), "length": int(b - a)} for a, b in edges.reshape(-1, 2)]
                out.append((None if pd.isna(doc) else int(doc), int(length), spans, bytes_[~own].tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": "Int64"})

    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInPandas(
        cut, "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary")


def remove_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what goes with strings of 50 bytes from earlier documents.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256.
    """
    out = without_later_copies(read_table(spark, data_dir, "documents"))
    return out.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
