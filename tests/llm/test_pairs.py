"""Operators on links between rows, against brute force over small tables."""

import hashlib
import os
import re

import numpy as np
import pytest

from centroidal.llm import tables
from centroidal.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from centroidal.llm.repeats import anchors, without_later_copies
from centroidal.llm.vectors import similar_vectors


def words(seed: int, n: int) -> list[str]:
    """Made-up words for the tests."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n)]


def edited(text: list[str], *places: int) -> list[str]:
    return [f"new{i}" if i in places else w for i, w in enumerate(text)]


def corpus() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, and odd rows, all made up."""
    a, b, c = words(1, 120), words(2, 90), words(3, 70)
    rows = [" ".join(a), " ".join(edited(a, 50)), " ".join(edited(a, 50, 100)), " ".join(edited(a, *range(0, 120, 6))),
            " ".join(b), " ".join(b).upper(), "\t".join(b), " ".join(b + c), " ".join(words(4, 40) + c + words(5, 40)),
            None, "", " \n ", "one", "One", "two words", "é" * 60, "x" * 300, "x" * 120 + "y", "same " * 80]
    return [(i * 3 + 1, t) for i, t in enumerate(rows)] + [(1, rows[0]), (None, rows[4]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in corpus()], "doc_id long, text string, node string").repartition(3)


def shingles(text: str | None, width: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))) if found else frozenset()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicate_groups_match_all_pairs(docs, width):
    rows = corpus()
    sets = [shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group, strict=True):
        least[g] = min((x for x in (least.get(g), doc) if x is not None), default=None)
    expected = sorted(((d, len(s), least[g] if s else d) for (d, _), s, g in zip(rows, sets, group, strict=True)), key=str)
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, width=width).collect()]
    assert sorted(got, key=str) == expected


def test_one_row_of_each_near_duplicate_group_stays(docs):
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(1) == 1 and 4 not in ids and 16 not in ids and 13 in ids


def test_one_of_the_near_copies_with_equal_or_no_ids_stays(spark):
    a, b = words(11, 120), words(12, 120)
    rows = [(i, " ".join(edited(text, *places))) for i, text in ((None, a), (5, b)) for places in ((), (50,), (90,))]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["5", "None"]


def test_later_copies_match_byte_by_byte_search(docs):
    rows = sorted(((i if i is not None else 1 << 62, (t or "").encode()) for i, t in corpus()), key=lambda r: r[0])
    expected = []
    for doc, data in rows:
        earlier = {d[i:i + 50] for o, d in rows if o < doc for i in range(len(d) - 49)}
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 49):
            if data[i:i + 50] in earlier:
                gone[i:i + 50] = True
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = int((np.diff(np.concatenate([[0], gone, [0]]).astype(int)) == 1).sum())
        expected.append((doc if doc < 1 << 62 else None, len(data), runs, hashlib.sha256(kept).hexdigest()))
    got = [(r.doc_id, r.n_bytes, len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in without_later_copies(docs).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("beyond", [1, 20, 48, 60])
def test_copies_at_the_end_of_long_texts_are_found(beyond):
    """Texts are hashed in pieces of 512 KiB; a copy may end just behind one."""
    rng = np.random.default_rng(beyond)
    text = rng.integers(97, 123, (1 << 19) + beyond).astype(np.uint8)
    at = set(anchors(text)[0].tolist())
    assert all(any(p in at for p in range(i, i + 35)) for i in range(len(text) - 400, len(text) - 49))


def test_every_string_has_an_anchor_that_depends_on_it_alone():
    rng = np.random.default_rng(5)
    text = rng.integers(97, 100, 4000).astype(np.uint8)
    text[3000:3300] = text[500:800]
    at = set(anchors(text)[0].tolist())
    assert all(any(p in at for p in range(i, i + 35)) for i in range(len(text) - 49))
    assert {p - 3000 for p in at if 3034 <= p < 3250} == {p - 500 for p in at if 534 <= p < 750}


@pytest.mark.parametrize("piece", [5, 1 << 18])
def test_word_hashes_tell_words_apart_and_stop_at_borders(monkeypatch, piece):
    monkeypatch.setattr(tables, "_PIECE", piece)
    rng, known = np.random.default_rng(3), {}
    for _ in range(300):
        texts = [bytes(rng.choice(list(b"aAbB \t\n\x0c\x00\xc3"), rng.integers(0, 20)).astype(np.uint8)) for _ in range(3)]
        hashes, starts = tables.word_hashes(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])[:-1])
        expected = [w.lower() for t in texts for w in t.split()]
        assert len(hashes) == len(starts) == len(expected)
        for word, found in zip(expected, hashes.tolist(), strict=True):
            assert known.setdefault(word, found) == found
    assert len(set(known.values())) == len(known)


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(6, 16))
    near = [base[i % 6] * (1 + i % 3) + rng.normal(size=16) * 0.07 * (i % 5) for i in range(900)]
    rows = [(i, v.astype(np.float32).tolist(), i % 2) for i, v in enumerate(near)]
    rows += [(900 + i, rows[0][1], 0) for i in range(30)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(950 + i, v, 0) for i, v in enumerate(odd)] + [(970, rows[0][1], None), (None, rows[1][1], 1)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)).collect()}
    whole = [r for r in rows if r[1] and len(r[1]) == 16 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1]) and r[2] is not None]
    x = np.array([r[1] for r in whole], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in whole])
    hits = (x @ x.T >= 0.93) & (label[:, None] == label)
    group = np.array([r[0] if r[0] is not None else 1 << 60 for r in whole])
    for _ in range(30):
        group = np.where(hits, group, 1 << 60).min(axis=1)
    expected = {r[0]: (0, r[0]) for r in rows} | {r[0]: (int(h.sum()) - 1, int(g)) for r, h, g in zip(whole, hits, group, strict=True)}
    assert got == expected
