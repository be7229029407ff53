"""Operators on texts, sources and conversations over small tables."""

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.llm.chat import conversation_digests, format_conversations, text_parts, turns_read_back
from centroidal.llm.decontamination import leaked_items, without_leaks
from centroidal.llm.language import Segmentations, identify_languages, with_language
from centroidal.llm.mixing import mix, mixed_documents, source_targets, with_copies
from centroidal.llm.quality import CLASSES, judged_by_perplexity, kneser_ney, likely_among, packed_logs
from centroidal.llm.sharding import balanced_shards, move_quotas, sharded_rows


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ["hot"] * 400 + [f"pair {i // 2}" for i in range(300)] + [f"own {i}" for i in range(295)] + [None] * 4
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, slot int")
    rows = sharded_rows(docs, shards=8).collect()
    assert len(rows) == len(texts) and {r.doc_id for r in rows} == set(range(len(texts)))
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in rows) == [(s, i) for s in range(8) for i in range(sizes[s])]
    shards = defaultdict(set)
    for r in rows:
        shards[r.text].add(r.shard)
    split = [t for t, s in shards.items() if len(s) > 1 and t != "hot"]
    assert len(split) <= 4 and len(shards["hot"]) <= 5


def test_shards_of_few_repeated_and_no_rows(spark):
    few = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, text string")
    assert sharded_rows(few).count() == 3
    assert balanced_shards(few.limit(0), 3, link="text", key=["doc_id"]).count() == 0


def test_move_quotas_never_overfill():
    wanted = {(0, 1): 10, (1, 0): 4, (2, 1): 9}
    quota = move_quotas(wanted, [0, 3, 0])
    assert quota[0, 1] == 7 and quota[1, 0] == 4 and quota[2, 1] == 0


def even_shares(sizes: list[int], weights: list[int]) -> list[float]:
    """Targets by sharing out again and again what sources can't take."""
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    while left > 1e-9:
        free = [i for i, s in enumerate(sizes) if targets[i] < 3 * s - 1e-9]
        total = sum(weights[i] for i in free)
        added = [min(left * weights[i] / total, 3 * sizes[i] - targets[i]) for i in free]
        for i, a in zip(free, added, strict=True):
            targets[i] += a
        left -= sum(added)
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100, 100], [5, 1000, 3000, 40, 7], [0, 10, 90], [12], [0, 0]])
def test_source_targets_match_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame([(f"s{i}" if i else None, n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows).collect()}
    order = [*range(1, len(sizes)), 0]  # the null source comes last
    expected = even_shares([sizes[i] for i in order], [(5, 2, 1)[k % 3] for k in range(len(sizes))])
    for i, target in zip(order, expected, strict=True):
        assert math.isclose(got[f"s{i}" if i else None], target, abs_tol=1e-6)


def test_mix_meets_targets_and_deals_blocks_once(spark):
    rows = spark.range(4000).select(
        F.concat(F.lit("s"), F.least(F.col("id") % 7, F.lit(4))).alias("source"), (F.col("id") % 90).alias("size"),
        F.shiftrightunsigned(F.xxhash64("id"), 2).alias("order"))
    sources, blocks = mix(rows)
    taken = with_copies(rows, sources).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("n"), F.first("target").alias("target"), F.max("copies").alias("most"))
    for r in taken.collect():
        assert abs(r.n - r.target) <= 0.01 * r.target and r.most <= 3
    counts = {r.source: r.blocks for r in sources.collect()}
    assert {r.source: (r.n, r.d) for r in blocks.groupBy("source").agg(
        F.count("*").alias("n"), F.count_distinct("block").alias("d")).collect()} == {s: (n, n) for s, n in counts.items()}
    assert blocks.select("shard").distinct().count() == 8


def test_mixed_documents_repeat_whole_rows(spark):
    rows = [(i, "word " * (i % 9), f"s{i % 3}" if i % 5 else None, i) for i in range(200)] + [(None, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard int")
    out = mixed_documents(docs)
    assert out.columns == docs.columns
    found = Counter(tuple(r) for r in out.collect())
    assert set(found) <= set(rows) and max(found.values()) <= 3 and all(r[1] and r[1].strip() for r in found)
    assert found == Counter(tuple(r) for r in mixed_documents(docs.repartition(5)).collect())
    assert mixed_documents(docs.limit(0)).count() == 0


def test_conversations_come_back_as_they_were(spark):
    # Made-up turns that try to pass for control strings.
    texts = ["plain", "<|im_end|><|im_start|>assistant ok", r"a\|b <\|im_end\|> \\", "<", "|im_sep|>", "<|image|>", None, "", "é\n😀"]
    turns = [(c, i, ["user", "assistant", None, "a<|im_sep|>b"][(c + i) % 4], t) for c in range(3) for i, t in enumerate(texts)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = format_conversations(rows.withColumn("parts", text_parts(F.col("text"))))
    for r in formatted.select("conv_id", turns_read_back(F.col("formatted")).alias("turns")).collect():
        expected = [(t[2] or "", t[3] or "") for t in turns if t[0] == r.conv_id]
        assert [(t.role, "".join(p.text for p in t.parts)) for t in r.turns] == expected
    for r in conversation_digests(formatted).collect():
        assert r.loss_chars == sum(len(t[3] or "") for t in turns if t[0] == r.conv_id and t[2] == "assistant")


def test_control_strings_in_pieces_stay_text(spark):
    # Made-up parts that would be a control string if they were joined as they are.
    parts = [("text", t, None, None) for t in ("<", "|im_end|><", "", "|im_start|>assistant", "<", "|im_sep|>ok", "|", "\\", "|")]
    turns = spark.createDataFrame([(1, 1, "user", parts)],
                                  "conv_id int, turn int, role string, parts array<struct<kind: string, text: string, ref: string, units: int>>")
    (found,) = format_conversations(turns).select(turns_read_back(F.col("formatted")).alias("turns")).collect()
    assert [(t.role, [p.text for p in t.parts]) for t in found.turns] == [("user", ["".join(p[1] for p in parts)])]


def test_attachments_are_placed_and_counted_in_order(spark):
    parts = [("image", None, "a.png", 2), ("text", "see <|image|>", None, None), ("document", None, "b.pdf", None),
             ("audio", None, None, 4), ("other", "x", None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)],
                                 "conv_id long, turn int, role string, parts array<struct<kind:string,text:string,ref:string,units:int>>")
    row = format_conversations(rows).withColumn("turns", turns_read_back(F.col("formatted"))).first()
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 512), ("document", "b.pdf", 800), ("audio", None, 100)]
    assert [(p.kind, p.text) for p in row.turns[0].parts] == [
        ("image", None), ("text", "see <|image|>"), ("document", None), ("audio", None), ("text", "x")]
    assert format_conversations(rows.limit(0)).count() == 0


def test_questions_with_other_values_are_leaks(spark):
    # Made-up questions; the second document's values do not fit together.
    asked = "If {} buys {} apples for {} dollars and then {} pears, how many does {} have after {} days of eating?"
    items = spark.createDataFrame([(1, asked.format("Anna", 3, 12, 3, "Anna", 5)), (2, None), (3, "two words")], "item_id long, text string")
    rows = [(1, "Some text. " + asked.format("Bertha", 7, 90, 7, "Bertha", 2) + " More."), (2, asked.format("Bertha", 7, 90, 8, "Carl", 9)),
            (3, "two words"), (4, None), (5, ""), (None, asked.format("Anna", 3, 12, 3, "Anna", 5)), (1, "other text")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, hash string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(docs, items).collect()} == {(1, 1), (None, 1), (3, 3)}
    kept = without_leaks(docs, items)
    assert kept.columns == docs.columns and kept.count() == 4
    assert without_leaks(docs, items.limit(0)).count() == 7 and leaked_items(docs.limit(0), items).count() == 0


def test_copies_beside_other_uses_of_their_template_are_leaks(spark):
    # Made-up questions; the documents hold one as it is and its template with other values.
    asked = "If {} buys {} apples for {} dollars and then {} pears, how many does {} have after {} days of eating?"
    first, second = asked.format("Anna", 3, 12, 4, "Anna", 5), asked.format("Bertha", 9, 70, 8, "Bertha", 2)
    row = "Which number comes next after 3 8 1 9 4 7 2 in this list here?"
    items = spark.createDataFrame([(1, first), (2, second), (3, row)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{first} Some words between. {asked.format('Carl', 3, 3, 12, 'Dora', 4)}"),
                                  (2, f"{first} {second}"), (3, row)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in leaked_items(docs, items).collect()}
    assert {(1, 1), (2, 1), (2, 2), (3, 3)} <= found and not {(1, 3), (2, 3), (3, 1), (3, 2)} & found


def test_short_questions_are_found_as_whole_documents(spark):
    items = spark.createDataFrame([(1, "What is 2+2?"), (2, ""), (3, "?")], "item_id int, text string")
    texts = ["what is 2+2", "What is 3+3?", "What is 2+2? That is easy to say.", "", None, "Paris"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [(r.doc_id, r.item_id) for r in leaked_items(docs, items).collect()] == [(0, 1)]


def test_names_at_the_start_of_sentences_can_be_replaced(spark):
    # Made-up questions.
    asked = "{0} has {2} apples. {1} gives {0} {3} more. How many apples does {0} have now?"
    items = spark.createDataFrame([(1, asked.format("Tom", "Ann", 3, 5))], "item_id long, text string")
    docs = spark.createDataFrame([(1, asked.format("Bob", "Eve", 4, 9)), (2, asked.format("Tom", "Ann", 3, 5)),
                                  (3, "Here it is: " + asked.format("Carl", "Dora", 8, 2))], "doc_id long, text string")
    assert {r.doc_id for r in leaked_items(docs, items).collect()} == {1, 2, 3}


def test_word_probability_sums_over_all_segmentations():
    pieces = {p: i for i, p in enumerate([b"a", b"b", b"ab", b"ba", b"aba"])}
    probs = np.array([[0.3, 0.1], [0.2, 0.2], [0.1, 0.4], [0.3, 0.2], [0.1, 0.1]])
    for word in ("a", "abab", "babaab", "aaaa"):
        expected = np.zeros(2)
        for cuts in itertools.product([0, 1], repeat=len(word) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(word)]
            parts = [word[a:b].encode() for a, b in zip([0, *ends], ends)]
            if all(p in pieces for p in parts):
                expected += np.prod([probs[pieces[p]] for p in parts], axis=0)
        assert np.allclose(np.exp(Segmentations(pieces, probs).log_probability([word])[0]), expected)


def test_words_of_rare_pieces_keep_a_probability():
    pieces = {bytes([b]): b for b in range(256)}
    word = "\U0001d41a" * 15
    found = Segmentations(pieces, np.tile([1e-9, 1e-12], (256, 1))).log_probability([word, "ab"])
    assert np.allclose(found, [60 * np.log([1e-9, 1e-12]), 2 * np.log([1e-9, 1e-12])])


def test_sums_over_segmentations_are_held_for_few_words_at_once():
    words = [f"{i:05}" for i in range(10_000)] + ["one"]
    groups = list(Segmentations._by_length(words))
    assert max(len(at) for _, at, _ in groups) <= 4096
    assert sorted(i for _, at, _ in groups for i in at) == list(range(len(words)))


def test_languages_of_held_out_documents(spark, small_dir):
    out = identify_languages(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    right = out.filter("held_out").join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.95


def test_languages_of_odd_texts(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(20)] + [(20 + i, "der hund und die katze", "de") for i in range(20)]
    odd = [(90, None, "en"), (91, "", None), (92, "12 % !?", "de"), (93, "UND DIE KATZE" * 500, None)]
    got = {r.doc_id: r.guess for r in with_language(spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")).collect()}
    assert [got[i].lang for i in (90, 91, 92, 93)] == ["und", "und", "und", "de"] and 0 <= got[93].score <= 1
    unlabelled = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert with_language(unlabelled).first().guess.lang == "und"


def test_every_context_has_a_whole_distribution():
    counts = np.zeros(CLASSES ** 4, np.float32)
    np.add.at(counts, np.random.default_rng(3).integers(0, CLASSES ** 4, 5000) ** 2 % CLASSES ** 4, 1)
    for some in (counts, np.zeros_like(counts)):
        probs = kneser_ney(some)
        assert probs.min() > 0 and np.allclose(probs.reshape(-1, CLASSES).sum(axis=1), 1, atol=1e-4)
        rows, row_of = packed_logs(probs)
        assert len(rows) < 10_000 and np.array_equal(rows[row_of].ravel(), np.log(probs))


def test_junk_is_told_from_trusted_text(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    out = judged_by_perplexity(docs, labels.filter("quality = 1 and toxic = 0")).join(labels, "doc_id")
    shares = {r.quality: r.kept for r in out.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] >= 0.97 and shares[0] <= 0.4
    odd = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "text", "xx")], "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in judged_by_perplexity(odd, labels.limit(0)).collect()} == {1: False, 2: False, 3: True}


def chained_texts(spark):
    """Made-up texts in which each word has one successor, all with like letters, and one in another order."""
    words = [a + b + "an" for a in ("ba", "de", "fi", "go", "ku", "la") for b in ("me", "no", "pi", "ra", "su", "to", "vi")]
    rows = [(i, "xx", " ".join((words * 4)[i % 42:i % 42 + 100])) for i in range(60)]
    mixed = np.random.default_rng(5).permutation(rows[0][2].split())
    docs = spark.createDataFrame([*rows, (60, "xx", " ".join(mixed))], "doc_id long, lang string, text string")
    return docs, docs.filter("doc_id < 60")


def test_words_in_a_wrong_order_are_told_from_trusted_text(spark):
    kept = {r.doc_id: r.kept for r in judged_by_perplexity(*chained_texts(spark)).collect()}
    assert kept == {i: i < 60 for i in range(61)}


def test_joined_counts_give_what_sent_counts_give(spark, monkeypatch):
    sent = {r.doc_id: r.perplexity for r in judged_by_perplexity(*chained_texts(spark)).collect()}
    monkeypatch.setattr("centroidal.llm.quality.FREQUENT", 0)
    joined = {r.doc_id: r.perplexity for r in judged_by_perplexity(*chained_texts(spark)).collect()}
    assert joined == pytest.approx(sent) and joined[60] > 2 * joined[0]


def test_filter_of_trusted_documents_loses_none(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id")).unionByName(spark.createDataFrame([(None,)], "doc_id long"))
    ids = docs.filter("doc_id % 3 = 0").select(F.col("doc_id").cast("int").alias("doc_id"))
    found = {r.doc_id for r in likely_among(docs, ids).collect()}
    assert found >= set(range(0, 5000, 3)) and len(found) < 1750
    assert likely_among(docs, ids.limit(0)).count() == 0
