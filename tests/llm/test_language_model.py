"""The language model against plain counting, and what word order and new texts do to its scores."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dugout.llm import pitman_yor
from dugout.llm.words import word_hashes
from dugout.session import materialize

SCHEMA = "doc_id long, text string, train boolean"


def sentences(seed: int, n: int = 12) -> str:
    rng = random.Random(seed)
    parts = [["the", "a", "one"], ["old", "red", "small", "quick"], ["dog", "fox", "bird", "cat", "horse"], ["sees", "hears", "meets"]]
    return " ".join(rng.choice(p) for _ in range(n) for p in parts)


@pytest.fixture(scope="module")
def scored(spark):
    rows = [(i, sentences(i), i % 5 > 0) for i in range(200)]
    rows += [(1000 + i, " ".join(random.Random(i).sample(sentences(5 * i).split(), 48)), False) for i in range(40)]
    rows += [(2000, None, True), (2001, "", False), (2002, "Unseen WORDS\tonly", False), (2002, "Unseen WORDS\tonly", False), (None, " the\n", True)]
    return rows, pitman_yor.score_texts(spark, spark.createDataFrame(rows, SCHEMA)).collect()


def test_counts_and_base_score_equal_plain_counting(scored):
    rows, got = scored
    tokens = lambda text: (text or "").lower().split() + ["\n"]
    count = Counter(w for _, text, train in rows if train for w in tokens(text))
    total = sum(count.values())
    want = sorted((i or -1, not train, len(tokens(t)), sum(w in count for w in tokens(t)), total,
                   round(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in tokens(t)), 6)) for i, t, train in rows)
    assert sorted((r["doc_id"] or -1, r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in got) == want


def test_order_of_words_counts(scored):
    score = {r["doc_id"]: r["score"] for r in scored[1]}
    assert all(score[5 * i] > score[1000 + i] + 5 for i in range(40))


def test_new_texts_fit_better_than_by_single_words(scored):
    new = [r for r in scored[1] if r["held_out"] and r["doc_id"] < 1000]
    assert len(new) == 40 and sum(r["score"] for r in new) > 0.8 * sum(r["base_score"] for r in new)


def test_pairs_dealt_to_several_shards_are_counted_whole(spark, scored, monkeypatch):
    rows, whole = scored
    hashed_blocks = materialize(pitman_yor.word_blocks(spark.createDataFrame(rows, SCHEMA)), "test-blocks")
    words = materialize(pitman_yor.number_words(hashed_blocks), "test-words")
    blocks = materialize(pitman_yor.number_blocks(hashed_blocks, words), "test-numbered")
    counted = materialize(pitman_yor.count_pairs(pitman_yor.said_pairs(blocks, 7)), "test-pairs")
    assert counted.select("shard").distinct().count() == 7
    hashes = {r["word"]: r["hash"] for r in words.collect()}
    assert sorted(hashes) == list(range(len(hashes)))
    hashed = lambda word: int(word_hashes(pa.array([word])).view(np.int64)[0])
    tokens = [(text or "").lower().split() + ["\n"] for _, text, train in rows if train]
    want = Counter((hashed(a), hashed(b)) for words in tokens for a, b in zip(["\n", *words], words))
    got = counted.select(F.explode("pairs").alias("p")).select("p.*").collect()
    assert {(hashes[r["before"]], hashes[r["word"]]): r["n"] for r in got} == {pair: n for pair, n in want.items() if n > 1}
    sent = counted.select(F.explode("words").alias("w")).groupBy("w.word").agg(F.sum("w.sent"), F.sum("w.followers")).collect()
    last, first = Counter(b for _, b in want), Counter(a for a, _ in want)
    assert {hashes[r[0]]: (r[1], r[2]) for r in sent} == {h: (last[h], first[h]) for h in hashes.values()}
    # Seating is drawn by chance: it moves pairs that were often said by little, and others by some percent.
    monkeypatch.setattr(pitman_yor, "SHARD_TOKENS", 1000)
    dealt = {r["doc_id"]: r["score"] for r in pitman_yor.score_texts(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(abs(dealt[i] / score - 1) < 0.01 for i, score in ((r["doc_id"], r["score"]) for r in whole) if i is not None and i < 200)


def test_probabilities_after_a_word_add_up_to_one(spark):
    train = [(i, "a b a c b a d a b", True) for i in range(30)] + [(99, "c d b e", True)]
    tests = [(100 + i, f"a {w}", False) for i, w in enumerate(["a", "b", "c", "d", "e", "unknown"])] + [(200, "a", False)]
    pairs = spark.createDataFrame([("a b", 3), ("b a", 1), ("a c", 1), ("c d", 2), ("b b", 1)], "p string, n long") \
        .select(F.xxhash64(F.substring("p", 1, 1)).alias("before"), F.xxhash64(F.substring("p", 3, 1)).alias("word"), "n")
    words, seats, unknown, discount = pitman_yor.fit(pairs, 3, 1)
    words, seats = words.collect(), {(r["before"], r["word"]): r for r in seats.collect()}
    for u in words:
        uses = sum(r["n"] for (before, _), r in seats.items() if before == u["word"])
        total = np.mean([(1 + discount * f) * c for f, c in zip(u["followers"], unknown)])
        for w in words:
            seat = seats.get((u["word"], w["word"]))
            total += (seat["n"] - discount * seat["tables"] if seat else 0) + np.mean([(1 + discount * f) * c for f, c in zip(u["followers"], w["chances"])])
        assert abs(total / (uses + 1) - 1) < 1e-9
    found = pitman_yor.score_texts(spark, spark.createDataFrame(train + tests, SCHEMA)).where("held_out").collect()
    best = {r["doc_id"]: r["score"] for r in found}
    assert best[101] > best[104] > best[105]  # often, never and unknown after "a"


def test_no_texts_and_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b", False), (2, None, False)], SCHEMA)
    assert pitman_yor.score_texts(spark, docs.limit(0)).count() == 0
    assert {r["doc_id"]: (r["n_known"], r["train_tokens"], round(r["score"], 6)) for r in pitman_yor.score_texts(spark, docs).collect()} == {1: (0, 0, 0.0), 2: (0, 0, 0.0)}


def test_words_of_blocks_are_looked_up_as_arrays(spark):
    docs = spark.createDataFrame([(1, "a b c a", True), (2, "b d", True), (3, "e a", False)], SCHEMA)
    hashed = materialize(pitman_yor.word_blocks(docs), "test-blocks")
    vocabulary = materialize(pitman_yor.number_words(hashed), "test-words")
    numbered = pitman_yor.number_blocks(hashed, vocabulary)
    # A row for every word of every block would have to be sorted and sent twice.
    assert "Generate" not in numbered._jdf.queryExecution().toString()
    number = {r["hash"]: r["word"] for r in vocabulary.collect()}
    want = {r["block"]: [number.get(h, -1) for h in r["hashes"]] for r in hashed.collect()}
    assert -1 in sum(want.values(), []) and len(number) == 5
    for blocks in (numbered, pitman_yor.number_blocks(hashed, vocabulary, 3)):
        assert {r["block"]: r["words"] for r in blocks.collect()} == want


def test_distinct_places_for_small_and_large_keys():
    keys = np.random.default_rng(1).integers(0, 50, 400)
    for scale, bound in ((1, 50), (1 << 56, 50 << 56)):
        distinct, place = pitman_yor.distinct_places(keys * scale, bound)
        assert distinct.tolist() == sorted(set((keys * scale).tolist())) and (distinct[place] == keys * scale).all()
    assert [len(x) for x in pitman_yor.distinct_places(keys[:0], 50)] == [0, 0]
