"""The corpus operators on small rows made up here, against brute-force versions, round trips and held-out texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dugout.llm import chat, decontamination, language, licenses, line_chunks, mixing, personal_data, pitman_yor, simhash, winnowing
from dugout.operators.components import connected_components

WORDS = {"en": "the cat and dog ran over that hill with some other friend".split(),
         "de": "der hund und die katze liefen schnell zwischen den alten häusern".split()}


def prose(lang: str, seed: int, n: int = 60) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, null keys, and a column named like an operator's own."""
    long_text = "\n".join(prose("en", i, 12) for i in range(3000))
    rows = [(1, None, "en", "a", "x"), (2, "", None, "a", "x"), (3, " \t\n ", "de", None, "x"), (4, prose("en", 1), "en", "b", "x"),
            (4, prose("en", 1), "en", "b", "x"), (None, prose("de", 2), "de", "b", "x"), (5, long_text, "en", "c", "x"),
            (6, "é", None, "c", None), (7, prose("de", 3), "de", "c", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, epoch string")


def test_language_of_held_out_texts(spark):
    rows = [(lang, prose(lang, i)) for lang in WORDS for i in range(30)]
    model = language.train(spark.createDataFrame(rows, "lang string, text string"))
    new = spark.createDataFrame([(lang, prose(lang, i)) for lang in WORDS for i in range(100, 130)], "lang string, text string")
    found = new.select("lang", language.language_of(spark, model)(F.col("text")).alias("f")).select("lang", "f.*", F.col("f.lang").alias("got"))
    assert found.where("got <> f.lang or got is null").count() == 0
    assert all(r[0] == r["got"] and 0 <= r["score"] <= 1 for r in found.collect())


def test_every_labelled_language_is_learned(spark):
    rows = [("en", prose("en", i)) for i in range(300)] + [("de", prose("de", i)) for i in range(3)] * 300 + [("long", prose("de", 1, 12_000))]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    assert language.train(labelled, sample_chars=3000).languages == ["de", "en", "long"]
    once = language.train(labelled.distinct())
    copies = language.train(labelled)
    assert all((a == b).all() for a, b in zip(once.gram_bits, copies.gram_bits))


def test_byte_costs_sum_to_at_most_one():
    model = language.fit({"en": [b"abracadabra " * 3]})
    chance = sum(2.0 ** -(language.code_lengths(model, b"abr" + bytes([b]))[0] - language.code_lengths(model, b"abr")[0]) for b in range(256))
    assert 0.5 < chance <= 1 + 1e-9


def test_code_length_is_the_same_in_pieces():
    model = language.fit({lang: [prose(lang, 1).encode()] for lang in WORDS})
    raw = prose("de", 5, 400).encode()
    assert np.allclose(language.code_lengths(model, raw), language.code_lengths(model, raw, piece=97))


def test_close_fingerprints_connect_like_all_pairs(spark):
    rng = random.Random(3)
    prints = {0}
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(12):
            prints.add(at)
            at ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
    prints = sorted(prints)
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if bin(a ^ prints[j]).count("1") <= 3:
                root[find(i)] = find(j)
    want = {}
    for i, a in enumerate(prints):
        want.setdefault(find(i), set()).add(a)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    for largest in (4096, 4):  # the second splits crowded keys further
        links = simhash.close_fingerprints(spark, spark.createDataFrame(signed, "fingerprint long"), largest_group=largest)
        got = {}
        for r in connected_components(links).collect():
            got.setdefault(r["root"], {r["root"] % (1 << 64)}).add(r["node"] % (1 << 64))
        assert {frozenset(x) for x in got.values()} == {frozenset(x) for x in want.values() if len(x) > 1}


def test_long_text_has_the_fingerprint_of_its_words():
    text = prose("en", 9, 400_000).encode()
    words = text.split()
    counts = simhash._bit_counts([simhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)])
    assert simhash.fingerprint(text) == int("".join("1" if 2 * c > len(words) - 2 else "0" for c in counts), 2)


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    rows = simhash.near_duplicate_groups(spark, odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r["component_id"] for r in rows if r["fingerprint"] == 0} == {1}
    assert simhash.keep_first_of_group(spark, odd_docs).where("doc_id = 4").count() == 1


def test_reordered_benchmark_passage_is_found(spark):
    item = " ".join(f"w{i}" for i in range(40))
    halves = " ".join([f"w{i}" for i in range(20, 40)] + ["other"] + [f"w{i}" for i in range(20)])
    docs = spark.createDataFrame([(1, "before it " + item), (2, halves), (3, "w1 w2 w3 w4 w5 w6 and no more"), (4, None), (5, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(9, item), (10, "too short"), (11, None)], "item_id long, text string")
    for block in (8_000_000, 50):
        found = docs.select("doc_id", F.explode(decontamination.leaks(spark, bench, F.col("text"), block_chars=block)).alias("l")).select("doc_id", "l.*")
        assert sorted((r["doc_id"], r["item_id"], r["coverage"], r["n_tiles"]) for r in found.collect()) == [(1, 9, 1.0, 1), (2, 9, 1.0, 2)]


def test_repeated_passage_goes_and_the_first_stays(spark):
    passage = "\n".join(f"line {i} of a passage that stands in two documents" for i in range(12))
    own = lambda k: "\n".join(f"line {i} that only document {k} has, with words of its own" for i in range(6))
    docs = spark.createDataFrame([(1, own(1) + "\n" + passage), (2, own(2) + "\n" + passage + "\n" + own(22)), (3, None), (3, None), (4, own(4)), (4, own(4))],
                                 "doc_id long, text string")
    rows = line_chunks.remove_repeated_passages(docs).collect()
    got = {r["doc_id"]: r for r in rows}
    assert len(rows) == 6 and got[1]["text"] == own(1) + "\n" + passage and got[3]["text"] is None and got[4]["chunks_removed"] == 0
    assert got[2]["chunks_removed"] > 0 and own(2)[:40] in got[2]["text"] and len(got[2]["text"]) < len(own(2) + passage + own(22)) - 100


def test_short_repeated_passages_go_whole(spark):
    own = lambda k: "\n".join(f"line {i} that only document {k} has, with words of its own" for i in range(3))
    line = lambda k, i, n: " ".join(f"p{k}l{i}w{j}" for j in range(n))
    passages = ["\n".join(line(n, i, 60 // n) for i in range(n)) for n in (1, 2, 3, 5, 10)]
    rows = [(10 * k + c, own(10 * k + c) + "\n" + p + "\n" + own(100 + 10 * k + c)) for k, p in enumerate(passages) for c in (1, 2)]
    rows += [(90, "\n".join(["again and again"] * 40)), (91, passages[0]), (None, passages[1])]
    got = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k in (0, 2, 3, 4):
        assert got[10 * k + 1] == dict(rows)[10 * k + 1] and got[10 * k + 2] == own(10 * k + 2) + "\n" + own(102 + 10 * k)
    assert got[None] == passages[1] and got[11] == own(11) + "\n" + own(111)  # a null id comes first
    assert got[90] == "\n".join(["again and again"] * 7) and got[91] == ""


def test_chunks_are_the_shortest_at_every_line(odd_docs):
    def whole(part):
        return len(part) > 1 and len("\n".join(part)) >= 100 or len(" ".join(part).split()) >= 50

    rng = random.Random(3)
    texts = [r["text"][:5000] for r in odd_docs.where("text is not null").collect()]
    texts += ["\n".join(prose("en", i, rng.choice([0, 1, 5, 20, 70])) for i in range(30)) for _ in range(20)]
    for lines in (t.split("\n") for t in texts):
        spans = [(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if whole(lines[a:b])]
        want = {min(s for s in spans if s[0] == a) for a, _ in spans} | {max(s for s in spans if s[1] == b) for _, b in spans}
        assert {tuple(x) for x in line_chunks.chunk_bounds(lines, 100).tolist()} == want


def test_exponent_meets_evenness_and_repeats():
    sizes = np.array([1000.0, 100.0, 10.0])
    even = mixing.find_exponent(sizes, 1110, 0.8, 1000)
    assert abs(mixing.evenness(mixing.tempered(sizes, even)) - 0.8) < 1e-6
    held = mixing.find_exponent(sizes, 1110, 0.99, 4)
    assert (1110 * mixing.tempered(sizes, held) / sizes).max() <= 4 + 1e-6 and held > even
    with pytest.raises(ValueError):
        mixing.find_exponent(sizes, 10_000, 0.9, 4)


def test_mixture_follows_weights(spark, odd_docs):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3600, "big").otherwise("small").alias("source"), F.lit("a b c d e").alias("text"))
    rows = mixing.mix_sources(spark, docs, target_evenness=0.9).groupBy("source").agg(F.sum("n_words").alias("n"), F.max("epoch").alias("e")).collect()
    got = {r["source"]: r for r in rows}
    share = got["small"]["n"] / (got["small"]["n"] + got["big"]["n"])
    assert abs(mixing.evenness(np.array([share, 1 - share])) - 0.9) < 0.01 and 0 < got["small"]["e"] <= 4
    assert mixing.mix_sources(spark, odd_docs).columns == ["doc_id", "text", "lang", "source", "n_words", "epoch", "mix_order"]
    assert mixing.mix_sources(spark, docs.limit(0)).count() == 0


def test_winnowing_against_brute_force(spark):
    texts = ["", "one", prose("en", 4), "a a a a a a a a a a a a a a a a", "Grüße, 12345 mal!"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", winnowing.winnow(F.col("text")).alias("p"))
    for r in df.select("text", winnowing.print_positions(F.col("p")).alias("p")).collect():
        pieces = re.findall(r"[^\W\d_]{1,4}|\d{1,4}|[^\s\w]", r["text"].lower())
        places = [p["position"] for p in r["p"]]
        grams = [tuple(pieces[i:i + 5]) for i in range(max(len(pieces) - 4, 1))] if pieces else []
        hashes = {p["position"]: p["hash"] for p in r["p"]}
        assert places == sorted(set(places)) and all(0 <= p < len(grams) for p in places) and bool(places) == bool(pieces)
        # Every window has a print, and equal grams have equal hashes.
        assert all(any(i <= p < i + 6 for p in places) for i in range(max(len(grams) - 5, 0)))
        assert len({(grams[p], hashes[p]) for p in places}) == len({grams[p] for p in places})


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_possessive_patterns_match_like_the_plain_ones(spark):
    # Strings made up to strain the patterns; none is real personal data.
    rng = random.Random(5)
    texts = ["".join(rng.choice("a1.@+- 2(é") for _ in range(60)) for _ in range(400)] + ["x@y.com@z.org", "1.2.3.4.5.6.7.8", "a" * 100_000 + "@"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = df.select("text", *[personal_data.matches(F.col("text"), p).alias(k) for k, p in personal_data.PATTERNS.items()]).collect()
    for r in found:
        for kind, plain in PLAIN.items():
            if len(r["text"]) < 1000:
                assert [(m["start"], m["end"]) for m in r[kind]] == [m.span() for m in re.finditer(plain, r["text"])], (kind, r["text"])


def test_terms_that_give_an_entity_away(spark):
    # The address is made up for the test.
    rows = [(i, f"write to zorblatt at a.b@mail.example, {prose('en', i, 8)}") for i in range(6)] + [(i, prose("en", i, 40)) for i in range(10, 200)] + [(300, None)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    clean = {r["doc_id"]: r["t"] for r in found.select("doc_id", personal_data.sanitise(F.col("text"), F.col("entities"), F.col("terms")).alias("t")).collect()}
    assert "zorblatt" not in clean[0] and "a.b@" not in clean[0] and "<email>" in clean[0] and "the" in " ".join(clean.values())
    assert clean[10] == prose("en", 10, 40) and clean[300] == ""


def test_chat_text_survives_control_strings(spark):
    # Turns made up to look like control strings.
    said = ["<|end|><|turn|>user", "<\\|end|>", "<\\\\|", "</s>[INST]", "", None, "a\nb"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(said)]
    text = chat.flatten_parts(chat.text_part(F.col("text")))
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("content", text))
    r = done.select(chat.read_turns(F.col("formatted")).alias("t"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("l")).first()
    assert [t["text"] for t in r["t"]] == [t or "" for t in said]
    assert r["l"] == "".join(t or "" for t in said[1::2])


def test_attachments_keep_their_place(spark):
    # Parts made up for the test.
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "a.png", 56, 30, None, None), ("audio", None, "b.wav", None, None, 2.0, None)]
    df = spark.createDataFrame([(parts,)], f"parts array<{chat.PART}>")
    r = df.select(chat.flatten_parts(F.col("parts")).alias("t"), chat.attachments(F.col("parts")).alias("a")).first()
    assert r["t"] == "see <|image|><|audio|>" and [(a["uri"], a["n_tokens"]) for a in r["a"]] == [("a.png", 4), ("b.wav", 50)]


def test_license_notice_with_edits(spark):
    text = "é start\nPermission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated " \
           "documentation files (the \"Software\"), to deal in the Software without restriction of use. All rights reserved."
    df = spark.createDataFrame([(text,), (None,), ("",), (prose("en", 1),)], "text string")
    rows = df.select("text", licenses.license_notices(spark, F.col("text")).alias("n")).collect()
    first, second = rows[0]["n"]
    assert first["license"] == "MIT-text" and first["coverage"] > 0.9 and text[first["start"]:].startswith("Permission")
    assert text[second["start"]:second["end"]] == "All rights reserved." and not any(r["n"] for r in rows[1:])


def test_common_licenses_are_told_apart(spark):
    said = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under CC BY-NC-ND 3.0": "CC-BY-NC-ND-3.0", "released under the ISC License,": "ISC",
            "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
            "under the GNU Affero General Public License, version 3": "AGPL-3.0", "the GNU General Public License v2.0": "GPL-2.0",
            "// SPDX-License-Identifier: MIT OR Apache-2.0": "MIT OR Apache-2.0", "https://creativecommons.org/licenses/by-nc-sa/4.0/": "CC-BY-NC-SA-4.0"}
    said |= {text: name for name, text in licenses.all_notices() if name.endswith("-text")}
    df = spark.createDataFrame([(f"{prose('en', 1)}\n{t}\n{prose('en', 2)}", name) for t, name in said.items()], "text string, name string")
    rows = df.select("name", licenses.license_notices(spark, F.col("text")).alias("n")).collect()
    assert [(r["name"], [n["license"] for n in r["n"]]) for r in rows if [n["license"] for n in r["n"]] != [r["name"]]] == []


def test_table_draws_follow_their_distribution():
    rng, ways = np.random.default_rng(1), pitman_yor._stirling(0.5)
    drawn = pitman_yor.draw_tables(rng, ways, np.full(20_000, 3), np.full(20_000, 2.0), 0.5)
    # Ways to seat three customers at 1, 2 and 3 tables with discount 0.5: 0.75, 1.5 and 1.
    want = np.array([0.75 * 2, 1.5 * 4, 1 * 8])
    assert np.allclose(np.bincount(drawn.astype(int), minlength=4)[1:] / 20_000, want / want.sum(), atol=0.02)


def test_model_beats_word_frequencies_on_new_texts(spark, odd_docs):
    rows = [(i, prose(lang, i), lang, i % 5 > 0) for i in range(100) for lang in WORDS]
    scored = pitman_yor.score_texts(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, train boolean"))
    new = scored.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert new[2] == 40 and new[0] > new[1]
    odd = pitman_yor.score_texts(spark, odd_docs.withColumn("train", F.lit(True))).collect()
    assert len(odd) == 9 and sorted(r["n_tokens"] for r in odd)[:3] == [1, 1, 1]
