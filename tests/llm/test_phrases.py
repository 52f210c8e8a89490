"""Phrase counts and scores against a version with plain dictionaries."""

import random
import re
from collections import Counter

import pytest

from dugout.llm import phrases


def plain_version(rows, longest, least, percent, top):
    counts, n = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i:i + size]] = max(covered[p[i:i + size]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * covered[p] < percent * a or not covered[p]:
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, range_words, arcs", [(3, 2_000_000, 4_000_000), (4, 60, 50)])
def test_equals_plain_counting(spark, monkeypatch, longest, range_words, arcs):
    monkeypatch.setattr(phrases, "RANGE_WORDS", range_words)
    monkeypatch.setattr(phrases, "ARCS_AT_ONCE", arcs)
    rng = random.Random(longest)
    words = ["The", "a", "of", "New", "york", "é", "straße", "\x01b", "x"] + [f"rare{i}" for i in range(30)]
    rows = [("".join(rng.choice(words[:9] if rng.random() < .8 else words) + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n"])
                     for _ in range(rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(200)]
    rows += [(None, "en"), ("", None), ("the the the the " * 50, "en"), ("the the the the " * 50, "en"), ("...", "fr")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, id int, word int").repartition(3)
    got = sorted(map(tuple, phrases.phrases(spark, docs, longest, 4, 50, 15).collect()))
    assert got == plain_version(rows, longest, 4, 50, 15)


def test_no_words_no_phrases(spark):
    docs = spark.createDataFrame([(None, "en"), ("", "en"), ("one", None)], "text string, lang string")
    assert phrases.phrases(spark, docs).count() == phrases.phrases(spark, docs.limit(0)).count() == 0


def test_blocks_of_text_are_spread_over_small_rows(spark):
    # Made-up text: 300,000 words in pieces of three.
    docs = spark.range(1).selectExpr("array_join(transform(sequence(1, 100000), i -> concat('a b', i, ' c.')), ' ') as text", "'en' as lang")
    rows = phrases.shards(docs).selectExpr("shard", "said", "start", "size(words) as words", "size(codes) as codes").collect()
    assert len({r.shard for r in rows}) == 1
    assert sum(r.said for r in rows) == 300_000 and sum(r.words for r in rows) == 100_002 and sum(r.codes for r in rows) == 400_000
    assert max(r.codes for r in rows) < phrases.ROW_NUMBERS + 4 and max(r.words for r in rows) <= phrases.ROW_NUMBERS
