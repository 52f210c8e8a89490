"""Full licence texts as they stand in source files: behind comment marks, with words added, and twice."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm import licenses

TEXTS = {name: text for name, text in licenses.all_notices() if name.endswith("-text") and name != "MIT-text"} | \
    {"MIT-text": [text for name, text in licenses.all_notices() if name == "MIT-text"][-1]}


def with_words(text: str, k: int) -> str:
    words = text.split(" ")
    return " ".join(words[:len(words) // 2] + [f"added{i}" for i in range(k)] + words[len(words) // 2:])


@pytest.mark.parametrize("change", ["# ", " * ", "// ", "added", "twice"])
def test_full_texts_are_named_rightly(spark, change):
    def changed(text):
        if change == "added":
            return with_words(text, 10)
        if change == "twice":
            return f"{text}\nfirst file ends here\n{text}"
        return "\n".join(change + line for line in text.split("\n"))

    df = spark.createDataFrame([(name, f"int main;\n{changed(text)}\nreturn 0;") for name, text in TEXTS.items()], "name string, text string").repartition(8)
    rows = df.select("name", "text", licenses.license_notices(spark, F.col("text")).alias("n")).collect()
    wrong = {r["name"]: [(n["license"], round(n["coverage"], 2)) for n in r["n"]] for r in rows
             if [n["license"] for n in r["n"]] != [r["name"]] * (2 if change == "twice" else 1)}
    assert wrong == {} and all(n["coverage"] > 0.95 for r in rows for n in r["n"])


def test_alignment_equals_longest_common_subsequence():
    rng = np.random.default_rng(5)
    for _ in range(60):
        notice = rng.integers(0, 30, rng.integers(8, 40))
        text = np.r_[rng.integers(30, 60, 5), np.insert(notice, len(notice) // 2, rng.integers(0, 60, rng.integers(0, 5))), rng.integers(30, 60, 5)]
        longest = np.zeros((len(notice) + 1, len(text) + 1), int)
        for i, a in enumerate(notice):
            for j, b in enumerate(text):
                longest[i + 1, j + 1] = longest[i, j] + 1 if a == b else max(longest[i, j + 1], longest[i + 1, j])
        count, start, end = licenses.align(notice, text, 5 + np.arange(len(notice)))
        assert count == longest[-1, -1] == len(notice) and start == 5 and end == len(text) - 5
