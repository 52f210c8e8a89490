"""Fill-in-the-middle texts: exact round trips and a version with plain strings."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dugout.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text, share=50, suffix_first=80):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= share:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.text(st.sampled_from(" \n\t\x0baé€<PSM>x\U0001F600"), max_size=60), st.integers(0, 400))
def test_cuts_match_plain_strings_and_come_back(text, doc_id):
    raw = text.encode()
    row = infilling.infill(str(doc_id), raw, 0.5, 0.8, 42)
    output = b"".join(infilling.read(row["pieces"], raw))
    assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], output.decode()) == plain_version(doc_id, text)
    assert b"".join(infilling.read(infilling.restore(output, row["form"]), output)) == raw
    assert infilling.digest(row["pieces"], raw) == hashlib.sha256(output).hexdigest()


def test_documents_keep_their_columns_and_odd_rows(spark):
    texts = [None, "", "  ", "one", "a <S> b", "ü " * 200_000] + [f"word{i} and\n more {i} " for i in range(60)]
    rows = [(i if i != 7 else None, t, "mine") for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = infilling.infilled(spark, docs.withColumn("row", F.lit(1)), share=0.9)
    back = made.withColumn("back", infilling.restored(spark, F.col("output"), F.col("form"))).collect()
    assert len(back) == len(rows) and {r["form"] for r in back} == {"plain", "psm", "spm"} and back[0]["row"] == 1
    for r in back:
        expected = plain_version("" if r["doc_id"] is None else r["doc_id"], r["text"], 90)
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected
        assert r["back"]["text"] == (r["text"] or "")
        assert r["back"]["sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
    assert infilling.infilled(spark, docs.limit(0)).count() == 0
