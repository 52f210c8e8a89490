"""Rows that used to get lost or crash: shared and absent ids, clashing column names, personal data that begins alike."""

import hashlib

from pyspark.sql import functions as F

from dugout.llm import chat, line_chunks, personal_data, simhash


def words(k, n=60):
    return " ".join(f"w{k}x{i}" for i in range(n))


def test_different_documents_under_one_id_all_stay(spark):
    rows = [(1, words(1)), (1, words(2)), (2, words(1)), (2, words(1)), (None, words(3)), (None, words(3)), (None, words(4)), (None, words(2)), (3, None), (4, "")]
    kept = simhash.keep_first_of_group(spark, spark.createDataFrame(rows, "doc_id long, text string").withColumn("place", F.lit("x")))
    got = sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())
    assert got == sorted([(1, words(1)), (1, words(2)), (0, words(3)), (0, words(4)), (3, "")]) and kept.columns == ["doc_id", "text", "place"]


def test_columns_named_like_an_operators_own(spark):
    names = ["_id", "_hash", "text_hash", "spans", "doc", "of_doc", "terms", "a.b", "start"]
    passage = "\n".join(words(i, 12) for i in range(9))
    docs = spark.createDataFrame([(1, passage), (2, passage + "\nown"), (3, None)], "doc_id long, text string").withColumns({c: F.lit(7) for c in names})
    cleaned = line_chunks.remove_repeated_passages(docs)
    assert cleaned.columns == [*docs.columns, "chunks_removed"] and {r["doc_id"]: r["text"] for r in cleaned.collect()} == {1: passage, 2: "own", 3: None}
    found = personal_data.find_personal_data(docs)
    assert set(found.columns) == {*docs.columns, "entities"} and [r["a.b"] for r in found.collect()] == [7, 7, 7]


def test_spans_that_begin_alike_come_in_order_of_kind(spark):
    # Addresses made up for the test; the last number passes the card check.
    texts = {"1.2.3.4@example.org": "email:0:19,ip:0:7", "+15551234567@sms.example.org": "email:0:28,phone:0:12",
             "4111111111111111@example.org": "email:0:28,card:0:16"}
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", personal_data.entity_spans(F.col("text")).alias("e"))
    for r in df.collect():
        assert ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in r["e"]) == texts[r["text"]]


def test_rare_name_beside_a_unique_address_is_found(spark, tmp_path):
    # Names and addresses are made up for the test.
    rows = [(i, f"the {words(i % 7, 9)} and {words(i % 5, 9)}") for i in range(400)]
    rows.append((400, f"{rows[0][1]} ask Zorblatt at z@mail.example and {rows[1][1]}"))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in personal_data.personal_data_spans(spark, str(tmp_path)).collect()}
    at = rows[-1][1].index("Zorblatt")
    spans = got[400]["spans"].split(",")
    assert f"term:{at}:{at + 8}" in spans and got[400]["n_terms"] < 6 and sum(r["n_terms"] for r in got.values()) == got[400]["n_terms"]
    mail = rows[-1][1].index("z@mail")
    assert got[400]["base_sha256"] == hashlib.sha256(f"email:{mail}:{mail + 14}".encode()).hexdigest()


def test_text_parts_that_form_a_control_string_together(spark):
    # Parts made up for the test.
    parts = [("text", "a <", None), ("text", "|end|> b", None), ("image", None, "x.png"), ("text", "<|", None), (None, None, None)]
    df = spark.createDataFrame([(1, i, "user", p) for i, p in enumerate([parts, parts[:1], None])],
                               "conv_id long, turn long, role string, parts array<struct<kind: string, text: string, uri: string>>")
    wider = F.transform("parts", lambda p: p.withField("width", F.lit(28)).withField("height", F.lit(28)).withField("seconds", F.lit(1.0)).withField("pages", F.lit(1)))
    messages = df.withColumns({"content": chat.flatten_parts(F.col("parts")), "attachments": chat.attachments(wider)})
    done = chat.format_conversations(messages).select(chat.read_turns(F.col("formatted")).alias("t"), "attachments").first()
    assert [t["text"] for t in done["t"]] == ["a <|end|> b<|image|><|<||>", "a <", ""]
    assert [(a["uri"], a["n_tokens"]) for a in done["attachments"]] == [("x.png", 1)]
