"""Finding and taking out personal data, and the words around it that give it away.

Emails, IP addresses, card and phone numbers are found by pattern. They are the
protected entities. A term that keeps appearing near an entity can reveal it even
after the entity is gone, so the corpus estimates how much: the pointwise mutual
information of term and entity, over documents, against the information content
of the entity itself. Terms that disclose at least half of it are generalised, and
terms that disclose nearly all of it are removed.

Most personal data is unique, and so are the names beside it. So the chance of an entity
given a term is smoothed by one more document that holds the entity as often as any does:
a rare term beside a unique address counts, and a common one doesn't. What a term tells of
an entity's domain or leading digits, which several entities share, is estimated as well.

All is built-in Spark expressions. Contexts of 100 characters on each side of an
entity bound the pairs by the number of entities; document counts cover the corpus.

Defined results: null texts are empty; rows equal in doc_id and text have equal spans. All
columns of the input stay, and those added here replace any of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
# Possessive forms of the plain patterns: long runs are read once, not from each of their characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must hold to be searched for a kind at all.
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){11}", "phone": r"\+[0-9]"}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
TERM = r"[\p{L}\p{N}]{3,}+"
SPAN = "array<struct<start: int, rank: int, end: int, kind: string, value: string>>"
CONTEXT = 100


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, value); code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int, value: string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state.at + F.length(pair.gap)
        end = start + F.length(pair.value)
        span = F.struct(start.alias("start"), end.alias("end"), pair.value.alias("value"))
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    return F.aggregate(pairs, none, add, lambda state: state.spans)


def _luhn(digits: Column) -> Column:
    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def entity_spans(text: Column) -> Column:
    """Personal data in a text, ordered by start, then kind: array of (start, rank, end, kind, value)."""
    def of_kind(rank: int, kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m.value))
        spans = F.transform(valid, lambda m: F.struct(
            m.start.alias("start"), F.lit(rank).alias("rank"), m.end.alias("end"), F.lit(kind).alias("kind"), m.value.alias("value")))
        return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(SPAN))

    return F.array_sort(F.concat(*[of_kind(i, k) for i, k in enumerate(KINDS)]))


def _names(s: Column) -> Column:
    """What identifies an entity: itself, and its domain or leading digits, shared with others."""
    value = F.lower(s.value)
    digits = F.regexp_replace(value, "[^0-9]", "")
    wider = F.when(s.kind == "email", F.substring_index(value, "@", -1)).when(s.kind == "ip", F.substring_index(value, ".", 2)) \
        .otherwise(F.substring(digits, 1, 6))
    return F.array(F.concat_ws(":", s.kind, value), F.concat_ws(":", F.lit("part of"), s.kind, wider))


def _nearby_terms(found: DataFrame) -> DataFrame:
    """Every term within reach of an entity, outside all entities: key, entity, term, start, end."""
    def context(s: Column) -> Column:
        start = F.greatest(s.start - CONTEXT, F.lit(0))
        return F.struct(_names(s).alias("names"), start.alias("at"), F.substring("text", start + 1, s.end + CONTEXT - start).alias("near"))

    spans = F.transform("entities", lambda s: F.struct(s.start.alias("start"), s.end.alias("end")))
    near = found.where(F.size("entities") > 0).select("doc_id", "text_hash", spans.alias("spans"), F.explode(F.transform("entities", context)).alias("c"))
    terms = near.select("doc_id", "text_hash", "spans", "c.names", "c.at", F.explode(matches(F.col("c.near"), TERM)).alias("m"))
    return terms.select("doc_id", "text_hash", "names", F.lower("m.value").alias("term"), (F.col("at") + F.col("m.start")).alias("start"),
                        (F.col("at") + F.col("m.end")).alias("end"), "spans") \
        .where(~F.exists("spans", lambda s: (s.start < F.col("end")) & (s.end > F.col("start")))) \
        .select("doc_id", "text_hash", F.explode("names").alias("entity"), "term", "start", "end")


def disclosing_terms(docs: DataFrame, found: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Spans of terms that disclose at least ``threshold`` of an entity near them, with the share disclosed.

    ``docs`` has the corpus's ``text``; ``found`` adds its ``entities`` and key.
    """
    nearby = _nearby_terms(found)
    together = nearby.select("doc_id", "text_hash", "entity", "term").distinct().groupBy("entity", "term").agg(F.count("*").alias("n_both"))
    entities = found.select("doc_id", "text_hash", F.explode(F.array_distinct(F.flatten(F.transform("entities", _names)))).alias("entity")) \
        .groupBy("entity").agg(F.count("*").alias("n_entity"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    terms = docs.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = docs.agg(F.count("*").alias("n_docs"))
    chance = F.col("n_entity") / F.col("n_docs")
    given_term = (F.col("n_both") + chance) / (F.col("n_term") + 1)
    told = together.join(entities, "entity").join(terms, "term").join(F.broadcast(total)) \
        .withColumn("disclosed", F.log2(given_term / chance) / F.nullif(-F.log2(chance), F.lit(0.0))).where(F.col("disclosed") >= threshold)
    return nearby.join(told.select("entity", "term", "disclosed"), ["entity", "term"]) \
        .groupBy("doc_id", "text_hash", "start", "end").agg(F.max("disclosed").alias("disclosed"))


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Documents with ``entities`` and ``terms``, the spans of disclosing terms: array of (start, end, disclosed)."""
    kept = [c for c in docs.columns if c.lower() not in ("text", "entities", "terms")]
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), "doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash")) \
        .withColumn("entities", entity_spans(F.col("text")))
    spans = disclosing_terms(texts.select("text"), texts.select("doc_id", "text_hash", "text", "entities"), threshold) \
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text")) \
        .agg(F.array_sort(F.collect_list(F.struct("start", "end", "disclosed"))).alias("terms"))
    none = F.array().cast("array<struct<start: int, end: int, disclosed: double>>")
    return texts.join(spans, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text")), "left") \
        .select(*[F.col(f"doc.`{c}`") for c in kept], "text", "entities", F.coalesce("terms", none).alias("terms"))


def sanitise(text: Column, entities: Column, terms: Column, remove_from: float = 0.9) -> Column:
    """The text with entities named by kind, disclosing terms made general (``<term>``) or, from ``remove_from`` on, removed."""
    cuts = F.array_sort(F.concat(
        F.transform(entities, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), F.concat(F.lit("<"), s.kind, F.lit(">")).alias("label"))),
        F.transform(terms, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"),
                                              F.when(s.disclosed >= remove_from, "").otherwise("<term>").alias("label")))))

    def add(state: Column, cut: Column) -> Column:
        # A cut that begins inside the one before only lengthens it.
        before = F.substring(text, state.at + 1, F.greatest(cut.start - state.at, F.lit(0)))
        label = F.when(cut.start >= state.at, cut.label).otherwise("")
        return F.struct(F.greatest(cut.end, state.at).alias("at"), F.concat(state.out, before, label).alias("out"))

    return F.aggregate(cuts, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                       lambda state: F.concat(state.out, F.substring(text, state.at + 1, F.length(text))))


def _count(kind: str) -> Column:
    return F.size(F.filter("entities", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data and of disclosing terms in every document."""
    found = find_personal_data(spark.read.parquet(f"{tables}/documents.parquet"))
    place = lambda kind, s: F.concat_ws(":", kind, s.start.cast("string"), s.end.cast("string"))
    base = F.array_join(F.transform("entities", lambda s: place(s.kind, s)), ",")
    every = F.array_sort(F.concat(
        F.transform("entities", lambda s: F.struct(s.start.alias("start"), s.rank.alias("rank"), place(s.kind, s).alias("text"))),
        F.transform("terms", lambda s: F.struct(s.start.alias("start"), F.lit(len(KINDS)).alias("rank"), place(F.lit("term"), s).alias("text")))))
    return found.select(
        "doc_id", *[_count(k) for k in KINDS],
        F.sha2(base, 256).alias("base_sha256"), F.array_join(F.transform(every, lambda s: s.text), ",").alias("spans"),
        F.size("terms").cast("long").alias("n_terms"))
