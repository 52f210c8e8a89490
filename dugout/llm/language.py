"""Language identification by prediction by partial matching.

Per language, a tree of byte contexts of up to three bytes holds how often each
byte followed. A byte is coded in its longest known context; an escape
probability (the share of distinct followers) leads to the next shorter one and
at last to a uniform byte. The counts are frozen after training, so the exact
code length of a text under each language is a sum of table entries, and the
language that codes the text shortest wins.

Defined results: a null text, or one without a letter, is ``und`` with score 0;
of languages that code a text equally short the first by name wins; without any
labelled row every text is ``und``. Very long texts are coded whole, in pieces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.session import ship_package

ORDER = 3
UNKNOWN = "und"
RESULT = "struct<lang: string, score: double, bits: double>"


@dataclass
class ByteModel:
    """Frozen statistics: per context length, sorted grams and contexts with their costs in bits per language."""

    languages: list[str]
    grams: list[np.ndarray]
    gram_bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escape_bits: list[np.ndarray]


def _keys(raw: bytes) -> np.ndarray:
    """For each byte, itself and the ORDER bytes before it as one number; a text starts after line ends."""
    data = np.frombuffer(b"\n" * ORDER + raw, np.uint8).astype(np.uint64)
    keys = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        keys |= data[ORDER - back:len(data) - back] << np.uint64(8 * back)
    return keys


def _last(keys: np.ndarray, n_bytes: int) -> np.ndarray:
    return keys & np.uint64((1 << (8 * n_bytes)) - 1)


def fit(texts: dict[str, list[bytes]]) -> ByteModel:
    """Count followers of every context per language and turn them into costs."""
    languages = sorted(texts)
    keys = [np.concatenate([_keys(t) for t in texts[lang]] or [np.zeros(0, np.uint64)]) for lang in languages]
    grams, bits, contexts, escapes = [], [], [], []
    for k in range(ORDER + 1):
        each = [np.unique(_last(x, k + 1), return_counts=True) for x in keys]
        known = np.unique(np.concatenate([g for g, _ in each])) if each else np.zeros(0, np.uint64)
        counts = np.zeros((len(known), len(languages)))
        for i, (g, c) in enumerate(each):
            counts[np.searchsorted(known, g), i] = c
        context, of = np.unique(known >> np.uint64(8), return_inverse=True)
        total, distinct = (np.zeros((len(context), len(languages))) for _ in range(2))
        np.add.at(total, of, counts)
        np.add.at(distinct, of, counts > 0)
        # A context that a language never saw costs it nothing: its tree has no such node.
        escape = -np.log2(np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1))
        shorter = bits[-1][np.searchsorted(grams[-1], _last(known, k))] if k else 8.0
        own = -np.log2(np.maximum(counts, 1) / np.maximum(total + distinct, 1)[of])
        grams.append(known)
        bits.append(np.where(counts > 0, own, escape[of] + shorter))
        contexts.append(context)
        escapes.append(escape)
    return ByteModel(languages, grams, bits, contexts, escapes)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(table, keys)
    at[at == len(table)] = 0
    return at, table[at] == keys


def code_lengths(model: ByteModel, raw: bytes, piece: int = 1 << 20) -> np.ndarray:
    """Bits that each language's model needs for the text."""
    total = np.zeros(len(model.languages))
    for start in range(0, len(raw), piece):
        before = raw[max(0, start - ORDER):start]
        keys = _keys(before + raw[start:start + piece])[len(before):]
        for k in range(ORDER, -1, -1):
            at, hit = _find(model.grams[k], _last(keys, k + 1))
            total += model.gram_bits[k][at[hit]].sum(axis=0)
            keys = keys[~hit]
            if not len(keys):
                break
            at, hit = _find(model.contexts[k], _last(keys, k + 1) >> np.uint64(8))
            total += model.escape_bits[k][at[hit]].sum(axis=0)
        total += 8.0 * len(keys)
    return total


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_chars: int = 4_000_000,
          piece_chars: int = 10_000, least_pieces: int = 20) -> ByteModel:
    """Fit on about ``sample_chars`` characters of distinct labelled texts, shared equally by the languages.

    Pieces of up to ``piece_chars`` characters are drawn by a hash of their text and place, so
    copies count once and long texts take part. Each language has about ``least_pieces`` of
    them, or all it has, and never none.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text <> '' and lang is not null") \
        .withColumn("hash", F.xxhash64("text")).withColumn("n", F.length("text"))
    places = F.sequence(F.lit(0), F.floor((F.col("n") - 1) / piece_chars).cast("int"))

    def draw(i: Column) -> Column:
        return F.pmod(F.xxhash64("hash", i), F.lit(1 << 52))

    totals = rows.groupBy("lang", "hash").agg(F.max("n").alias("n")).groupBy("lang").agg(
        F.sum("n").alias("chars"), F.sum(F.size(places)).alias("pieces"), F.min(F.array_min(F.transform(places, draw))).alias("first")).collect()
    if not totals:
        return fit({})
    below = {r["lang"]: max(r["first"] + 1, int((1 << 52) * min(1.0, max(sample_chars / len(totals) / r["chars"], least_pieces / r["pieces"]))))
             for r in totals}
    limit = F.create_map(*[F.lit(x) for pair in below.items() for x in pair])[F.col("lang")]
    drawn = rows.withColumn("limit", limit).select("lang", "text", F.explode(F.filter(places, lambda i: draw(i) < F.col("limit"))).alias("i")) \
        .select("lang", "i", F.substring("text", F.col("i") * piece_chars + 1, F.lit(piece_chars)).alias("piece"), F.xxhash64("text").alias("hash")).distinct()
    texts: dict[str, list[bytes]] = {r["lang"]: [] for r in totals}
    for r in drawn.collect():
        texts[r["lang"]].append(r["piece"].lower().encode())
    return fit(texts)


def language_of(spark: SparkSession, model: ByteModel) -> Callable[[Column], Column]:
    """A column function: text to (lang, score, code length in bits) under the model."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for texts in batches:
            lang, score, cost = [], [], []
            for text in pc.cast(pc.utf8_lower(texts), pa.binary()):
                raw = text.as_py()
                if not raw or not known.languages:
                    lang.append(UNKNOWN), score.append(0.0), cost.append(None)
                    continue
                bits = code_lengths(known, raw)
                best = int(bits.argmin())
                lang.append(known.languages[best])
                score.append(float(1 / np.exp2(bits[best] - bits).sum()))
                cost.append(float(bits[best]))
            yield pa.StructArray.from_arrays(
                [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(cost, pa.float64())],
                names=["lang", "score", "bits"])

    # Only texts with a letter go to the model.
    return lambda text: identify(F.when(text.rlike(r"\p{L}"), text))


def language_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(spark, model)(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        F.col("found.bits").alias("code_bits"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, slack_bits: float = 64.0) -> DataFrame:
    """Documents in a language that the labelled ones among them teach.

    Rejected are texts without a letter, and texts that even the best model codes
    longer than plain bytes by ``slack_bits``: they are in none of the languages.
    """
    identify = language_of(spark, train(docs))
    found = docs.withColumn("_language", identify(F.col("text")))
    plain = 8 * F.octet_length("text") + slack_bits
    return found.where((F.col("_language.lang") != UNKNOWN) & (F.col("_language.bits") <= plain)).drop("_language")
