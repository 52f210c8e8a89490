"""Removing passages that repeat across a corpus, by whole lines.

A chunk begins at every line and ends where it first has two lines and ``least_chars``
characters, or 50 words; another ends at every line and begins as late. Bounds depend on
the chunk's own lines alone, so a passage is cut alike wherever it stands, and its chunks
cover it from its first line to its last. Of chunks with equal hashes the first by doc_id
and place is kept; others go once their bytes are found equal to its bytes.

Only chunk hashes take part in the search for repeats; texts move to be compared
and to be put together again.

Defined results: null texts stay null, passages too short for a chunk are left alone;
of a passage that repeats into itself the first chunk stays; rows equal in doc_id and
text are one document, so they lose nothing to each other. All columns of the input stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.session import materialize, ship_package

KEY = ["doc_id", "_text_hash"]
LEAST_WORDS = 50


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def chunk_bounds(lines: list[str], least_chars: int) -> np.ndarray:
    """Rows of (first line, line after the last) of all chunks in a text."""
    n = len(lines)
    words = np.cumsum([0] + [len(line.split()) for line in lines])
    chars = np.cumsum([0] + [len(line) + 1 for line in lines])  # each with its line end; a chunk's last has none
    at = np.arange(n + 1)
    ends = np.minimum(np.searchsorted(words, words + LEAST_WORDS),
                      np.maximum(np.searchsorted(chars, chars + least_chars + 1), at + 2))
    starts = np.maximum(np.searchsorted(words, words - LEAST_WORDS, side="right") - 1,
                        np.minimum(np.searchsorted(chars, chars - least_chars - 1, side="right") - 1, at - 2))
    forward, backward = ends <= n, starts >= 0
    return np.unique(np.r_[np.c_[at, ends][forward], np.c_[starts, at][backward]], axis=0)


def text_chunks(text: Column, least_chars: int = 100) -> Column:
    """A text's chunks: array of (start, end, hash) in lines, end exclusive."""

    @F.arrow_udf("array<struct<start: int, end: int, hash: long>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, bounds, hashes = [0], [np.zeros((0, 2), np.int64)], []
            for value in texts:
                lines = (value.as_py() or "").split("\n")
                found = chunk_bounds(lines, least_chars)
                hashes += [xxhash.xxh64_intdigest("\n".join(lines[a:b])) for a, b in found.tolist()]
                bounds.append(found)
                sizes.append(len(found))
            start, end = np.concatenate(bounds).astype(np.int32).T
            chunks = pa.StructArray.from_arrays([pa.array(start), pa.array(end), pa.array(np.array(hashes, np.uint64).view(np.int64))],
                                                names=["start", "end", "hash"])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), chunks)

    return cut(text)


def without_lines(text: Column, spans: Column) -> Column:
    """The text without the lines in ``spans``, an array of (start, end)."""

    @F.arrow_udf("string")
    def join(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, gone in batches:
            out = []
            for value, cuts in zip(texts, gone):
                if not cuts.is_valid or not value.is_valid:
                    out.append(value.as_py())
                    continue
                lines = value.as_py().split("\n")
                stays = np.ones(len(lines), bool)
                for cut in cuts.as_py():
                    stays[cut["start"]:cut["end"]] = False
                out.append("\n".join(lines[i] for i in np.flatnonzero(stays)))
            yield pa.array(out, pa.string())

    return join(text, spans)


def repeated_chunks(docs: DataFrame, least_chars: int = 100) -> DataFrame:
    """Chunks that repeat an earlier one, byte for byte: the document's key and ``spans`` of their lines."""
    at = F.struct("doc_id", "_text_hash", "start")
    chunks = materialize(docs.where("text is not null").select(*KEY, F.inline(text_chunks(F.col("text"), least_chars))), "line-chunks")
    firsts = chunks.groupBy("hash").agg(F.min(at).alias("first"), F.max(at).alias("last")).where("first <> last")
    seen = chunks.join(firsts, "hash").withColumn("is_first", at.eqNullSafe(F.col("first"))) \
        .groupBy(*KEY).agg(F.collect_set(F.struct("start", "end", "hash", "is_first")).alias("seen")) \
        .select(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash"), "seen")
    # Only texts of chunks with a repeated hash move on from here.
    texts = materialize(
        docs.join(seen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")))
        .select(*KEY, F.inline(_let(F.split("text", "\n", -1), lambda lines: F.transform("seen", lambda c: F.struct(
            c.start.alias("start"), c.end.alias("end"), c.hash.alias("hash"), c.is_first.alias("is_first"),
            F.array_join(F.slice(lines, c.start + 1, c.end - c.start), "\n").alias("chunk")))))), "repeated-chunks")
    kept = texts.where("is_first").select("hash", F.struct(*KEY).alias("kept_in"), F.col("end").alias("kept_end"), F.col("chunk").alias("kept")) \
        .dropDuplicates(["hash"])
    equal = texts.where("not is_first").join(kept, "hash").where("chunk = kept")
    # The kept chunk's own lines stay when a repeat overlaps it.
    start = F.when(F.struct(*KEY).eqNullSafe(F.col("kept_in")), F.greatest("start", "kept_end")).otherwise(F.col("start"))
    return equal.select(*KEY, start.alias("start"), "end").where("start < end") \
        .groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def remove_repeated_passages(docs: DataFrame, least_chars: int = 100) -> DataFrame:
    """Documents with repeated chunks taken out of ``text``, and ``chunks_removed``."""
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c != "chunks_removed"]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), "doc_id", "text", F.xxhash64("text").alias("_text_hash"))
    gone = repeated_chunks(keyed.select("doc_id", "text", "_text_hash"), least_chars) \
        .select(F.col("doc_id").alias("_id"), F.col("_text_hash").alias("_hash"), "spans")
    joined = keyed.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")), "left")
    cleaned = joined.withColumn("text", without_lines(F.col("text"), F.col("spans")))
    return cleaned.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in kept],
                          F.coalesce(F.size("spans"), F.lit(0)).alias("chunks_removed"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))


def keep_new_passages(docs: DataFrame) -> DataFrame:
    """Documents with repeated passages removed; those with nothing left go."""
    cleaned = remove_repeated_passages(docs).where("chunks_removed = 0 or trim(text) <> ''")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("chunks_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)
