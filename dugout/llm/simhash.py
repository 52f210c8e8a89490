"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set where more than half of a text's shingle hashes have it,
so texts sharing most shingles differ in few bits. Fingerprints within a small
Hamming distance are linked, and documents connected by links form a group.

Finding close pairs uses the pigeonhole principle: cut into six blocks, two
fingerprints that differ in three bits agree on at least three blocks. Every distinct
fingerprint is keyed by each choice of three blocks, and only those that share a
key are compared, bit by bit. Keys shared by very many fingerprints are narrowed
by the same principle on their free bits, so no group exceeds a fixed size.
A group's links are reduced to a forest that connects the same fingerprints.

Defined results: null and blank texts have fingerprint zero and are linked like any
other; repeated rows are each returned; a null doc_id takes its group's id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dugout.operators.components import connected_components
from dugout.llm.words import word_runs
from dugout.session import materialize, ship_package

BITS = 64
SEED = 42


def _bit_counts(hashes: list[int]) -> np.ndarray:
    """How many hashes have each bit, highest bit first."""
    octets = np.array(hashes, np.uint64).astype(">u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)


def fingerprint(raw: bytes, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; fewer words count as one shingle, none give zero."""
    counts, n = np.zeros(BITS, np.int64), 0
    short: list[bytes] = []
    for words in word_runs(raw, shingle_words - 1):
        if len(words) < shingle_words:
            short = words
            continue
        grams = zip(*(words[i:] for i in range(shingle_words)))
        hashes = [xxh64_intdigest(g, SEED) for g in map(b" ".join, grams)]
        for i in range(0, len(hashes), 1 << 16):
            counts += _bit_counts(hashes[i:i + (1 << 16)])
        n += len(hashes)
    if not n:
        return xxh64_intdigest(b" ".join(short), SEED) if short else 0
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def simhash(spark: SparkSession, text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint of a text column as a long."""
    ship_package(spark)

    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (fingerprint(t.as_py() or b"", shingle_words) for t in pc.cast(texts, pa.binary()))
            yield pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return prints(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _cut(bits: list[int], parts: int) -> list[list[int]]:
    return [[int(b) for b in x] for x in np.array_split(bits, parts) if len(x)]


def _masks(bits: list[int], parts: int, same: int, held: int = 0) -> list[int]:
    """Masks that add any ``same`` of ``parts`` blocks of the free bits to the held ones."""
    return [held | sum(1 << b for block in chosen for b in block) for chosen in combinations(_cut(bits, parts), same)]


def _forest(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly the fingerprints connected by pairs within the distance."""
    left, todo, a, b = prints[1:], [prints[0]], [], []
    while len(left):
        if not todo:
            todo, left = [left[0]], left[1:]
            continue
        at = todo.pop()
        near = np.bitwise_count(left ^ at) <= distance
        if near.any():
            found = left[near]
            a.append(np.full(len(found), at)), b.append(found)
            todo.extend(found)
            left = left[~near]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def close_fingerprints(spark: SparkSession, prints: DataFrame, distance: int = 3, largest_group: int = 4096) -> DataFrame:
    """Links (a, b) within ``distance`` bits that connect every pair of close fingerprints.

    ``prints`` has distinct longs in ``fingerprint``. A key shared by more than
    ``largest_group`` of them is split by further agreeing bits; with k free bits left
    there are at most 2**k fingerprints, which ends the splitting.
    """
    ship_package(spark)

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def linked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for groups in batches:
            values, ends = groups.flatten().to_numpy().view(np.uint64), np.cumsum(pc.list_value_length(groups).to_numpy())
            a, b, sizes = [], [], [0]
            for group in np.split(values, ends[:-1]):
                x, y = _forest(group, distance)
                a.append(x), b.append(y), sizes.append(len(x))
            pairs = pa.StructArray.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], names=["a", "b"])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pairs)

    masks, found = _masks(list(range(BITS)), distance + 3, 3), []
    keyed = prints.select("fingerprint", F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask"))
    while True:
        keyed = keyed.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
        grouped = keyed.join(sizes.where(F.col("n") <= largest_group).drop("n"), ["mask", "key"]) \
            .groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("group"))
        found.append(grouped.select(F.explode(linked("group")).alias("link")).select("link.a", "link.b"))
        dense = sizes.where(F.col("n") > largest_group)
        narrower = {m: _masks([b for b in range(BITS) if not m >> b & 1], distance + 1, 1, m) for m in masks}
        if dense.isEmpty():
            break
        finer = F.create_map(*[x for m, more in narrower.items()
                               for x in (F.lit(_signed(m)), F.array(*[F.lit(_signed(y)) for y in more]))])
        keyed = keyed.join(dense.drop("n"), ["mask", "key"]).select("fingerprint", F.explode(finer[F.col("mask")]).alias("mask"))
        masks = [y for more in narrower.values() for y in more]
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    return links.distinct()


def _component_roots(spark: SparkSession, first: DataFrame, distance: int) -> DataFrame:
    """Distinct fingerprints (with their other columns) and ``root``, alike for all that near fingerprints connect."""
    roots = connected_components(close_fingerprints(spark, first.select("fingerprint"), distance))
    return first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (long), component_id (smallest doc_id of its group)."""
    marked = materialize(docs.select("doc_id", simhash(spark, F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = _component_roots(spark, first, distance)
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint") \
        .select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most three differing bits."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return near_duplicate_groups(spark, docs).withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_first_of_group(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Of each group of near duplicates the document with the smallest doc_id, then the smallest hash of its text.

    Rows without a doc_id come last in their group. Different texts under one doc_id are
    documents of their own, so none is lost to another; of repeated rows one stays.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    marked = materialize(docs.select(order.alias("place"), simhash(spark, F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    rooted = _component_roots(spark, marked.groupBy("fingerprint").agg(F.min("place").alias("place")), distance)
    first = rooted.groupBy("root").agg(F.min("place").alias("first")).select("first")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), order.alias("place"))
    kept = rows.join(first, F.col("place").eqNullSafe(F.col("first")), "left_semi").dropDuplicates(["place"])
    return kept.select(*[F.col(f"doc.`{c}`") for c in docs.columns])
