"""Finding benchmark items inside training documents by greedy string tiling.

Every run of five words of the benchmark is a seed. Documents sharing a seed with
an item are tiled: equal word runs, found by rolling hashes, are marked from the
longest to the shortest so that none overlap, in either text and in any order. An
item is leaked when the tiles cover enough of its words, so passages that were cut
and put together in another order are found as well.

The benchmark is a query set: it is held in blocks of bounded size, and every
document is compared with every block while it is read, without a shuffle.

Defined results: null and empty texts match nothing; items under five words prove
nothing and are skipped; a repeated item or document is reported each time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.words import batch_words, gram_hashes, row_slices, word_hashes
from dugout.session import ship_package


@dataclass
class SeedIndex:
    """Items as word hashes, and each seed with the item and place it comes from, sorted by hash."""

    ids: list
    items: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray


def seed_index(rows: list[tuple], words: int) -> SeedIndex:
    flat, counts = batch_words(pa.array([text for _, text in rows], pa.string()))
    items = np.split(word_hashes(flat), np.cumsum(counts)[:-1]) if rows else []
    grams = [gram_hashes(x, words) for x in items]
    seeds = np.concatenate([np.zeros(0, np.uint64), *grams])
    item = np.repeat(np.arange(len(items)), [len(g) for g in grams])
    place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
    order = np.argsort(seeds, kind="stable")
    return SeedIndex([i for i, _ in rows], items, seeds[order], item[order], place[order])


def tile(item: np.ndarray, text: np.ndarray, p: np.ndarray, t: np.ndarray, words: int) -> list[tuple[int, int, int]]:
    """Non-overlapping equal runs, longest first, as (start in item, start in text, length).

    ``p`` and ``t`` are the places of equal seeds. Seeds on one diagonal that follow
    each other form a run; after marking a run, seeds that touch it are gone.
    """
    same = np.ones(len(p), bool)
    for i in range(words):
        same &= item[p + i] == text[t + i]
    order = np.lexsort((p[same], t[same] - p[same]))
    p, t = p[same][order], t[same][order]
    tiles = []
    while len(p):
        starts = np.flatnonzero(np.r_[True, (np.diff(t - p) != 0) | (np.diff(p) != 1)])
        lengths = np.diff(np.r_[starts, len(p)])
        best = int(lengths.argmax())
        i, j, n = int(p[starts[best]]), int(t[starts[best]]), int(lengths[best]) + words - 1
        tiles.append((i, j, n))
        free = ((p + words <= i) | (p >= i + n)) & ((t + words <= j) | (t >= j + n))
        p, t = p[free], t[free]
    return tiles


def leaked_items(index: SeedIndex, texts: pa.Array, words: int, least_coverage: float) -> list[list[dict]]:
    """For each text, the items that its tiles cover enough."""
    flat, counts = batch_words(texts)
    hashes, ends = word_hashes(flat), np.cumsum(counts)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    grams = gram_hashes(hashes, words)
    if not len(index.seeds) or not len(grams):
        return found
    low = np.searchsorted(index.seeds, grams)
    low[low == len(index.seeds)] = 0
    hits = np.flatnonzero(index.seeds[low] == grams)
    of = np.searchsorted(ends, hits, side="right")
    inside = hits + words <= ends[of]
    hits, of = hits[inside], of[inside]
    for doc in np.unique(of):
        start, own = ends[doc] - counts[doc], hits[of == doc]
        first = np.searchsorted(index.seeds, grams[own])
        n = np.searchsorted(index.seeds, grams[own], side="right") - first
        seed = np.repeat(first - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        place = np.repeat(own - start, n)
        for k in np.unique(index.item[seed]):
            of_item = index.item[seed] == k
            item = index.items[k]
            if len(np.unique(index.place[seed[of_item]])) + words - 1 < least_coverage * len(item) / words:
                continue
            tiles = tile(item, hashes[start:ends[doc]], index.place[seed[of_item]], place[of_item], words)
            coverage = sum(x for _, _, x in tiles) / len(item)
            if coverage >= least_coverage:
                found[doc].append({"item_id": index.ids[k], "coverage": coverage, "n_tiles": len(tiles)})
    return found


def leaks(spark: SparkSession, benchmark: DataFrame, text: Column, words: int = 5, least_coverage: float = 0.5,
          block_chars: int = 8_000_000) -> Column:
    """Per text, the benchmark items it holds: array of (item_id, coverage, n_tiles)."""
    ship_package(spark)
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / block_chars) or 1
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    result = f"array<struct<item_id: {id_type}, coverage: double, n_tiles: int>>"

    def in_block(block: int) -> Column:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(seed_index([tuple(r) for r in rows], words))

        @F.arrow_udf(result)
        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kind = pa.list_(pa.struct([("item_id", _arrow_type(id_type)), ("coverage", pa.float64()), ("n_tiles", pa.int32())]))
            for texts in batches:
                found: list[list[dict]] = []
                for start, end in row_slices(texts):
                    found += leaked_items(shared.value, texts.slice(start, end - start), words, least_coverage)
                yield pa.array(found, kind)

        return search(text)

    return F.concat(*[in_block(b) for b in range(blocks)])


def _arrow_type(name: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[name]


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document and benchmark item of which it holds at least half: doc_id, item_id, coverage, n_tiles."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = leaks(spark, spark.read.parquet(f"{tables}/benchmark.parquet"), F.col("text"))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def drop_leaking(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.withColumn("_leaks", leaks(spark, benchmark, F.col("text"))).where(F.size("_leaks") == 0).drop("_leaks")
