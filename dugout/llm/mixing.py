"""Mixing sources to target weights by temperature.

A source's weight is its share of all words to the power of an exponent between 0
(all sources alike) and 1 (shares as they are). Bisection finds the exponent at
which the mixture is as even as asked for, unless a source would then be repeated
more often than allowed; the repetition limit goes first.

Each source gets its weight's part of the word budget. Its documents lie in blocks
by a hash. Every pass over a source takes its blocks in a new permutation; the last
pass ends where the budget does, inside a block by a finer hash, exact to about a
millionth of the source. Only sums per source and block reach Spark's driver.

Defined results: documents without words (null and blank texts) are left out; null
sources form one source; an empty table gives an empty mixture.
"""

from __future__ import annotations

import math

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS = 256
PARTS = 4096
MOST_SOURCES = 10_000


def tempered(sizes: np.ndarray, exponent: float) -> np.ndarray:
    weights = (sizes / sizes.sum()) ** exponent
    return weights / weights.sum()


def evenness(weights: np.ndarray) -> float:
    """Entropy as a share of the most that so many sources can have."""
    return float(-(weights * np.log(weights)).sum() / math.log(len(weights))) if len(weights) > 1 else 1.0


def find_exponent(sizes: np.ndarray, budget: float, target_evenness: float, most_repeats: float) -> float:
    """Largest exponent that is even enough, but no smaller than the repetition limit allows."""
    if budget > most_repeats * sizes.sum():
        raise ValueError(f"a budget of {budget:.0f} words repeats {sizes.sum():.0f} words over {most_repeats} times")

    def bisect(small_enough) -> float:
        low, high = 0.0, 1.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if small_enough(middle) else (low, middle)
        return low

    even = 1.0 if evenness(tempered(sizes, 1)) >= target_evenness else bisect(
        lambda x: evenness(tempered(sizes, x)) >= target_evenness)
    repeats = lambda x: (budget * tempered(sizes, x) / sizes).max()
    if repeats(even) <= most_repeats:
        return even
    return min(1.0, bisect(lambda x: repeats(x) > most_repeats) + 1e-12)


def _permuted(source: str, epoch: int, seed: int) -> list[int]:
    return sorted(range(BLOCKS), key=lambda b: xxhash.xxh64_intdigest(f"{epoch}:{b}:{source}", seed))


def mix_sources(spark: SparkSession, docs: DataFrame, budget: int | None = None, target_evenness: float = 0.95,
                most_repeats: float = 4.0, seed: int = 1) -> DataFrame:
    """The mixture: a row for each time a document is used, with its columns and

    ``n_words``, ``epoch`` (the pass over its source, from 0) and ``mix_order``: sorted
    by it, every stretch of the mixture has the target weights. The budget in words is
    the corpus's own size by default. Input columns of these names are replaced.
    """
    own = ["n_words", "epoch", "mix_order"]
    hashed = F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS * PARTS))
    placed = docs.drop(*own).withColumn("n_words", F.regexp_count("text", F.lit(r"[^ \t\n\x0B\f\r]+")).cast("long")) \
        .where("n_words > 0").withColumns({
            "_source": F.coalesce(F.col("source").cast("string"), F.lit("")),
            "_block": F.floor(hashed / PARTS).cast("int"), "_part": F.pmod(hashed, F.lit(PARTS)).cast("int")})
    sources = {r[0]: r[1] for r in placed.groupBy("_source").agg(F.sum("n_words")).limit(MOST_SOURCES + 1).collect()}
    if len(sources) > MOST_SOURCES:
        raise ValueError(f"over {MOST_SOURCES} sources")
    plan: list[tuple] = []
    if sources:
        names, sizes = sorted(sources), np.array([float(sources[s]) for s in sorted(sources)])
        total = budget or sizes.sum()
        weights = tempered(sizes, find_exponent(sizes, total, target_evenness, most_repeats))
        words = {(r[0], r[1]): r[2] for r in placed.groupBy("_source", "_block").agg(F.sum("n_words")).collect()}
        plan = _block_plan(placed, names, sizes, weights * total, words, seed)
    # At most BLOCKS rows for each pass over a source: small enough to be sent to every task.
    blocks = F.broadcast(spark.createDataFrame(
        plan, "_source string, _block int, epoch int, _from double, _width double, _parts int"))
    return placed.join(blocks, ["_source", "_block"]).where("_part < _parts") \
        .withColumn("mix_order", F.col("_from") + F.col("_width") * F.col("_part") / PARTS) \
        .select(*[c for c in docs.columns if c not in own], *own)


def _block_plan(placed: DataFrame, names: list[str], sizes: np.ndarray, asked: np.ndarray, words: dict, seed: int) -> list[tuple]:
    """Which blocks each source uses in each pass, where they stand in the mixture, and how much of the last one."""
    plan, cut = [], {}
    for name, size, want in zip(names, sizes.tolist(), asked.tolist()):
        epochs, left, epoch = want / size, want, 0
        while left > 0.5:
            for rank, block in enumerate(_permuted(name, epoch, seed)):
                n = words.get((name, block), 0)
                if n and left > 0.5:
                    if n > left:
                        cut[name, block] = left
                    place = (epoch + rank / BLOCKS) / epochs
                    plan.append((name, block, epoch, place, 1 / BLOCKS / epochs, PARTS if n <= left else -1))
                    left -= min(n, left)
            epoch += 1
    if not cut:
        return plan
    ends = {}
    wanted = F.concat_ws(":", "_block", "_source").isin([f"{b}:{s}" for s, b in cut])
    parts: dict[tuple, list] = {k: [] for k in cut}
    for s, b, part, n in placed.where(wanted).groupBy("_source", "_block", "_part").agg(F.sum("n_words")).collect():
        parts[s, b].append((part, n))
    for key, left in cut.items():
        held, ends[key] = 0, 0
        for part, n in sorted(parts[key]):
            if held + n / 2 > left:
                break
            held, ends[key] = held + n, part + 1
    return [(*row[:5], ends[row[0], row[1]] if row[5] < 0 else PARTS) for row in plan]


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents a training run reads, how often and in what order, at nearly even source weights."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return mix_sources(spark, docs).select("doc_id", "source", "n_words", "epoch", "mix_order")
