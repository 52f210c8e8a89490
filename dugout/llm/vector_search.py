"""Exact search for the vectors with the highest inner products, by histograms of all scores.

Vectors are packed into blocks, and every block of queries meets every block of candidates.
A pass over all pairs counts scores by range; the sums over all blocks show in which range a
query's k-th highest score lies, and the next pass divides that range again until one value
is left. The last pass returns the scores above that value, and of those equal to it the
smallest ids. So however many candidates tie, no more than k a block leave a task.

A block reports its highest ranges only, up to its own k-th score: the k-th score of all
candidates can't be lower.

Defined results: vectors that are null or hold nulls take no part, nor do rows without an id;
a shorter vector counts as filled up with zeros; candidates with the query's id are its own and
left out; repeated query rows are each answered, repeated candidates each count; a query
without candidates has no rows. Only the two columns named are read. Scores that a 64-bit
integer can't hold are refused.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.session import materialize, ship_package

BLOCK_ROWS = 4096
SCORES_AT_ONCE = 1 << 21
BLOCK = "block long, ids array<long>, size int, vectors binary"


def scaled(vector: Column, factor: int = 256) -> Column:
    """Components times ``factor``, rounded down; null if any is null or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * factor)))


def pack(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows as blocks of up to 4096: their ids and a matrix of 64-bit integers."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                sizes = np.diff(part["vector"].offsets.to_numpy())
                matrix = np.zeros((len(sizes), sizes.max()), np.int64)
                matrix[np.arange(sizes.max()) < sizes[:, None]] = part["vector"].flatten().to_numpy()
                rows = pa.ListArray.from_arrays(pa.array([0, len(sizes)], pa.int32()), part["id"])
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array([matrix.shape[1]], pa.int32()), pa.array([matrix.tobytes()])], names=["ids", "size", "vectors"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    known = rows.where(F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    return known.mapInArrow(blocks, BLOCK.split(", ", 1)[1]).select(F.monotonically_increasing_id().alias("block"), "*")


def longest(vectors: DataFrame, vector_col: str) -> int:
    """Length of the longest vector, rounded up."""
    square = F.aggregate(vector_col, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return isqrt(int(vectors.agg(F.max(square)).first()[0] or 0) + 1) + 1


def matrix(row: dict, kind: type) -> np.ndarray:
    return np.frombuffer(row["vectors"], np.int64).reshape(len(row["ids"]), row["size"]).astype(kind)


def over_scores(pairs: DataFrame, most: int, use: Callable, schema: str) -> DataFrame:
    """Score each pair of blocks, some queries at a time.

    ``use`` gets the scores (a row for each query), the queries' own candidates, candidate ids,
    and the queries' ``floor`` and ``left``; it returns the query's place and further columns.
    """
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64  # exact for integers of that size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                queries, found = row["queries"], row["found"]
                ids, asked = np.array(found["ids"]), np.array(queries["ids"])
                a, b = matrix(queries, kind), matrix(found, kind)
                common = min(a.shape[1], b.shape[1])
                step = max(1, SCORES_AT_ONCE // len(ids))
                for start in range(0, len(asked), step):
                    now = slice(start, start + step)
                    scores = (a[now, :common] @ b[:, :common].T).astype(np.int64)
                    own = asked[now, None] == ids
                    place, *columns = use(scores, own, ids, np.array(row["floor"])[now], np.array(row["left"])[now])
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(queries["block"], len(place)), pa.array(place + start), *map(pa.array, columns)],
                        names=[c.split()[0] for c in schema.split(", ")])

    return pairs.mapInArrow(score, schema)


def top_ranges(k: int, span: int, width: int, bins: int) -> Callable:
    """Count each query's scores within ``span`` of its floor in ranges of ``width``, down to the range of the block's k-th score."""

    def count(scores: np.ndarray, own: np.ndarray, ids: np.ndarray, floor: np.ndarray, left: np.ndarray) -> tuple:
        above_floor = scores - floor[:, None]
        at = above_floor // width
        at[own | (above_floor < 0) | (above_floor >= span)] = bins
        at += np.arange(len(at))[:, None] * (bins + 1)
        counts = np.bincount(at.ravel(), minlength=len(at) * (bins + 1)).reshape(-1, bins + 1)[:, bins - 1::-1]
        above = np.cumsum(counts, axis=1) - counts
        query, bin_ = np.nonzero((counts > 0) & (above < k))
        return query, floor[query] + (bins - 1 - bin_) * width, counts[query, bin_]

    return count


def best(k: int) -> Callable:
    """Scores above each query's floor, and the smallest ids of those equal to it."""

    def choose(scores: np.ndarray, own: np.ndarray, ids: np.ndarray, floor: np.ndarray, left: np.ndarray) -> tuple:
        order = np.argsort(ids, kind="stable")
        scores, own = scores[:, order], own[:, order]
        tied = (scores == floor[:, None]) & ~own
        chosen = (scores > floor[:, None]) & ~own | tied & (np.cumsum(tied, axis=1) <= left[:, None])
        query, candidate = np.nonzero(chosen)
        return query, ids[order][candidate], scores[query, candidate]

    return choose


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "vector", bins: int = 1024) -> DataFrame:
    """The ``k`` highest inner products of every query with the vectors: query_id, rank, vec_id, score; ties to the smaller id.

    Both tables have ids and vectors of integers, as ``scaled`` makes them.
    """
    ship_package(spark)
    most = longest(vectors, vector_col) * longest(queries, vector_col)
    if most >= 1 << 62:
        raise ValueError("scores don't fit a 64-bit integer")
    found = materialize(pack(vectors, id_col, vector_col), "vector-blocks")
    asked = materialize(pack(queries, id_col, vector_col), "query-blocks")
    each = F.col("ids")
    state = asked.select("block", F.transform(each, lambda _: F.lit(-most)).alias("floor"), F.transform(each, lambda _: F.lit(k)).alias("left"))
    width = 2 * most + 1
    while True:
        pairs = asked.join(state, "block").select(F.struct(*asked.columns).alias("queries"), "floor", "left") \
            .crossJoin(found.select(F.struct(*found.columns).alias("found")))  # blocks, not rows
        if width == 1:
            break
        span, width = width, -(-width // bins)
        counts = over_scores(pairs, most, top_ranges(k, span, width, bins), "block long, place long, low long, n long") \
            .groupBy("block", "place", "low").agg(F.sum("n").alias("n"))
        higher = Window.partitionBy("block", "place").orderBy(F.desc("low"))
        reached = counts.withColumn("above", F.sum("n").over(higher) - F.col("n"))
        before = asked.join(state, "block").select("block", F.posexplode(F.arrays_zip("floor", "left")).alias("place", "old"))
        # The last range that begins with fewer than `left` scores above it; with fewer scores than that in all, the lowest value.
        kth = reached.join(before, ["block", "place"], "right").groupBy("block", "place").agg(
            F.max("old").alias("old"), F.sum("n").alias("all"),
            F.min(F.when(F.col("above") < F.col("old.left"), F.struct("low", "above"))).alias("at"))
        enough = F.coalesce(F.col("all") >= F.col("old.left"), F.lit(False))
        ranges = kth.select("block", "place", F.when(enough, F.col("at.low")).otherwise(F.col("old.floor")).alias("floor"),
                            F.when(enough, F.col("old.left") - F.col("at.above")).otherwise(F.col("old.left")).alias("left"))
        state = materialize(ranges.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "floor", "left"))).alias("r"))
                            .select("block", F.col("r.floor").alias("floor"), F.col("r.left").cast("array<int>").alias("left")), "score-ranges")
    rows = over_scores(pairs, most, best(k), "block long, place long, vec_id long, score long")
    names = asked.select("block", F.posexplode("ids").alias("place", "query_id"))
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).join(names, ["block", "place"]).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """For every fiftieth vector the five others with the highest inner product, over components in steps of 1/256."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return nearest(spark, vectors, vectors.where("vec_id % 50 = 0"))
