"""Exact vector search against sorting all scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm.vector_search import nearest, scaled

SCHEMA = "vec_id long, vector array<long>, score string"


def brute_force(vectors, queries, k):
    out = []
    for q, a in queries:
        scores = [(-int(sum(x * y for x, y in zip(a, b))), c) for c, b in vectors if c != q]
        out += [(q, rank, c, -s) for rank, (s, c) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def found(spark, vectors, queries, k, **options):
    frames = [spark.createDataFrame([(i, [int(x) for x in v], "x") for i, v in rows], SCHEMA) for rows in (vectors, queries)]
    return sorted(map(tuple, nearest(spark, frames[0].repartition(3), frames[1], k, **options).collect()))


@pytest.mark.parametrize("bins", [30, 1024])
def test_equals_sorting_all_scores(spark, bins):
    rng = np.random.default_rng(bins)
    vectors = [(i, rng.integers(-40, 40, 6)) for i in range(300)]
    assert found(spark, vectors, vectors[::50], 5, bins=bins) == brute_force(vectors, vectors[::50], 5)


def test_many_ties_go_to_the_smallest_ids(spark):
    vectors = [(i, [1, 2]) for i in range(900, 0, -1)] + [(0, [3, 3])]
    assert found(spark, vectors, vectors[-2:], 4) == brute_force(vectors, vectors[-2:], 4)


def test_fewer_candidates_than_asked_for(spark):
    vectors = [(1, [1, -5]), (2, [0, 0]), (3, [])]
    assert found(spark, vectors, vectors, 5) == brute_force(vectors, vectors, 5)
    assert found(spark, vectors[:1], vectors[:1], 5) == []
    assert found(spark, [], vectors, 5) == found(spark, vectors, [], 5) == []


def test_large_components_stay_exact(spark):
    vectors = [(i, [2 ** 28 + i, -(2 ** 28), 1]) for i in range(20)]
    assert found(spark, vectors, vectors[:2], 3) == brute_force(vectors, vectors[:2], 3)


def test_incomplete_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (None, [9.0, 9.0]), (6, [0.25, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    assert dict(vectors.where("vec_id in (1, 2, 3, 4, 5)").collect()) == {1: [128, -1], 2: None, 3: None, 4: None, 5: None}
    assert sorted(map(tuple, nearest(spark, vectors, vectors, 2).collect())) == [(1, 1, 6, 8192), (6, 1, 1, 8192)]
