"""Connected components of a link table, computed by Spark without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.session import materialize, remove_materialized


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node``, ``root``.

    Alternates two steps until nothing changes: every node's larger neighbours, then
    its smaller ones, are linked to its smallest neighbour. Each round is a few joins
    and aggregations on node ids, and chains shrink by a factor a round. Nodes
    without a link have no row; an empty table gives an empty result.
    """
    edges = materialize(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .where("a <> b").distinct()
        low = _smallest_neighbour(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .unionByName(low.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        after = materialize(smaller, "links")
        remove_materialized(edges)
        edges = after
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
