"""Batter seasons that resemble each other, as comparables for projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.types import null_if_nan
from dugout.sources import tables as tb

RATES = ["k_pct", "bb_pct", "avg", "slg"]
BLOCK_ROWS = 1000


def scaled_rates(batting: DataFrame, rates: list[str]) -> DataFrame:
    """One row per complete batter season: idfg, season, age and ``at``, the rates with mean 0 and deviation 1 over all rows."""
    rows = batting.select("idfg", "season", "age", *[null_if_nan(F.col(c).cast("double")).alias(c) for c in rates]) \
        .dropna().dropDuplicates(["idfg", "season"])
    stats = rows.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("deviation")).alias(c) for c in rates]).first()
    scaled = [(F.col(c) - stats[c].mean) / stats[c].deviation if stats[c].deviation else F.lit(0.0) for c in rates]
    return rows.select("idfg", "season", "age", F.array(*scaled).alias("at"))


def nearest_of_same_age(rows: DataFrame, k: int) -> DataFrame:
    """For each row the ``k`` nearest rows of the same age with another idfg, exactly.

    Rows of an age are dealt into blocks of about a thousand, and blocks meet in pairs: a task
    holds two blocks however many rows an age has, and keeps ``k`` rows of each pair.
    """
    sizes = rows.groupBy("age").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    blocks = rows.join(sizes, "age").groupBy("age", F.pmod(F.xxhash64("idfg", "season"), F.col("blocks")).alias("block")) \
        .agg(F.collect_list(F.struct("idfg", "season", "at")).alias("rows"))
    pairs = blocks.select("age", F.col("rows").alias("own")).join(blocks.select("age", F.col("rows").alias("others")), "age")

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, others in zip(batch["own"], batch["others"]):
                own, others = own.values, others.values
                a, b = (np.array(x.field("at").flatten()).reshape(len(x), -1) for x in (own, others))
                ids = [x.field("idfg").to_numpy() for x in (own, others)]
                far = np.sqrt(((a[:, None] - b[None]) ** 2).sum(axis=2))
                far[ids[0][:, None] == ids[1]] = np.inf
                best = np.argsort(far, axis=1, kind="stable")[:, :k]
                distance = np.take_along_axis(far, best, axis=1).ravel()
                known = np.isfinite(distance)
                left, right = np.repeat(np.arange(len(a)), best.shape[1])[known], best.ravel()[known]
                yield pa.RecordBatch.from_arrays(
                    [own.field("idfg").take(pa.array(left)), own.field("season").take(pa.array(left)), others.field("idfg").take(pa.array(right)),
                     others.field("season").take(pa.array(right)), pa.array(distance[known])],
                    names=["idfg", "season", "similar_idfg", "similar_season", "distance"])

    found = pairs.select("own", "others").mapInArrow(nearest, "idfg long, season long, similar_idfg long, similar_season long, distance double")
    nearest_first = Window.partitionBy("idfg", "season").orderBy("distance", "similar_idfg", "similar_season")
    return found.withColumn("rank", F.row_number().over(nearest_first).cast("long")).where(F.col("rank") <= k)


def similar_batter_seasons(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most similar seasons of other batters at the same age, by strikeouts, walks, average and slugging."""
    rows = scaled_rates(tb.read_table(spark, base_dir, tb.SEASON_BATTING), RATES)
    return nearest_of_same_age(rows, k).select("idfg", "season", "rank", "similar_idfg", "similar_season", "distance")


# The distances alone: which of several equally similar seasons is named doesn't matter.
SIMILAR_DISTANCES_SQL = """
WITH usable AS (
  SELECT DISTINCT ON (idfg, season) idfg, season, age, k_pct, bb_pct, avg, slg FROM season_batting
  WHERE age IS NOT NULL AND k_pct + bb_pct + avg + slg IS NOT NULL AND lower(CAST(k_pct + bb_pct + avg + slg AS VARCHAR)) NOT LIKE '%nan%'
),
scaled AS (
  SELECT idfg, season, age, k_pct / stddev_pop(k_pct) OVER () AS a, bb_pct / stddev_pop(bb_pct) OVER () AS b,
         avg / stddev_pop(avg) OVER () AS c, slg / stddev_pop(slg) OVER () AS d FROM usable
)
SELECT x.idfg, x.season, row_number() OVER w AS rank, sqrt((x.a - y.a) ** 2 + (x.b - y.b) ** 2 + (x.c - y.c) ** 2 + (x.d - y.d) ** 2) AS distance
FROM scaled x JOIN scaled y ON x.age = y.age AND x.idfg <> y.idfg
WINDOW w AS (PARTITION BY x.idfg, x.season ORDER BY (x.a - y.a) ** 2 + (x.b - y.b) ** 2 + (x.c - y.c) ** 2 + (x.d - y.d) ** 2)
QUALIFY rank <= 5
"""
