"""Comparing tables as multisets of rows, whatever their order.

A row counts as often as it occurs. Null equals null and NaN equals NaN, but
null doesn't equal NaN. Rows are compared by two 64-bit hashes over all values,
so only hashes are shuffled however wide the table is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_hashes(df: DataFrame) -> list[Column]:
    """Two independent hashes of all columns by name. Nulls are hashed too, since the hash function skips them."""
    values = []
    for f in sorted(df.schema.fields, key=lambda f: f.name):
        value = F.col(f"`{f.name}`")
        values += [value.isNull(), value + F.lit(0.0) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else value]  # -0.0 equals 0.0
    return [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]


def checksum(df: DataFrame) -> list[Column]:
    """Aggregates that agree for equal multisets of rows: their number and the sums of their hashes."""
    return [F.count(F.lit(1)).alias("rows")] + [
        F.coalesce(F.sum(h.cast("decimal(20,0)")), F.lit(0)).cast("string").alias(f"sum{i}") for i, h in enumerate(row_hashes(df))]


def reconcile(source: DataFrame, copy: DataFrame, by: str) -> DataFrame:
    """For each value of ``by`` in either table: rows of both, and rows of each without an equal one in the other.

    Checksums settle the groups that agree, without a shuffle of rows; only the others are compared row by row.
    """
    if sorted(source.dtypes) != sorted(copy.dtypes):
        raise ValueError("the tables differ in their columns or types")
    sums = [df.groupBy(F.col(by).alias("part")).agg(F.struct(*checksum(df)).alias(name)) for df, name in ((source, "source"), (copy, "copy"))]
    both = sums[0].join(sums[1].withColumnRenamed("part", "copy_part"), F.col("part").eqNullSafe(F.col("copy_part")), "full")
    both = both.select(F.coalesce("part", "copy_part").alias("part"), "source", "copy")
    differ = [r["part"] for r in both.where(~F.col("source").eqNullSafe(F.col("copy"))).select("part").collect()]  # a row per group
    chosen = F.when(F.col(by).isNull(), F.lit(None in differ)).otherwise(F.col(by).isin([x for x in differ if x is not None]))
    signed = [df.where(chosen).select(F.col(by).alias("at"), *[h.alias(f"h{i}") for i, h in enumerate(row_hashes(df))], F.lit(sign).alias("n"))
              for df, sign in ((source, 1), (copy, -1))]
    left = signed[0].unionByName(signed[1]).groupBy("at", "h0", "h1").agg(F.sum("n").alias("n")).groupBy("at").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("unexpected_rows"))
    none = F.lit(0).cast("long")
    return both.join(left, F.col("part").eqNullSafe(F.col("at")), "left").select(
        F.col("part").alias(by), F.coalesce("source.rows", none).alias("source_rows"), F.coalesce("copy.rows", none).alias("copy_rows"),
        F.coalesce("missing_rows", none).alias("missing_rows"), F.coalesce("unexpected_rows", none).alias("unexpected_rows")) \
        .withColumn("identical", F.expr("missing_rows = 0 and unexpected_rows = 0"))
