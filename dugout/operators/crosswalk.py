"""Translating stats-provider IDs to league player IDs.

The register lists people with both providers' keys. The crosswalk keeps
entries that carry both keys and, per stats ID, the league ID of the latest
entry. It has one row per stats ID, so joining it never multiplies rows.
Its size follows the register (people, not events); the join is left to
Spark's size-checked broadcast, which falls back to a sort-merge join when
the register outgrows the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# What the stats provider calls the columns that every table shares.
PROVIDER_NAMES = {"IDfg": "idfg", "Season": "season", "Name": "name"}


def canonical_names(df: DataFrame) -> DataFrame:
    """Rename the provider's shared columns, unless the table has our name already."""
    have = set(df.columns)
    return df.toDF(*[c if PROVIDER_NAMES.get(c, c) in have else PROVIDER_NAMES[c] for c in df.columns])


def build_crosswalk(register: DataFrame, stats_key: str = "key_fangraphs", league_key: str = "key_mlbam",
                    order: str = "register_seq") -> DataFrame:
    """(fg_id, player_id): per stats ID, the league ID of its highest-ordered entry."""
    both = register.where(F.col(stats_key).isNotNull() & F.col(league_key).isNotNull())
    return both.groupBy(F.col(stats_key).cast("bigint").alias("fg_id")).agg(
        F.max_by(F.col(league_key).cast("bigint"), F.col(order)).alias("player_id"))


def map_to_league_ids(df: DataFrame, crosswalk: DataFrame, id_col: str = "idfg") -> DataFrame:
    """Inner join on the stats ID: unmapped and null IDs drop out.

    ``id_col`` becomes ``fg_id`` in place; ``player_id`` is appended last.
    The provider's own spellings of shared columns are understood; a table
    without ``id_col`` gets no ``player_id``.
    """
    df = canonical_names(df)
    if id_col not in df.columns:
        return df
    renamed = df.withColumnRenamed(id_col, "fg_id")
    joined = renamed.join(crosswalk, "fg_id", "inner")
    return joined.select(*[F.col(f"`{c}`") for c in renamed.columns], "player_id")


def mapping_rate(df: DataFrame, crosswalk: DataFrame, id_col: str = "idfg") -> DataFrame:
    """One row: rows whose stats ID maps, all rows and the percentage."""
    j = df.select(F.col(id_col).alias("fg_id")).join(crosswalk, "fg_id", "left")
    return j.agg(
        F.count("player_id").alias("matched"),
        F.count(F.lit(1)).alias("total"),
    ).withColumn("pct", F.try_divide(F.lit(100.0) * F.col("matched"), F.col("total")))


def register_conflicts(register: DataFrame, stats_key: str = "key_fangraphs", league_key: str = "key_mlbam",
                       order: str = "register_seq") -> DataFrame:
    """IDs of either provider linked to more than one ID of the other."""
    both = register.where(F.col(stats_key).isNotNull() & F.col(league_key).isNotNull())
    fg = both.groupBy(F.col(stats_key).alias("id")).agg(
        F.count_distinct(league_key).alias("n_partners"),
        F.max_by(league_key, order).alias("chosen"),
    ).where(F.col("n_partners") > 1).select(F.lit("fangraphs").alias("id_kind"), "id", "n_partners", "chosen")
    ml = both.groupBy(F.col(league_key).alias("id")).agg(
        F.count_distinct(stats_key).alias("n_partners"),
    ).where(F.col("n_partners") > 1).select(F.lit("mlbam").alias("id_kind"), "id", "n_partners",
                                            F.lit(None).cast("bigint").alias("chosen"))
    return fg.unionByName(ml)
