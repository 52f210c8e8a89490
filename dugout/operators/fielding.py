"""Fielding boards: ID cleaning, the team aggregate and the catcher merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.ids import parse_player_id
from dugout.functions.teams import MULTI_TEAM, team_abbrev

# Boards have named the same measure and team column differently over time;
# the first name present is used.
OAA_ALIASES = ["outs_above_average", "oaa", "OAA"]
TEAM_ALIASES = ["display_team_name", "team", "team_name"]


def first_present(columns: list[str], candidates: list[str]) -> str | None:
    return next((c for c in candidates if c in columns), None)


def clean_player_ids(df: DataFrame, col: str = "player_id") -> DataFrame:
    """Parse text IDs to long in place and drop rows that do not parse."""
    if col not in df.columns:
        return df
    parsed = df.withColumn(col, parse_player_id(F.col(col)))
    return parsed.where(F.col(col).isNotNull())


def team_oaa(df: DataFrame, season_col: str = "season") -> DataFrame:
    """Outs above average per club name and season.

    Drops the multi-club sentinel and null teams or seasons. ``total_oaa``
    is 0 for a group with no values, ``avg_oaa`` null; the count is of rows
    with a value, not of distinct players. Codes are attached after grouping,
    so two names of one club stay two rows.
    """
    oaa_col = first_present(df.columns, OAA_ALIASES)
    team_col = first_present(df.columns, TEAM_ALIASES)
    schema = ("team_name string, season bigint, total_oaa bigint, avg_oaa double, "
              "n_qualified_fielders bigint, team_abbrev string")
    if oaa_col is None or team_col is None:
        return df.sparkSession.createDataFrame([], schema)
    kept = df.where((F.col(team_col) != MULTI_TEAM) & F.col(season_col).isNotNull())
    agg = kept.groupBy(F.col(team_col).alias("team_name"), F.col(season_col).alias("season")).agg(
        F.coalesce(F.sum(oaa_col), F.lit(0)).cast("bigint").alias("total_oaa"),
        F.avg(oaa_col).alias("avg_oaa"),
        F.count(oaa_col).alias("n_qualified_fielders"),
    )
    return agg.withColumn("team_abbrev", team_abbrev(F.col("team_name")))


def prefix_columns(df: DataFrame, prefix: str, keep: list[str]) -> DataFrame:
    return df.toDF(*[c if c in keep else f"{prefix}{c}" for c in df.columns])


def merge_catchers(poptime: DataFrame, framing: DataFrame, keys: list[str] = ("player_id", "season"),
                   prefix: str = "fr_", poptime_empty: bool = False, framing_empty: bool = False) -> DataFrame:
    """Full outer join of pop time and framing per catcher season.

    Framing columns other than the keys get ``prefix``. Repeated keys
    multiply, as in any join. When one side is known to be empty, the other
    is returned alone and unprefixed.
    """
    keys = list(keys)
    if framing_empty:
        return poptime
    if poptime_empty:
        return framing
    fr = prefix_columns(framing, prefix, keys)
    j = poptime.alias("p").join(fr.alias("f"), [F.col(f"p.{k}") == F.col(f"f.{k}") for k in keys], "full")
    cols = []
    for c in poptime.columns:
        if c in keys:
            cols.append(F.coalesce(F.col(f"p.{c}"), F.col(f"f.{c}")).alias(c))
        else:
            cols.append(F.col(f"p.`{c}`"))
    cols += [F.col(f"f.`{c}`") for c in fr.columns if c not in keys]
    return j.select(*cols)
