"""The weekly table refreshes: season statistics, boards, fielding and park factors.

Every refresh has the same shape:

1. build the table from the landed inputs (season range, renames, ID
   cleaning or translation) as one lazy plan;
2. validate it (advisory by default; ``strict=True`` blocks publishing when
   a check fails);
3. publish it to the warehouse with sanitized column names;
4. check the stored table against what was written.

The ``*_frame`` functions are step 1 alone; the ``*_refresh`` functions run
all four and return the published rows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.crosswalk import build_crosswalk, canonical_names, map_to_league_ids, mapping_rate
from dugout.operators.drift import union_drifting
from dugout.operators.fielding import clean_player_ids, merge_catchers, team_oaa
from dugout.operators.pitches import filter_seasons
from dugout.functions.teams import TEAM_NAME_TO_ABBREV
from dugout.operators.quality import Expectations, validation_findings, verdict_passes
from dugout.sources import tables as tb
from dugout.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

START_SEASON = 2015
END_SEASON = 2025
# First season each provider publishes.
FIRST_OAA_SEASON = 2016
FIRST_GRADES_SEASON = 2020

# Pitch-quality grades: three overall, then three per pitch type.
PITCH_GRADE_TYPES = ["fa", "si", "sl", "ch", "cu", "fc", "fs", "kc"]
OVERALL_GRADES = ["stuff_plus", "location_plus", "pitching_plus"]
PER_PITCH_GRADES = [f"{g}_plus_{t}" for t in PITCH_GRADE_TYPES for g in ("stf", "loc", "pit")]
POSITIONS = range(3, 10)


class ValidationFailed(RuntimeError):
    """Raised by a strict refresh whose table fails validation."""


@dataclass
class RefreshResult:
    table: str
    published: DataFrame
    findings: DataFrame
    load_check: DataFrame | None = None
    extras: dict[str, DataFrame] = field(default_factory=dict)


def season_bounds(start: int, end: int, floor: int) -> tuple[int, int]:
    """The requested range with its start raised to the table's first season."""
    return max(start, floor), end


def publish(spark: SparkSession, frame: DataFrame, table: str, expect: Expectations,
            warehouse: Warehouse | None = None, strict: bool = False,
            partition_by: list[str] | None = None) -> RefreshResult:
    """Validate, publish with sanitized names and check the load."""
    wh = warehouse or Warehouse.fresh(spark)
    findings = validation_findings(frame, table, expect).cache()
    for row in findings.collect():
        log.info("validation %s %s %s observed=%s threshold=%s %s", *row)
    if strict and not verdict_passes(findings):
        raise ValidationFailed(f"{table} failed validation; not published")
    wh.replace(frame, table, partition_by=partition_by)
    wh.findings[table] = findings
    load_check = wh.post_load_check(table)
    if not load_check.first()["ok"]:
        raise RuntimeError(f"{table} as stored differs from what was written: {load_check.first().asDict()}")
    return RefreshResult(table, wh.read(table), findings, load_check)


def _in_range(df: DataFrame, start: int, end: int, col: str = "season") -> DataFrame:
    return filter_seasons(df, start, end, col)


def at_least(df: DataFrame, column: str, minimum: int | None) -> DataFrame:
    """Rows with ``minimum`` or more in a playing-time column; without a minimum, all rows."""
    return df if minimum is None else df.where(F.col(column) >= minimum)


# --------------------------------------------------------------------------
# Season statistics (stats provider)
# --------------------------------------------------------------------------

def crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    return build_crosswalk(tb.read_table(spark, base_dir, tb.PLAYER_REGISTER))


def season_stats_frame(spark: SparkSession, base_dir: str, table: str, start: int = START_SEASON,
                       end: int = END_SEASON) -> DataFrame:
    start, end = season_bounds(start, end, START_SEASON)
    stats = _in_range(tb.read_table(spark, base_dir, table), start, end)
    return map_to_league_ids(stats, crosswalk(spark, base_dir))


def _season_stats_refresh(spark, base_dir, source, published, required, start, end, warehouse, strict):
    start, end = season_bounds(start, end, START_SEASON)
    stats = _in_range(tb.read_table(spark, base_dir, source), start, end)
    return publish_season_stats(stats, crosswalk(spark, base_dir), source, published, required, start, end, warehouse,
                                strict)


def publish_season_stats(stats: DataFrame, cw: DataFrame, source: str, published: str, required: list[str], start: int,
                         end: int, warehouse: Warehouse | None = None, strict: bool = False) -> RefreshResult:
    """Translate the stats provider's IDs, log how many rows map, and publish."""
    spark = stats.sparkSession
    stats = canonical_names(stats)
    frame = map_to_league_ids(stats, cw)
    expect = Expectations(expected_seasons=(start, end), required_columns=tuple(required))
    result = publish(spark, frame, published, expect, warehouse, strict)
    rate = mapping_rate(stats, cw).first()
    log.info("%s: %s of %s rows have a league ID", source, rate["matched"], rate["total"])
    result.extras["mapping_rate"] = spark.createDataFrame(
        [(source, *rate)], "table_name string, matched bigint, total bigint, pct double")
    return result


def season_export_refresh(exports: dict[int, DataFrame], register: DataFrame, min_pa: int = 50,
                          warehouse: Warehouse | None = None, strict: bool = False) -> DataFrame:
    """Publish batter seasons from one export per season, under the provider's own headers.

    Exports carry no season column, so each is stamped with its season.
    Batters with fewer than ``min_pa`` plate appearances are left out.
    """
    seasons = sorted(exports)
    stats = union_drifting([exports[y].withColumn("season", F.lit(y).cast("bigint")) for y in seasons])
    return publish_season_stats(stats.where(F.col("PA") >= min_pa), build_crosswalk(register), "batting exports",
                                "fg_batting", ["player_id", "season", "wOBA", "OPS", "WAR"], seasons[0], seasons[-1],
                                warehouse, strict).published


def season_batting_refresh(spark: SparkSession, base_dir: str, start: int = START_SEASON, end: int = END_SEASON,
                           warehouse: Warehouse | None = None, strict: bool = False) -> DataFrame:
    """Batter seasons with league IDs, published as ``fg_batting``."""
    return _season_stats_refresh(spark, base_dir, tb.SEASON_BATTING, "fg_batting",
                                 ["player_id", "season", "woba", "ops", "war"], start, end, warehouse,
                                 strict).published


def season_pitching_refresh(spark: SparkSession, base_dir: str, start: int = START_SEASON, end: int = END_SEASON,
                            warehouse: Warehouse | None = None, strict: bool = False) -> DataFrame:
    """Pitcher seasons with league IDs, published as ``fg_pitching``."""
    return _season_stats_refresh(spark, base_dir, tb.SEASON_PITCHING, "fg_pitching",
                                 ["player_id", "season", "era", "fip", "war"], start, end, warehouse,
                                 strict).published


def pitcher_grades_frame(spark: SparkSession, base_dir: str, start: int = FIRST_GRADES_SEASON,
                         end: int = END_SEASON) -> DataFrame:
    """Grades per pitcher season from 2020, wide by pitch type; absent grades stay absent."""
    start, end = season_bounds(start, end, FIRST_GRADES_SEASON)
    stats = _in_range(tb.read_table(spark, base_dir, tb.SEASON_PITCHING), start, end)
    wanted = ["idfg", "name", "season"] + OVERALL_GRADES + PER_PITCH_GRADES
    stats = stats.select(*[c for c in wanted if c in stats.columns])
    return map_to_league_ids(stats, crosswalk(spark, base_dir))


def pitcher_grades_refresh(spark: SparkSession, base_dir: str, start: int = FIRST_GRADES_SEASON,
                           end: int = END_SEASON, warehouse: Warehouse | None = None,
                           strict: bool = False) -> DataFrame:
    """Pitch-quality grades published as ``fg_pitcher_plus``."""
    start, end = season_bounds(start, end, FIRST_GRADES_SEASON)
    frame = pitcher_grades_frame(spark, base_dir, start, end)
    expect = Expectations(expected_seasons=(start, end),
                          required_columns=("player_id", "season", "stuff_plus", "location_plus"))
    return publish(spark, frame, "fg_pitcher_plus", expect, warehouse, strict).published


# --------------------------------------------------------------------------
# Leaderboards
# --------------------------------------------------------------------------

EXPECTED_BOARDS = {"batter": "sc_batter_expected", "pitcher": "sc_pitcher_expected"}


def expected_stats_refresh(spark: SparkSession, base_dir: str, start: int = START_SEASON, end: int = END_SEASON,
                           warehouse: Warehouse | None = None, strict: bool = False, min_pa: int | None = None) -> DataFrame:
    """The expected-statistics boards as two tables; an empty board leaves its table alone.

    ``min_pa`` leaves out players with fewer plate appearances.
    Returns the rows of both published tables with a ``board`` column.
    """
    wh = warehouse or Warehouse.fresh(spark)
    boards = at_least(_in_range(tb.read_table(spark, base_dir, tb.EXPECTED_STATS), start, end), "pa", min_pa)
    expect = Expectations(expected_seasons=(start, end))
    out = None
    for board, table in EXPECTED_BOARDS.items():
        frame = boards.where(F.col("board") == board).drop("board")
        if not frame.isEmpty():
            publish(spark, frame, table, expect, wh, strict)
        elif not wh.exists(table):
            continue
        rows = wh.read(table).select(F.lit(board).alias("board"), "*")
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        return boards.limit(0)
    return out


def pitch_arsenal_refresh(spark: SparkSession, base_dir: str, start: int = START_SEASON, end: int = END_SEASON,
                          warehouse: Warehouse | None = None, strict: bool = False, min_pa: int | None = None) -> DataFrame:
    """Per-pitch-type results, published as ``sc_pitcher_arsenal``; ``min_pa`` applies to each pitch type.

    Several pitch types of one pitcher season count as repeats of the
    (player, season) key; that is reported, never removed.
    """
    frame = at_least(_in_range(tb.read_table(spark, base_dir, tb.PITCH_ARSENAL), start, end), "pa", min_pa)
    return publish(spark, frame, "sc_pitcher_arsenal", Expectations(expected_seasons=(start, end)),
                   warehouse, strict).published


# --------------------------------------------------------------------------
# Running and fielding
# --------------------------------------------------------------------------

def runner_speed_frame(spark: SparkSession, base_dir: str, start: int = START_SEASON, end: int = END_SEASON) -> DataFrame:
    return clean_player_ids(_in_range(tb.read_table(spark, base_dir, tb.RUNNER_SPEED), start, end))


def runner_speed_refresh(spark: SparkSession, base_dir: str, start: int = START_SEASON, end: int = END_SEASON,
                         warehouse: Warehouse | None = None, strict: bool = False, min_runs: int | None = None) -> DataFrame:
    """Sprint speed per runner season with integer IDs, published as ``sprint_speed``.

    ``min_runs`` leaves out runners with fewer competitive runs.
    """
    expect = Expectations(expected_seasons=(start, end), required_columns=("player_id", "season", "sprint_speed"))
    frame = at_least(runner_speed_frame(spark, base_dir, start, end), "competitive_runs", min_runs)
    return publish(spark, frame, "sprint_speed", expect, warehouse, strict).published


def fielding_frame(spark: SparkSession, base_dir: str, start: int | None = FIRST_OAA_SEASON,
                   end: int | None = END_SEASON) -> DataFrame:
    """Fielding rows at positions 3-9 with clean IDs; the upstream ``year`` becomes ``season``."""
    df = tb.read_table(spark, base_dir, tb.FIELDING_OAA)
    if "year" in df.columns and "season" not in df.columns:
        df = df.withColumnRenamed("year", "season")
    df = df.where(F.col("position").isin(list(POSITIONS)))
    if start is not None or end is not None:
        lo, hi = season_bounds(start if start is not None else FIRST_OAA_SEASON, end, FIRST_OAA_SEASON)
        df = _in_range(df, lo, hi)
    return clean_player_ids(df)


def fielding_oaa_refresh(spark: SparkSession, base_dir: str, start: int = FIRST_OAA_SEASON, end: int = END_SEASON,
                         warehouse: Warehouse | None = None, strict: bool = False) -> DataFrame:
    """Outs above average per fielder, season and position, published as ``oaa``."""
    lo, hi = season_bounds(start, end, FIRST_OAA_SEASON)
    expect = Expectations(expected_seasons=(lo, hi), required_columns=("player_id", "season"))
    return publish(spark, fielding_frame(spark, base_dir, lo, hi), "oaa", expect, warehouse, strict).published


def team_fielding_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team aggregate over every season of the fielding board."""
    return team_oaa(fielding_frame(spark, base_dir, None, None))


def team_fielding_refresh(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
                          strict: bool = False) -> DataFrame:
    """Outs above average per club name and season with the club code, published as ``oaa_team``."""
    expect = Expectations(required_columns=("team_name", "season", "total_oaa"))
    return publish(spark, team_fielding_frame(spark, base_dir), "oaa_team", expect, warehouse, strict).published


def catcher_frame(spark: SparkSession, base_dir: str, start: int = START_SEASON, end: int = END_SEASON,
                  min_throws: int | None = None, min_called: int | None = None) -> DataFrame:
    """Pop time merged with framing; minimums of throws to second base and of called pitches apply before the merge."""
    pop = at_least(tb.read_table(spark, base_dir, tb.CATCHER_POPTIME), "pop_2b_sba_count", min_throws)
    if "entity_id" in pop.columns and "player_id" not in pop.columns:
        pop = pop.withColumnRenamed("entity_id", "player_id")
    pop = clean_player_ids(_in_range(pop, start, end))
    fr = at_least(tb.read_table(spark, base_dir, tb.CATCHER_FRAMING), "n_called_pitches", min_called)
    fr = clean_player_ids(_in_range(fr, start, end))
    return merge_catchers(pop, fr, poptime_empty=pop.isEmpty(), framing_empty=fr.isEmpty())


def catcher_refresh(spark: SparkSession, base_dir: str, start: int = START_SEASON, end: int = END_SEASON,
                    warehouse: Warehouse | None = None, strict: bool = False, min_throws: int | None = None,
                    min_called: int | None = None) -> DataFrame:
    """Pop time and framing per catcher season, published as ``catcher``."""
    expect = Expectations(expected_seasons=(start, end), required_columns=("player_id", "season"))
    return publish(spark, catcher_frame(spark, base_dir, start, end, min_throws, min_called), "catcher", expect, warehouse, strict).published


# --------------------------------------------------------------------------
# Park factors
# --------------------------------------------------------------------------

def park_factors_refresh(spark: SparkSession, base_dir: str, start: int = START_SEASON, end: int = END_SEASON,
                         warehouse: Warehouse | None = None, strict: bool = False) -> DataFrame:
    """Park factors per team, season and venue, published as ``park_factors``."""
    frame = _in_range(tb.read_table(spark, base_dir, tb.PARK_FACTOR_ROWS), start, end)
    expect = Expectations(expected_seasons=(start, end), required_columns=("season", "team", "pf_5yr", "pf_hr"))
    return publish(spark, frame, "park_factors", expect, warehouse, strict).published


# --------------------------------------------------------------------------
# The same tables stated in SQL (DuckDB dialect), for cross-checking
# --------------------------------------------------------------------------

CROSSWALK_SQL_CTE = """
cw AS (
  SELECT key_fangraphs AS fg_id, arg_max(key_mlbam, register_seq) AS player_id
  FROM player_register WHERE key_fangraphs IS NOT NULL AND key_mlbam IS NOT NULL
  GROUP BY key_fangraphs
)"""


def sql_parse_id(c: str) -> str:
    """SQL form of ``functions.ids.parse_player_id``."""
    return (f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST(trunc(CAST({c} AS DOUBLE)) AS BIGINT) END")


SEASON_BATTING_REFRESH_SQL = f"""
WITH {CROSSWALK_SQL_CTE}
SELECT s.idfg AS fg_id, s.* EXCLUDE (idfg), cw.player_id
FROM season_batting s JOIN cw ON s.idfg = cw.fg_id
WHERE s.season BETWEEN 2015 AND 2025
"""

SEASON_PITCHING_REFRESH_SQL = f"""
WITH {CROSSWALK_SQL_CTE}
SELECT s.idfg AS fg_id, s.* EXCLUDE (idfg), cw.player_id
FROM season_pitching s JOIN cw ON s.idfg = cw.fg_id
WHERE s.season BETWEEN 2015 AND 2025
"""

PITCHER_GRADES_REFRESH_SQL = f"""
WITH {CROSSWALK_SQL_CTE}
SELECT s.idfg AS fg_id, s.name, s.season, {", ".join("s." + c for c in OVERALL_GRADES + PER_PITCH_GRADES)}, cw.player_id
FROM season_pitching s JOIN cw ON s.idfg = cw.fg_id
WHERE s.season BETWEEN 2020 AND 2025
"""

EXPECTED_STATS_REFRESH_SQL = """
SELECT * FROM expected_stats WHERE season BETWEEN 2015 AND 2025 AND board IN ('batter', 'pitcher')
"""

PITCH_ARSENAL_REFRESH_SQL = "SELECT * FROM pitch_arsenal WHERE season BETWEEN 2015 AND 2025"

PARK_FACTORS_REFRESH_SQL = "SELECT * FROM park_factor_rows WHERE season BETWEEN 2015 AND 2025"

RUNNER_SPEED_REFRESH_SQL = f"""
SELECT * REPLACE ({sql_parse_id('player_id')} AS player_id)
FROM runner_speed
WHERE season BETWEEN 2015 AND 2025 AND {sql_parse_id('player_id')} IS NOT NULL
"""

FIELDING_OAA_REFRESH_SQL = f"""
SELECT {sql_parse_id('player_id')} AS player_id, last_name_first_name, year AS season, position,
       display_team_name, fielding_runs_prevented, outs_above_average,
       actual_success_rate_formatted, diff_success_rate_formatted
FROM fielding_oaa
WHERE position BETWEEN 3 AND 9 AND year BETWEEN 2016 AND 2025 AND {sql_parse_id('player_id')} IS NOT NULL
"""

TEAM_VALUES_SQL = ", ".join(f"('{n}', '{c}')" for n, c in sorted(TEAM_NAME_TO_ABBREV.items()))

TEAM_FIELDING_REFRESH_SQL = f"""
WITH t(name, code) AS (VALUES {TEAM_VALUES_SQL})
SELECT display_team_name AS team_name, year AS season,
       CAST(coalesce(sum(outs_above_average), 0) AS BIGINT) AS total_oaa,
       avg(outs_above_average) AS avg_oaa, count(outs_above_average) AS n_qualified_fielders,
       any_value(t.code) AS team_abbrev
FROM fielding_oaa LEFT JOIN t ON display_team_name = t.name
WHERE {sql_parse_id('player_id')} IS NOT NULL AND position BETWEEN 3 AND 9
  AND display_team_name <> '---' AND year IS NOT NULL
GROUP BY display_team_name, year
"""

CATCHER_REFRESH_SQL = f"""
WITH p AS (
  SELECT * REPLACE ({sql_parse_id('entity_id')} AS entity_id) FROM catcher_poptime
  WHERE season BETWEEN 2015 AND 2025 AND {sql_parse_id('entity_id')} IS NOT NULL
),
f AS (
  SELECT {sql_parse_id('player_id')} AS player_id, season, name AS fr_name, n_called_pitches AS fr_n_called_pitches,
         runs_extra_strikes AS fr_runs_extra_strikes, strike_rate AS fr_strike_rate
  FROM catcher_framing WHERE season BETWEEN 2015 AND 2025 AND {sql_parse_id('player_id')} IS NOT NULL
)
SELECT coalesce(p.entity_id, f.player_id) AS player_id, p.entity_name, p.team_id, p.age, p.maxeff_arm_2b_3b_sba,
       p.pop_2b_sba_count, p.pop_2b_sba, p.pop_2b_cs, p.pop_3b_sba, coalesce(p.season, f.season) AS season,
       f.fr_name, f.fr_n_called_pitches, f.fr_runs_extra_strikes, f.fr_strike_rate
FROM p FULL OUTER JOIN f ON p.entity_id = f.player_id AND p.season = f.season
"""
