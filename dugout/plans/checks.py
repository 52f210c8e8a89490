"""Quality checks across the landed tables, as the refreshes run them.

Each check returns one DataFrame covering several tables, with a
``table_name`` column. Per table, every check reads that table's single
aggregated profile (see ``operators.quality``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.ids import parse_player_id
from dugout.functions.names import renames
from dugout.functions.teams import team_abbrev
from dugout.operators import quality
from dugout.operators.crosswalk import build_crosswalk, mapping_rate, register_conflicts as conflicts
from dugout.operators.quality import Expectations
from dugout.plans import refresh
from dugout.sources import tables as tb


def _per_table(fn, items: list) -> list:
    """``fn`` over ``items`` from separate threads, results in order.

    Each call runs its own small Spark job over a different table and brings
    back a season-sized aggregate; submitted side by side, the scheduler
    overlaps them instead of leaving the cluster idle between them.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(fn, items))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _tagged(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("table_name"), "*")


def season_column(df: DataFrame, table: str) -> str | None:
    """The table's season column: ``year`` on the fielding board, else season, else game_year."""
    if table == tb.FIELDING_OAA and "year" in df.columns:
        return "year"
    return next((c for c in ("season", "game_year", "year") if c in df.columns), None)


# Expected season ranges per table; fielding starts a season later.
COVERAGE_RANGES = {
    tb.SEASON_BATTING: (2015, 2025),
    tb.SEASON_PITCHING: (2015, 2025),
    tb.FIELDING_OAA: (2016, 2025),
    tb.RUNNER_SPEED: (2015, 2025),
    tb.CATCHER_POPTIME: (2015, 2025),
    tb.PITCH_EVENTS: (2015, 2025),
}


def season_coverage_check(spark: SparkSession, base_dir: str, ranges: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Seasons missing from, or extra to, each table's expected range."""
    parts = []
    for table, (start, end) in (ranges or COVERAGE_RANGES).items():
        df = tb.read_table(spark, base_dir, table)
        prof = quality.profile(df, season_column(df, table))
        parts.append(_tagged(table, quality.season_coverage(spark, prof, start, end)))
    return _union(parts).select("table_name", "season", "status").orderBy("table_name", "season")


ROWS_PER_SEASON_TABLES = [
    tb.SEASON_BATTING, tb.SEASON_PITCHING, tb.FIELDING_OAA, tb.RUNNER_SPEED, tb.CATCHER_POPTIME,
    tb.CATCHER_FRAMING, tb.EXPECTED_STATS, tb.PITCH_ARSENAL, tb.PARK_FACTOR_ROWS,
]


def rows_per_season_check(spark: SparkSession, base_dir: str, min_rows: int = 10) -> DataFrame:
    """Rows per non-null season of each season table, flagged below ``min_rows``."""
    parts = []
    for table in ROWS_PER_SEASON_TABLES:
        df = tb.read_table(spark, base_dir, table)
        prof = quality.profile(df.select(season_column(df, table)), season_column(df, table))
        parts.append(_tagged(table, quality.rows_per_season(prof, min_rows)))
    return _union(parts).orderBy("table_name", "season")


# Required names per table, checked after each job's renames and before sanitizing.
REQUIRED_COLUMNS = {
    tb.SEASON_BATTING: ["player_id", "season", "woba", "ops", "war"],
    tb.SEASON_PITCHING: ["player_id", "season", "era", "fip", "war"],
    tb.RUNNER_SPEED: ["player_id", "season", "sprint_speed"],
    tb.FIELDING_OAA: ["player_id", "season"],
    tb.PARK_FACTOR_ROWS: ["season", "team", "pf_5yr", "pf_hr"],
    tb.PITCH_EVENTS: ["batter", "game_pk", "game_year", "pitcher", "launch_speed", "release_speed",
                      "away_team", "events", "home_team"],
}


def refresh_frame(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """The frame a refresh validates for ``table`` (after renames, before sanitizing)."""
    builders = {
        tb.SEASON_BATTING: lambda: refresh.season_stats_frame(spark, base_dir, tb.SEASON_BATTING),
        tb.SEASON_PITCHING: lambda: refresh.season_stats_frame(spark, base_dir, tb.SEASON_PITCHING),
        tb.RUNNER_SPEED: lambda: refresh.runner_speed_frame(spark, base_dir),
        tb.FIELDING_OAA: lambda: refresh.fielding_frame(spark, base_dir),
    }
    if table in builders:
        return builders[table]()
    if table == tb.PARK_FACTOR_ROWS:
        return tb.read_table(spark, base_dir, table).where(F.col("season").between(2015, 2025))
    return tb.read_table(spark, base_dir, table)


def required_columns_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each required column is present in each refresh's input (schema only)."""
    parts = []
    for table, names in REQUIRED_COLUMNS.items():
        cols = refresh_frame(spark, base_dir, table).columns
        parts.append(_tagged(table, quality.required_columns(spark, cols, names)))
    return _union(parts)


NULL_PROFILE_TABLES = [tb.SEASON_BATTING, tb.SEASON_PITCHING, tb.PITCH_EVENTS, tb.FIELDING_OAA]


def null_profile(spark: SparkSession, base_dir: str, max_null_pct: float = 50.0) -> DataFrame:
    """Null (or NaN) percentage of every column, with the worst over-limit columns ranked."""
    def profile(table):
        return _tagged(table, quality.null_profile(tb.read_table(spark, base_dir, table), max_null_pct))

    return _union(_per_table(profile, NULL_PROFILE_TABLES)).select("table_name", "column_name", "null_pct", "over_limit", "rank_over")


# Player-season key per table, after the job's renames.
DUPLICATE_KEYS = {
    tb.SEASON_BATTING: ["idfg", "season"],
    tb.SEASON_PITCHING: ["idfg", "season"],
    tb.RUNNER_SPEED: ["player_id", "season"],
    tb.FIELDING_OAA: ["player_id", "year"],
    tb.CATCHER_FRAMING: ["player_id", "season"],
    tb.EXPECTED_STATS: ["player_id", "season"],
}


def duplicate_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows beyond the first per player and season, per table; null key parts compare equal."""
    parts = [_tagged(t, quality.duplicate_keys(tb.read_table(spark, base_dir, t), k))
             for t, k in DUPLICATE_KEYS.items()]
    return _union(parts)


NULL_MATRIX_TABLES = [tb.SEASON_BATTING, tb.SEASON_PITCHING, tb.PITCH_EVENTS]


def season_null_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null percentage of every column within every season, per table."""
    def matrix(table):
        df = tb.read_table(spark, base_dir, table)
        return _tagged(table, quality.season_null_matrix(df, season_column(df, table)))

    return _union(_per_table(matrix, NULL_MATRIX_TABLES))


SPAN_TABLES = [
    tb.SEASON_BATTING, tb.SEASON_PITCHING, tb.FIELDING_OAA, tb.RUNNER_SPEED, tb.CATCHER_POPTIME,
    tb.CATCHER_FRAMING, tb.PARK_FACTOR_ROWS, tb.PITCH_EVENTS,
]


def season_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First season, last season and distinct seasons of each table."""
    parts = []
    for table in SPAN_TABLES:
        df = tb.read_table(spark, base_dir, table)
        col = season_column(df, table)
        prof = quality.profile(df.select(col), col)
        parts.append(_tagged(table, quality.season_span(prof)))
    return _union(parts).orderBy("table_name")


# What each refresh expects of the table it validates.
VALIDATION_EXPECTATIONS = {
    tb.SEASON_BATTING: Expectations((2015, 2025), ("player_id", "season", "woba", "ops", "war")),
    tb.SEASON_PITCHING: Expectations((2015, 2025), ("player_id", "season", "era", "fip", "war")),
    tb.FIELDING_OAA: Expectations((2016, 2025), ("player_id", "season")),
    tb.RUNNER_SPEED: Expectations((2015, 2025), ("player_id", "season", "sprint_speed")),
    tb.PARK_FACTOR_ROWS: Expectations((2015, 2025), ("season", "team", "pf_5yr", "pf_hr")),
}


def validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings and verdict per validated table, as each refresh produces before publishing."""
    def validate(item):
        table, expect = item
        return quality.validation_findings(refresh_frame(spark, base_dir, table), table, expect)

    return _union(_per_table(validate, list(VALIDATION_EXPECTATIONS.items())))


# --------------------------------------------------------------------------
# Names, IDs and codes
# --------------------------------------------------------------------------

def column_name_sanitize(spark: SparkSession, base_dir: str,
                         tables: tuple[str, ...] = (tb.SEASON_BATTING, tb.SEASON_PITCHING)) -> DataFrame:
    """Each column's warehouse-safe name, from the table's schema."""
    rows = []
    for table in tables:
        cols = tb.read_table(spark, base_dir, table).columns
        rows += [(table, pos, old, new, old != new) for pos, old, new in renames(cols)]
    return spark.createDataFrame(
        rows, "table_name string, position bigint, original string, sanitized string, changed boolean")


# Text ID column of each board.
TEXT_ID_COLUMNS = {
    tb.FIELDING_OAA: "player_id",
    tb.RUNNER_SPEED: "player_id",
    tb.CATCHER_POPTIME: "entity_id",
    tb.CATCHER_FRAMING: "player_id",
}


def player_id_coercion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each parseable text ID with its integer value; rows that do not parse are dropped."""
    parts = []
    for table, col in TEXT_ID_COLUMNS.items():
        df = tb.read_table(spark, base_dir, table)
        parsed = df.select(F.lit(table).alias("table_name"), F.col(col).alias("raw_id"),
                           parse_player_id(F.col(col)).alias("player_id"))
        parts.append(parsed.where(F.col("player_id").isNotNull()))
    return _union(parts)


def id_crosswalk_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stats ID to league ID, the latest register entry winning."""
    return build_crosswalk(tb.read_table(spark, base_dir, tb.PLAYER_REGISTER))


def id_mapping_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of season-statistics rows whose stats ID maps, per table."""
    cw = id_crosswalk_build(spark, base_dir)
    parts = [_tagged(t, mapping_rate(tb.read_table(spark, base_dir, t), cw))
             for t in (tb.SEASON_BATTING, tb.SEASON_PITCHING)]
    return _union(parts)


def register_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register IDs linked to more than one ID of the other provider."""
    return conflicts(tb.read_table(spark, base_dir, tb.PLAYER_REGISTER))


def team_code_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The club code of every fielding row's nickname; never adds or drops rows."""
    df = tb.read_table(spark, base_dir, tb.FIELDING_OAA)
    return df.select("display_team_name", team_abbrev(F.col("display_team_name")).alias("team_abbrev"))


# --------------------------------------------------------------------------
# SQL statements of the same checks (DuckDB dialect), for cross-checking
# --------------------------------------------------------------------------

ID_CROSSWALK_BUILD_SQL = f"WITH {refresh.CROSSWALK_SQL_CTE} SELECT fg_id, player_id FROM cw"

ID_MAPPING_RATE_SQL = f"""
WITH {refresh.CROSSWALK_SQL_CTE},
r AS (
  SELECT 'season_batting' AS table_name, count(cw.player_id) AS matched, count(*) AS total
  FROM season_batting s LEFT JOIN cw ON s.idfg = cw.fg_id
  UNION ALL
  SELECT 'season_pitching', count(cw.player_id), count(*)
  FROM season_pitching s LEFT JOIN cw ON s.idfg = cw.fg_id
)
SELECT table_name, matched, total, CASE WHEN total > 0 THEN 100.0 * matched / total END AS pct FROM r
"""

REGISTER_CONFLICTS_SQL = """
WITH b AS (SELECT * FROM player_register WHERE key_fangraphs IS NOT NULL AND key_mlbam IS NOT NULL)
SELECT 'fangraphs' AS id_kind, key_fangraphs AS id, count(DISTINCT key_mlbam) AS n_partners,
       arg_max(key_mlbam, register_seq) AS chosen
FROM b GROUP BY key_fangraphs HAVING count(DISTINCT key_mlbam) > 1
UNION ALL
SELECT 'mlbam', key_mlbam, count(DISTINCT key_fangraphs), NULL
FROM b GROUP BY key_mlbam HAVING count(DISTINCT key_fangraphs) > 1
"""

PLAYER_ID_COERCION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {c} AS raw_id, {refresh.sql_parse_id(c)} AS player_id FROM {t} "
    f"WHERE {refresh.sql_parse_id(c)} IS NOT NULL"
    for t, c in TEXT_ID_COLUMNS.items())

DUPLICATE_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT ({k[0]}, {k[1]})) AS distinct_keys, "
    f"count(*) - count(DISTINCT ({k[0]}, {k[1]})) AS duplicates FROM {t}"
    for t, k in DUPLICATE_KEYS.items())


def _season_sql(table: str) -> str:
    return {"fielding_oaa": "year", "pitch_events": "game_year"}.get(table, "season")


SEASON_SPAN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, min({_season_sql(t)}) AS first_season, max({_season_sql(t)}) AS last_season, "
    f"CASE WHEN count(DISTINCT {_season_sql(t)}) > 0 THEN count(DISTINCT {_season_sql(t)}) END AS n_seasons FROM {t}"
    for t in SPAN_TABLES)

ROWS_PER_SEASON_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_season_sql(t)} AS season, count(*) AS rows, count(*) < 10 AS low "
    f"FROM {t} WHERE {_season_sql(t)} IS NOT NULL GROUP BY {_season_sql(t)}"
    for t in ROWS_PER_SEASON_TABLES)

SEASON_COVERAGE_CHECK_SQL = " UNION ALL ".join(
    f"(SELECT '{t}' AS table_name, r.range AS season, 'missing' AS status FROM range({a}, {b + 1}) r "
    f"WHERE r.range NOT IN (SELECT {_season_sql(t)} FROM {t} WHERE {_season_sql(t)} IS NOT NULL) "
    f"UNION ALL SELECT DISTINCT '{t}', {_season_sql(t)}, 'extra' FROM {t} "
    f"WHERE {_season_sql(t)} IS NOT NULL AND {_season_sql(t)} NOT BETWEEN {a} AND {b})"
    for t, (a, b) in COVERAGE_RANGES.items())

TEAM_CODE_LOOKUP_SQL = f"""
WITH t(name, code) AS (VALUES {refresh.TEAM_VALUES_SQL})
SELECT display_team_name, t.code AS team_abbrev FROM fielding_oaa LEFT JOIN t ON display_team_name = t.name
"""
