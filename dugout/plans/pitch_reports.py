"""Reports built from landed pitches.

Each function takes a session and the folder of landed tables and returns a
DataFrame. Reports marked "cleaned" start from ``clean_pitches`` (NaN to
null, collection window, first landing per pitch); the others read pitches
as landed. Every report aggregates with Spark's partial (map-side)
aggregation first, so a pitcher or season holding a large share of all rows
is reduced on each task before any shuffle. Reports with a row per season
come in order of season.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions import game_state
from dugout.functions.types import is_missing, nan_to_null
from dugout.functions.volume import expected_pitches, is_low
from dugout.operators.pitches import PITCH_KEY, clean_pitches, filter_window, keep_first
from dugout.plans.pitch_sql import CLEANED_PITCHES_CTE, GAME_FINALS_CTE, sql_is_nan
from dugout.sources.tables import PITCH_ARSENAL, PITCH_EVENTS, PLAYER_REGISTER, read_table

log = logging.getLogger(__name__)

HIT_EVENTS = ["single", "double", "triple", "home_run"]
STRIKEOUT_EVENTS = ["strikeout", "strikeout_double_play"]
WALK_EVENTS = ["walk", "intent_walk"]
SWING_DESCRIPTIONS = ["foul", "foul_tip", "swinging_strike", "hit_into_play"]
FASTBALL_TYPES = ["FF", "SI"]
# Columns a pitch landing must carry for the season audit.
AUDIT_REQUIRED_COLUMNS = [
    "batter", "game_pk", "game_year", "pitcher", "launch_speed",
    "release_speed", "away_team", "events", "home_team",
]


def landed_pitches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, PITCH_EVENTS)


def cleaned_pitches(spark: SparkSession, base_dir: str, start: int | None = None,
                    end: int | None = None, by_game: bool = False) -> DataFrame:
    return clean_pitches(landed_pitches(spark, base_dir), start, end, by_game)


def pct(part, whole):
    return F.try_divide(F.lit(100.0) * part, whole)


# --------------------------------------------------------------------------
# Games
# --------------------------------------------------------------------------

def game_finals(pitches: DataFrame) -> DataFrame:
    """One row per game: descriptive columns from its first landed row, final score.

    The final score is the maximum of the post-pitch scores over the game.
    """
    return pitches.groupBy("game_pk").agg(
        F.min_by("game_date", "landing_seq").alias("game_date"),
        F.min_by("game_year", "landing_seq").alias("game_year"),
        F.min_by("game_type", "landing_seq").alias("game_type"),
        F.min_by("home_team", "landing_seq").alias("home_team"),
        F.min_by("away_team", "landing_seq").alias("away_team"),
        F.max("post_home_score").alias("final_home"),
        F.max("post_away_score").alias("final_away"),
        F.count(F.lit(1)).alias("pitches"),
    )


def _home_win(home, away):
    return F.when(home > away, F.lit(True)).when(home < away, F.lit(False))


def game_final_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final score and winner of every game (cleaned pitches)."""
    g = game_finals(cleaned_pitches(spark, base_dir, by_game=True))
    return g.select(
        "game_pk", "game_date", "game_year", "game_type", "home_team", "away_team",
        "final_home", "final_away",
        _home_win(F.col("final_home"), F.col("final_away")).alias("home_win"),
        "pitches",
    )


GAME_FINAL_SCORES_SQL = f"""
WITH {CLEANED_PITCHES_CTE}, {GAME_FINALS_CTE}
SELECT game_pk, game_date, game_year, game_type, home_team, away_team, final_home, final_away,
       CASE WHEN final_home > final_away THEN TRUE WHEN final_home < final_away THEN FALSE END AS home_win,
       pitches
FROM finals
"""


def _regular_season_finals(spark: SparkSession, base_dir: str) -> DataFrame:
    g = game_finals(cleaned_pitches(spark, base_dir, by_game=True))
    return g.where((F.col("game_type") == "R") & F.col("final_home").isNotNull()
                   & F.col("final_away").isNotNull())


def _team_games(finals: DataFrame) -> DataFrame:
    """Each game twice: once for the home club and once for the visitors."""
    side = F.explode(F.array(
        F.struct(F.col("home_team").alias("team"), F.lit(True).alias("at_home"),
                 F.col("final_home").alias("scored"), F.col("final_away").alias("allowed")),
        F.struct(F.col("away_team").alias("team"), F.lit(False).alias("at_home"),
                 F.col("final_away").alias("scored"), F.col("final_home").alias("allowed")),
    )).alias("s")
    return finals.select("game_pk", "game_year", side).select("game_pk", "game_year", "s.*")


def team_season_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins, losses and runs per club and season from regular-season finals."""
    t = _team_games(_regular_season_finals(spark, base_dir))
    return t.groupBy("team", "game_year").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("scored") > F.col("allowed")).alias("wins"),
        F.count_if(F.col("scored") < F.col("allowed")).alias("losses"),
        F.sum("scored").alias("runs_scored"),
        F.sum("allowed").alias("runs_allowed"),
    ).withColumn("run_diff", F.col("runs_scored") - F.col("runs_allowed"))


TEAM_SEASON_RESULTS_SQL = f"""
WITH {CLEANED_PITCHES_CTE}, {GAME_FINALS_CTE},
reg AS (SELECT * FROM finals WHERE game_type = 'R' AND final_home IS NOT NULL AND final_away IS NOT NULL),
sides AS (
  SELECT home_team AS team, game_year, final_home AS scored, final_away AS allowed FROM reg
  UNION ALL
  SELECT away_team, game_year, final_away, final_home FROM reg
)
SELECT team, game_year, count(*) AS games,
       count(*) FILTER (WHERE scored > allowed) AS wins,
       count(*) FILTER (WHERE scored < allowed) AS losses,
       sum(scored) AS runs_scored, sum(allowed) AS runs_allowed,
       sum(scored) - sum(allowed) AS run_diff
FROM sides GROUP BY team, game_year
"""


def park_run_factors_from_pitches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs per game in a club's home games against its road games, per season."""
    t = _team_games(_regular_season_finals(spark, base_dir))
    total = F.col("scored") + F.col("allowed")
    out = t.groupBy("team", "game_year").agg(
        F.count_if(F.col("at_home")).alias("home_games"),
        F.count_if(~F.col("at_home")).alias("road_games"),
        F.avg(F.when(F.col("at_home"), total)).alias("home_rpg"),
        F.avg(F.when(~F.col("at_home"), total)).alias("road_rpg"),
    )
    factor = F.when(F.col("road_rpg") != 0, F.lit(100.0) * F.col("home_rpg") / F.col("road_rpg"))
    return out.withColumn("factor", factor)


PARK_RUN_FACTORS_FROM_PITCHES_SQL = f"""
WITH {CLEANED_PITCHES_CTE}, {GAME_FINALS_CTE},
reg AS (SELECT * FROM finals WHERE game_type = 'R' AND final_home IS NOT NULL AND final_away IS NOT NULL),
sides AS (
  SELECT home_team AS team, game_year, TRUE AS at_home, final_home + final_away AS runs FROM reg
  UNION ALL
  SELECT away_team, game_year, FALSE, final_home + final_away FROM reg
)
SELECT team, game_year,
       count(*) FILTER (WHERE at_home) AS home_games,
       count(*) FILTER (WHERE NOT at_home) AS road_games,
       avg(runs) FILTER (WHERE at_home) AS home_rpg,
       avg(runs) FILTER (WHERE NOT at_home) AS road_rpg,
       CASE WHEN avg(runs) FILTER (WHERE NOT at_home) <> 0
            THEN 100.0 * avg(runs) FILTER (WHERE at_home) / avg(runs) FILTER (WHERE NOT at_home) END AS factor
FROM sides GROUP BY team, game_year
"""


# --------------------------------------------------------------------------
# Pitchers and batters
# --------------------------------------------------------------------------

def pitcher_season_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pitches, games, batters faced and mean velocity per pitcher season (cleaned).

    Each game is summed up where its pitches are, first by at-bat, so nothing is
    counted distinct over a season and a pitcher with a tenth of all pitches
    still spreads across tasks.
    """
    p = cleaned_pitches(spark, base_dir, by_game=True).where(F.col("game_year").isNotNull())
    game = ["game_pk", "pitcher", "game_year"]
    at_bats = p.groupBy(*game, "at_bat_number").agg(
        F.count(F.lit(1)).alias("pitches"), F.sum("release_speed").alias("speed"), F.count("release_speed").alias("timed"))
    games = at_bats.groupBy(*game).agg(
        F.sum("pitches").alias("pitches"), F.sum("speed").alias("speed"), F.sum("timed").alias("timed"),
        F.count(F.when(F.col("game_pk").isNotNull(), F.col("at_bat_number"))).alias("batters_faced"))
    return games.groupBy("pitcher", "game_year").agg(
        F.sum("pitches").alias("pitches"),
        F.count("game_pk").alias("games"),
        F.sum("batters_faced").alias("batters_faced"),
        F.try_divide(F.sum("speed"), F.sum("timed")).alias("avg_release_speed"),
    )


PITCHER_SEASON_WORKLOAD_SQL = f"""
WITH {CLEANED_PITCHES_CTE}
SELECT pitcher, game_year, count(*) AS pitches, count(DISTINCT game_pk) AS games,
       count(DISTINCT (game_pk, at_bat_number)) AS batters_faced,
       avg(release_speed) AS avg_release_speed
FROM cleaned WHERE game_year IS NOT NULL GROUP BY pitcher, game_year
"""


def batter_season_from_pitches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plate-appearance outcome counts per batter season (cleaned pitches)."""
    p = cleaned_pitches(spark, base_dir).where(
        F.col("events").isNotNull() & F.col("game_year").isNotNull())
    ev = F.col("events")
    return p.groupBy("batter", "game_year").agg(
        F.count(F.lit(1)).alias("pa"),
        F.count_if(ev.isin(HIT_EVENTS)).alias("hits"),
        F.count_if(ev == "home_run").alias("home_runs"),
        F.count_if(ev.isin(STRIKEOUT_EVENTS)).alias("strikeouts"),
        F.count_if(ev.isin(WALK_EVENTS)).alias("walks"),
        F.count_if(ev == "hit_by_pitch").alias("hit_by_pitch"),
        F.avg(F.when(F.col("type") == "X", F.col("launch_speed"))).alias("avg_launch_speed"),
    )


BATTER_SEASON_FROM_PITCHES_SQL = f"""
WITH {CLEANED_PITCHES_CTE}
SELECT batter, game_year, count(*) AS pa,
       count(*) FILTER (WHERE events IN ('single', 'double', 'triple', 'home_run')) AS hits,
       count(*) FILTER (WHERE events = 'home_run') AS home_runs,
       count(*) FILTER (WHERE events IN ('strikeout', 'strikeout_double_play')) AS strikeouts,
       count(*) FILTER (WHERE events IN ('walk', 'intent_walk')) AS walks,
       count(*) FILTER (WHERE events = 'hit_by_pitch') AS hit_by_pitch,
       avg(launch_speed) FILTER (WHERE type = 'X') AS avg_launch_speed
FROM cleaned WHERE events IS NOT NULL AND game_year IS NOT NULL GROUP BY batter, game_year
"""


def pitch_mix(pitches: DataFrame) -> DataFrame:
    """Per pitcher, season and pitch type: count, usage share, mean speed and spin."""
    p = pitches.where(F.col("pitch_type").isNotNull() & F.col("game_year").isNotNull())
    agg = p.groupBy("pitcher", "game_year", "pitch_type").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.avg("release_speed").alias("avg_speed"),
        F.avg("release_spin_rate").alias("avg_spin"),
    )
    season = Window.partitionBy("pitcher", "game_year")
    return agg.withColumn("usage_pct", pct(F.col("pitches"), F.sum("pitches").over(season)))


def pitcher_pitch_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share, speed and spin of each pitch type per pitcher season (cleaned)."""
    return pitch_mix(cleaned_pitches(spark, base_dir)).select(
        "pitcher", "game_year", "pitch_type", "pitches", "usage_pct", "avg_speed", "avg_spin")


PITCHER_PITCH_MIX_SQL = f"""
WITH {CLEANED_PITCHES_CTE},
agg AS (
  SELECT pitcher, game_year, pitch_type, count(*) AS pitches,
         avg(release_speed) AS avg_speed, avg(release_spin_rate) AS avg_spin
  FROM cleaned WHERE pitch_type IS NOT NULL AND game_year IS NOT NULL
  GROUP BY pitcher, game_year, pitch_type
)
SELECT pitcher, game_year, pitch_type, pitches,
       100.0 * pitches / sum(pitches) OVER (PARTITION BY pitcher, game_year) AS usage_pct,
       avg_speed, avg_spin
FROM agg
"""


def exit_velocity_leaders(spark: SparkSession, base_dir: str, min_bbe: int = 50, top: int = 10) -> DataFrame:
    """Top batters per season by mean exit velocity, among those with enough batted balls.

    The ranking window runs over one aggregated row per qualified batter, so
    its partitions are bounded by roster size, not by pitch volume.
    """
    p = cleaned_pitches(spark, base_dir).where(
        (F.col("type") == "X") & F.col("launch_speed").isNotNull() & F.col("game_year").isNotNull())
    agg = p.groupBy("batter", "game_year").agg(
        F.count(F.lit(1)).alias("bbe"),
        F.avg("launch_speed").alias("avg_launch_speed"),
        F.max("launch_speed").alias("max_launch_speed"),
    ).where(F.col("bbe") >= min_bbe)
    w = Window.partitionBy("game_year").orderBy(F.desc("avg_launch_speed"), F.asc("batter"))
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("game_year", "rank", "batter", "bbe", "avg_launch_speed", "max_launch_speed")


EXIT_VELOCITY_LEADERS_SQL = f"""
WITH {CLEANED_PITCHES_CTE},
agg AS (
  SELECT batter, game_year, count(*) AS bbe, avg(launch_speed) AS avg_launch_speed,
         max(launch_speed) AS max_launch_speed
  FROM cleaned WHERE type = 'X' AND launch_speed IS NOT NULL AND game_year IS NOT NULL
  GROUP BY batter, game_year HAVING count(*) >= 50
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY game_year ORDER BY avg_launch_speed DESC, batter) AS rank
  FROM agg
)
SELECT game_year, rank, batter, bbe, avg_launch_speed, max_launch_speed FROM ranked WHERE rank <= 10
"""


def pitcher_velocity_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean fastball velocity per pitcher game and the change from the previous game."""
    p = cleaned_pitches(spark, base_dir).where(
        F.col("pitch_type").isin(FASTBALL_TYPES) & F.col("release_speed").isNotNull())
    per_game = p.groupBy("pitcher", "game_pk").agg(
        F.min("game_date").alias("game_date"),
        F.count(F.lit(1)).alias("fastballs"),
        F.avg("release_speed").alias("avg_speed"),
    )
    w = Window.partitionBy("pitcher").orderBy("game_date", "game_pk")
    return per_game.withColumn("change", F.col("avg_speed") - F.lag("avg_speed").over(w)).select(
        "pitcher", "game_pk", "game_date", "fastballs", "avg_speed", "change")


PITCHER_VELOCITY_TREND_SQL = f"""
WITH {CLEANED_PITCHES_CTE},
g AS (
  SELECT pitcher, game_pk, min(game_date) AS game_date, count(*) AS fastballs, avg(release_speed) AS avg_speed
  FROM cleaned WHERE pitch_type IN ('FF', 'SI') AND release_speed IS NOT NULL
  GROUP BY pitcher, game_pk
)
SELECT pitcher, game_pk, game_date, fastballs, avg_speed,
       avg_speed - lag(avg_speed) OVER (PARTITION BY pitcher ORDER BY game_date, game_pk) AS change
FROM g
"""


def release_speed_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile release speed per pitch type and season.

    ``percentile_approx`` keeps a mergeable sketch per group, so skewed groups
    are summarized on every task before the shuffle; rank error is at most
    group size / ``accuracy``.
    """
    p = cleaned_pitches(spark, base_dir).where(
        F.col("pitch_type").isNotNull() & F.col("game_year").isNotNull() & F.col("release_speed").isNotNull())
    agg = p.groupBy("pitch_type", "game_year").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.percentile_approx("release_speed", [0.1, 0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select("pitch_type", "game_year", "pitches",
                      F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def distinct_batters_approx(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct batters per pitcher season, with a relative standard error of ``rsd``.

    HyperLogLog sketches grow with the batters they have seen, so a task that meets every pitcher stays small.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    p = cleaned_pitches(spark, base_dir).where(F.col("game_year").isNotNull())
    agg = p.groupBy("pitcher", "game_year").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.hll_sketch_estimate(F.hll_sketch_agg("batter", registers)).alias("batters"),
    )
    return agg.withColumn("batters", F.greatest(F.col("batters"), F.lit(1)).cast("bigint"))


# --------------------------------------------------------------------------
# Game states
# --------------------------------------------------------------------------

def count_state_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pitch outcomes by ball-strike count (cleaned pitches)."""
    p = cleaned_pitches(spark, base_dir).where(F.col("balls").isNotNull() & F.col("strikes").isNotNull())
    n = F.count(F.lit(1))
    return p.groupBy("balls", "strikes").agg(
        n.alias("pitches"),
        pct(F.count_if(F.col("description").isin(SWING_DESCRIPTIONS)), n).alias("swing_pct"),
        pct(F.count_if(F.col("description") == "called_strike"), n).alias("called_strike_pct"),
        pct(F.count_if(F.col("type") == "B"), n).alias("ball_pct"),
        pct(F.count_if(F.col("type") == "X"), n).alias("in_play_pct"),
    )


COUNT_STATE_OUTCOMES_SQL = f"""
WITH {CLEANED_PITCHES_CTE}
SELECT balls, strikes, count(*) AS pitches,
       100.0 * count(*) FILTER (WHERE description IN ('foul', 'foul_tip', 'swinging_strike', 'hit_into_play')) / count(*) AS swing_pct,
       100.0 * count(*) FILTER (WHERE description = 'called_strike') / count(*) AS called_strike_pct,
       100.0 * count(*) FILTER (WHERE type = 'B') / count(*) AS ball_pct,
       100.0 * count(*) FILTER (WHERE type = 'X') / count(*) AS in_play_pct
FROM cleaned WHERE balls IS NOT NULL AND strikes IS NOT NULL GROUP BY balls, strikes
"""


def run_expectancy_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean runs scored from each base-out state to the end of the half-inning.

    The half-inning's final score of the batting side is a window maximum
    over the half-inning's pitches (at most a few dozen rows per partition);
    states are the first pitches of plate appearances.
    """
    p = cleaned_pitches(spark, base_dir, by_game=True)
    half = Window.partitionBy("game_pk", "inning", "inning_topbot")
    batting_post = F.when(F.col("inning_topbot") == "Bot", F.col("post_home_score")).otherwise(F.col("post_away_score"))
    p = p.withColumn("end_score", F.max(batting_post).over(half))
    states = p.where((F.col("pitch_number") == 1) & F.col("inning").isNotNull() & F.col("inning_topbot").isNotNull()
                     & F.col("outs_when_up").isNotNull() & F.col("bat_score").isNotNull())
    states = states.select("outs_when_up", game_state.base_state().alias("base_state"),
                           (F.col("end_score") - F.col("bat_score")).alias("runs_after"))
    return states.groupBy("outs_when_up", "base_state").agg(
        F.count(F.lit(1)).alias("pa"), F.avg("runs_after").alias("avg_runs"))


_BASE_STATE_SQL = ("(CASE WHEN on_1b IS NOT NULL THEN '1' ELSE '_' END || "
                   "CASE WHEN on_2b IS NOT NULL THEN '2' ELSE '_' END || "
                   "CASE WHEN on_3b IS NOT NULL THEN '3' ELSE '_' END)")

RUN_EXPECTANCY_MATRIX_SQL = f"""
WITH {CLEANED_PITCHES_CTE},
halves AS (
  SELECT game_pk, inning, inning_topbot,
         max(CASE WHEN inning_topbot = 'Bot' THEN post_home_score ELSE post_away_score END) AS end_score
  FROM cleaned GROUP BY game_pk, inning, inning_topbot
),
states AS (
  SELECT c.outs_when_up, {_BASE_STATE_SQL.replace('on_', 'c.on_')} AS base_state, h.end_score - c.bat_score AS runs_after
  FROM cleaned c JOIN halves h
    ON c.game_pk = h.game_pk AND c.inning = h.inning AND c.inning_topbot = h.inning_topbot
  WHERE c.pitch_number = 1 AND c.outs_when_up IS NOT NULL AND c.bat_score IS NOT NULL
)
SELECT outs_when_up, base_state, count(*) AS pa, avg(runs_after) AS avg_runs
FROM states GROUP BY outs_when_up, base_state
"""


def plate_appearance_states(pitches: DataFrame) -> DataFrame:
    """First-pitch game states of games with a winner, labeled by the final result.

    Inputs are cleaned pitches. The game's final score is a window maximum
    per game, so no join against a game table is needed.
    """
    game = Window.partitionBy("game_pk")
    p = pitches.withColumn("final_home", F.max("post_home_score").over(game)) \
               .withColumn("final_away", F.max("post_away_score").over(game))
    return p.where((F.col("pitch_number") == 1) & F.col("inning").isNotNull() & F.col("inning_topbot").isNotNull()
                   & F.col("outs_when_up").isNotNull() & F.col("home_score").isNotNull()
                   & F.col("away_score").isNotNull() & (F.col("final_home") != F.col("final_away"))) \
            .withColumn("home_win", F.col("final_home") > F.col("final_away"))


def win_expectancy_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of games the home team won from each inning, half, outs, score and base state."""
    s = plate_appearance_states(cleaned_pitches(spark, base_dir, by_game=True))
    s = s.select(
        F.least(F.col("inning"), F.lit(9)).cast("bigint").alias("inning_bucket"),
        "inning_topbot", "outs_when_up",
        F.least(F.greatest(F.col("home_score") - F.col("away_score"), F.lit(-5)), F.lit(5)).cast("bigint").alias("score_diff"),
        game_state.base_state().alias("base_state"),
        "home_win",
    )
    n = F.count(F.lit(1))
    return s.groupBy("inning_bucket", "inning_topbot", "outs_when_up", "score_diff", "base_state").agg(
        n.alias("states"), pct(F.count_if("home_win"), n).alias("home_win_pct"))


WIN_EXPECTANCY_TABLE_SQL = f"""
WITH {CLEANED_PITCHES_CTE},
g AS (SELECT game_pk, max(post_home_score) AS fh, max(post_away_score) AS fa FROM cleaned GROUP BY game_pk),
s AS (
  SELECT least(c.inning, 9) AS inning_bucket, c.inning_topbot, c.outs_when_up,
         least(greatest(c.home_score - c.away_score, -5), 5) AS score_diff,
         {_BASE_STATE_SQL.replace('on_', 'c.on_')} AS base_state, g.fh > g.fa AS home_win
  FROM cleaned c JOIN g ON c.game_pk = g.game_pk
  WHERE c.pitch_number = 1 AND c.inning IS NOT NULL AND c.inning_topbot IS NOT NULL
    AND c.outs_when_up IS NOT NULL AND c.home_score IS NOT NULL AND c.away_score IS NOT NULL
    AND g.fh <> g.fa
)
SELECT inning_bucket, inning_topbot, outs_when_up, score_diff, base_state, count(*) AS states,
       100.0 * count(*) FILTER (WHERE home_win) / count(*) AS home_win_pct
FROM s GROUP BY ALL
"""


# --------------------------------------------------------------------------
# Landing quality (pitches as landed unless noted)
# --------------------------------------------------------------------------

def game_state_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score difference, half-inning and base-runner counts for every landed row."""
    p = nan_to_null(landed_pitches(spark, base_dir))
    feats = game_state.game_state_columns(p.columns)
    return p.select(*PITCH_KEY, "landing_seq", *[c.alias(n) for n, c in feats.items()])


def _sql_on_base(c: str) -> str:
    return f"CAST(({c} IS NOT NULL AND NOT {sql_is_nan(c)}) AS INT)"


GAME_STATE_FEATURES_SQL = f"""
SELECT game_pk, at_bat_number, pitch_number, landing_seq,
       CAST(home_score - away_score AS DOUBLE) AS score_diff,
       CASE WHEN inning_topbot = 'Bot' THEN 1.0 ELSE 0.0 END AS is_bottom,
       CAST({_sql_on_base('on_1b')} + {_sql_on_base('on_2b')} + {_sql_on_base('on_3b')} AS DOUBLE) AS total_runners,
       CAST({_sql_on_base('on_2b')} + {_sql_on_base('on_3b')} AS DOUBLE) AS scoring_position
FROM pitch_events
"""


def pitch_window_filter(spark: SparkSession, base_dir: str, start: tuple[int, int] = (3, 20),
                        end: tuple[int, int] = (11, 30)) -> DataFrame:
    """Landed rows inside the collection window of their own year, unchanged."""
    return filter_window(landed_pitches(spark, base_dir), start=start, end=end)


PITCH_WINDOW_FILTER_SQL = """
SELECT * FROM pitch_events WHERE month(game_date) * 100 + day(game_date) BETWEEN 320 AND 1130
"""


def pitch_dedup_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """One landed row per pitch key: the first landing; all columns unchanged. Logs the rows before and after."""
    landed = landed_pitches(spark, base_dir)
    counts = dedup_row_counts(landed).first()
    log.info("%s landed rows hold %s pitches", counts["rows_before"], counts["rows_after"])
    # Pitches of one game are much alike, so they take far less room in a shuffle when they stay together.
    return keep_first(landed.repartition("game_pk"))


PITCH_DEDUP_KEEP_FIRST_SQL = """
SELECT * FROM pitch_events
QUALIFY row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number ORDER BY landing_seq) = 1
"""


def dedup_row_counts(landed: DataFrame) -> DataFrame:
    """Rows before and after keeping the first landing per pitch key, in one row."""
    per_pitch = landed.groupBy(*PITCH_KEY).agg(F.count(F.lit(1)).alias("landings"))
    return per_pitch.agg(F.coalesce(F.sum("landings"), F.lit(0)).alias("rows_before"),
                         F.count(F.lit(1)).alias("rows_after"))


def outcome_share_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed pitches and plate-appearance outcomes per season."""
    p = landed_pitches(spark, base_dir).where(F.col("game_year").isNotNull())
    n = F.count(F.lit(1))
    return p.groupBy("game_year").agg(n.alias("pitches"), F.count("events").alias("outcomes"),
                                      pct(F.count("events"), n).alias("outcome_pct")).orderBy("game_year")


OUTCOME_SHARE_BY_SEASON_SQL = """
SELECT game_year, count(*) AS pitches, count(events) AS outcomes, 100.0 * count(events) / count(*) AS outcome_pct
FROM pitch_events WHERE game_year IS NOT NULL GROUP BY game_year
"""


def coverage(pitches: DataFrame) -> DataFrame:
    """Rows and outcomes per season plus a grand total, flagged against expected volume.

    The total is summed from the per-season rows, so an empty input still
    gets its zero total and the seasons are aggregated only once.
    """
    per_year = pitches.groupBy(F.col("game_year").cast("bigint").alias("yr")).agg(
        F.count(F.lit(1)).alias("n"), F.count("events").alias("ab_outcomes"))
    years = per_year.select(
        "yr", F.lit(False).alias("is_total"), "n", "ab_outcomes",
        expected_pitches(F.col("yr")).alias("expected"),
    ).withColumn("low", is_low(F.col("n"), F.col("expected")))
    total = per_year.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.sum("ab_outcomes"), F.lit(0)).cast("bigint").alias("ab_outcomes"),
    ).select(F.lit(None).cast("bigint").alias("yr"), F.lit(True).alias("is_total"), "n", "ab_outcomes",
             F.lit(None).cast("bigint").alias("expected"), F.lit(None).cast("boolean").alias("low"))
    return years.unionByName(total)


def pitch_coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pitches and at-bat outcomes per season after cleaning, with a grand total."""
    return coverage(cleaned_pitches(spark, base_dir)).orderBy("is_total", "yr")


_EXPECTED_SQL = ("CASE WHEN {y} BETWEEN 2015 AND 2019 OR {y} IN (2021, 2022) THEN 700000 "
                 "WHEN {y} = 2020 THEN 250000 WHEN {y} = 2023 THEN 720000 "
                 "WHEN {y} IN (2024, 2025) THEN 740000 ELSE 600000 END")

PITCH_COVERAGE_REPORT_SQL = f"""
WITH {CLEANED_PITCHES_CTE},
y AS (SELECT game_year AS yr, count(*) AS n, count(events) AS ab_outcomes FROM cleaned GROUP BY game_year)
SELECT yr, FALSE AS is_total, n, ab_outcomes, {_EXPECTED_SQL.format(y='yr')} AS expected,
       n < ({_EXPECTED_SQL.format(y='yr')}) / 2.0 AS low
FROM y
UNION ALL
SELECT NULL, TRUE, coalesce(sum(n), 0), coalesce(sum(ab_outcomes), 0), NULL, NULL FROM y
"""


def pitch_season_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-season audit of landed pitches; warnings only, nothing dropped."""
    return season_audit(landed_pitches(spark, base_dir)).orderBy("game_year")


def season_audit(p: DataFrame) -> DataFrame:
    """Rows, expected volume and null rates of landed pitches per season."""
    types = {f.name: f.dataType for f in p.schema.fields}
    missing = sum(1 for c in AUDIT_REQUIRED_COLUMNS if c not in types)
    n = F.count(F.lit(1))

    def null_pct(c: str):
        if c not in types:
            return F.lit(None).cast("double")
        return pct(F.count_if(is_missing(c, types[c])), n)

    out = p.where(F.col("game_year").isNotNull()).groupBy("game_year").agg(
        n.alias("n"),
        null_pct("release_speed").alias("null_pct_release_speed"),
        null_pct("launch_speed").alias("null_pct_launch_speed"),
        null_pct("events").alias("null_pct_events"),
        pct(F.count("events"), n).alias("outcome_pct"),
    )
    out = out.withColumn("expected", expected_pitches(F.col("game_year")))
    return out.select(
        "game_year", "n", "expected", is_low(F.col("n"), F.col("expected")).alias("low"),
        F.lit(missing).cast("bigint").alias("missing_required"),
        "null_pct_release_speed", "null_pct_launch_speed", "null_pct_events", "outcome_pct",
    )


PITCH_SEASON_AUDIT_SQL = f"""
SELECT game_year, count(*) AS n, {_EXPECTED_SQL.format(y='game_year')} AS expected,
       count(*) < ({_EXPECTED_SQL.format(y='game_year')}) / 2.0 AS low,
       0 AS missing_required,
       100.0 * count(*) FILTER (WHERE release_speed IS NULL OR {sql_is_nan('release_speed')}) / count(*) AS null_pct_release_speed,
       100.0 * count(*) FILTER (WHERE launch_speed IS NULL OR {sql_is_nan('launch_speed')}) / count(*) AS null_pct_launch_speed,
       100.0 * count(*) FILTER (WHERE events IS NULL) / count(*) AS null_pct_events,
       100.0 * count(events) / count(*) AS outcome_pct
FROM pitch_events WHERE game_year IS NOT NULL GROUP BY game_year
"""


def expected_volume_flags(spark: SparkSession, base_dir: str, divisor: float = 1.0) -> DataFrame:
    """Distinct pitches per season against expected volume (scaled by ``divisor``)."""
    p = landed_pitches(spark, base_dir).where(F.col("game_year").isNotNull())
    agg = p.groupBy("game_year").agg(F.count_distinct(*PITCH_KEY).alias("n"))
    agg = agg.withColumn("expected", expected_pitches(F.col("game_year")))
    threshold = F.col("expected") / F.lit(float(divisor)) / F.lit(2.0)
    return agg.select("game_year", "n", "expected", threshold.alias("threshold"),
                      (F.col("n") < threshold).alias("low")).orderBy("game_year")


EXPECTED_VOLUME_FLAGS_SQL = f"""
SELECT game_year, count(DISTINCT (game_pk, at_bat_number, pitch_number)) AS n,
       {_EXPECTED_SQL.format(y='game_year')} AS expected,
       ({_EXPECTED_SQL.format(y='game_year')}) / 1.0 / 2.0 AS threshold,
       count(DISTINCT (game_pk, at_bat_number, pitch_number)) < ({_EXPECTED_SQL.format(y='game_year')}) / 2.0 AS low
FROM pitch_events WHERE game_year IS NOT NULL GROUP BY game_year
"""


def late_landing_report(spark: SparkSession, base_dir: str, days_late: int = 14) -> DataFrame:
    """Rows landed more than ``days_late`` whole days after their game date, per season."""
    p = landed_pitches(spark, base_dir).where(F.col("game_year").isNotNull())
    # Whole days since midnight are calendar days, in whatever time zone the session shows both.
    lag = F.datediff(F.to_date("fetched_at"), F.col("game_date")).cast("bigint")
    p = p.select("game_year", lag.alias("lag_days"))
    n = F.count(F.lit(1))
    return p.groupBy("game_year").agg(
        n.alias("rows"),
        F.count_if(F.col("lag_days") > days_late).alias("late_rows"),
        pct(F.count_if(F.col("lag_days") > days_late), n).alias("late_pct"),
        F.max("lag_days").alias("max_lag_days"),
    ).orderBy("game_year")


LATE_LANDING_REPORT_SQL = """
WITH l AS (
  SELECT game_year, CAST(floor(epoch_us(fetched_at) / 86400000000.0 - (game_date - DATE '1970-01-01')) AS BIGINT) AS lag_days
  FROM pitch_events WHERE game_year IS NOT NULL
)
SELECT game_year, count(*) AS rows, count(*) FILTER (WHERE lag_days > 14) AS late_rows,
       100.0 * count(*) FILTER (WHERE lag_days > 14) / count(*) AS late_pct, max(lag_days) AS max_lag_days
FROM l GROUP BY game_year
"""


def pitch_revision_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pitch keys landed more than once, and whether a re-fetch changed any value.

    Rows are compared by 128 bits of hashes over all other columns, so only keys
    and hashes are shuffled, once. Nulls are hashed as values of their own.
    """
    p = landed_pitches(spark, base_dir)
    others = [F.col(f"`{c}`") for c in p.columns if c not in set(PITCH_KEY) | {"landing_seq", "fetched_at"}]
    row = F.struct(*[c.isNull() for c in others], *others)
    hashed = p.select(*PITCH_KEY, "landing_seq", row.alias("row")) \
        .select(*PITCH_KEY, "landing_seq", F.xxhash64("row").alias("h1"), F.xxhash64(F.lit(1), "row").alias("h2"))
    per_landing = hashed.repartition(*PITCH_KEY).groupBy(*PITCH_KEY, "landing_seq").agg(
        F.count(F.lit(1)).alias("copies"), *[f(h).alias(f"{f.__name__}_{h}") for h in ("h1", "h2") for f in (F.min, F.max)])
    return per_landing.groupBy(*PITCH_KEY).agg(
        F.sum("copies").alias("copies"),
        F.count("landing_seq").alias("landings"),
        F.min("landing_seq").alias("first_landing"),
        F.max("landing_seq").alias("last_landing"),
        ((F.min("min_h1") != F.max("max_h1")) | (F.min("min_h2") != F.max("max_h2"))).alias("changed"),
    ).where(F.col("copies") > 1)


def orphan_player_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """League IDs used as pitcher or batter that the register does not know."""
    p = landed_pitches(spark, base_dir)
    roles = p.select(F.explode(F.array(
        F.struct(F.lit("pitcher").alias("role"), F.col("pitcher").alias("player_id")),
        F.struct(F.lit("batter").alias("role"), F.col("batter").alias("player_id")),
    )).alias("r")).select("r.*")
    used = roles.groupBy("role", "player_id").agg(F.count(F.lit(1)).alias("pitches"))
    known = read_table(spark, base_dir, PLAYER_REGISTER).where(F.col("key_mlbam").isNotNull()) \
        .select(F.col("key_mlbam").alias("player_id")).distinct()
    return used.join(known, "player_id", "left_anti").select("role", "player_id", "pitches")


ORPHAN_PLAYER_IDS_SQL = """
WITH r AS (
  SELECT 'pitcher' AS role, pitcher AS player_id FROM pitch_events
  UNION ALL SELECT 'batter', batter FROM pitch_events
)
SELECT role, player_id, count(*) AS pitches FROM r
WHERE player_id NOT IN (SELECT key_mlbam FROM player_register WHERE key_mlbam IS NOT NULL)
GROUP BY role, player_id
"""


def arsenal_usage_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Board pitch usage against usage computed from pitches, full outer by pitcher, season, type."""
    calc = pitch_mix(cleaned_pitches(spark, base_dir)).select(
        F.col("pitcher").alias("player_id"), F.col("game_year").alias("season"), "pitch_type",
        F.col("usage_pct").alias("pitch_usage_calc"))
    board = read_table(spark, base_dir, PITCH_ARSENAL).select(
        "player_id", "season", "pitch_type", F.col("pitch_usage").alias("board_usage"))
    j = board.join(calc, ["player_id", "season", "pitch_type"], "full")
    return j.select("player_id", "season", "pitch_type", "board_usage", "pitch_usage_calc",
                    (F.col("board_usage") - F.col("pitch_usage_calc")).alias("diff"))


ARSENAL_USAGE_RECONCILE_SQL = f"""
WITH {CLEANED_PITCHES_CTE},
agg AS (
  SELECT pitcher, game_year, pitch_type, count(*) AS pitches
  FROM cleaned WHERE pitch_type IS NOT NULL AND game_year IS NOT NULL GROUP BY ALL
),
calc AS (
  SELECT pitcher AS player_id, game_year AS season, pitch_type,
         100.0 * pitches / sum(pitches) OVER (PARTITION BY pitcher, game_year) AS pitch_usage_calc
  FROM agg
)
SELECT coalesce(b.player_id, c.player_id) AS player_id, coalesce(b.season, c.season) AS season,
       coalesce(b.pitch_type, c.pitch_type) AS pitch_type, b.pitch_usage AS board_usage, c.pitch_usage_calc,
       b.pitch_usage - c.pitch_usage_calc AS diff
FROM pitch_arsenal b FULL OUTER JOIN calc c
  ON b.player_id = c.player_id AND b.season = c.season AND b.pitch_type = c.pitch_type
"""
