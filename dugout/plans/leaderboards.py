"""Season leaderboards computed from pitches.

The published boards of exit velocity (for batters and for pitchers), batted-ball
types, bat tracking and platoon splits, each derived from cleaned pitches
rather than fetched pre-aggregated. Every board is one aggregation keyed by
player and season (and pitcher hand for the splits): Spark's partial
aggregation reduces each task's rows before the shuffle, so a player or
season holding a large share of all pitches is no harder than a small one,
and the shuffle carries one partial row per key and task. Minimums (batted
balls, swings, or "qualified") are parameters, as the upstream boards take them.
``computed_boards_refresh`` validates and publishes the boards as tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.pitches import in_window
from dugout.plans.game_reports import qualified_players
from dugout.plans.models import ON_BASE_EVENTS
from dugout.operators.quality import Expectations
from dugout.plans.pitch_reports import cleaned_pitches, pct
from dugout.plans.pitch_sql import CLEANED_PITCHES_CTE
from dugout.plans.refresh import END_SEASON, START_SEASON, publish, season_bounds
from dugout.session import materialize, remove_materialized
from dugout.sources.warehouse import Warehouse

# Exit velocity (mph) at or above which a batted ball counts as hard hit.
HARD_HIT_MPH = 95.0
# Launch angle range (degrees, inclusive) of the "sweet spot".
SWEET_SPOT_LOW, SWEET_SPOT_HIGH = 8.0, 32.0
# Bat speed (mph) at or above which a swing counts as fast.
FAST_SWING_MPH = 75.0
# Bat tracking starts with this season and covers Mar 20 to Nov 5.
BAT_TRACKING_FIRST_SEASON = 2024
BAT_TRACKING_WINDOW = ((3, 20), (11, 5))
# Batted-ball types, as in bb_type.
BATTED_BALL_TYPES = ["ground_ball", "line_drive", "fly_ball", "popup"]


QUALIFIED = "qualified"


def _with_minimum(spark: SparkSession, base_dir: str, board: Callable[[int], DataFrame], role: str, minimum: int | str) -> DataFrame:
    """A board with a fixed minimum, or of the players who qualify by plate appearances per game of their club."""
    if minimum != QUALIFIED:
        return board(minimum)
    players = qualified_players(spark, base_dir).where(F.col("qualified") & (F.col("role") == role))
    return board(1).join(players.select("game_year", "player_id"), ["game_year", "player_id"], "left_semi")


def _exit_velocity_board(pitches: DataFrame, role: str, min_bbe: int) -> DataFrame:
    batted = pitches.where(
        (F.col("type") == "X") & F.col("launch_speed").isNotNull() & F.col("game_year").isNotNull())
    angle = F.col("launch_angle")
    return batted.groupBy("game_year", F.col(role).alias("player_id")).agg(
        F.count(F.lit(1)).alias("bbe"),
        F.avg("launch_speed").alias("avg_launch_speed"),
        F.max("launch_speed").alias("max_launch_speed"),
        F.avg("launch_angle").alias("avg_launch_angle"),
        F.count_if(F.col("launch_speed") >= HARD_HIT_MPH).alias("_hard"),
        F.count_if(angle.between(SWEET_SPOT_LOW, SWEET_SPOT_HIGH)).alias("_sweet"),
        F.avg("hit_distance_sc").alias("avg_hit_distance"),
    ).where(F.col("bbe") >= min_bbe).select(
        "game_year", "player_id", "bbe", "avg_launch_speed", "max_launch_speed", "avg_launch_angle",
        pct(F.col("_hard"), F.col("bbe")).alias("hard_hit_pct"),
        pct(F.col("_sweet"), F.col("bbe")).alias("sweet_spot_pct"),
        "avg_hit_distance",
    )


def batter_exit_velocity_board(spark: SparkSession, base_dir: str, min_bbe: int | str = 50) -> DataFrame:
    """Per batter season: batted balls with a measured exit velocity and their quality.

    ``bbe`` counts balls in play (type X) with a launch speed; hard-hit and
    sweet-spot shares are percentages of them. Batters under ``min_bbe`` are
    left out; with ``"qualified"``, those without enough plate appearances for their club's games.
    """
    return _with_minimum(spark, base_dir, partial(_exit_velocity_board, cleaned_pitches(spark, base_dir), "batter"), "batter", min_bbe)


def pitcher_exit_velocity_board(spark: SparkSession, base_dir: str, min_bbe: int | str = 50) -> DataFrame:
    """Per pitcher season: the same measures for batted balls allowed."""
    return _with_minimum(spark, base_dir, partial(_exit_velocity_board, cleaned_pitches(spark, base_dir), "pitcher"), "pitcher", min_bbe)


def batted_ball_profile(spark: SparkSession, base_dir: str, min_bbe: int | str = 1) -> DataFrame:
    """Per batter season: shares of ground balls, line drives, fly balls and pop-ups.

    Counts balls in play with a batted-ball type; ``avg_launch_angle`` is over
    those with a measured angle.
    """
    return _with_minimum(spark, base_dir, partial(_batted_ball_profile, cleaned_pitches(spark, base_dir)), "batter", min_bbe)


def _batted_ball_profile(pitches: DataFrame, min_bbe: int) -> DataFrame:
    batted = pitches.where(
        F.col("bb_type").isNotNull() & F.col("game_year").isNotNull())
    counts = [F.count_if(F.col("bb_type") == t).alias(f"_{t}") for t in BATTED_BALL_TYPES]
    agg = batted.groupBy("game_year", F.col("batter").alias("player_id")).agg(
        F.count(F.lit(1)).alias("bbe"), *counts, F.avg("launch_angle").alias("avg_launch_angle"))
    shares = [pct(F.col(f"_{t}"), F.col("bbe")).alias(name)
              for t, name in zip(BATTED_BALL_TYPES, ["gb_pct", "ld_pct", "fb_pct", "pu_pct"])]
    return agg.where(F.col("bbe") >= min_bbe).select("game_year", "player_id", "bbe", *shares, "avg_launch_angle")


def bat_tracking_board(spark: SparkSession, base_dir: str, min_swings: int | str = 1) -> DataFrame:
    """Per batter season from 2024: tracked swings, bat speed and swing length.

    Only pitches of the bat-tracking window (Mar 20 to Nov 5) with a measured
    bat speed count as swings. ``avg_attack_angle`` is null for seasons
    without attack angles.
    """
    return _with_minimum(spark, base_dir, partial(_bat_tracking_board, cleaned_pitches(spark, base_dir)), "batter", min_swings)


def _bat_tracking_board(pitches: DataFrame, min_swings: int) -> DataFrame:
    (ms, ds), (me, de) = BAT_TRACKING_WINDOW
    # The season test follows cleaning, so the first landing of a pitch decides its season.
    swings = pitches.where(
        F.col("bat_speed").isNotNull() & (F.col("game_year") >= BAT_TRACKING_FIRST_SEASON)
        & in_window("game_date", (ms, ds), (me, de)))
    agg = swings.groupBy("game_year", F.col("batter").alias("player_id")).agg(
        F.count(F.lit(1)).alias("swings"),
        F.avg("bat_speed").alias("avg_bat_speed"),
        F.max("bat_speed").alias("max_bat_speed"),
        F.count_if(F.col("bat_speed") >= FAST_SWING_MPH).alias("_fast"),
        F.avg("swing_length").alias("avg_swing_length"),
        F.avg("attack_angle").alias("avg_attack_angle"),
    )
    return agg.where(F.col("swings") >= min_swings).select(
        "game_year", "player_id", "swings", "avg_bat_speed", "max_bat_speed",
        pct(F.col("_fast"), F.col("swings")).alias("fast_swing_pct"), "avg_swing_length", "avg_attack_angle")


def platoon_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batter season and pitcher hand: plate appearances and on-base rate.

    A plate appearance is a pitch with an outcome (``events``); reaching base
    means a hit, walk or hit-by-pitch. A pitch without a recorded hand keeps
    a null ``p_throws`` row rather than being dropped.
    """
    pa = cleaned_pitches(spark, base_dir).where(F.col("events").isNotNull() & F.col("game_year").isNotNull())
    agg = pa.groupBy("game_year", F.col("batter").alias("player_id"), "p_throws").agg(
        F.count(F.lit(1)).alias("pa"),
        F.count_if(F.col("events").isin(ON_BASE_EVENTS)).alias("on_base"))
    return agg.select("game_year", "player_id", "p_throws", "pa", "on_base",
                      (F.col("on_base") / F.col("pa")).alias("on_base_rate"))


BOARD_COLUMNS = ["game_year", "game_date", "batter", "pitcher", "type", "bb_type", "launch_speed", "launch_angle",
                 "hit_distance_sc", "bat_speed", "swing_length", "attack_angle"]


def computed_boards_refresh(spark: SparkSession, base_dir: str, start: int = START_SEASON, end: int = END_SEASON,
                            min_bbe: int = 50, min_swings: int = 50, warehouse: Warehouse | None = None,
                            strict: bool = False) -> DataFrame:
    """Publish the exit-velocity, batted-ball and bat-tracking boards; returns players per table and season.

    Pitches are cleaned once for all boards. An empty board leaves its table as it was.
    """
    wh = warehouse or Warehouse.fresh(spark)
    pitches = materialize(cleaned_pitches(spark, base_dir).where(F.col("game_year").between(start, end))
                          .select(*BOARD_COLUMNS), "board-pitches")
    boards = {
        "sc_batter_exitvelo": (_exit_velocity_board(pitches, "batter", min_bbe), START_SEASON),
        "sc_pitcher_exitvelo": (_exit_velocity_board(pitches, "pitcher", min_bbe), START_SEASON),
        "sc_batted_ball": (_batted_ball_profile(pitches, min_bbe), START_SEASON),
        "sc_bat_tracking": (_bat_tracking_board(pitches, min_swings), BAT_TRACKING_FIRST_SEASON),
    }
    counts = []
    for table, (board, first) in boards.items():
        board = materialize(board.withColumnRenamed("game_year", "season"), table)
        if not board.isEmpty():
            expect = Expectations(expected_seasons=season_bounds(start, end, first), required_columns=("player_id", "season"))
            publish(spark, board, table, expect, wh, strict)
        if wh.exists(table):
            counts.append(wh.read(table).groupBy(F.lit(table).alias("table_name"), "season").agg(F.count("*").alias("players")))
        remove_materialized(board)
    remove_materialized(pitches)
    if not counts:
        return spark.createDataFrame([], "table_name string, season bigint, players bigint")
    return reduce(DataFrame.unionByName, counts).orderBy("table_name", "season")


def _sql_list(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _exit_velocity_sql(role: str) -> str:
    return f"""
WITH {CLEANED_PITCHES_CTE}
SELECT game_year, {role} AS player_id, count(*) AS bbe,
       avg(launch_speed) AS avg_launch_speed, max(launch_speed) AS max_launch_speed,
       avg(launch_angle) AS avg_launch_angle,
       100.0 * count(*) FILTER (WHERE launch_speed >= 95) / count(*) AS hard_hit_pct,
       100.0 * count(*) FILTER (WHERE launch_angle BETWEEN 8 AND 32) / count(*) AS sweet_spot_pct,
       avg(hit_distance_sc) AS avg_hit_distance
FROM cleaned
WHERE type = 'X' AND launch_speed IS NOT NULL AND game_year IS NOT NULL
GROUP BY game_year, {role}
HAVING count(*) >= 50
"""


BATTER_EXIT_VELOCITY_BOARD_SQL = _exit_velocity_sql("batter")
PITCHER_EXIT_VELOCITY_BOARD_SQL = _exit_velocity_sql("pitcher")

BATTED_BALL_PROFILE_SQL = f"""
WITH {CLEANED_PITCHES_CTE}
SELECT game_year, batter AS player_id, count(*) AS bbe,
       100.0 * count(*) FILTER (WHERE bb_type = 'ground_ball') / count(*) AS gb_pct,
       100.0 * count(*) FILTER (WHERE bb_type = 'line_drive') / count(*) AS ld_pct,
       100.0 * count(*) FILTER (WHERE bb_type = 'fly_ball') / count(*) AS fb_pct,
       100.0 * count(*) FILTER (WHERE bb_type = 'popup') / count(*) AS pu_pct,
       avg(launch_angle) AS avg_launch_angle
FROM cleaned
WHERE bb_type IS NOT NULL AND game_year IS NOT NULL
GROUP BY game_year, batter
"""

BAT_TRACKING_BOARD_SQL = f"""
WITH {CLEANED_PITCHES_CTE}
SELECT game_year, batter AS player_id, count(*) AS swings,
       avg(bat_speed) AS avg_bat_speed, max(bat_speed) AS max_bat_speed,
       100.0 * count(*) FILTER (WHERE bat_speed >= 75) / count(*) AS fast_swing_pct,
       avg(swing_length) AS avg_swing_length, avg(attack_angle) AS avg_attack_angle
FROM cleaned
WHERE bat_speed IS NOT NULL AND game_year >= 2024
  AND month(game_date) * 100 + day(game_date) BETWEEN 320 AND 1105
GROUP BY game_year, batter
"""

PLATOON_SPLITS_SQL = f"""
WITH {CLEANED_PITCHES_CTE}
SELECT game_year, batter AS player_id, p_throws, count(*) AS pa,
       count(*) FILTER (WHERE events IN ({_sql_list(ON_BASE_EVENTS)})) AS on_base,
       count(*) FILTER (WHERE events IN ({_sql_list(ON_BASE_EVENTS)})) / count(*) AS on_base_rate
FROM cleaned
WHERE events IS NOT NULL AND game_year IS NOT NULL
GROUP BY game_year, batter, p_throws
"""
