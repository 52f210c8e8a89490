"""Reports that follow games and players through their pitches in order.

All start from cleaned pitches (one landing per pitch, inside the collection
window) and first reduce each game to a few rows: half a dozen runs of a
player's pitches instead of a hundred pitches. Only those rows are put in order
per player or club, so a player with a large share of all pitches is no burden.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.operators.pitches import clean_pitches
from dugout.plans.pitch_reports import HIT_EVENTS, cleaned_pitches, game_finals, landed_pitches
from dugout.plans.pitch_sql import CLEANED_PITCHES_CTE, GAME_FINALS_CTE

# Plate appearances per game of the club that a player needs to qualify.
BATTER_MINIMUM, PITCHER_MINIMUM = 2.1, 1.25
SPEED_STEP, ANGLE_STEP = 5, 10


def _both_roles(*extra: Column | str) -> list[Column | str]:
    """Two rows a pitch, for its batter and its pitcher, each with the club they play for."""
    top = F.col("inning_topbot") == "Top"
    batting, pitching = F.when(top, F.col("away_team")).otherwise(F.col("home_team")), F.when(top, F.col("home_team")).otherwise(F.col("away_team"))
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("player_id"), club.alias("team"))
                      for role, club in (("batter", batting), ("pitcher", pitching))])
    return [*extra, F.inline(roles)]


def qualified_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each batter and pitcher season has enough plate appearances per game of the player's last club.

    The minimum follows the games a club has played, so it's right in short and in unfinished seasons.
    """
    used = cleaned_pitches(spark, base_dir).where("game_type = 'R' and game_year is not null and inning_topbot in ('Top', 'Bot')")
    when = F.struct("game_date", "game_pk", "at_bat_number", "pitch_number")
    seasons = used.where(F.col("events").isNotNull()).select(*_both_roles("game_year", when.alias("at"))) \
        .groupBy("game_year", "role", "player_id").agg(F.count("*").alias("pa"), F.max_by("team", "at").alias("team"))
    games = used.select("game_year", "game_pk", F.explode(F.array("home_team", "away_team")).alias("team")) \
        .groupBy("game_year", "team").agg(F.count_distinct("game_pk").alias("team_games"))
    needed = F.when(F.col("role") == "batter", round(100 * BATTER_MINIMUM)).otherwise(round(100 * PITCHER_MINIMUM))
    return seasons.join(games, ["game_year", "team"]).select(
        "game_year", "role", "player_id", "pa", "team", "team_games", (100 * F.col("pa") >= needed * F.col("team_games")).alias("qualified"))


CLUBS_CTE = """
roles AS (
  SELECT *, unnest([{'role': 'batter', 'id': batter, 'team': CASE inning_topbot WHEN 'Top' THEN away_team ELSE home_team END},
                    {'role': 'pitcher', 'id': pitcher, 'team': CASE inning_topbot WHEN 'Top' THEN home_team ELSE away_team END}]) AS r
  FROM cleaned WHERE inning_topbot IN ('Top', 'Bot')
)"""

QUALIFIED_PLAYERS_SQL = f"""
WITH {CLEANED_PITCHES_CTE}, {CLUBS_CTE},
pa AS (
  SELECT game_year, r.role, r.id AS player_id, count(*) AS pa, last(r.team ORDER BY game_date, game_pk, at_bat_number, pitch_number) AS team
  FROM roles WHERE game_type = 'R' AND game_year IS NOT NULL AND events IS NOT NULL GROUP BY ALL
),
games AS (
  SELECT game_year, r.team, count(DISTINCT game_pk) AS team_games FROM roles WHERE game_type = 'R' GROUP BY ALL
)
SELECT game_year, role, player_id, pa, team, team_games,
       100 * pa >= CASE role WHEN 'batter' THEN 210 ELSE 125 END * team_games AS qualified
FROM pa JOIN games USING (game_year, team)
"""


def incomplete_games(pitches: DataFrame) -> DataFrame:
    """Games whose pitches have holes, at-bats without an outcome, or scores that don't follow from the pitch before.

    Takes cleaned pitches. Numbers are expected to run from 1 to the highest one present.
    """
    in_order = Window.partitionBy("game_pk").orderBy("at_bat_number", "pitch_number")
    breaks = [F.coalesce(F.col(score) != F.lag(f"post_{score}").over(in_order), F.lit(False)) for score in ("home_score", "away_score")]
    at_bats = pitches.withColumn("score_break", breaks[0] | breaks[1]).groupBy("game_pk", "at_bat_number").agg(
        F.min("game_date").alias("game_date"), F.count("events").alias("outcomes"), F.count_if("score_break").alias("score_breaks"),
        (F.greatest(F.max("pitch_number"), F.lit(0)) - F.count_if(F.col("pitch_number") >= 1)).alias("missing_pitches"))
    games = at_bats.groupBy("game_pk").agg(
        F.min("game_date").alias("game_date"),
        (F.greatest(F.max("at_bat_number"), F.lit(0)) - F.count_if(F.col("at_bat_number") >= 1)).alias("missing_at_bats"),
        F.sum("missing_pitches").alias("missing_pitches"), F.count_if(F.col("outcomes") == 0).alias("missing_outcomes"),
        F.sum("score_breaks").alias("score_breaks"))
    return games.where("missing_at_bats + missing_pitches + missing_outcomes + score_breaks > 0")


INCOMPLETE_GAMES_SQL = f"""
WITH {CLEANED_PITCHES_CTE},
marked AS (
  SELECT *, coalesce(home_score <> lag(post_home_score) OVER w, FALSE) OR coalesce(away_score <> lag(post_away_score) OVER w, FALSE) AS broken
  FROM cleaned WINDOW w AS (PARTITION BY game_pk ORDER BY at_bat_number, pitch_number)
),
at_bats AS (
  SELECT game_pk, at_bat_number, min(game_date) AS game_date, count(events) AS outcomes, count(*) FILTER (broken) AS score_breaks,
         list(pitch_number) AS numbers
  FROM marked GROUP BY ALL
),
games AS (
  SELECT game_pk, min(game_date) AS game_date, list(at_bat_number) AS at_bats,
         CAST(sum(len(list_filter(range(1, list_max(numbers) + 1), lambda x: NOT list_contains(numbers, x)))) AS BIGINT) AS missing_pitches,
         count(*) FILTER (outcomes = 0) AS missing_outcomes, CAST(sum(score_breaks) AS BIGINT) AS score_breaks
  FROM at_bats GROUP BY game_pk
),
counted AS (
  SELECT game_pk, game_date, len(list_filter(range(1, list_max(at_bats) + 1), lambda x: NOT list_contains(at_bats, x))) AS missing_at_bats,
         missing_pitches, missing_outcomes, score_breaks
  FROM games
)
SELECT * FROM counted WHERE missing_at_bats + missing_pitches + missing_outcomes + score_breaks > 0
"""


def player_club_stints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unbroken runs of a player's pitches for one club, as batter and as pitcher, numbered in order of time."""
    # Pitches of a game compress so well that Spark would merge tasks until each sorts millions; a given number is kept.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    used = clean_pitches(landed_pitches(spark, base_dir).repartition(tasks, "game_pk")).where("inning_topbot in ('Top', 'Bot')")
    rows = used.select(*_both_roles("game_date", "game_pk", "at_bat_number", "pitch_number"))

    def runs(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy(*order)
        changed = F.coalesce(F.col("team") != F.lag("team").over(w), F.lit(True))
        return df.withColumn("changed", changed.cast("int")).withColumn("stint", F.sum("changed").over(w))

    game = ["role", "player_id", "game_date", "game_pk"]
    within = runs(rows, game, ["at_bat_number", "pitch_number"]).groupBy(*game, "stint", "team").agg(F.count("*").alias("pitches")) \
        .withColumnRenamed("stint", "part")
    return runs(within.repartition(tasks, "role", "player_id"), ["role", "player_id"], ["game_date", "game_pk", "part"]).groupBy("role", "player_id", "stint", "team").agg(
        F.min("game_date").alias("first_date"), F.max("game_date").alias("last_date"),
        F.count_distinct("game_pk").alias("games"), F.sum("pitches").alias("pitches"))


PLAYER_CLUB_STINTS_SQL = f"""
WITH {CLEANED_PITCHES_CTE}, {CLUBS_CTE},
marked AS (
  SELECT r.role, r.id AS player_id, r.team, game_date, game_pk, at_bat_number, pitch_number,
         CASE WHEN r.team = lag(r.team) OVER (PARTITION BY r.role, r.id ORDER BY game_date, game_pk, at_bat_number, pitch_number)
              THEN 0 ELSE 1 END AS changed
  FROM roles
),
numbered AS (
  SELECT *, CAST(sum(changed) OVER (PARTITION BY role, player_id ORDER BY game_date, game_pk, at_bat_number, pitch_number) AS BIGINT) AS stint
  FROM marked
)
SELECT role, player_id, stint, team, min(game_date) AS first_date, max(game_date) AS last_date,
       count(DISTINCT game_pk) AS games, count(*) AS pitches
FROM numbered GROUP BY role, player_id, stint, team
"""


def pregame_matchups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regular-season games with both starters and both clubs' records before that day.

    Games of the same day don't count, so nothing is known here that wasn't before the game.
    """
    pitches = cleaned_pitches(spark, base_dir, by_game=True)
    games = game_finals(pitches).where("game_type = 'R' and game_year is not null and final_home is not null and final_away is not null")
    at = F.struct("at_bat_number", "pitch_number")
    starters = pitches.groupBy("game_pk").agg(*[
        F.min_by("pitcher", F.when(F.col("inning_topbot") == half, at)).alias(name) for half, name in (("Top", "home_starter"), ("Bot", "away_starter"))])
    scored, allowed = F.col("final_home"), F.col("final_away")
    sides = games.select("game_pk", "game_year", "game_date", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team").alias("team"), (scored > allowed).cast("int").alias("won"), (scored - allowed).alias("diff")),
        F.struct(F.lit("away").alias("side"), F.col("away_team").alias("team"), (allowed > scored).cast("int").alias("won"), (allowed - scored).alias("diff")))))
    earlier = Window.partitionBy("game_year", "team").orderBy(F.unix_date("game_date")).rangeBetween(Window.unboundedPreceding, -1)
    records = sides.select("game_pk", "side", F.struct(
        F.count("*").over(earlier).alias("games"), F.coalesce(F.sum("won").over(earlier), F.lit(0)).alias("wins"),
        F.coalesce(F.sum("diff").over(earlier), F.lit(0)).alias("run_diff")).alias("record"))
    before = records.groupBy("game_pk").agg(*[F.max(F.when(F.col("side") == side, F.col("record"))).alias(side) for side in ("home", "away")])
    return games.join(starters, "game_pk").join(before, "game_pk").select(
        "game_pk", "game_date", "game_year", "home_team", "away_team", "home_starter", "away_starter",
        *[F.col(f"{side}.{c}").cast("long").alias(f"{side}_{c}") for side in ("home", "away") for c in ("games", "wins", "run_diff")],
        F.when(scored != allowed, scored > allowed).alias("home_win"))


def _record_sql(side: str) -> str:
    return ", ".join(
        f"(SELECT {total} FROM sides s WHERE s.team = g.{side}_team AND s.game_year = g.game_year AND s.game_date < g.game_date) AS {side}_{name}"
        for total, name in (("count(*)", "games"), ("coalesce(sum(CAST(won AS INT)), 0)::BIGINT", "wins"), ("coalesce(sum(diff), 0)::BIGINT", "run_diff")))


PREGAME_MATCHUPS_SQL = f"""
WITH {CLEANED_PITCHES_CTE}, {GAME_FINALS_CTE},
games AS (
  SELECT * FROM finals WHERE game_type = 'R' AND game_year IS NOT NULL AND final_home IS NOT NULL AND final_away IS NOT NULL
),
sides AS (
  SELECT game_year, game_date, home_team AS team, final_home > final_away AS won, final_home - final_away AS diff FROM games
  UNION ALL SELECT game_year, game_date, away_team, final_away > final_home, final_away - final_home FROM games
),
starters AS (
  SELECT game_pk, first(pitcher ORDER BY at_bat_number, pitch_number) FILTER (inning_topbot = 'Top') AS home_starter,
         first(pitcher ORDER BY at_bat_number, pitch_number) FILTER (inning_topbot = 'Bot') AS away_starter
  FROM cleaned GROUP BY game_pk
)
SELECT g.game_pk, game_date, game_year, home_team, away_team, home_starter, away_starter, {_record_sql('home')}, {_record_sql('away')},
       CASE WHEN final_home <> final_away THEN final_home > final_away END AS home_win
FROM games g JOIN starters USING (game_pk)
"""


def expected_hits_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits that each batter's and pitcher's batted balls bring on average, beside those they brought.

    A ball's chance is the share of hits among all balls of similar speed and angle. The table of
    those shares has a row per step of speed and angle, however many balls there are.
    """
    batted = cleaned_pitches(spark, base_dir).where(
        "type = 'X' and events is not null and game_year is not null and launch_speed is not null and launch_angle is not null")
    alike = [F.floor(F.col("launch_speed") / SPEED_STEP).alias("speed"), F.floor(F.col("launch_angle") / ANGLE_STEP).alias("angle")]
    balls = batted.select("game_year", *alike, F.col("events").isin(HIT_EVENTS).cast("int").alias("hit"), F.inline(F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(role).alias("player_id")) for role in ("batter", "pitcher")])))
    counts = balls.groupBy("game_year", "role", "player_id", "speed", "angle").agg(F.count("*").alias("balls"), F.sum("hit").alias("hits"))
    chances = batted.groupBy(*alike).agg((F.count_if(F.col("events").isin(HIT_EVENTS)) / F.count("*")).alias("chance"))
    return counts.join(chances, ["speed", "angle"]).groupBy("game_year", "role", "player_id").agg(
        F.sum("balls").alias("batted_balls"), F.sum("hits").alias("hits"), F.sum(F.col("balls") * F.col("chance")).alias("expected_hits"))


EXPECTED_HITS_BOARD_SQL = f"""
WITH {CLEANED_PITCHES_CTE},
balls AS (
  SELECT game_year, batter, pitcher, CAST(events IN ('single', 'double', 'triple', 'home_run') AS INT) AS hit,
         avg(CAST(events IN ('single', 'double', 'triple', 'home_run') AS INT))
           OVER (PARTITION BY floor(launch_speed / 5), floor(launch_angle / 10)) AS chance
  FROM cleaned
  WHERE type = 'X' AND events IS NOT NULL AND game_year IS NOT NULL AND launch_speed IS NOT NULL AND launch_angle IS NOT NULL
)
SELECT game_year, role, player_id, count(*) AS batted_balls, CAST(sum(hit) AS BIGINT) AS hits, sum(chance) AS expected_hits
FROM (SELECT game_year, 'batter' AS role, batter AS player_id, hit, chance FROM balls
      UNION ALL SELECT game_year, 'pitcher', pitcher, hit, chance FROM balls)
GROUP BY game_year, role, player_id
"""
