"""Plate appearances in context: recent form, win probability added and park-neutral counts.

Plate appearances are the cleaned pitches that end one, or that start one
where the state before it matters. Reports that use them twice write them
once (``materialize``), so pitches are read and deduplicated a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions import game_state
from dugout.functions.types import nan_to_null
from dugout.plans.pitch_reports import (_BASE_STATE_SQL, HIT_EVENTS, STRIKEOUT_EVENTS, WALK_EVENTS, cleaned_pitches,
                                        plate_appearance_states)
from dugout.plans.pitch_sql import CLEANED_PITCHES_CTE
from dugout.session import materialize
from dugout.sources.tables import PARK_FACTOR_ROWS, read_table

ON_BASE_EVENTS = HIT_EVENTS + WALK_EVENTS + ["hit_by_pitch"]
# Park-neutral counts: the events counted and the park factor that scales them.
NEUTRAL_COUNTS = {
    "singles": (["single"], "pf_1b"),
    "doubles": (["double"], "pf_2b"),
    "triples": (["triple"], "pf_3b"),
    "home_runs": (["home_run"], "pf_hr"),
    "walks": (WALK_EVENTS, "pf_bb"),
    "strikeouts": (STRIKEOUT_EVENTS, "pf_so"),
}


def recent_form(appearances: DataFrame, player: str, days: int) -> DataFrame:
    """Per player and day: plate appearances and on-base share of the ``days`` days before it.

    Appearances are first counted per player and day, so the window slides
    over one row for each day played, however many appearances a player has.
    """
    daily = appearances.groupBy(player, "game_date").agg(
        F.count(F.lit(1)).alias("pa"), F.count_if("reached").alias("reached"))
    before = Window.partitionBy(player).orderBy(F.unix_date("game_date")).rangeBetween(-days, -1)
    pa = F.coalesce(F.sum("pa").over(before), F.lit(0))
    return daily.select(player, "game_date", pa.alias(f"{player}_pa"),
                        F.try_divide(F.sum("reached").over(before), pa).alias(f"{player}_on_base"))


def plate_appearance_form(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Every plate appearance with both players' form as known before its day.

    Nothing of the same day counts, so a model trained on these columns
    sees only what was known before the first pitch.
    """
    pitches = cleaned_pitches(spark, base_dir).where(F.col("events").isNotNull())
    appearances = materialize(pitches.select(
        "game_pk", "at_bat_number", "pitch_number", F.col("game_date").cast("date").alias("game_date"), "batter",
        "pitcher", F.col("events").isin(ON_BASE_EVENTS).alias("reached")), "plate-appearances")
    out = appearances
    for player in ("batter", "pitcher"):
        out = out.join(recent_form(appearances, player, days), [player, "game_date"])
    return out.select("game_pk", "at_bat_number", "pitch_number", "game_date", "batter", "pitcher",
                      "batter_pa", "batter_on_base", "pitcher_pa", "pitcher_on_base")


def _form_sql(player: str) -> str:
    return f"""{player}_form AS (
  SELECT a.game_pk, a.at_bat_number, a.pitch_number, count(b.game_pk) AS pa, avg(b.reached) AS on_base
  FROM pa a LEFT JOIN pa b ON a.{player} = b.{player} AND b.d BETWEEN a.d - 30 AND a.d - 1
  GROUP BY ALL
)"""


PLATE_APPEARANCE_FORM_SQL = f"""
WITH {CLEANED_PITCHES_CTE},
pa AS (
  SELECT game_pk, at_bat_number, pitch_number, CAST(game_date AS DATE) AS d, batter, pitcher,
         CASE WHEN events IN ({", ".join(f"'{e}'" for e in ON_BASE_EVENTS)}) THEN 1.0 ELSE 0.0 END AS reached
  FROM cleaned WHERE events IS NOT NULL
),
{_form_sql('batter')}, {_form_sql('pitcher')}
SELECT game_pk, at_bat_number, pitch_number, pa.d AS game_date, batter, pitcher, b.pa AS batter_pa,
       b.on_base AS batter_on_base, p.pa AS pitcher_pa, p.on_base AS pitcher_on_base
FROM pa JOIN batter_form b USING (game_pk, at_bat_number, pitch_number)
        JOIN pitcher_form p USING (game_pk, at_bat_number, pitch_number)
"""


def win_probability_added(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in win expectancy over each plate appearance, summed per batter and pitcher season.

    The expectancy of a state is the home team's share of wins over all
    games in that state. A game's last state moves to the result itself.
    """
    state = ["inning_bucket", "inning_topbot", "outs_when_up", "lead", "base_state"]
    lead = F.col("home_score") - F.col("away_score")
    states = materialize(plate_appearance_states(cleaned_pitches(spark, base_dir, by_game=True)).select(
        "game_pk", "at_bat_number", "game_year", "batter", "pitcher",
        F.least(F.col("inning"), F.lit(9)).alias("inning_bucket"), "inning_topbot", "outs_when_up",
        F.greatest(F.least(lead, F.lit(5)), F.lit(-5)).alias("lead"), game_state.base_state().alias("base_state"),
        F.col("home_win").cast("double").alias("home_win")), "game-states")
    expectancy = states.groupBy(*state).agg(F.avg("home_win").alias("expectancy"))
    later = F.lead("expectancy").over(Window.partitionBy("game_pk").orderBy("at_bat_number"))
    change = F.coalesce(later, F.col("home_win")) - F.col("expectancy")
    changes = states.join(expectancy, state).withColumn("change", change).where(F.col("game_year").isNotNull())
    batting = F.when(F.col("inning_topbot") == "Bot", F.col("change")).otherwise(-F.col("change"))
    roles = F.explode(F.array(
        F.struct(F.lit("batter").alias("role"), F.col("batter").alias("player_id"), batting.alias("change")),
        F.struct(F.lit("pitcher").alias("role"), F.col("pitcher").alias("player_id"), (-batting).alias("change"))))
    return changes.select("game_year", roles.alias("r")).groupBy("game_year", "r.role", "r.player_id").agg(
        F.count(F.lit(1)).alias("pa"), F.sum("r.change").alias("wpa"))


WIN_PROBABILITY_ADDED_SQL = f"""
WITH {CLEANED_PITCHES_CTE},
g AS (SELECT game_pk, max(post_home_score) AS fh, max(post_away_score) AS fa FROM cleaned GROUP BY game_pk),
s AS (
  SELECT c.*, CASE WHEN fh > fa THEN 1.0 ELSE 0.0 END AS won,
         avg(CASE WHEN fh > fa THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY least(inning, 9), inning_topbot, outs_when_up,
             least(greatest(home_score - away_score, -5), 5), {_BASE_STATE_SQL}) AS e
  FROM cleaned c JOIN g ON c.game_pk = g.game_pk
  WHERE pitch_number = 1 AND inning IS NOT NULL AND inning_topbot IS NOT NULL AND outs_when_up IS NOT NULL
    AND home_score IS NOT NULL AND away_score IS NOT NULL AND fh <> fa
),
d AS (
  SELECT *, (coalesce(lead(e) OVER (PARTITION BY game_pk ORDER BY at_bat_number), won) - e)
            * CASE WHEN inning_topbot = 'Bot' THEN 1 ELSE -1 END AS gain FROM s
)
SELECT game_year, 'batter' AS role, batter AS player_id, count(*) AS pa, sum(gain) AS wpa
FROM d WHERE game_year IS NOT NULL GROUP BY ALL
UNION ALL
SELECT game_year, 'pitcher', pitcher, count(*), -sum(gain) FROM d WHERE game_year IS NOT NULL GROUP BY ALL
"""


def park_neutral_batting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each batter season's hits, walks and strikeouts as if played in neutral parks.

    Events are counted per batter, season and park first, so only those
    counts meet the park factors. A park without a usable factor is neutral.
    """
    pitches = cleaned_pitches(spark, base_dir).where(F.col("events").isNotNull() & F.col("game_year").isNotNull())
    counts = pitches.groupBy("batter", "game_year", "home_team").agg(F.count(F.lit(1)).alias("pa"), *[
        F.count_if(F.col("events").isin(events)).alias(name) for name, (events, _) in NEUTRAL_COUNTS.items()])
    factors = nan_to_null(read_table(spark, base_dir, PARK_FACTOR_ROWS)).groupBy(
        F.col("season").alias("game_year"), F.col("team").alias("home_team")).agg(*[
            F.avg(F.when(F.col(factor) > 0, F.col(factor))).alias(factor) for _, factor in NEUTRAL_COUNTS.values()])
    return counts.join(factors, ["game_year", "home_team"], "left").groupBy("batter", "game_year").agg(
        F.sum("pa").alias("pa"), *[F.sum(F.col(name) * 100.0 / F.coalesce(F.col(factor), F.lit(100.0))).alias(name)
                                   for name, (_, factor) in NEUTRAL_COUNTS.items()])


def _neutral_sql(name: str) -> str:
    events, factor = NEUTRAL_COUNTS[name]
    listed = ", ".join(f"'{e}'" for e in events)
    return f"coalesce(sum(100.0 / coalesce({factor}, 100)) FILTER (WHERE events IN ({listed})), 0) AS {name}"


PARK_NEUTRAL_BATTING_SQL = f"""
WITH {CLEANED_PITCHES_CTE},
f AS (
  SELECT season, team, {", ".join(f"avg({c}) FILTER (WHERE {c} > 0) AS {c}" for _, c in NEUTRAL_COUNTS.values())}
  FROM park_factor_rows GROUP BY season, team
)
SELECT batter, game_year, count(*) AS pa, {", ".join(_neutral_sql(n) for n in NEUTRAL_COUNTS)}
FROM cleaned LEFT JOIN f ON game_year = f.season AND home_team = f.team
WHERE events IS NOT NULL AND game_year IS NOT NULL GROUP BY batter, game_year
"""
