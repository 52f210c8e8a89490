"""Player-level reports joining season statistics, boards and fielding.

Every side of a join is first reduced to one row per join key, so joins
never multiply rows, and rankings run over aggregated rows (bounded by the
number of players) rather than over raw events.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.names import person_key
from dugout.functions.types import nan_to_null
from dugout.operators.crosswalk import build_crosswalk, map_to_league_ids
from dugout.operators.fielding import clean_player_ids
from dugout.plans import refresh
from dugout.sources import tables as tb


def best_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Exact repeats removed, then per key the row with the highest pa, then war."""
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("pa"), F.desc_nulls_last("war"))
    return df.dropDuplicates().withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def fielding_position_leaders(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """Top fielders by summed outs above average for each season and position."""
    f = clean_player_ids(tb.read_table(spark, base_dir, tb.FIELDING_OAA))
    f = f.where(F.col("year").isNotNull() & F.col("outs_above_average").isNotNull())
    per_player = f.groupBy("player_id", F.col("year").alias("season"), "position").agg(
        F.sum("outs_above_average").alias("oaa"))
    w = Window.partitionBy("season", "position").orderBy(F.desc("oaa"), F.asc("player_id"))
    ranked = per_player.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("season", "position", "rank", "player_id", "oaa")


FIELDING_POSITION_LEADERS_SQL = f"""
WITH p AS (
  SELECT {refresh.sql_parse_id('player_id')} AS player_id, year AS season, position, sum(outs_above_average) AS oaa
  FROM fielding_oaa
  WHERE {refresh.sql_parse_id('player_id')} IS NOT NULL AND year IS NOT NULL AND outs_above_average IS NOT NULL
  GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY season, position ORDER BY oaa DESC, player_id) AS rank FROM p)
SELECT season, position, rank, player_id, oaa FROM r WHERE rank <= 5
"""


def expected_vs_actual_gap(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Largest and smallest gaps between actual and expected wOBA per board and season."""
    e = tb.read_table(spark, base_dir, tb.EXPECTED_STATS).where(
        F.col("woba").isNotNull() & F.col("est_woba").isNotNull())
    e = e.select("board", "season", "player_id", (F.col("woba") - F.col("est_woba")).alias("gap"))
    over = Window.partitionBy("board", "season").orderBy(F.desc("gap"), F.asc("player_id"))
    under = Window.partitionBy("board", "season").orderBy(F.asc("gap"), F.asc("player_id"))
    ranked = e.select("*", F.row_number().over(over).alias("r_over"), F.row_number().over(under).alias("r_under"))
    out_over = ranked.where(F.col("r_over") <= top).select(
        "board", "season", F.lit("over").alias("direction"), F.col("r_over").cast("bigint").alias("rank"),
        "player_id", "gap")
    out_under = ranked.where(F.col("r_under") <= top).select(
        "board", "season", F.lit("under").alias("direction"), F.col("r_under").cast("bigint").alias("rank"),
        "player_id", "gap")
    return out_over.unionByName(out_under)


EXPECTED_VS_ACTUAL_GAP_SQL = """
WITH e AS (SELECT board, season, player_id, woba - est_woba AS gap FROM expected_stats
           WHERE woba IS NOT NULL AND est_woba IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY board, season ORDER BY gap DESC, player_id) AS r_over,
                row_number() OVER (PARTITION BY board, season ORDER BY gap ASC, player_id) AS r_under FROM e)
SELECT board, season, 'over' AS direction, r_over AS rank, player_id, gap FROM r WHERE r_over <= 10
UNION ALL
SELECT board, season, 'under', r_under, player_id, gap FROM r WHERE r_under <= 10
"""


def season_over_season_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change in wOBA and WAR from each batter's previous season played."""
    b = best_row_per_key(tb.read_table(spark, base_dir, tb.SEASON_BATTING), ["idfg", "season"])
    w = Window.partitionBy("idfg").orderBy("season")
    b = b.select("idfg", "season", F.lag("season").over(w).alias("prev_season"),
                 (F.col("woba") - F.lag("woba").over(w)).alias("woba_change"),
                 (F.col("war") - F.lag("war").over(w)).alias("war_change"))
    return b.where(F.col("prev_season").isNotNull())


SEASON_OVER_SEASON_CHANGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM season_batting),
b AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY idfg, season
                                                 ORDER BY pa DESC NULLS LAST, war DESC NULLS LAST) = 1),
c AS (SELECT idfg, season, lag(season) OVER w AS prev_season, woba - lag(woba) OVER w AS woba_change,
             war - lag(war) OVER w AS war_change
      FROM b WINDOW w AS (PARTITION BY idfg ORDER BY season))
SELECT * FROM c WHERE prev_season IS NOT NULL
"""


def player_season_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per batter season: batting, sprint speed, fielding and expected wOBA by league ID."""
    batting = map_to_league_ids(tb.read_table(spark, base_dir, tb.SEASON_BATTING), refresh.crosswalk(spark, base_dir))
    base = best_row_per_key(batting, ["player_id", "season"]).select("player_id", "season", "pa", "woba", "war")
    speed = clean_player_ids(tb.read_table(spark, base_dir, tb.RUNNER_SPEED)).groupBy("player_id", "season").agg(
        F.avg("sprint_speed").alias("sprint_speed"))
    oaa = clean_player_ids(tb.read_table(spark, base_dir, tb.FIELDING_OAA)).groupBy(
        "player_id", F.col("year").alias("season")).agg(F.sum("outs_above_average").alias("oaa"))
    est = tb.read_table(spark, base_dir, tb.EXPECTED_STATS).where(F.col("board") == "batter").groupBy(
        "player_id", "season").agg(F.avg("est_woba").alias("est_woba"))
    keys = ["player_id", "season"]
    out = base.join(speed, keys, "left").join(oaa, keys, "left").join(est, keys, "left")
    return out.select("player_id", "season", "pa", "woba", "war", "sprint_speed", "oaa", "est_woba")


PLAYER_SEASON_PROFILE_SQL = f"""
WITH {refresh.CROSSWALK_SQL_CTE},
m AS (SELECT DISTINCT s.* EXCLUDE (idfg), cw.player_id FROM season_batting s JOIN cw ON s.idfg = cw.fg_id),
b AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY player_id, season
                                                 ORDER BY pa DESC NULLS LAST, war DESC NULLS LAST) = 1),
sp AS (SELECT {refresh.sql_parse_id('player_id')} AS player_id, season, avg(sprint_speed) AS sprint_speed
       FROM runner_speed WHERE {refresh.sql_parse_id('player_id')} IS NOT NULL GROUP BY ALL),
o AS (SELECT {refresh.sql_parse_id('player_id')} AS player_id, year AS season, sum(outs_above_average) AS oaa
      FROM fielding_oaa WHERE {refresh.sql_parse_id('player_id')} IS NOT NULL GROUP BY ALL),
e AS (SELECT player_id, season, avg(est_woba) AS est_woba FROM expected_stats WHERE board = 'batter' GROUP BY ALL)
SELECT b.player_id, b.season, b.pa, b.woba, b.war, sp.sprint_speed, o.oaa, e.est_woba
FROM b LEFT JOIN sp ON b.player_id = sp.player_id AND b.season = sp.season
       LEFT JOIN o ON b.player_id = o.player_id AND b.season = o.season
       LEFT JOIN e ON b.player_id = e.player_id AND b.season = e.season
"""


# Weight of a plate appearance one, two and three seasons before the projected one.
PROJECTION_WEIGHTS = {1: 5, 2: 4, 3: 3}
# League-average weight mixed into every projection; it decides for batters with little history.
LEAGUE_WEIGHT = 1200


def batter_woba_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each batter's projected wOBA from the three seasons before, drawn towards the league's.

    Past projections stand beside what happened, up to one season beyond the
    last one played.
    """
    rows = nan_to_null(tb.read_table(spark, base_dir, tb.SEASON_BATTING))
    rows = rows.where(F.col("woba").isNotNull() & (F.col("pa") > 0)).dropDuplicates(["idfg", "season"]).select(
        F.col("idfg").alias("fg_id"), "season", "pa", "woba")
    league = rows.groupBy("season").agg((F.sum(F.col("pa") * F.col("woba")) / F.sum("pa")).alias("league"))
    ahead = F.explode(F.array(*[F.struct(F.lit(years).alias("years"), F.lit(w).alias("weight"))
                                for years, w in PROJECTION_WEIGHTS.items()])).alias("a")
    history = rows.join(league, "season").select("*", ahead).select(
        "fg_id", (F.col("season") + F.col("a.years")).alias("season"), (F.col("pa") * F.col("a.weight")).alias("w"),
        "woba", "league")
    history = history.where(F.col("season") <= rows.agg(F.max("season") + 1).scalar())
    weight = F.sum("w")
    mean = F.sum(F.col("w") * F.col("league")) / weight
    projected = (F.sum(F.col("w") * F.col("woba")) + LEAGUE_WEIGHT * mean) / (weight + LEAGUE_WEIGHT)
    projections = history.groupBy("fg_id", "season").agg(weight.alias("weight"), projected.alias("projected_woba"))
    actual = rows.select("fg_id", "season", F.col("woba").alias("actual_woba"))
    return projections.join(actual, ["fg_id", "season"], "left")


BATTER_WOBA_PROJECTION_SQL = """
WITH r AS (SELECT idfg AS fg_id, season, any_value(pa) AS pa, any_value(woba) AS woba FROM season_batting
           WHERE woba IS NOT NULL AND lower(CAST(woba AS VARCHAR)) NOT LIKE '%nan%' AND pa > 0 GROUP BY idfg, season),
l AS (SELECT season, sum(woba * pa) / sum(pa) AS league FROM r GROUP BY season),
h AS (SELECT fg_id, r.season + y AS season, pa * (6 - y) AS w, woba, league
      FROM r JOIN l USING (season), (VALUES (1), (2), (3)) AS t(y)
      WHERE r.season + y <= (SELECT max(season) + 1 FROM r)),
p AS (SELECT fg_id, season, CAST(sum(w) AS BIGINT) AS weight,
             (sum(w * woba) + 1200 * sum(w * league) / sum(w)) / (sum(w) + 1200) AS projected_woba
      FROM h GROUP BY fg_id, season)
SELECT p.*, r.woba AS actual_woba FROM p LEFT JOIN r USING (fg_id, season)
"""


def unmapped_player_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """League IDs proposed for players whose stats ID the register doesn't link.

    A candidate is a register entry without stats ID that bears one of the
    player's names and was active in all their seasons. Only a single
    candidate is proposed; the number of candidates tells the other cases.
    """
    register = nan_to_null(tb.read_table(spark, base_dir, tb.PLAYER_REGISTER))
    stats = reduce(DataFrame.unionByName, [
        tb.read_table(spark, base_dir, t).select(F.col("idfg").alias("fg_id"), "season", "name")
        for t in (tb.SEASON_BATTING, tb.SEASON_PITCHING)])
    unmapped = stats.join(build_crosswalk(register), "fg_id", "left_anti").groupBy("fg_id").agg(
        F.count(F.lit(1)).alias("season_rows"), F.min("season").alias("first"), F.max("season").alias("last"),
        F.collect_set(person_key("name")).alias("names"))
    league_id = F.col("key_mlbam").isNotNull()
    linked = register.where(league_id & F.col("key_fangraphs").isNotNull()).select("key_mlbam")
    free = register.where(league_id & F.col("key_fangraphs").isNull()).join(linked, "key_mlbam", "left_anti").select(
        "key_mlbam", person_key(F.concat("name_first", F.lit(" "), "name_last")).alias("name"),
        "mlb_played_first", "mlb_played_last")
    active = (F.coalesce(F.col("mlb_played_first") <= F.col("first"), F.lit(True))
              & F.coalesce(F.col("mlb_played_last") >= F.col("last"), F.lit(True)))
    found = unmapped.select("fg_id", "first", "last", F.explode("names").alias("name")).join(free, "name").where(active)
    found = found.groupBy("fg_id").agg(F.count_distinct("key_mlbam").alias("candidates"),
                                       F.min("key_mlbam").alias("player_id"))
    return unmapped.join(found, "fg_id", "left").select(
        "fg_id", "season_rows", F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("player_id")).alias("player_id"))


SQL_PERSON_KEY = "trim(regexp_replace(strip_accents(lower({})), '\\s+', ' ', 'g'))"

UNMAPPED_PLAYER_LINKS_SQL = f"""
WITH s AS (SELECT idfg AS fg_id, season, name FROM season_batting
           UNION ALL SELECT idfg, season, name FROM season_pitching),
linked AS (SELECT * FROM player_register WHERE key_fangraphs IS NOT NULL AND key_mlbam IS NOT NULL),
u AS (SELECT * FROM s WHERE fg_id NOT IN (SELECT key_fangraphs FROM linked)),
p AS (SELECT fg_id, count(*) AS season_rows, min(season) AS lo, max(season) AS hi FROM u GROUP BY fg_id),
free AS (SELECT *, {SQL_PERSON_KEY.format("name_first || ' ' || name_last")} AS person FROM player_register
         WHERE key_fangraphs IS NULL AND key_mlbam IS NOT NULL AND key_mlbam NOT IN (SELECT key_mlbam FROM linked)),
c AS (SELECT p.fg_id, count(DISTINCT key_mlbam) AS n, min(key_mlbam) AS id
      FROM p JOIN (SELECT DISTINCT fg_id, {SQL_PERSON_KEY.format("name")} AS person FROM u) n USING (fg_id)
             JOIN free USING (person)
      WHERE (mlb_played_first IS NULL OR isnan(mlb_played_first) OR mlb_played_first <= lo)
        AND (mlb_played_last IS NULL OR isnan(mlb_played_last) OR mlb_played_last >= hi)
      GROUP BY p.fg_id)
SELECT fg_id, season_rows, coalesce(n, 0) AS candidates, CASE WHEN n = 1 THEN id END AS player_id
FROM p LEFT JOIN c USING (fg_id)
"""
