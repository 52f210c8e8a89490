from pyspark.sql import functions as F

from dugout.operators.crosswalk import build_crosswalk, map_to_league_ids, mapping_rate
from dugout.operators.fielding import clean_player_ids, merge_catchers, team_oaa
from dugout.operators.pitches import keep_first


def test_crosswalk_latest_entry_wins(spark):
    reg = spark.createDataFrame([(1, 100, 1), (2, 200, 2), (2, 201, 3), (2, None, 4), (3, None, 5), (None, 400, 6)],
                                "key_fangraphs long, key_mlbam long, register_seq long")
    cw = build_crosswalk(reg)
    stats = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e")], "idfg long, name string")
    mapped = map_to_league_ids(stats, cw)
    assert mapped.columns == ["fg_id", "name", "player_id"]
    assert sorted((r.fg_id, r.player_id) for r in mapped.collect()) == [(1, 100), (2, 201)]
    rate = mapping_rate(stats, cw).first()
    assert (rate.matched, rate.total, rate.pct) == (2, 5, 40.0)


def test_team_aggregate(spark):
    rows = [("Guardians", 2021, 5), ("Guardians", 2021, -2), ("Guardians", 2021, None), ("Indians", 2021, 4),
            ("Expos", 2021, None), ("---", 2021, 9), (None, 2021, 7), ("Guardians", None, 3)]
    df = spark.createDataFrame(rows, "display_team_name string, season long, outs_above_average long")
    got = {r.team_name: tuple(r)[1:] for r in team_oaa(df).collect()}
    assert got == {"Guardians": (2021, 3, 1.5, 2, "CLE"), "Indians": (2021, 4, 4.0, 1, "CLE"),
                   "Expos": (2021, 0, None, 0, None)}


def test_catcher_merge(spark):
    pop = spark.createDataFrame([("1", 2021, 10), ("2", 2021, 20), ("x", 2021, 5)], "player_id string, season long, n long")
    fr = spark.createDataFrame([("2", 2021, 7), ("3.0", 2021, 8)], "player_id string, season long, n long")
    pop, fr = clean_player_ids(pop), clean_player_ids(fr)
    out = merge_catchers(pop, fr)
    assert out.columns == ["player_id", "season", "n", "fr_n"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2021, 10, None), (2, 2021, 20, 7), (3, 2021, None, 8)]
    alone = merge_catchers(pop.limit(0), fr, poptime_empty=True)
    assert alone.columns == ["player_id", "season", "n"]


def test_keep_first_lowest_landing(spark):
    rows = [(1, 1, 1, 5, "late"), (1, 1, 1, 2, "first"), (1, 1, 2, 3, "only"), (None, 1, 1, 9, "n1"), (None, 1, 1, 4, "n0")]
    df = spark.createDataFrame(rows, "game_pk long, at_bat_number long, pitch_number long, landing_seq long, v string")
    got = sorted(r.v for r in keep_first(df).collect())
    assert got == ["first", "n0", "only"]
