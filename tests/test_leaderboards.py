"""Leaderboards with their minimums lowered, so every player-season is compared."""

from datetime import date

import pytest

from dugout.plans import leaderboards as lb, refresh
from dugout.plans.game_reports import qualified_players
from tests.conftest import data_root
from tests.oracle import differences, duckdb_views


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("board, sql", [
    (lb.batter_exit_velocity_board, lb.BATTER_EXIT_VELOCITY_BOARD_SQL),
    (lb.pitcher_exit_velocity_board, lb.PITCHER_EXIT_VELOCITY_BOARD_SQL),
])
def test_exit_velocity_every_player(spark, board, sql, dataset):
    base = f"{data_root()}/{dataset}"
    got = board(spark, base, min_bbe=1).toPandas()
    want = duckdb_views(base).sql(sql.replace(">= 50", ">= 1")).df()
    assert len(got) > 100
    assert differences(got, want) is None


def test_shares_sum_to_whole(spark, sf001):
    rows = lb.batted_ball_profile(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.gb_pct + r.ld_pct + r.fb_pct + r.pu_pct == pytest.approx(100.0)


def test_minimums_only_remove_players(spark, sf001):
    every = lb.bat_tracking_board(spark, sf001).toPandas()
    some = lb.bat_tracking_board(spark, sf001, min_swings=5).toPandas()
    assert set(some.player_id) <= set(every.player_id)
    assert (some.swings >= 5).all()
    assert len(every[every.swings >= 5]) == len(some)
    assert every.game_year.min() >= lb.BAT_TRACKING_FIRST_SEASON


def test_qualified_players_follow_the_games_their_club_played(spark, tmp_path):
    # Made-up pitches of a season of ten games: player 1 bats 21 times, player 2 20 times; pitchers 7 and 8 alternate.
    rows = [(g, ab, 1, date(2024, 5, 1 + g), 2024, "R", "Top", "HOM", "AWY", 1 if ab <= 2 or (g, ab) == (0, 3) else 2,
             7 + g % 2, "single", "X", 90.0, 10.0, 100.0, g * 10 + ab) for g in range(10) for ab in range(1, 5)]
    rows.append((9, 5, 1, date(2024, 5, 10), 2024, "R", "Top", "HOM", "AWY", 2, 7, "single", "X", 90.0, 10.0, 100.0, 99))
    spark.createDataFrame(rows, "game_pk long, at_bat_number long, pitch_number long, game_date date, game_year long, game_type string, "
                          "inning_topbot string, home_team string, away_team string, batter long, pitcher long, events string, type string, "
                          "launch_speed double, launch_angle double, hit_distance_sc double, landing_seq long").write.parquet(f"{tmp_path}/pitch_events.parquet")
    got = {(r.role, r.player_id): (r.pa, r.team, r.team_games, r.qualified) for r in qualified_players(spark, str(tmp_path)).collect()}
    assert got == {("batter", 1): (21, "AWY", 10, True), ("batter", 2): (20, "AWY", 10, False),
                   ("pitcher", 7): (21, "HOM", 10, True), ("pitcher", 8): (20, "HOM", 10, True)}
    board = lb.batter_exit_velocity_board(spark, str(tmp_path), min_bbe="qualified")
    assert [(r.player_id, r.bbe) for r in board.collect()] == [(1, 21)]


def test_refresh_minimums_are_off_unless_given(spark, sf001):
    every = refresh.expected_stats_refresh(spark, sf001)
    some = refresh.expected_stats_refresh(spark, sf001, min_pa=300)
    assert 0 < some.count() == every.where("pa >= 300").count() < every.count()
    catchers = refresh.catcher_frame(spark, sf001, min_throws=10)
    assert catchers.where("pop_2b_sba_count < 10").isEmpty()
