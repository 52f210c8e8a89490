"""Each query against its SQL statement, run by DuckDB over the same tables."""

import pytest

from dugout.plans import appearances as pa, checks, comparables, game_reports as gr, leaderboards as lb, pitch_reports as pr, players, refresh
from tests.oracle import differences, duckdb_views



def incomplete_games(spark, base):
    return gr.incomplete_games(pr.cleaned_pitches(spark, base, by_game=True))


def similar_distances(spark, base):
    return comparables.similar_batter_seasons(spark, base).select("idfg", "season", "rank", "distance")


CASES = [
    (pr.game_final_scores, pr.GAME_FINAL_SCORES_SQL),
    (pr.team_season_results, pr.TEAM_SEASON_RESULTS_SQL),
    (pr.park_run_factors_from_pitches, pr.PARK_RUN_FACTORS_FROM_PITCHES_SQL),
    (pr.pitcher_season_workload, pr.PITCHER_SEASON_WORKLOAD_SQL),
    (pr.batter_season_from_pitches, pr.BATTER_SEASON_FROM_PITCHES_SQL),
    (pr.pitcher_pitch_mix, pr.PITCHER_PITCH_MIX_SQL),
    (pr.exit_velocity_leaders, pr.EXIT_VELOCITY_LEADERS_SQL),
    (pr.pitcher_velocity_trend, pr.PITCHER_VELOCITY_TREND_SQL),
    (pr.count_state_outcomes, pr.COUNT_STATE_OUTCOMES_SQL),
    (pr.run_expectancy_matrix, pr.RUN_EXPECTANCY_MATRIX_SQL),
    (pr.win_expectancy_table, pr.WIN_EXPECTANCY_TABLE_SQL),
    (pr.game_state_features, pr.GAME_STATE_FEATURES_SQL),
    (pr.pitch_window_filter, pr.PITCH_WINDOW_FILTER_SQL),
    (pr.pitch_dedup_keep_first, pr.PITCH_DEDUP_KEEP_FIRST_SQL),
    (pr.outcome_share_by_season, pr.OUTCOME_SHARE_BY_SEASON_SQL),
    (pr.pitch_coverage_report, pr.PITCH_COVERAGE_REPORT_SQL),
    (pr.pitch_season_audit, pr.PITCH_SEASON_AUDIT_SQL),
    (pr.expected_volume_flags, pr.EXPECTED_VOLUME_FLAGS_SQL),
    (pr.late_landing_report, pr.LATE_LANDING_REPORT_SQL),
    (pr.orphan_player_ids, pr.ORPHAN_PLAYER_IDS_SQL),
    (pr.arsenal_usage_reconcile, pr.ARSENAL_USAGE_RECONCILE_SQL),
    (refresh.season_batting_refresh, refresh.SEASON_BATTING_REFRESH_SQL),
    (refresh.season_pitching_refresh, refresh.SEASON_PITCHING_REFRESH_SQL),
    (refresh.pitcher_grades_refresh, refresh.PITCHER_GRADES_REFRESH_SQL),
    (refresh.expected_stats_refresh, refresh.EXPECTED_STATS_REFRESH_SQL),
    (refresh.pitch_arsenal_refresh, refresh.PITCH_ARSENAL_REFRESH_SQL),
    (refresh.runner_speed_refresh, refresh.RUNNER_SPEED_REFRESH_SQL),
    (refresh.fielding_oaa_refresh, refresh.FIELDING_OAA_REFRESH_SQL),
    (refresh.team_fielding_refresh, refresh.TEAM_FIELDING_REFRESH_SQL),
    (refresh.catcher_refresh, refresh.CATCHER_REFRESH_SQL),
    (refresh.park_factors_refresh, refresh.PARK_FACTORS_REFRESH_SQL),
    (checks.team_code_lookup, checks.TEAM_CODE_LOOKUP_SQL),
    (checks.id_crosswalk_build, checks.ID_CROSSWALK_BUILD_SQL),
    (checks.id_mapping_rate, checks.ID_MAPPING_RATE_SQL),
    (checks.register_conflicts, checks.REGISTER_CONFLICTS_SQL),
    (checks.player_id_coercion, checks.PLAYER_ID_COERCION_SQL),
    (checks.duplicate_key_check, checks.DUPLICATE_KEY_CHECK_SQL),
    (checks.season_span, checks.SEASON_SPAN_SQL),
    (checks.rows_per_season_check, checks.ROWS_PER_SEASON_CHECK_SQL),
    (checks.season_coverage_check, checks.SEASON_COVERAGE_CHECK_SQL),
    (players.fielding_position_leaders, players.FIELDING_POSITION_LEADERS_SQL),
    (players.expected_vs_actual_gap, players.EXPECTED_VS_ACTUAL_GAP_SQL),
    (players.season_over_season_change, players.SEASON_OVER_SEASON_CHANGE_SQL),
    (players.player_season_profile, players.PLAYER_SEASON_PROFILE_SQL),
    (players.batter_woba_projection, players.BATTER_WOBA_PROJECTION_SQL),
    (players.unmapped_player_links, players.UNMAPPED_PLAYER_LINKS_SQL),
    (pa.plate_appearance_form, pa.PLATE_APPEARANCE_FORM_SQL),
    (pa.win_probability_added, pa.WIN_PROBABILITY_ADDED_SQL),
    (pa.park_neutral_batting, pa.PARK_NEUTRAL_BATTING_SQL),
    (lb.batter_exit_velocity_board, lb.BATTER_EXIT_VELOCITY_BOARD_SQL),
    (lb.pitcher_exit_velocity_board, lb.PITCHER_EXIT_VELOCITY_BOARD_SQL),
    (lb.batted_ball_profile, lb.BATTED_BALL_PROFILE_SQL),
    (lb.bat_tracking_board, lb.BAT_TRACKING_BOARD_SQL),
    (lb.platoon_splits, lb.PLATOON_SPLITS_SQL),
    (gr.qualified_players, gr.QUALIFIED_PLAYERS_SQL),
    (gr.player_club_stints, gr.PLAYER_CLUB_STINTS_SQL),
    (gr.pregame_matchups, gr.PREGAME_MATCHUPS_SQL),
    (gr.expected_hits_board, gr.EXPECTED_HITS_BOARD_SQL),
    (similar_distances, comparables.SIMILAR_DISTANCES_SQL),
    (incomplete_games, gr.INCOMPLETE_GAMES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, query, sql, dataset):
    from tests.conftest import data_root

    base = f"{data_root()}/{dataset}"
    got = query(spark, base).toPandas()
    want = duckdb_views(base).sql(sql).df()
    assert differences(got, want) is None
