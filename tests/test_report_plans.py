"""How reports on all pitches are planned, so that what a task holds and what is shuffled stay small."""

import pytest

from dugout.plans import game_reports, pitch_reports


@pytest.fixture
def plan(spark, sf001, capsys):
    def text(report) -> str:
        report(spark, sf001).explain()
        return capsys.readouterr().out
    return text


def test_distinct_batters_use_sketches_that_grow(plan):
    found = plan(pitch_reports.distinct_batters_approx)
    assert "hll_sketch_agg" in found and "approx_count_distinct" not in found


def test_revisions_shuffle_hashes_not_rows(plan):
    found = plan(pitch_reports.pitch_revision_report)
    assert "Join" not in found and found.count("Exchange hashpartitioning") == 1


def test_repeated_pitches_are_removed_game_by_game(plan):
    assert plan(pitch_reports.pitch_dedup_keep_first).count("Exchange hashpartitioning(game_pk#") == 1


def test_workload_counts_nothing_distinct_over_a_season(plan):
    assert "Expand" not in plan(pitch_reports.pitcher_season_workload)


def test_stints_keep_their_number_of_tasks(plan):
    found = plan(game_reports.player_club_stints)
    assert found.count("Exchange hashpartitioning") == found.count("REPARTITION_BY_NUM") == 2
