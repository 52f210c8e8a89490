"""Approximate reports against exact values, within the error they promise."""

from dugout.plans import pitch_reports
from dugout.plans.pitch_sql import CLEANED_PITCHES_CTE
from tests.oracle import duckdb_views


def test_distinct_batters_are_within_their_error(spark, sf001):
    exact = {(p, y): n for p, y, n in duckdb_views(sf001).sql(
        f"WITH {CLEANED_PITCHES_CTE} SELECT pitcher, game_year, count(DISTINCT batter) FROM cleaned "
        "WHERE game_year IS NOT NULL GROUP BY ALL").fetchall()}
    got = {(r.pitcher, r.game_year): r.batters for r in pitch_reports.distinct_batters_approx(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())
