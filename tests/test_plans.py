"""The physical plans: broadcast of the crosswalk, pushed filters, pruned columns, no Python."""

import contextlib
import io

from dugout.plans import pitch_reports, refresh
from dugout.sources.tables import PITCH_EVENTS, read_table
from tests.conftest import data_root


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_crosswalk_join_is_broadcast(spark):
    text = plan(refresh.season_stats_frame(spark, f"{data_root()}/sf0.01", "season_batting"))
    assert "BroadcastHashJoin" in text


def test_reports_read_only_needed_columns(spark):
    text = plan(pitch_reports.pitcher_season_workload(spark, f"{data_root()}/sf0.01"))
    scan = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert scan and all("des:" not in line and "player_name" not in line for line in scan)


def test_game_reports_shuffle_pitches_once(spark):
    base = f"{data_root()}/sf0.01"
    for df, shuffles in ((pitch_reports.game_final_scores(spark, base), 1),
                         # The second one carries a row per base-out state and task.
                         (pitch_reports.run_expectancy_matrix(spark, base), 2)):
        text = plan(df).split("(1) Scan")[0]
        assert text.count("Exchange (") == shuffles, text
