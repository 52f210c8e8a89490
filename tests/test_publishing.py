import os

import pytest

from dugout.functions.names import sanitize_columns
from dugout.plans.leaderboards import batter_exit_velocity_board
from dugout.operators.quality import Expectations
from dugout.plans import publishing
from dugout.plans.publishing import STAGED_BOARDS, publish_staged, publish_together, stage_tables, weekly_refresh_all
from dugout.plans.refresh import ValidationFailed
from dugout.sources import tables as tb
from dugout.sources.warehouse import Warehouse
from tests.conftest import data_root

COMPUTED = {"sc_batter_exitvelo", "sc_pitcher_exitvelo", "sc_batted_ball", "sc_bat_tracking"}


def test_empty_staged_file_keeps_old_table(spark, tmp_path):
    base = f"{data_root()}/odd"
    wh = Warehouse.fresh(spark, prefix="p")
    frames = {n: tb.read_table(spark, base, n) for n in STAGED_BOARDS}
    old = frames[tb.CATCHER_FRAMING]
    wh.replace(sanitize_columns(old), tb.CATCHER_FRAMING, sanitize=False)
    frames[tb.CATCHER_FRAMING] = old.limit(0)
    staged = stage_tables(frames, str(tmp_path))
    staged["absent_board"] = (str(tmp_path / "absent.csv"), old.schema)
    got = {r.table_name: (r.published, r.rows) for r in publish_staged(spark, staged, wh).collect()}
    assert got[tb.CATCHER_FRAMING] == (False, old.count())
    assert got["absent_board"] == (False, 0)
    for name in (tb.RUNNER_SPEED, tb.FIELDING_OAA, tb.CATCHER_POPTIME):
        src = tb.read_table(spark, base, name)
        assert got[name] == (True, src.count())
        stored = wh.read(name).select(*src.columns)
        assert stored.exceptAll(src).count() == 0 and src.exceptAll(stored).count() == 0


def test_weekly_refresh_publishes_every_table(spark):
    base = f"{data_root()}/sf0.01"
    wh = Warehouse.fresh(spark, prefix="w")
    report = weekly_refresh_all(spark, base, wh).collect()
    tables = {r.table_name: r for r in report if not r.is_total}
    assert list(tables) == sorted(wh.tables())
    assert {"fg_batting", "oaa", "park_factors", *COMPUTED} <= set(tables)
    for name, row in tables.items():
        stored = wh.read(name)
        assert (row.rows, row.columns) == (stored.count(), len(stored.columns))
        assert row.size_bytes > 0 and row.passed is not None
    assert report[-1].is_total and report[-1].rows == sum(r.rows for r in tables.values())
    board = wh.read("sc_batter_exitvelo").withColumnRenamed("season", "game_year")
    want = batter_exit_velocity_board(spark, base).select(board.columns)
    assert board.count() == want.count()
    assert board.select("game_year", "player_id", "bbe").exceptAll(want.select("game_year", "player_id", "bbe")).isEmpty()


def test_weekly_refresh_without_pitches_leaves_their_boards_out(spark, tmp_path):
    for f in os.listdir(f"{data_root()}/odd"):
        if f != "pitch_events.parquet":
            os.symlink(f"{data_root()}/odd/{f}", tmp_path / f)
    wh = Warehouse.fresh(spark, prefix="w")
    assert weekly_refresh_all(spark, str(tmp_path), wh).count() == len(wh.tables()) + 1
    assert not COMPUTED & set(wh.tables())


def test_strict_failure_of_a_late_table_leaves_all_tables_alone(spark, monkeypatch):
    base, wh = f"{data_root()}/sf0.01", Warehouse.fresh(spark, prefix="w")
    monkeypatch.setattr(publishing, "WEEKLY_REFRESHES", publishing.WEEKLY_REFRESHES[4:6])
    wh.replace(spark.createDataFrame([(1,)], "old long"), "sc_pitcher_arsenal")

    def wanting(*args, **options):
        raise ValidationFailed("made to fail for the test")

    publishing.WEEKLY_REFRESHES.append(wanting)
    with pytest.raises(ValidationFailed):
        weekly_refresh_all(spark, base, wh, strict=True)
    assert wh.tables() == ["sc_pitcher_arsenal"] and wh.read("sc_pitcher_arsenal").columns == ["old"]


def test_tables_published_together_or_not_at_all(spark):
    wh = Warehouse.fresh(spark, prefix="w")
    expect = Expectations(expected_seasons=(2020, 2021), min_rows_per_season=1)
    good = spark.createDataFrame([(1, 2020), (2, 2021), (2, 2021)], "player_id long, season long")
    got = {r.table_name: r[1:] for r in publish_together(wh, {"a": good, "b": good.where("season = 2020")}, expect).collect()}
    assert got == {"a": (True, False, 0, None), "b": (False, False, 0, None)}
    got = {r.table_name: r[1:] for r in publish_together(wh, {"a": good, "b": good}, expect).collect()}
    assert got == {"a": (True, True, 3, 2021), "b": (True, True, 3, 2021)}
