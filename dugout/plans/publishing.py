"""Publishing staged files, copying and summarizing warehouse tables."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from dugout.functions.names import sanitize_columns
from dugout.operators.quality import Expectations, validation_findings, verdict_passes
from dugout.plans import leaderboards, pitch_load, refresh
from dugout.session import scratch_root
from dugout.sources import tables as tb
from dugout.sources.staging import read_staged_csv, stage_csv
from dugout.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGED_BOARDS = [tb.RUNNER_SPEED, tb.FIELDING_OAA, tb.CATCHER_POPTIME, tb.CATCHER_FRAMING]


def staging_folder(spark: SparkSession) -> str:
    return f"{scratch_root(spark)}/staging_{uuid.uuid4().hex[:10]}"


def stage_tables(frames: dict[str, DataFrame], staging_dir: str) -> dict[str, tuple[str, T.StructType]]:
    """Stage each frame as a CSV folder; returns where each went and its declared schema."""
    staged = {}
    for name, df in frames.items():
        path = f"{staging_dir}/{name}.csv"
        stage_csv(df, path)
        staged[name] = (path, df.schema)
    return staged


def publish_staged(spark: SparkSession, staged: dict[str, tuple[str, T.StructType]], wh: Warehouse) -> DataFrame:
    """Publish every staged file as a table; absent or empty files leave the old table as it was.

    Returns one row per table: whether it was published and its rows after
    the run (0 when no table exists).
    """
    results = []
    for name, (path, schema) in staged.items():
        try:
            df = read_staged_csv(spark, path, schema)
            empty = df.isEmpty()
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            df, empty = None, True
        if not empty:
            wh.replace(sanitize_columns(df), name, sanitize=False)
        rows = wh.read(name).count() if wh.exists(name) else 0
        results.append((name, not empty, rows))
    return spark.createDataFrame(results, "table_name string, published boolean, rows bigint")


def publish_together(wh: Warehouse, frames: dict[str, DataFrame], expect: Expectations) -> DataFrame:
    """Publish all tables as one release if every one passes validation; otherwise none changes.

    Returns one row per table: whether it passed, whether the release was
    published, and the rows and last season that readers find now.
    """
    passed = {}
    for name, frame in frames.items():
        findings = validation_findings(frame, name, expect).cache()
        for row in findings.where("severity = 'fail'").collect():
            log.warning("validation %s %s %s observed=%s", *row[:4])
        wh.findings[name], passed[name] = findings, verdict_passes(findings)
    published = all(passed.values())
    if published:
        with wh.release():
            for name, frame in frames.items():
                wh.replace(frame, name)
    results = []
    for name, frame in frames.items():
        season = expect.season_column(frame.columns)
        now = wh.read(name).agg(F.count(F.lit(1)), F.max(season)).first() if wh.exists(name) else (0, None)
        results.append((name, passed[name], published, *now))
    return wh.spark.createDataFrame(results, "table_name string, passed boolean, published boolean, rows bigint, last_season bigint")


def publish_landed_pitches(spark: SparkSession, base_dir: str, wh: Warehouse, table: str = "statcast_pitches") -> None:
    landed = tb.read_table(spark, base_dir, tb.PITCH_EVENTS)
    wh.replace(landed.hint("rebalance", "game_year"), table, partition_by=["game_year"], sanitize=False)


def verified_table_copy(spark: SparkSession, base_dir: str, source: str = "statcast_pitches",
                        target: str = "statcast_pitches_copy", force: bool = False, dry_run: bool = False,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the landed pitches, then copy that table under guards and verify its row count."""
    wh = warehouse or Warehouse.fresh(spark)
    if not wh.exists(source):
        publish_landed_pitches(spark, base_dir, wh, source)
    return wh.copy(source, target, force=force, dry_run=dry_run)


def post_load_check(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish batting, fielding and park factors, then check each stored table."""
    wh = warehouse or Warehouse.fresh(spark)
    results = [
        refresh._season_stats_refresh(spark, base_dir, tb.SEASON_BATTING, "fg_batting",
                                      ["player_id", "season", "woba", "ops", "war"], 2015, 2025, wh, False),
    ]
    refresh.fielding_oaa_refresh(spark, base_dir, warehouse=wh)
    refresh.park_factors_refresh(spark, base_dir, warehouse=wh)
    checks = [results[0].load_check, wh.post_load_check("oaa"), wh.post_load_check("park_factors")]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def warehouse_summary(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Refresh the season statistics and load the pitch table, then summarize the database."""
    wh = warehouse or Warehouse.fresh(spark)
    refresh.season_batting_refresh(spark, base_dir, warehouse=wh)
    refresh.season_pitching_refresh(spark, base_dir, warehouse=wh)
    pitch_load.load_pitch_frame(wh, tb.read_table(spark, base_dir, tb.PITCH_EVENTS))
    return wh.summary()


# Every table refresh the weekly job runs, in order.
WEEKLY_REFRESHES = [
    refresh.season_batting_refresh,
    refresh.season_pitching_refresh,
    refresh.pitcher_grades_refresh,
    refresh.expected_stats_refresh,
    refresh.pitch_arsenal_refresh,
    refresh.runner_speed_refresh,
    refresh.fielding_oaa_refresh,
    refresh.team_fielding_refresh,
    refresh.catcher_refresh,
    refresh.park_factors_refresh,
]


def weekly_refresh_all(spark: SparkSession, base_dir: str, warehouse: Warehouse | None = None,
                       strict: bool = False) -> DataFrame:
    """Run every table refresh into one database; report rows, columns, size and verdict per table.

    All tables are released together: if a refresh fails, or a strict one
    finds its table wanting, every table stays as it was.
    Boards computed from pitches are refreshed where pitches have landed. The
    pitch table is loaded separately (a heavier, manually started job).
    """
    wh = warehouse or Warehouse.fresh(spark)
    with wh.release():
        for job in WEEKLY_REFRESHES:
            job(spark, base_dir, warehouse=wh, strict=strict)
        if tb.has_table(spark, base_dir, tb.PITCH_EVENTS):
            leaderboards.computed_boards_refresh(spark, base_dir, warehouse=wh, strict=strict)
    verdicts = None
    for table, findings in wh.findings.items():
        v = findings.where(F.col("check") == "verdict").select(
            F.lit(table).alias("table_name"), (F.col("observed") == 1).alias("passed"))
        verdicts = v if verdicts is None else verdicts.unionByName(v)
    summary = wh.summary()
    return summary.join(verdicts, "table_name", "left").join(wh.sizes(), "table_name", "left").select(
        "table_name", "is_total", "rows", "columns", "n_tables", "size_bytes", "passed").orderBy("is_total", "table_name")
