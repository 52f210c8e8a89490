"""Merging newly landed pitches into the published pitch table.

Providers correct pitches after the fact, and late games arrive among earlier
seasons. A merge adds pitches the table lacks and replaces those that landed
again since. It first finds, from the table's key columns alone, which seasons
hold the batch's pitches now; only those and the batch's own changed seasons
are rewritten. Merging a batch again changes nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.pitches import PITCH_KEY, match_keys
from dugout.plans import pitch_reports
from dugout.plans.pitch_load import PITCH_TABLE, SEASON, in_seasons, prepare_pitches, read_pitch_table, write_seasons
from dugout.session import materialize, remove_materialized
from dugout.sources.tables import read_drifting_folder
from dugout.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Pitches a merge added, replaced and left as they were, and the seasons it wrote (None: without a season)."""

    added: int
    replaced: int
    unchanged: int
    seasons: list[int | None]


def changed_pitches(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``batch`` that are new to the table or landed after its row, with ``held``: the seasons it is stored in."""
    games = batch.select("game_pk").distinct()
    now = stored.select(*PITCH_KEY, "landing_seq", SEASON).join(games, "game_pk", "left_semi") \
        .groupBy(*PITCH_KEY).agg(F.max("landing_seq").alias("landing_seq"), F.collect_set(F.struct(SEASON)).alias("held"))
    newer = F.col("other_held").isNull() | (F.col("landing_seq") > F.col("other_landing_seq"))
    return match_keys(batch, now, "left").where(newer).select(*batch.columns, F.col("other_held").alias("held"))


def merge_pitches(wh: Warehouse, landed: DataFrame, table: str = PITCH_TABLE) -> MergeReport:
    """Merge landed rows into the table; of a pitch's rows, stored or landed, the latest landing stays."""
    batch = prepare_pitches(landed, latest=True)
    if not wh.exists(table):
        write_seasons(wh, batch, table=table)
        report = wh.reports[table]
        return MergeReport(report.rows_expected, 0, 0, report.partitions)
    stored = wh.read(table)
    before = stored.count()
    changes = materialize(changed_pitches(batch, stored), "pitch-changes")
    added, replaced = changes.agg(F.count_if(F.col("held").isNull()), F.count_if(F.col("held").isNotNull())).first()
    seasons = changes.select(SEASON).union(changes.select(F.explode("held").alias("h")).select(f"h.{SEASON}")).distinct()
    touched = [y for (y,) in seasons.collect()]
    if touched:
        kept = match_keys(stored.where(in_seasons(touched)), changes.select(*PITCH_KEY), "left_anti")
        write_seasons(wh, kept.unionByName(changes.drop("held"), allowMissingColumns=True), touched, table)
    remove_materialized(changes)
    return MergeReport(added, replaced, before - replaced, touched)


def pitch_corrections_load(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge a folder of pitch files, whose columns and types may differ, and report coverage; returns the stored table."""
    wh = warehouse or Warehouse.fresh(spark)
    landed = read_drifting_folder(spark, folder)
    report = merge_pitches(wh, landed)
    log.info("%s pitches added, %s replaced, %s unchanged; seasons written: %s", report.added, report.replaced,
             report.unchanged, report.seasons)
    stored = read_pitch_table(wh, prepare_pitches(landed.limit(0)).columns)
    for row in pitch_reports.coverage(stored).collect():
        log.info("coverage %s", row.asDict())
    return stored
