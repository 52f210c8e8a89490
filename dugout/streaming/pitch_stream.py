"""Streaming pitch landings into deduplicated tables that survive restarts.

Landed pitch files arrive in landing order. Both jobs here read them with
Structured Streaming's file source and write through ``foreachBatch``. A
streaming query re-runs its last batch after a failure, so every batch
write is idempotent:

- ``ingest_pitch_stream`` keeps the first landing of each pitch: it drops
  repeats within the batch, then anti-joins (null-safe) against keys already
  in the table before appending. A replayed batch finds its rows present
  and appends nothing. A small table lists the seasons in which each game is
  stored, so a batch reads its own games' seasons, however late a game lands.
- ``daily_counts_stream`` keeps the pitch keys each batch saw first, by month,
  and per-date increments, computed only against earlier batches. A replayed
  batch appends the same rows again: keys only answer whether a pitch was
  seen, and equal increments of one batch count once.

Progress lives in the query's checkpoint folder, which must be on shared
storage on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dugout.operators.pitches import PITCH_KEY, keep_first, match_keys
from dugout.plans.pitch_load import SEASON, in_seasons
from dugout.sources.warehouse import Warehouse

PITCH_STREAM_TABLE = "statcast_pitches_stream"
SEEN_TABLE = "stream_seen_pitches"
INCREMENTS_TABLE = "stream_daily_increments"


def rows_near(stored: DataFrame, batch: DataFrame, *cols: str) -> DataFrame:
    """Stored rows whose ``cols`` lie within the batch's range of values.

    The ranges reach the Parquet scan, which skips files and row groups outside
    them. ``cols`` are never null in landed pitches.
    """
    ends = batch.agg(*[f(c) for c in cols for f in (F.min, F.max)]).first()
    for i, c in enumerate(cols):
        stored = stored.where(F.col(c).between(F.lit(ends[2 * i]), F.lit(ends[2 * i + 1])))
    return stored


def seasons_of_games(wh: Warehouse, batch: DataFrame, table: str) -> list[int | None]:
    """Seasons (None: without one) in which the table may hold games of the batch, from its list of games."""
    games = batch.select("game_pk").distinct()
    if not wh.exists(f"{table}_games"):
        if not wh.exists(table):
            return []
        wh.replace(wh.read(table).select("game_pk", SEASON).distinct(), f"{table}_games", sanitize=False)
    return [y for (y,) in wh.read(f"{table}_games").join(games, "game_pk", "left_semi").select(SEASON).distinct().collect()]


def list_games(wh: Warehouse, rows: DataFrame, table: str) -> None:
    """Add the games of new rows to the table's list. This comes before the rows, so the list never lacks a game."""
    pairs = rows.select("game_pk", SEASON).distinct()
    if wh.exists(f"{table}_games"):
        pairs = match_keys(pairs, rows_near(wh.read(f"{table}_games"), rows, "game_pk"), "left_anti", ["game_pk", SEASON])
    wh.append(pairs.coalesce(1), f"{table}_games")


def pitch_file_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                      files_per_batch: int = 1) -> DataFrame:
    """Landed pitch files as a stream, oldest files first, ``files_per_batch`` at a time."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def ingest_pitch_stream(stream: DataFrame, wh: Warehouse, checkpoint_dir: str, table: str = PITCH_STREAM_TABLE,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it processes what has landed and stops."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        wh_b = wh.for_session(batch.sparkSession)
        fresh = keep_first(batch).persist()
        if not fresh.isEmpty():
            rows = fresh
            seasons = seasons_of_games(wh_b, fresh, table)
            if seasons:
                known = rows_near(wh_b.read(table).where(in_seasons(seasons)), fresh, "game_pk").select(*PITCH_KEY)
                rows = match_keys(fresh, known, "left_anti")
            list_games(wh_b, fresh, table)
            wh_b.append(rows.hint("rebalance", SEASON).sortWithinPartitions(SEASON, "game_pk"), table, partition_by=[SEASON])
        fresh.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_counts_stream(stream: DataFrame, wh: Warehouse, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the running per-date counts; read them with ``daily_counts``."""
    seen_cols = PITCH_KEY + ["game_date"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        wh_b = wh.for_session(batch.sparkSession)
        batch = batch.where(F.col("game_date").isNotNull()).select(
            *seen_cols, "fetched_at", (F.year("game_date") * 100 + F.month("game_date")).cast("int").alias("game_month")).persist()
        prior = None
        if wh_b.exists(SEEN_TABLE):
            months = [m for (m,) in batch.select("game_month").distinct().collect()]
            prior = wh_b.read(SEEN_TABLE).where((F.col("batch_id") < batch_id) & F.col("game_month").isin(months))
        keys = batch.select(*seen_cols, "game_month").dropDuplicates()
        fresh = keys if prior is None else match_keys(keys, prior, "left_anti", seen_cols)
        fresh = fresh.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        games = fresh.select("game_date", "game_pk").dropDuplicates()
        new_games = games if prior is None else match_keys(games, prior, "left_anti", ["game_date", "game_pk"])
        pitches = fresh.groupBy("game_date").agg(F.count(F.lit(1)).alias("new_pitches"))
        game_counts = new_games.groupBy("game_date").agg(F.count(F.lit(1)).alias("new_games"))
        landed = batch.groupBy("game_date").agg(F.max("fetched_at").alias("last_landed"))
        inc = landed.join(pitches, "game_date", "left").join(game_counts, "game_date", "left").select(
            "game_date",
            F.coalesce("new_pitches", F.lit(0)).cast("bigint").alias("new_pitches"),
            F.coalesce("new_games", F.lit(0)).cast("bigint").alias("new_games"),
            "last_landed", F.lit(batch_id).cast("bigint").alias("batch_id"))
        wh_b.append(inc, INCREMENTS_TABLE)
        wh_b.append(fresh.hint("rebalance", "game_month"), SEEN_TABLE, partition_by=["game_month"])
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_counts(wh: Warehouse) -> DataFrame:
    """Distinct pitches, distinct games and latest landing per game date so far."""
    inc = wh.read(INCREMENTS_TABLE).dropDuplicates(["game_date", "batch_id"])
    return inc.groupBy("game_date").agg(
        F.sum("new_pitches").cast("bigint").alias("pitches"),
        F.sum("new_games").cast("bigint").alias("games"),
        F.max("last_landed").alias("last_landed"),
    )
