import pandas as pd
from pyspark.sql import functions as F

from dugout.operators.pitches import keep_first
from dugout.sources.tables import PITCH_EVENTS, read_table
from dugout.sources.warehouse import Warehouse
from dugout.streaming import pitch_stream as ps
from tests.conftest import data_root


def land(spark, landing, parts):
    src = read_table(spark, f"{data_root()}/sf0.001", PITCH_EVENTS)
    lo, hi = src.agg(F.min("landing_seq"), F.max("landing_seq")).first()
    step = (hi - lo) // 4 + 1
    for i in parts:
        src.where((F.col("landing_seq") >= lo + i * step) & (F.col("landing_seq") < lo + (i + 1) * step)) \
            .coalesce(1).write.parquet(f"{landing}/landing_{i}")
    return src


def run_twice(spark, tmp_path, start):
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    wh = Warehouse.fresh(spark, prefix="s")
    src = land(spark, landing, [0, 1])
    start(ps.pitch_file_stream(spark, f"{landing}/*", src.schema, 1), wh, ckpt).awaitTermination()
    land(spark, landing, [2, 3])
    start(ps.pitch_file_stream(spark, f"{landing}/*", src.schema, 3), wh, ckpt).awaitTermination()
    return wh, src


def test_ingest_survives_restart(spark, tmp_path):
    wh, src = run_twice(spark, tmp_path, ps.ingest_pitch_stream)
    got = wh.read(ps.PITCH_STREAM_TABLE).select(*src.columns)
    want = keep_first(src)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_counts_survive_restart(spark, tmp_path):
    wh, src = run_twice(spark, tmp_path, ps.daily_counts_stream)
    got = ps.daily_counts(wh).toPandas().sort_values("game_date").reset_index(drop=True)
    p = src.toPandas()
    p = p[p.game_date.notna()]
    want = p.groupby("game_date").agg(
        pitches=("game_pk", lambda s: len(set(zip(p.loc[s.index, "game_pk"], p.loc[s.index, "at_bat_number"],
                                                   p.loc[s.index, "pitch_number"])))),
        games=("game_pk", "nunique"), last_landed=("fetched_at", "max")).reset_index()
    assert list(got.pitches) == list(want.pitches) and list(got.games) == list(want.games)
    assert list(pd.to_datetime(got.last_landed)) == list(pd.to_datetime(want.last_landed))


def test_batch_reads_only_the_seasons_of_its_games(spark, tmp_path, monkeypatch):
    wh, landing, ckpt = Warehouse.fresh(spark, prefix="s"), str(tmp_path / "landing"), str(tmp_path / "ckpt")
    rows = [(1, 1, 1, 2015, 1), (2, 1, 1, None, 2), (3, 1, 1, 2018, 3), (4, 1, 1, 2020, 4)]
    schema = "game_pk long, at_bat_number long, pitch_number long, game_year long, landing_seq long"
    late = [(4, 1, 1, 2020, 5), (4, 1, 2, 2020, 6), (2, 1, 1, 2016, 7), (1, 1, 2, 2015, 8)]
    compared = []
    in_seasons = ps.in_seasons
    monkeypatch.setattr(ps, "in_seasons", lambda seasons: compared.append(set(seasons)) or in_seasons(seasons))
    for i, part in enumerate((rows, late)):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{landing}/landing_{i}")
        ps.ingest_pitch_stream(ps.pitch_file_stream(spark, f"{landing}/*", spark.createDataFrame(rows, schema).schema), wh, ckpt).awaitTermination()
    assert compared == [{2015, None, 2020}]
    assert sorted(r.landing_seq for r in wh.read(ps.PITCH_STREAM_TABLE).collect()) == [1, 2, 3, 4, 6, 8]
