import numpy as np
from pyspark.sql import functions as F

from dugout.plans import models
from dugout.plans.pitch_reports import cleaned_pitches, plate_appearance_states
from tests.conftest import data_root


def test_ratings_equal_dense_solve(spark):
    base = f"{data_root()}/sf0.001"
    got = models.opponent_adjusted_ratings(spark, base).toPandas()
    pas = cleaned_pitches(spark, base).where("events is not null and game_year is not null").select(
        "game_year", "batter", "pitcher", F.col("events").isin(models.ON_BASE_EVENTS).cast("double").alias("y")
    ).toPandas()
    for year, g in pas.groupby("game_year"):
        bats, pits = sorted(g.batter.unique()), sorted(g.pitcher.unique())
        x = np.zeros((len(g), len(bats) + len(pits)))
        x[np.arange(len(g)), g.batter.map({v: i for i, v in enumerate(bats)})] = 1
        x[np.arange(len(g)), len(bats) + g.pitcher.map({v: i for i, v in enumerate(pits)}).to_numpy()] = -1
        sol = np.linalg.solve(x.T @ x + 25 * np.eye(x.shape[1]), x.T @ (g.y.to_numpy() - g.y.mean()))
        mine = got[got.game_year == year]
        b = mine[mine.role == "batter"].set_index("player_id").rating.loc[bats].to_numpy()
        p = mine[mine.role == "pitcher"].set_index("player_id").rating.loc[pits].to_numpy()
        assert np.allclose(np.concatenate([b, p]), sol, atol=1e-8)


def test_win_model_beats_constant_rate(spark):
    base = f"{data_root()}/sf0.01"
    scored = models.win_probability_model(spark, base).toPandas()
    states = models.state_features(plate_appearance_states(cleaned_pitches(spark, base))).toPandas()
    rate = states[states.game_pk % 5 != 0].home_win.mean()
    assert (scored.game_pk % 5 == 0).all() and scored.p_home_win.between(0, 1).all()
    y = scored.home_win.astype(float).to_numpy()
    p = np.clip(scored.p_home_win.to_numpy(), 1e-12, 1 - 1e-12)
    loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    constant = -np.mean(y * np.log(rate) + (1 - y) * np.log(1 - rate))
    assert loss <= 0.95 * constant
