"""Models fitted on plate appearances and game states.

Both fit with distributed Spark operations: the ratings by iterating joins
and aggregations over batter-pitcher matchups, the win model with MLlib's
logistic regression. Neither gathers a season, team or player group into
one task.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.plans.pitch_reports import cleaned_pitches, plate_appearance_states
from dugout.session import materialize, remove_materialized

log = logging.getLogger(__name__)

# Plate-appearance outcomes counted as reaching base.
ON_BASE_EVENTS = ["single", "double", "triple", "home_run", "walk", "intent_walk", "hit_by_pitch"]


def matchups(pitches: DataFrame) -> DataFrame:
    """Per season, batter and pitcher: plate appearances and summed centered outcome.

    Outcomes are centered on the season mean. Pitches are read once and summed
    to matchups, so the means and every later iteration work on far fewer rows.
    """
    pa = pitches.where(F.col("events").isNotNull() & F.col("game_year").isNotNull()).select(
        "game_year", "batter", "pitcher", F.col("events").isin(ON_BASE_EVENTS).cast("double").alias("y"))
    pairs = materialize(pa.groupBy("game_year", "batter", "pitcher").agg(
        F.count(F.lit(1)).alias("c"), F.sum("y").alias("y")), "matchups")
    mean = pairs.groupBy("game_year").agg((F.sum("y") / F.sum("c")).alias("m"))
    return pairs.join(mean, "game_year").select(
        "game_year", "batter", "pitcher", "c", (F.col("y") - F.col("c") * F.col("m")).alias("s"))


def fit_ratings(pairs: DataFrame, penalty: float = 25.0, tol: float = 1e-10, max_iter: int = 200,
                plain_steps: int = 4) -> DataFrame:
    """Ridge ratings b (batters) and p (pitchers) per season, by block over-relaxation.

    Minimizes sum (y - m - b + p)^2 + penalty * (sum b^2 + sum p^2). Each
    half-step solves one block exactly given the other,
    b* = (S_b + C p) / (n_b + penalty) and p* = (C' b - S_p) / (n_p + penalty),
    and moves the block to b + w (b* - b). The first ``plain_steps``
    iterations use w = 1 (block Gauss-Seidel); the ratio r of their last two
    largest changes estimates the squared Jacobi rate, and the rest use
    w = 2 / (1 + sqrt(1 - r)), the optimal factor for a two-block system,
    which lowers the rate per iteration from r to about w - 1. The
    objective is strictly convex and 0 < w < 2, so the iteration converges to
    the unique minimizer; it stops once no rating moves more than ``tol``.

    Each rating vector carries its player's totals (n, S) and its last move
    (d), and is written once as Parquet under the checkpoint folder and read
    back (``materialize``): lineage stays one iteration deep, every vector
    is computed once, the largest move is read from the small vectors alone,
    and their exact file size lets Spark decide by size whether to broadcast
    them into the matchup join. Vectors of earlier iterations are deleted as
    soon as the next ones are written.
    """
    pairs = pairs.select("game_year", "batter", "pitcher", "c", "s").persist()
    b = pairs.groupBy("game_year", F.col("batter").alias("player_id")).agg(
        F.sum("c").alias("n"), F.sum("s").alias("S"), F.lit(0.0).alias("r"))
    p = pairs.groupBy("game_year", F.col("pitcher").alias("player_id")).agg(
        F.sum("c").alias("n"), F.sum("s").alias("S"), F.lit(0.0).alias("r"))
    written: list[DataFrame] = []
    moves: list[float] = []
    w = 1.0
    for it in range(max_iter):
        if it == plain_steps and len(moves) >= 2 and moves[-2] > 0:
            r = min(moves[-1] / moves[-2], 0.99)
            w = 2.0 / (1.0 + (1.0 - r) ** 0.5)
        b = materialize(_relax(b, _opponent_sums(pairs, p, "pitcher", "batter"), penalty, w, 1.0), "ratings-b")
        p = materialize(_relax(p, _opponent_sums(pairs, b, "batter", "pitcher"), penalty, w, -1.0), "ratings-p")
        for old in written:
            remove_materialized(old)
        written = [b, p]
        moved = b.select("d").unionByName(p.select("d")).agg(F.max("d")).first()[0] or 0.0
        moves.append(moved)
        log.info("ratings iteration %d (w=%.3f): largest change %.3g", it, w, moved)
        if moved < tol:
            break
    else:
        raise RuntimeError(f"ratings still moved by {moved:.3g} after {max_iter} iterations")
    return b.select("game_year", F.lit("batter").alias("role"), "player_id", F.col("n").alias("pa"),
                    F.col("r").alias("rating")).unionByName(
        p.select("game_year", F.lit("pitcher").alias("role"), "player_id", F.col("n").alias("pa"),
                 F.col("r").alias("rating")))


def _opponent_sums(pairs: DataFrame, other: DataFrame, other_role: str, role: str) -> DataFrame:
    """Per season and player of ``role``: plate appearances times the opponent's rating, summed."""
    ratings = other.select("game_year", F.col("player_id").alias(other_role), "r")
    return pairs.join(ratings, ["game_year", other_role]).groupBy(
        "game_year", F.col(role).alias("player_id")).agg(F.sum(F.col("c") * F.col("r")).alias("x"))


def _relax(vec: DataFrame, sums: DataFrame, penalty: float, w: float, sign: float) -> DataFrame:
    """Move one block toward its exact solution given the other block, by factor ``w``.

    ``sign`` is +1 for batters (b* = (S + x) / (n + penalty)) and -1 for
    pitchers (p* = (x - S) / (n + penalty)).
    """
    exact = (F.coalesce(F.col("x"), F.lit(0.0)) + F.lit(sign) * F.col("S")) / (F.col("n") + penalty)
    step = F.lit(w) * (exact - F.col("r"))
    return vec.join(sums, ["game_year", "player_id"], "left").select(
        "game_year", "player_id", "n", "S", (F.col("r") + step).alias("r"), F.abs(step).alias("d"))


def opponent_adjusted_ratings(spark: SparkSession, base_dir: str, penalty: float = 25.0) -> DataFrame:
    """Batter and pitcher on-base strengths per season, adjusted for opponents."""
    return fit_ratings(matchups(cleaned_pitches(spark, base_dir)), penalty)


STATE_FEATURES = ["inning", "is_bottom", "outs", "score_diff", "on_1b_f", "on_2b_f", "on_3b_f",
                  "lead_late", "lead_abs"]


def state_features(states: DataFrame) -> DataFrame:
    """Features known at the state itself: inning, half, outs, score, runners."""
    diff = (F.col("home_score") - F.col("away_score")).cast("double")
    inning = F.col("inning").cast("double")
    return states.select(
        "game_pk", "at_bat_number", "home_win",
        inning.alias("inning"),
        (F.col("inning_topbot") == "Bot").cast("double").alias("is_bottom"),
        F.col("outs_when_up").cast("double").alias("outs"),
        diff.alias("score_diff"),
        F.col("on_1b").isNotNull().cast("double").alias("on_1b_f"),
        F.col("on_2b").isNotNull().cast("double").alias("on_2b_f"),
        F.col("on_3b").isNotNull().cast("double").alias("on_3b_f"),
        (diff * F.least(inning, F.lit(9.0)) / 9.0).alias("lead_late"),
        F.signum(diff).alias("lead_abs"),
    )


def win_probability_model(spark: SparkSession, base_dir: str, holdout_mod: int = 5) -> DataFrame:
    """Fit home-win probability on training games; score every state of held-out games.

    Games with ``game_pk % holdout_mod == 0`` are held out.
    """
    feats = state_features(plate_appearance_states(cleaned_pitches(spark, base_dir, by_game=True)))
    feats = feats.withColumn("label", F.col("home_win").cast("double"))
    vec = VectorAssembler(inputCols=STATE_FEATURES, outputCol="features")
    train = vec.transform(feats.where(F.col("game_pk") % holdout_mod != 0))
    model = LogisticRegression(maxIter=100, regParam=1e-3, elasticNetParam=0.0).fit(train)
    # Score with column expressions from the fitted weights (one per feature): the
    # held-out states never leave the JVM's generated code and the model object is
    # not shipped to tasks.
    weights = model.coefficients.toArray().tolist()
    margin = F.lit(float(model.intercept))
    for name, w in zip(STATE_FEATURES, weights):
        margin = margin + F.col(name) * F.lit(float(w))
    return feats.where(F.col("game_pk") % holdout_mod == 0).select(
        "game_pk", "at_bat_number", "home_win", (1.0 / (1.0 + F.exp(-margin))).alias("p_home_win"))
