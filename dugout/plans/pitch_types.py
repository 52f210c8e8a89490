"""Proposing a pitch type for pitches that landed without one.

A naive Bayes classifier: each pitcher's own mix of types, drawn towards the
league's, is the prior, and speed, spin rate and spin axis
are normal within a type. Everything it learns is one aggregation over all
labelled pitches. A measurement that a pitch lacks says nothing about its type.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.plans.pitch_reports import cleaned_pitches
from dugout.session import materialize

MEASURES = ["release_speed", "release_spin_rate", "spin_axis"]
# A pitcher's mix counts as much as the league's once they have thrown this many pitches.
LEAGUE_PITCHES = 50.0


def learn_types(labelled: DataFrame) -> list[dict]:
    """League share, and mean and spread of every measure, per pitch type: one small row each."""
    stats = [f(m).alias(f"{n}_{m}") for m in MEASURES for n, f in (("mean", F.avg), ("spread", F.stddev_pop))]
    types = [r.asDict() for r in labelled.groupBy("pitch_type").agg(F.count(F.lit(1)).alias("n"), *stats)
             .orderBy("pitch_type").collect()]
    total = sum(t["n"] for t in types)
    return [t | {"share": t["n"] / total} for t in types]


def predict_type(types: list[dict]):
    """The likeliest type of a row with ``MEASURES``, and the pitcher's ``mix`` (counts by type) and ``thrown``."""
    scores = []
    for t in types:
        own = F.coalesce(F.try_element_at("mix", F.lit(t["pitch_type"])), F.lit(0))
        score = F.log((own + LEAGUE_PITCHES * t["share"]) / (F.coalesce("thrown", F.lit(0)) + LEAGUE_PITCHES))
        for m in MEASURES:
            mean, spread = t[f"mean_{m}"], t[f"spread_{m}"]
            if spread:
                fit = -0.5 * ((F.col(m) - mean) / spread) ** 2 - math.log(spread)
                score = score + F.coalesce(fit, F.lit(0.0))
        scores.append(F.struct(score.alias("score"), F.lit(t["pitch_type"]).alias("pitch_type")))
    return F.array_max(F.array(*scores))["pitch_type"] if scores else F.lit(None).cast("string")


def pitch_type_fill(spark: SparkSession, base_dir: str, folds: int = 5) -> DataFrame:
    """A proposed type for every unlabelled pitch, and for the labelled ones of held-out games.

    Games whose number is divisible by ``folds`` are held out of learning, so
    their landed types measure how good the proposals are. Without any
    labelled pitch to learn from, the proposal is null.
    """
    pitches = materialize(cleaned_pitches(spark, base_dir).select(
        "game_pk", "at_bat_number", "pitch_number", "pitcher", "pitch_type", *MEASURES), "typed-pitches")
    held_out = F.col("game_pk") % folds == 0
    labelled = pitches.where(F.col("pitch_type").isNotNull() & ~held_out)
    mixes = labelled.groupBy("pitcher", "pitch_type").agg(F.count(F.lit(1)).alias("n")).groupBy("pitcher").agg(
        F.map_from_entries(F.collect_list(F.struct("pitch_type", "n"))).alias("mix"), F.sum("n").alias("thrown"))
    asked = pitches.where(F.col("pitch_type").isNull() | held_out).join(mixes, "pitcher", "left")
    return asked.select("game_pk", "at_bat_number", "pitch_number", "pitch_type",
                        predict_type(learn_types(labelled)).alias("predicted_type"))
