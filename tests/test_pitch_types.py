from pyspark.sql import functions as F

from dugout.plans.pitch_types import pitch_type_fill


def test_proposals_beat_the_commonest_type(spark, sf001):
    got = pitch_type_fill(spark, sf001).cache()
    assert got.where("predicted_type is null").count() == 0
    assert got.where("pitch_type is null").count() > 0
    held_out = got.where("pitch_type is not null")
    right = held_out.where("pitch_type = predicted_type").count()
    commonest = held_out.groupBy("pitch_type").count().agg(F.max("count")).first()[0]
    assert right >= 1.3 * commonest


def test_missing_measures_still_get_a_type(spark, odd):
    assert pitch_type_fill(spark, odd).where("predicted_type is null").count() == 0
