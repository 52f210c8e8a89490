"""Recognizing which register entries are one person, across the IDs of all providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.components import connected_components

PROVIDER_IDS = ["key_mlbam", "key_fangraphs", "key_bbref"]


def person_ids(register: DataFrame, ids: list[str] = PROVIDER_IDS) -> DataFrame:
    """One row per entry: its person (the lowest register_seq), how many entries that person has, and their league ID.

    Entries that share an ID of the same provider are one person, also through
    other entries. Blank and absent IDs link nothing. Each ID links its entries
    to the first of them, so an ID that many entries share adds no pairs.
    """
    held = register.select("register_seq", F.inline(F.array(*[
        F.struct(F.lit(c).alias("provider"), F.nullif(F.trim(F.col(c).cast("string")), F.lit("")).alias("trimmed"), F.col(c).cast("string").alias("id"))
        for c in ids]))).where("trimmed is not null")
    first = held.groupBy("provider", "id").agg(F.min("register_seq").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = held.join(first, ["provider", "id"]).select(F.col("register_seq").alias("a"), F.col("first").alias("b"))
    people = register.select("register_seq", "key_mlbam").join(
        connected_components(links).withColumnRenamed("node", "register_seq"), "register_seq", "left") \
        .withColumn("person_id", F.coalesce("root", "register_seq"))
    each = people.groupBy("person_id").agg(
        F.count("*").alias("entries"), F.max_by("key_mlbam", F.when(F.col("key_mlbam").isNotNull(), F.col("register_seq"))).alias("player_id"))
    return people.join(each, "person_id").select("register_seq", "person_id", "entries", "player_id")
