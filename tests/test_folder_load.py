import pytest
from pyspark.sql import functions as F

from dugout.functions.types import numbers_from_text
from dugout.operators.quality import Expectations, validation_findings
from dugout.plans.refresh import season_export_refresh
from dugout.sources.tables import read_drifting_folder


def test_folder_of_differing_files_reads_as_one_table(spark, tmp_path):
    spark.createDataFrame([(1, "2.5"), (2, "null"), (4, "12d"), (5, "7f")], "game_pk bigint, zone string").write.parquet(f"{tmp_path}/a.parquet")
    spark.createDataFrame([(3, 4.0, 7)], "game_pk bigint, zone double, extra int").write.parquet(f"{tmp_path}/b.parquet")
    got = numbers_from_text(read_drifting_folder(spark, str(tmp_path)))
    assert got.columns == ["game_pk", "zone", "extra"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2.5, None), (2, None, None), (3, 4.0, 7), (4, None, None), (5, None, None)]


def test_folder_schemas_are_read_in_one_job(spark, tmp_path, monkeypatch):
    for i in range(12):
        spark.createDataFrame([(i, i)], f"game_pk long, c{i % 2} long").coalesce(1).write.parquet(f"{tmp_path}/f{i}.parquet")
    reads = []
    reader = type(spark.read)
    parquet = reader.parquet
    monkeypatch.setattr(reader, "parquet", lambda self, *paths, **options: reads.append(len(paths)) or parquet(self, *paths, **options))
    assert read_drifting_folder(spark, str(tmp_path)).count() == 12 and reads == [6, 6]


def test_names_differing_only_in_case_are_validated(spark):
    df = spark.createDataFrame([(2015, 1, 0.3, None)], "season bigint, player_id bigint, xBA double, xba double")
    nulls = validation_findings(df, "made_up", Expectations()).where(F.col("check") == "high_null").collect()
    assert [r.subject for r in nulls] == ["xba"]


def test_exports_get_season_and_league_id(spark):
    # Made-up exports under the provider's headers; the second player has too few plate appearances.
    export = spark.createDataFrame([(1, "A", 60, 0.3, 0.7, 1.0), (2, "B", 49, 0.3, 0.7, 1.0)],
                                   "IDfg bigint, Name string, PA bigint, wOBA double, OPS double, WAR double")
    register = spark.createDataFrame([(1, 1, 11), (2, 1, 12), (3, 2, 13)],
                                     "register_seq bigint, key_fangraphs bigint, key_mlbam bigint")
    got = season_export_refresh({2015: export, 2016: export}, register)
    assert got.columns[:2] == ["fg_id", "name"]
    assert sorted((r.fg_id, r.season, r.player_id) for r in got.collect()) == [(1, 2015, 12), (1, 2016, 12)]


@pytest.mark.parametrize("name", ["Jos\u00e9  Ram\u00edrez ", " jose ramirez", "JOSE\u0301 RAMI\u0301REZ"])
def test_person_names_compare_without_case_accents_and_spacing(spark, name):
    from dugout.functions.names import person_key

    assert spark.createDataFrame([(name,)], "n string").select(person_key("n")).first()[0] == "jose ramirez"
