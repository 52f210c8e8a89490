import math

from pyspark.sql import functions as F
from dugout.functions.ids import parse_player_id
from dugout.functions.teams import team_abbrev
from dugout.functions.types import nan_to_null
from dugout.functions.volume import expected_pitches, is_low


def test_player_id_parsing(spark):
    rows = [("12",), ("12.0",), ("12.7",), ("-12.7",), ("1e3",), ("x",), ("1d",), ("",), ("NaN",), (None,),
            (" 12",), ("+7",), (".5",), ("9007199254740993",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(parse_player_id(F.col("t"))).collect()]
    assert got == [12, 12, 12, -12, 1000, None, None, None, None, None, None, 7, 0, 9007199254740993]


def test_team_codes(spark):
    df = spark.createDataFrame([("Guardians",), ("Indians",), ("D-backs",), ("Diamondbacks",), ("Red Sox",),
                                ("red sox",), ("Expos",), ("---",), (None,)], "n string")
    got = [r[0] for r in df.select(team_abbrev(F.col("n"))).collect()]
    assert got == ["CLE", "CLE", "ARI", "ARI", "BOS", None, None, None, None]


def test_expected_volume_thresholds(spark):
    df = spark.createDataFrame([(2020, 124_999), (2020, 125_000), (2030, 299_999), (2030, 300_000)], "y long, n long")
    got = [r[0] for r in df.select(is_low(F.col("n"), expected_pitches(F.col("y")))).collect()]
    assert got == [True, False, True, False]


def test_nan_becomes_null(spark):
    df = spark.createDataFrame([(float("nan"), 1.0), (None, math.inf)], "a double, b double")
    got = nan_to_null(df).collect()
    assert got[0][0] is None and got[0][1] == 1.0 and got[1][0] is None and got[1][1] == math.inf


def test_player_id_with_a_line_end_is_no_id(spark):
    from dugout.functions.ids import parse_player_id
    df = spark.createDataFrame([("12\n",), ("12",)], "t string")
    assert [r[0] for r in df.select(parse_player_id(df["t"])).collect()] == [None, 12]
