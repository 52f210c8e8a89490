import pytest
from pyspark.sql import functions as F

from dugout.operators import quality
from dugout.operators.quality import Expectations, null_profile, validation_findings
from dugout.plans import checks, pitch_reports
from tests.conftest import data_root


def base_rows(spark, seasons=(2020, 2021), players=10):
    rows = [(p, s, float(p)) for s in seasons for p in range(players)]
    return spark.createDataFrame(rows, "player_id long, season long, metric double")


def verdict(df, expect):
    f = validation_findings(df, "t", expect)
    rows = f.collect()
    v = [r for r in rows if r.check == "verdict"][0].observed
    return v == 1, rows


EXPECT = Expectations(expected_seasons=(2020, 2021))


def test_clean_table_passes(spark):
    ok, rows = verdict(base_rows(spark), EXPECT)
    assert ok
    assert not [r for r in rows if r.severity == "fail"]


def test_empty_fails_and_stops(spark):
    ok, rows = verdict(base_rows(spark).limit(0), EXPECT)
    assert not ok
    assert {r.check for r in rows} == {"shape", "verdict"}


def test_missing_season_fails(spark):
    ok, rows = verdict(base_rows(spark), Expectations(expected_seasons=(2020, 2022)))
    assert not ok
    assert [r.subject for r in rows if r.check == "missing_season"] == ["2022"]


def test_low_season_fails(spark):
    df = base_rows(spark).where(~((F.col("season") == 2021) & (F.col("player_id") == 0)))
    ok, rows = verdict(df, EXPECT)
    assert not ok
    assert [(r.subject, r.observed) for r in rows if r.check == "low_season"] == [("2021", 9.0)]


def test_extra_season_is_information(spark):
    ok, rows = verdict(base_rows(spark, (2019, 2020, 2021)), EXPECT)
    assert ok
    assert [r.subject for r in rows if r.check == "extra_season"] == ["2019"]


def test_small_extra_season_is_low(spark):
    df = base_rows(spark).unionByName(base_rows(spark, (2019,), 1))
    ok, _ = verdict(df, EXPECT)
    assert not ok


def test_missing_required_column_fails(spark):
    ok, rows = verdict(base_rows(spark), Expectations(expected_seasons=(2020, 2021), required_columns=("war",)))
    assert not ok
    assert [r.subject for r in rows if r.check == "missing_column"] == ["war"]


@pytest.mark.parametrize("nulls, flagged", [(10, False), (11, True)])
def test_null_limit_is_strict(spark, nulls, flagged):
    df = base_rows(spark).withColumn(
        "metric", F.when(F.col("player_id") + (F.col("season") - 2020) * 10 < nulls, None).otherwise(F.col("metric")))
    ok, rows = verdict(df, EXPECT)
    assert ok
    assert bool([r for r in rows if r.check == "high_null"]) == flagged


def test_duplicates_never_fail(spark):
    extra = base_rows(spark, (2020,), 1)
    ok, rows = verdict(base_rows(spark).unionByName(extra).unionByName(extra), EXPECT)
    assert ok
    assert [r.observed for r in rows if r.check == "duplicates"] == [2.0]


def test_null_profile_counts_nan(spark):
    df = spark.createDataFrame([(float("nan"), None), (1.0, "a")], "a double, b string")
    got = {r.column_name: r.null_pct for r in null_profile(df).collect()}
    assert got == {"a": 50.0, "b": 50.0}


def test_required_columns_are_case_sensitive(spark):
    found = quality.required_columns(spark, ["season", "WAR"], ["season", "war"]).collect()
    assert [tuple(r) for r in found] == [("season", True), ("war", False)]


def test_null_matrix_counts_missing_values_by_season(spark):
    df = spark.createDataFrame([(2020, 1.0), (2020, float("nan")), (2021, None), (None, None)], "season long, x double")
    got = {(r.season, r.column_name): (r.rows, r.nulls, r.null_pct) for r in quality.season_null_matrix(df, "season").collect()}
    assert got == {(2020, "season"): (2, 0, 0.0), (2020, "x"): (2, 1, 50.0), (2021, "season"): (1, 0, 0.0), (2021, "x"): (1, 1, 100.0)}


def test_worst_null_columns_are_ranked(spark):
    df = spark.createDataFrame([(None, None, 1, 1), (None, None, None, 1), (None, 1, None, 1)], "d long, b long, c long, a long")
    got = {r.column_name: (r.over_limit, r.rank_over) for r in quality.null_profile(df, top=2).collect()}
    assert got == {"d": (True, 1), "b": (True, 2), "c": (True, None), "a": (False, None)}


def test_season_reports_come_in_order(spark):
    base = f"{data_root()}/odd"
    for report in (pitch_reports.outcome_share_by_season, pitch_reports.late_landing_report, pitch_reports.pitch_season_audit):
        years = [r.game_year for r in report(spark, base).collect()]
        assert years == sorted(years) and len(years) > 1
    rows = pitch_reports.pitch_coverage_report(spark, base).collect()
    assert rows[-1].is_total and not any(r.is_total for r in rows[:-1])
    found = [(r.table_name, r.season) for r in checks.rows_per_season_check(spark, base).collect()]
    assert found == sorted(found)
