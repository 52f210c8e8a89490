import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.sources.staging import read_staged_csv, stage_csv
from dugout.sources.warehouse import Warehouse


@pytest.fixture
def wh(spark):
    return Warehouse.fresh(spark, prefix="test")


def seasons(spark, years, n=3):
    return spark.createDataFrame([(y * 10 + i, y) for y in years for i in range(n)], "v long, game_year long")


def test_append_adds_column_null_in_old_rows(spark, wh):
    wh.append(seasons(spark, [2020]), "t", partition_by=["game_year"])
    wh.append(seasons(spark, [2021]).withColumn("extra", F.lit(1.5)), "t")
    t = wh.read("t")
    assert "extra" in t.columns
    assert t.where("game_year = 2020 and extra is null").count() == 3
    assert t.where("game_year = 2021 and extra = 1.5").count() == 3


def test_season_reload_keeps_new_columns_and_pads_absent_ones(spark, wh):
    wh.replace_partitions(seasons(spark, [2020, 2021]), "t", "game_year")
    wh.replace_partitions(seasons(spark, [2021]).withColumn("extra", F.lit(1.5)), "t", "game_year")
    assert wh.read("t").where("game_year = 2021 and extra = 1.5").count() == 3
    wh.replace_partitions(seasons(spark, [2020]), "t", "game_year")
    assert wh.read("t").where("game_year = 2020 and extra is null").count() == 3


def test_fraction_is_refused_by_a_whole_number_column(spark, wh):
    wh.append(seasons(spark, [2020]), "t", partition_by=["game_year"])
    whole = spark.createDataFrame([(7.0, 2021)], "v double, game_year long")
    wh.append(whole, "t")
    for write in (lambda df: wh.append(df, "t"), lambda df: wh.replace_partitions(df, "t", "game_year")):
        with pytest.raises(Exception, match="can't hold 1.75"):
            write(whole.withColumn("v", F.lit(1.75)))
    assert sorted(r["v"] for r in wh.read("t").collect()) == [7, 20200, 20201, 20202]


def test_staged_text_keeps_line_ends_and_columns_their_names(spark, tmp_path):
    df = spark.createDataFrame([("one\ntwo", 1)], "b string, a long")
    stage_csv(df, f"{tmp_path}/x.csv")
    read = read_staged_csv(spark, f"{tmp_path}/x.csv", df.select("a", "b").schema)
    assert [tuple(r) for r in read.collect()] == [(1, "one\ntwo")]


def test_append_twice_doubles(spark, wh):
    batch = seasons(spark, [2020])
    wh.append(batch, "t", partition_by=["game_year"])
    wh.append(batch, "t")
    assert wh.read("t").count() == 6


def test_replacing_one_season_keeps_others(spark, wh):
    wh.replace(seasons(spark, [2019, 2020, 2021]), "t", partition_by=["game_year"], sanitize=False)
    wh.replace_partitions(spark.createDataFrame([(1, 2020)], "v long, game_year long"), "t", "game_year")
    counts = {r.game_year: r["count"] for r in wh.read("t").groupBy("game_year").count().collect()}
    assert counts == {2019: 3, 2020: 1, 2021: 3}


def test_copy_guards(spark, wh):
    with pytest.raises(ValueError):
        wh.copy("absent", "dst")
    wh.replace(seasons(spark, [2020, 2021]), "src", partition_by=["game_year"], sanitize=False)
    with pytest.raises(ValueError):
        wh.copy("src", "src")
    assert wh.copy("src", "dst", dry_run=True).first().action == "dry_run"
    assert not wh.exists("dst")
    first = wh.copy("src", "dst").first()
    assert (first.source_rows, first.target_rows, first.action) == (6, 6, "copied")
    assert wh.partition_columns("dst") == ["game_year"]
    assert wh.copy("src", "dst").first().action == "skipped_exists"


def test_replace_sanitizes_and_checks(spark, wh):
    df = spark.createDataFrame([(1, 2.0)], "`K%` long, `ERA-` double")
    wh.replace(df, "s")
    assert wh.read("s").columns == ["K_pct", "ERA_minus"]
    check = wh.post_load_check("s").first()
    assert check.ok and check.rows_written == 1


def test_csv_round_trip(spark, tmp_path):
    # Made-up board rows with quotes, commas, spaces and NA tokens.
    rows = [(1, 'He said "hi", then left', " padded ", 0.1), (2, "NA", "", None), (3, None, "x", 1e-9)]
    df = spark.createDataFrame(rows, "id long, note string, tag string, rate double")
    stage_csv(df, str(tmp_path / "board.csv"))
    back = sorted(tuple(r) for r in read_staged_csv(spark, str(tmp_path / "board.csv"), df.schema).collect())
    # "NA" is a null token; an empty string is written quoted and comes back as itself.
    assert back == [(1, 'He said "hi", then left', " padded ", 0.1), (2, None, "", None), (3, None, "x", 1e-9)]


def test_staged_empty_field_is_null(spark, tmp_path):
    # A hand-written staged file: unquoted empty fields and NA are null, "" is an empty string.
    folder = tmp_path / "hand.csv"
    folder.mkdir()
    (folder / "part-0.csv").write_text('id,note,rate\n1,,\n2,"",NA\n3,NA,2.5\n4,"a ""b""",x\n')
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()),
                           T.StructField("rate", T.DoubleType())])
    back = sorted(tuple(r) for r in read_staged_csv(spark, str(folder), schema).collect())
    assert back == [(1, None, None), (2, "", None), (3, None, 2.5), (4, 'a "b"', None)]


def test_summary_counts_and_sizes(spark, wh):
    wh.replace(seasons(spark, [2020, 2021]), "b", partition_by=["game_year"], options={"compression": "gzip"})
    wh.replace(spark.createDataFrame([(1, 2, 3)], "x long, y long, z long"), "a")
    got = [tuple(r) for r in wh.summary().collect()]
    assert got == [("a", False, 1, 3, None), ("b", False, 6, 2, None), (None, True, 7, 5, 2)]
    assert all(r.size_bytes > 0 for r in wh.sizes().collect())
    assert all(".gz." in f for f in wh.read("b").inputFiles())


def test_failed_replacement_keeps_the_old_table(spark, wh):
    wh.replace(seasons(spark, [2020]), "t")
    with pytest.raises(Exception, match="no such season"):
        wh.replace(seasons(spark, [2021]).withColumn("v", F.raise_error(F.lit("no such season")).cast("long")), "t")
    assert {r.game_year for r in wh.read("t").collect()} == {2020}
    wh.replace(wh.read("t").withColumn("game_year", F.col("game_year") + 1), "t")
    assert {r.game_year for r in wh.read("t").collect()} == {2021} and wh.tables() == ["t"]


def test_failed_replacement_keeps_a_partitioned_table(spark, wh):
    wh.replace(seasons(spark, [2020, 2021]), "t", partition_by=["game_year"])
    late = F.when(F.col("game_year") == 2023, F.raise_error(F.lit("lost connection")).cast("long")).otherwise(F.col("v"))
    with pytest.raises(Exception, match="lost connection"):
        wh.replace(seasons(spark, [2022, 2023]).withColumn("v", late), "t", partition_by=["game_year"])
    assert spark.table(f"{wh.database}.t").groupBy("game_year").count().count() == 2
    wh.append(seasons(spark, [2022]).withColumn("extra", F.lit(1)), "t")
    assert wh.partition_columns("t") == ["game_year"]
    assert spark.table(f"{wh.database}.t").where("extra = 1").count() == 3


def test_release_shows_all_tables_or_none(spark, wh):
    for t in ("a", "b"):
        wh.replace(seasons(spark, [2020]), t)
    with pytest.raises(RuntimeError), wh.release():
        wh.replace(seasons(spark, [2021]), "a")
        wh.replace(seasons(spark, [2021]), "c")
        assert wh.read("a").first().game_year == 2021 and spark.table(f"{wh.database}.a").first().game_year == 2020
        raise RuntimeError("second table failed")
    assert wh.tables() == ["a", "b"] and wh.read("a").first().game_year == 2020
    with wh.release():
        for t in ("a", "b", "c", "c"):
            wh.replace(seasons(spark, [2022]), t)
        assert wh.post_load_check("c").first().ok and not spark.catalog.tableExists(f"{wh.database}.c")
    assert [spark.table(f"{wh.database}.{t}").first().game_year for t in "abc"] == [2022] * 3
    assert len(spark.catalog.listTables(wh.database)) == 6


def test_interrupted_release_is_finished_on_opening(spark, wh, monkeypatch):
    for t in ("a", "b"):
        wh.replace(seasons(spark, [2020]), t)
    show = Warehouse._show

    def stop_at_b(self, table, stored):
        if table == "b":
            raise KeyboardInterrupt
        show(self, table, stored)

    monkeypatch.setattr(Warehouse, "_show", stop_at_b)
    with pytest.raises(KeyboardInterrupt), wh.release():
        for t in ("a", "b"):
            wh.replace(seasons(spark, [2021]), t)
    monkeypatch.undo()
    assert spark.table(f"{wh.database}.b").first().game_year == 2020
    again = Warehouse(spark, wh.database)
    assert [again.read(t).first().game_year for t in "ab"] == [2021, 2021]


def test_plain_table_is_taken_over(spark, wh):
    seasons(spark, [2020]).write.saveAsTable(wh.name("t"))
    assert wh.read("t").count() == 3
    wh.append(seasons(spark, [2020]), "t")
    wh.replace(wh.read("t").withColumn("game_year", F.lit(2021)), "t")
    assert wh.read("t").where("game_year = 2021").count() == 6 and wh.tables() == ["t"]
