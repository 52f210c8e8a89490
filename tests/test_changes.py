from dugout.operators.changes import table_changes


def test_added_removed_and_revised_rows(spark):
    old = spark.createDataFrame([(1, 1.0, "a", 1), (2, float("nan"), "b", 1), (3, 2.0, None, 1), (None, 1.0, "n", 1)],
                                "id int, x double, b string, gone int")
    new = spark.createDataFrame([(2, None, "b"), (3, 2.5, "c"), (4, 1.0, "d"), (None, 1.0, "n")],
                                "id int, x double, b string")
    got = {(r.id, r.change, r.changed_columns) for r in table_changes(old, new, ["id"]).collect()}
    assert got == {(1, "removed", None), (2, "revised", "gone"), (3, "revised", "b,gone,x"), (4, "added", None),
                   (None, "revised", "gone")}
    assert table_changes(old, old, ["id"]).count() == 0
