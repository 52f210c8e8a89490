import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dugout.operators.compare import reconcile
from dugout.operators.identities import person_ids
from dugout.sources.warehouse import Warehouse

SCHEMA = "season long, a double, b string, c double"


def test_reconcile_pairs_off_equal_rows(spark):
    rng = random.Random(1)
    values = [None, math.nan, 0.0, 1.5]

    def rows(n):
        return [(rng.choice([None, 2020, 2021]), rng.choice(values), rng.choice([None, "", "x"]), rng.choice(values)) for _ in range(n)]

    source, copy = rows(300), rows(250) + [(2022, 1.0, "new", None)]
    source += [(2023, None, "same", math.nan)] * 2
    copy += [(2023, None, "same", math.nan)] * 2
    got = {r[0]: tuple(r)[1:] for r in reconcile(*[spark.createDataFrame(x, SCHEMA) for x in (source, copy)], "season").collect()}
    a, b = Counter(map(repr, source)), Counter(map(repr, copy))
    for season in (None, 2020, 2021, 2022, 2023):
        def count(c, season=season):
            return sum(n for row, n in c.items() if row.startswith(f"({season},"))
        assert got[season] == (count(a), count(b), count(a - b), count(b - a), not count(a - b) + count(b - a))
    assert len(got) == 5 and got[2023][-1]


def test_copy_with_a_changed_value_fails_and_leaves_the_target(spark, monkeypatch):
    wh = Warehouse.fresh(spark, prefix="copy")
    wh.replace(spark.createDataFrame([(2020, 1.0), (2020, 2.0)], "season long, a double"), "src")
    wh.copy("src", "dst")
    replace = Warehouse.replace
    monkeypatch.setattr(Warehouse, "replace", lambda self, df, *a, **k: replace(self, df.withColumn("a", F.lit(1.5)), *a, **k))
    with pytest.raises(RuntimeError, match="values changed"):
        wh.copy("src", "dst", force=True)
    assert sorted(r.a for r in wh.read("dst").collect()) == [1.0, 2.0]


def test_people_are_found_through_any_chain_of_ids(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([None, rng.randrange(150)]), rng.choice([None, rng.randrange(150)]), rng.choice([None, "", " ", f"b{rng.randrange(200)}"]))
            for i in range(200)]
    rows += [(1000 + i, None, (1000 + i) // 2 * 2 + 5000, f"c{(1001 + i) // 2}") for i in range(60)]  # one long chain
    person = {r[0]: r[0] for r in rows}
    changed = True
    while changed:
        changed = False
        for k in (1, 2, 3):
            lowest = {}
            for r in rows:
                if r[k] is not None and str(r[k]).strip():
                    lowest[r[k]] = min(lowest.get(r[k], r[0]), person[r[0]])
            for r in rows:
                if lowest.get(r[k], person[r[0]]) < person[r[0]]:
                    person[r[0]], changed = lowest[r[k]], True
    sizes = Counter(person.values())
    league = {person[r[0]]: r[1] for r in sorted(rows) if r[1] is not None}
    register = spark.createDataFrame(rows, "register_seq long, key_mlbam long, key_fangraphs long, key_bbref string")
    got = sorted(map(tuple, person_ids(register).collect()))
    assert got == sorted((r[0], person[r[0]], sizes[person[r[0]]], league.get(person[r[0]])) for r in rows)
