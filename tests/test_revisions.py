import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from dugout.operators.pitches import PITCH_KEY
from dugout.plans import pitch_reports
from tests.conftest import data_root

OUT = ["copies", "landings", "first_landing", "last_landing", "changed"]


def brute_force(rows: list[dict]) -> pd.DataFrame:
    """Per repeated key: copies, distinct landings, first and last landing, and any value change.

    Values are compared as Python objects, so null (None) and NaN stay
    distinct while NaN equals NaN and null equals null.
    """
    groups: dict = {}
    for r in rows:
        groups.setdefault(tuple(r[k] for k in PITCH_KEY), []).append(r)
    out = []
    for key, g in groups.items():
        if len(g) < 2:
            continue
        others = [c for c in g[0] if c not in set(PITCH_KEY) | {"landing_seq", "fetched_at"}]
        seen = {tuple("NaN" if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in others) for r in g}
        seq = [r["landing_seq"] for r in g if r["landing_seq"] is not None]
        out.append((*key, len(g), len(set(seq)), min(seq, default=None), max(seq, default=None), len(seen) > 1))
    return pd.DataFrame(out, columns=PITCH_KEY + OUT)


def landed_rows(spark, base: str) -> list[dict]:
    return pitch_reports.landed_pitches(spark, base).toArrow().to_pylist()


def canonical(df: pd.DataFrame) -> list:
    out = []
    for r in df[PITCH_KEY + OUT].itertuples(index=False):
        out.append(tuple(None if (isinstance(v, float) and np.isnan(v)) or v is None else
                         (bool(v) if isinstance(v, (bool, np.bool_)) else int(v)) for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_revision_report_equals_brute_force(spark, folder):
    base = f"{data_root()}/{folder}"
    got = pitch_reports.pitch_revision_report(spark, base).toPandas()
    want = brute_force(landed_rows(spark, base))
    assert canonical(got) == canonical(want)


def test_revision_report_keeps_null_keys_and_spots_changes(spark):
    # Small made-up landings: a null pitch number repeated unchanged, a pitch
    # re-fetched with a new speed, and a pitch landed once.
    rows = pd.DataFrame({
        "game_pk": [1, 1, 2, 2, 2, 3],
        "at_bat_number": [1, 1, 1, 1, 1, 1],
        "pitch_number": [None, None, 1, 1, 1, 1],
        "release_speed": [90.0, 90.0, 95.0, 95.0, 96.5, 88.0],
        "events": [None, None, "single", "single", "single", None],
        "landing_seq": [1, 2, 1, 1, 3, 1],
    }).astype({"pitch_number": "Int64"})
    folder = tempfile.mkdtemp(prefix="revisions-")
    spark.createDataFrame(rows).write.parquet(os.path.join(folder, "pitch_events.parquet"))
    got = pitch_reports.pitch_revision_report(spark, folder).toPandas()
    assert canonical(got) == canonical(brute_force(landed_rows(spark, folder)))
    by_game = got.set_index("game_pk")
    assert not by_game.loc[1, "changed"] and by_game.loc[2, "changed"] and 3 not in by_game.index
    assert by_game.loc[2, "copies"] == 3 and by_game.loc[2, "landings"] == 2
