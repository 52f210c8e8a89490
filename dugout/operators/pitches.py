"""Cleaning landed pitches: NaN, collection window and repeated landings.

Landed pitch files contain exact re-landings and re-fetches of a pitch
already landed. The published table keeps one row per pitch key: the first
landing. Every pitch report starts from ``clean_pitches``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.types import nan_to_null

PITCH_KEY = ["game_pk", "at_bat_number", "pitch_number"]

# The season's collection window as (month, day), inclusive: pitches
# before Mar 20 (spring games) or after Nov 30 are outside it.
WINDOW_START = (3, 20)
WINDOW_END = (11, 30)


def month_day(c: Column) -> Column:
    return F.month(c) * 100 + F.dayofmonth(c)


def in_window(date_col: str = "game_date", start: tuple[int, int] = WINDOW_START,
              end: tuple[int, int] = WINDOW_END) -> Column:
    """True when the date falls in [start, end] of its own year; null dates give null."""
    md = month_day(F.col(date_col))
    return md.between(start[0] * 100 + start[1], end[0] * 100 + end[1])


def filter_window(df: DataFrame, date_col: str = "game_date", start: tuple[int, int] = WINDOW_START,
                  end: tuple[int, int] = WINDOW_END) -> DataFrame:
    return df.where(in_window(date_col, start, end))


def keep_first(df: DataFrame, keys: list[str] = PITCH_KEY, order: str = "landing_seq", latest: bool = False) -> DataFrame:
    """One row per key (null key parts compare equal): the row lowest in ``order``, or highest with ``latest``.

    A window ranks rows within each key; rows tied on ``order`` are copies,
    so which of them survives does not matter. One shuffle on the key.
    """
    by = F.col(order).desc_nulls_last() if latest else F.col(order).asc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def match_keys(df: DataFrame, other: DataFrame, how: str, keys: list[str] = PITCH_KEY, when: Column | None = None) -> DataFrame:
    """Join on ``keys``, nulls comparing equal; the columns of ``other`` get the prefix ``other_``."""
    other = other.toDF(*[f"other_{c}" for c in other.columns])
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys])
    return df.join(other, on if when is None else on & when, how)


def filter_seasons(df: DataFrame, start: int | None, end: int | None, col: str = "game_year") -> DataFrame:
    """Keep seasons in [start, end]; with no range, every row (null seasons too)."""
    if start is None and end is None:
        return df
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= start)
    if end is not None:
        cond = cond & (F.col(col) <= end)
    return df.where(cond)


def clean_pitches(df: DataFrame, start: int | None = None, end: int | None = None, by_game: bool = False,
                  latest: bool = False) -> DataFrame:
    """NaN to null, collection window, one landing per pitch (the first, or the ``latest``), season range.

    The season and window filters run before the shuffle of ``keep_first``;
    the season filter reaches the Parquet scan. A pitch may have landed first
    without a season or with another, so the keys of such landings in the same
    games are read as well, and their pitches left out.

    With ``by_game`` the shuffle brings whole games together (a few hundred
    pitches each), so later steps per game or half-inning need no shuffle of their own.
    """
    within = filter_window(df)
    chosen = nan_to_null(filter_seasons(within, start, end))
    kept = keep_first(chosen.repartition("game_pk") if by_game else chosen, latest=latest)
    if start is None and end is None:
        return kept
    in_range = F.col("game_year").between(start if start is not None else -1 << 31, end if end is not None else 1 << 31)
    games = filter_seasons(within, start, end).select("game_pk").distinct()
    others = within.where(~F.coalesce(in_range, F.lit(False))).select(*PITCH_KEY, "landing_seq").join(games, "game_pk", "left_semi")
    before = F.col("other_landing_seq") > F.col("landing_seq") if latest else F.col("other_landing_seq") < F.col("landing_seq")
    return match_keys(kept, others, "left_anti", when=before)
