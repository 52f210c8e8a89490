"""Type normalization for landed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.ids import DECIMAL_TEXT

# Pitch columns published as text (dates as yyyy-MM-dd).
PITCH_TEXT_COLUMNS = [
    "sv_id", "game_date", "des", "description",
    "pitch_type", "pitch_name", "events", "bb_type", "type",
    "home_team", "away_team", "player_name", "stand", "p_throws",
    "inning_topbot", "game_type", "umpire",
    "if_fielding_alignment", "of_fielding_alignment",
]

# Pitch columns that stay long: the pitch key, the two player IDs, the
# season and the landing order. Every other numeric column becomes double.
PITCH_LONG_COLUMNS = [
    "game_pk", "at_bat_number", "pitch_number", "pitcher", "batter",
    "game_year", "landing_seq",
]

# Pitch columns holding numbers, whatever type a landing gives them.
PITCH_NUMBER_COLUMNS = [
    "inning", "outs_when_up", "balls", "strikes",
    "home_score", "away_score", "bat_score", "fld_score",
    "post_home_score", "post_away_score",
    "launch_angle", "hit_distance_sc",
    "release_spin_rate", "spin_axis",
    "bat_speed", "swing_length", "attack_angle",
    "zone", "score_diff", "is_bottom",
    "total_runners", "scoring_position",
    "post_bat_score", "post_fld_score",
    "bat_score_diff", "hit_location",
    "age_bat", "age_pit",
]

_FRACTIONAL = (T.DoubleType, T.FloatType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def q(name: str) -> Column:
    """Column by exact name, safe for dots and spaces."""
    return F.col(f"`{name}`")


def null_if_nan(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating-point column, in one projection."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, _FRACTIONAL):
            cols.append(null_if_nan(q(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(q(f.name))
    return df.select(*cols)


def numbers_from_text(df: DataFrame) -> DataFrame:
    """Listed pitch columns that landed as text become doubles; text that is no number becomes null."""
    text = [f.name for f in df.schema.fields if f.name in PITCH_NUMBER_COLUMNS and isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(q(c).rlike(DECIMAL_TEXT), q(c).try_cast("double")) for c in text})


def is_missing(c: str, dtype: T.DataType) -> Column:
    """Null, or NaN for floating-point columns."""
    if isinstance(dtype, _FRACTIONAL):
        return q(c).isNull() | F.isnan(q(c))
    return q(c).isNull()


def normalize_pitch_types(df: DataFrame) -> DataFrame:
    """Publish types: listed text columns as text, key-like longs kept, other numerics double."""
    cols = []
    for f in df.schema.fields:
        name = f.name
        if name in PITCH_TEXT_COLUMNS:
            if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
                cols.append(F.date_format(q(name), "yyyy-MM-dd").alias(name))
            else:
                cols.append(q(name).cast("string").alias(name))
        elif name in PITCH_LONG_COLUMNS:
            cols.append(q(name).cast("bigint").alias(name))
        elif isinstance(f.dataType, _NUMERIC):
            cols.append(q(name).cast("double").alias(name))
        else:
            cols.append(q(name))
    return df.select(*cols)
