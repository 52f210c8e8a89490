"""Shared SQL text for checking pitch reports in a second engine.

``CLEANED_PITCHES_CTE`` states the cleaning rules of
``dugout.operators.pitches.clean_pitches`` in portable SQL (DuckDB dialect):
NaN to null, the Mar 20 - Nov 30 window, first landing per pitch key.
"""

# Floating-point columns of landed pitches, where NaN stands for "no value".
PITCH_DOUBLE_COLUMNS = [
    "on_1b", "on_2b", "on_3b", "release_speed", "release_spin_rate", "spin_axis", "zone",
    "hit_location", "launch_speed", "launch_angle", "hit_distance_sc", "bat_speed",
    "swing_length", "attack_angle", "delta_run_exp",
]



def sql_is_nan(c: str) -> str:
    """NaN test by text form; DuckDB may fold ``isnan`` away using file statistics."""
    return f"(lower(CAST({c} AS VARCHAR)) LIKE '%nan%')"


def sql_nan_to_null(c: str) -> str:
    return f"CASE WHEN {sql_is_nan(c)} THEN NULL ELSE {c} END"


_REPLACE = ",\n         ".join(f"{sql_nan_to_null(c)} AS {c}" for c in PITCH_DOUBLE_COLUMNS)

CLEANED_PITCHES_CTE = f"""
cleaned AS (
  SELECT * REPLACE (
         {_REPLACE})
  FROM pitch_events
  WHERE month(game_date) * 100 + day(game_date) BETWEEN 320 AND 1130
  QUALIFY row_number() OVER (PARTITION BY game_pk, at_bat_number, pitch_number
                             ORDER BY landing_seq) = 1
)"""

GAME_FINALS_CTE = """
finals AS (
  SELECT game_pk,
         arg_min_null(game_date, landing_seq) AS game_date,
         arg_min_null(game_year, landing_seq) AS game_year,
         arg_min_null(game_type, landing_seq) AS game_type,
         arg_min_null(home_team, landing_seq) AS home_team,
         arg_min_null(away_team, landing_seq) AS away_team,
         max(post_home_score) AS final_home,
         max(post_away_score) AS final_away,
         count(*) AS pitches
  FROM cleaned GROUP BY game_pk
)"""
