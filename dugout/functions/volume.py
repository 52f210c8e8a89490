"""Expected pitch volume per season, used to flag short landings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expected pitches per regular season; 2020 was shortened. Unlisted years
# expect DEFAULT_EXPECTED_PITCHES.
EXPECTED_PITCHES = {
    2015: 700_000, 2016: 700_000, 2017: 700_000, 2018: 700_000,
    2019: 700_000, 2020: 250_000, 2021: 700_000, 2022: 700_000,
    2023: 720_000, 2024: 740_000, 2025: 740_000,
}
DEFAULT_EXPECTED_PITCHES = 600_000


def expected_pitches(year: Column) -> Column:
    """Expected volume of a season as a long column."""
    expr = F.lit(DEFAULT_EXPECTED_PITCHES).cast("bigint")
    for y, n in sorted(EXPECTED_PITCHES.items(), reverse=True):
        expr = F.when(year == y, F.lit(n).cast("bigint")).otherwise(expr)
    return expr


def is_low(n: Column, expected: Column, divisor: float = 1.0) -> Column:
    """A season is low when it holds strictly fewer than half the expected rows."""
    return n < expected / F.lit(float(divisor)) / F.lit(2.0)
