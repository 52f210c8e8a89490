"""Player IDs that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. No spaces, no type suffixes, no NaN.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_player_id(text: Column) -> Column:
    """Parse ID text to a long, truncating toward zero; null if it does not parse.

    Plain integers are cast directly so large IDs keep every digit; other
    decimal forms (``12.0``, ``-12.7``, ``1e3``) go through double.
    """
    s = text.cast("string")
    as_long = s.try_cast("bigint")
    via_double = s.try_cast("double").try_cast("bigint")
    return F.when(s.rlike(DECIMAL_TEXT), F.coalesce(as_long, via_double))
